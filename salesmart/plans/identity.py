"""Identity resolution: find customer ids that belong to the same person."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.spelling import normalize_spelling, typo_signatures
from salesmart.functions.text import UNKNOWN, full_name, is_blank
from salesmart.operators.components import (
    label_connected_components,
    build_edges_by_shared_values,
)
from salesmart.operators.joins import join_lookup
from salesmart.operators.rows import union_all
from salesmart.operators.sifting import split_by_bloom_filter
from salesmart.plans.silver import drop_invalid_keys
from salesmart.plans.source_checks import MIN_BIRTH_DATE
from salesmart.runtime.concurrency import run_concurrently
from salesmart.runtime.scratch import materialize

# A typo is tolerated only if at least this many characters of the name still match.
MIN_AGREEING_CHARACTERS = 7
# An incomplete record is matched only if its expected number of chance matches is at most this.
MAX_COINCIDENCE = 0.02
# Target number of customers per task when comparing name signatures.
PEOPLE_PER_TASK = 50_000

COMPLETE = "complete"
INSUFFICIENT = "insufficient"

_PERSONAL_COLUMNS = ("first_name", "last_name", "birth_date")


def find_identity_groups(revisions: DataFrame) -> DataFrame:
    """Group ids that are transitively linked by shared customer numbers, including old revisions.

    Each group is identified by its smallest id. An unlinked id forms its own group.
    """
    members = _group_by_shared_number(revisions)
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_lookup(members, group_sizes, "group_id")


def find_fuzzy_duplicates(revisions: DataFrame, customers: DataFrame) -> DataFrame:
    """Find duplicate customers that are not linked by a shared customer number.

    Two ids match if they have the same plausible birth date, the same country and the same name,
    ignoring case, accents and punctuation. Sufficiently long names may differ by one typo.
    An unknown country matches if it can be inferred unambiguously from the other candidates.

    A record missing one name or the birth date must meet a stricter rule: its remaining values and
    country must match exactly, be rare in combination, and imply at most one value for the missing
    field. Matches are clustered transitively into persons.

    Args:
        revisions: The raw CRM customers, used to link ids by customer number.
        customers: The customer dimension, with or without its surrogate key.

    Returns:
        One row per id of each person whose ids span more than one identity group:
        ``person_id`` (their smallest id), ``customer_id``, its ``group_id``, ``person_ids`` (their
        id count), the name, birth date and country for a data steward to review, and the id's
        ``evidence`` label, such as ``complete`` or ``no_birth_date``. Ids with too little data to
        compare are also returned, labeled ``insufficient`` and with a null ``person_id``.
    """
    persons, groups = run_concurrently(
        customers.sparkSession,
        [
            lambda: _assign_person_ids(customers),
            lambda: _group_by_shared_number(revisions),
        ],
    )
    members = materialize(persons.join(groups, "customer_id"), "persons")
    multi_group_persons = (
        members.groupBy("person_id")
        .agg(
            F.count("*").alias("person_ids"),
            (F.min("group_id") < F.max("group_id")).alias("several_groups"),
        )
        .filter("several_groups")
    )
    is_duplicate = F.isnotnull("person_ids")
    return (
        join_lookup(members, multi_group_persons, "person_id")
        .filter(is_duplicate | (F.col("shown.evidence") == INSUFFICIENT))
        .withColumn("person_id", F.when(is_duplicate, F.col("person_id")))
        .select("person_id", "customer_id", "group_id", "person_ids", "shown.*")
    )


def _group_by_shared_number(revisions: DataFrame) -> DataFrame:
    accounts = drop_invalid_keys(revisions, "cst_id").withColumnRenamed(
        "cst_id", "customer_id"
    )
    edges = build_edges_by_shared_values(
        accounts.filter(~is_blank(F.col("cst_key"))), "customer_id", "cst_key"
    )
    vertices = accounts.select("customer_id").distinct()
    return label_connected_components(vertices, "customer_id", edges, "group_id")


def _assign_person_ids(customers: DataFrame) -> DataFrame:
    """Assign each id a ``person_id`` and the ``shown`` struct from its most complete record."""
    normalized = materialize(_normalize_for_matching(customers), "people")
    candidates = materialize(
        _find_match_candidates(normalized.filter(_has_evidence(COMPLETE))), "suspects"
    )
    match_edges = build_edges_by_shared_values(
        candidates, "customer_id", "birth_date", "signature", "country"
    )
    most_complete = F.max(
        F.struct(~_has_evidence(INSUFFICIENT), _has_evidence(COMPLETE), "shown")
    )
    vertices = normalized.groupBy("customer_id").agg(most_complete.shown.alias("shown"))
    edges = match_edges.union(_link_incomplete_records(normalized))
    return label_connected_components(vertices, "customer_id", edges, "person_id")


def _normalize_for_matching(customers: DataFrame) -> DataFrame:
    """Normalize each customer's names and country, and set missing or implausible values to null."""
    country = F.col("country")
    birth_date = F.col("birth_date")
    match_columns = {
        "first_name": F.nullif(normalize_spelling(F.col("first_name")), F.lit("")),
        "last_name": F.nullif(normalize_spelling(F.col("last_name")), F.lit("")),
        "birth_date": F.when(birth_date >= MIN_BIRTH_DATE, birth_date),
        "country": F.when(
            ~country.isin("", UNKNOWN), F.xxhash64(normalize_spelling(country))
        ),
    }
    null_checks = [F.when(F.isnull(name), f"no_{name}") for name in _PERSONAL_COLUMNS]
    missing_labels = F.array_compact(F.array(*null_checks))
    evidence = (
        F.when(F.size(missing_labels) == 0, COMPLETE)
        .when((F.size(missing_labels) == 1) & F.isnotnull("country"), missing_labels[0])
        .otherwise(INSUFFICIENT)
    )
    display_fields = F.struct(
        full_name().alias("full_name"), "birth_date", "country"
    ).alias("shown")
    normalized = customers.select(
        "customer_id",
        display_fields,
        *(match_columns[name].alias(name) for name in match_columns),
    )
    return normalized.withColumn(
        "shown", F.col("shown").withField("evidence", evidence)
    )


def _has_evidence(label: str) -> Column:
    return F.col("shown.evidence") == label


def _link_incomplete_records(customers: DataFrame) -> DataFrame:
    """Link records missing one personal field to records that match on all other fields."""
    fields = (*_PERSONAL_COLUMNS, "country")
    row_count = customers.count()

    def build_profiles(missing_field: str) -> DataFrame:
        match_fields = [name for name in fields if name != missing_field]
        comparable = customers.select("customer_id", *fields).dropna(
            subset=match_fields
        )
        candidates, _ = split_by_bloom_filter(
            comparable,
            comparable.filter(F.isnull(missing_field)),
            *match_fields,
            always=True,
        )
        return candidates.select(
            "*",
            F.lit(missing_field).alias("lacking"),
            F.to_json(F.struct(*match_fields)).alias("profile"),
            F.col(missing_field).cast("string").alias("detail"),
        )

    profiles = union_all(map(build_profiles, _PERSONAL_COLUMNS))
    expected_matches = F.lit(row_count)
    for name in fields:
        frequencies = customers.groupBy(name).agg(
            (F.count("*") / row_count).alias(f"share_of_{name}")
        )
        profiles = join_lookup(profiles, frequencies, name)
        expected_matches *= F.when(F.col("lacking") == name, 1.0).otherwise(
            F.col(f"share_of_{name}")
        )
    profiles = profiles.filter(expected_matches <= MAX_COINCIDENCE).select(
        "customer_id", "profile", "detail"
    )
    profiles = materialize(profiles, "profiles")
    is_unambiguous = F.min("detail").eqNullSafe(F.max("detail")) & F.some(
        F.isnull("detail")
    )
    unambiguous_profiles = (
        profiles.groupBy("profile")
        .agg(is_unambiguous.alias("is_clear"))
        .filter("is_clear")
    )
    return build_edges_by_shared_values(
        join_lookup(profiles, unambiguous_profiles, "profile", how="semi"),
        "customer_id",
        "profile",
    )


def _find_match_candidates(customers: DataFrame) -> DataFrame:
    """Return a row per customer and name signature shared by another id with the same birth date."""
    customer_names = customers.select(
        "customer_id",
        "birth_date",
        F.concat("first_name", "last_name").alias("name"),
        "country",
    )
    shared_signatures = materialize(
        _find_shared_signatures(customer_names), "shared_signatures"
    )
    candidates, _ = split_by_bloom_filter(
        _generate_name_signatures(customer_names),
        shared_signatures,
        "birth_date",
        "signature",
        always=True,
    )
    return (
        join_lookup(
            candidates, shared_signatures, "birth_date", "signature", how="inner"
        )
        .withColumn("country", F.coalesce("country", "only_country"))
        .select(*candidates.columns)
    )


def _find_shared_signatures(customer_names: DataFrame) -> DataFrame:
    """List signatures shared by multiple ids with the same birth date, and their ``only_country``.

    A name has one signature per character, so customers are repartitioned by birth date before the
    signatures are generated. Signatures are only shuffled for skewed dates too large for one task.
    """
    date_counts = materialize(customer_names.groupBy("birth_date").count(), "birthdays")
    row_count = date_counts.agg(F.sum("count")).first()[0] or 0
    shuffle_partitions = int(
        customer_names.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, math.ceil(row_count / PEOPLE_PER_TASK))
    skewed_dates = date_counts.filter(
        F.col("count") > row_count / num_partitions
    ).select("birth_date")
    only_country = F.when(F.min("country") == F.max("country"), F.min("country"))

    def find_shared(df: DataFrame) -> DataFrame:
        return (
            _generate_name_signatures(df)
            .groupBy("birth_date", "signature")
            .agg(
                (F.min("customer_id") < F.max("customer_id")).alias("several"),
                only_country.alias("only_country"),
            )
            .filter("several")
        )

    non_skewed = join_lookup(
        customer_names, skewed_dates, "birth_date", how="anti"
    ).repartition(num_partitions, "birth_date")
    return find_shared(non_skewed).union(
        find_shared(join_lookup(customer_names, skewed_dates, "birth_date", how="semi"))
    )


def _generate_name_signatures(customer_names: DataFrame) -> DataFrame:
    signatures = typo_signatures(F.col("name"), MIN_AGREEING_CHARACTERS)
    signature = F.explode(signatures).alias("signature")
    return customer_names.select("customer_id", "birth_date", signature, "country")
