"""Tests comparing the generic operators with simple, single-task reference implementations."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators import checks, components, joins, ordering, versions
from tests.support import bag, reference_connected_components, make_df

DAYS = [None, date(2020, 1, 1), date(2020, 3, 1), date(2021, 1, 1)]


def random_rows(count: int, *column_values, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    return [tuple(map(rng.choice, column_values)) for _ in range(count)]


@pytest.fixture
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_match_global_window(spark, many_ranges, partitions):
    data = random_rows(400, [None, 1, 2, 3], [None, "", "a", "B", "～", "😀"])
    df = make_df(spark, data, "n int, s string").repartition(partitions)
    expected = df.withColumn("key", F.row_number().over(Window.orderBy("n", "s")) + 9)
    assert bag(ordering.add_row_numbers(df, ["n", "s"], "key", first=10)) == bag(
        expected
    )


def test_row_numbers_are_stable_across_reads(spark, many_ranges):
    numbered_df = ordering.add_row_numbers(
        spark.range(500).withColumn("tie", F.lit(0)), ["tie"], "key"
    )
    assert (
        numbered_df.alias("one").join(numbered_df.alias("other"), ["id", "key"]).count()
        == 500
    )


def test_running_total_spans_range_partitions(spark, many_ranges):
    values = sorted(random.Random(1).sample(range(-500, 500), 300), reverse=True)
    df = make_df(spark, zip(values), "v long").repartition(5)
    ranked_df = ordering.rank_with_running_total(
        df, [F.desc("v")], "v", rank="r", total="t"
    )
    assert bag(ranked_df) == Counter(
        zip(values, range(1, 301), accumulate(values), strict=True)
    )


def test_top_n_with_fewer_than_n_rows(spark):
    df = make_df(spark, [(None,), (5,), (9,)], "v int")
    top_df = ordering.get_top_n(df, [F.desc("v")], 4, "rank")
    assert bag(top_df) == Counter([(9, 1), (5, 2), (None, 3)])


def test_keep_latest_retains_ties_and_keys_with_only_null_versions(spark):
    expected = [(1, 5, "a"), (1, 5, "a"), (1, 5, "b"), (2, None, "c")]
    df = make_df(
        spark, [*expected, (1, 4, "x"), (1, None, "y")], "k int, v int, s string"
    )
    assert bag(versions.keep_latest(df, "k", "v")) == Counter(expected)


def test_drops_only_changes_older_than_stored_version(spark):
    schema = "k string, v int"
    stored = [
        ("newer", 1),
        ("same", 2),
        ("older", 3),
        ("nulls", None),
        ("undated", 1),
        ("idle", 1),
    ]
    changes = [("newer", 2), ("newer", 1), ("same", 2), ("older", 2), ("nulls", None)]
    changes += [("undated", None), ("new", 1), ("new", 1)]
    upserts_df = versions.drop_stale_changes(
        make_df(spark, stored, schema), make_df(spark, changes, schema), "k", F.col("v")
    )
    updates = [("newer", 2, False), ("newer", 1, False)]
    updates += [("same", 2, False), ("nulls", None, False)]
    assert bag(upserts_df) == Counter(updates + [("new", 1, True)] * 2)


@pytest.mark.parametrize("partitions", [1, 9])
def test_end_dates_match_lead_window(spark, partitions):
    data = random_rows(300, [None, "a", "b"], DAYS, [None, 1, 2]) + [("c", DAYS[1], 1)]
    df = make_df(spark, data, "k string, start date, id int").repartition(partitions)
    next_start = F.lead("start").over(Window.partitionBy("k").orderBy("start", "id"))
    expected = df.withColumn("end", F.date_sub(next_start, 1))
    assert bag(versions.derive_end_dates(df, "k", "start", "end", ["id"])) == bag(
        expected
    )


def test_as_of_join_carries_values_forward_including_nulls(spark):
    days = make_df(
        spark, [("a", day) for day in range(1, 7)] + [("b", 9)], "k string, day int"
    )
    changes = make_df(
        spark, [("a", 2, 10), ("a", 4, None), ("a", 6, 30)], "k string, day int, v int"
    )
    values = [None, 10, 10, None, None, 30]
    expected = [("a", day, value) for day, value in enumerate(values, 1)] + [
        ("b", 9, None)
    ]
    assert bag(versions.join_as_of(days, changes, "k", "day", "v")) == Counter(expected)


def test_salted_left_join_matches_unsalted_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    left = make_df(
        spark,
        random_rows(40, [None, "hot", "cold", "lonely"], [1, 2]),
        "k string, l int",
    )
    hot_rows = random_rows(150, [None, "hot", "unwanted"], [None, 1, 2])
    right = make_df(spark, [*hot_rows, ("cold", 1), ("cold", 2)], "k string, r int")
    assert sorted(row.k for row in joins.hot_keys(right, "k").collect()) == [
        "hot",
        "unwanted",
    ]
    assert bag(joins.skew_safe_left_join(left, right, "k")) == bag(
        left.join(right, "k", "left")
    )


def test_orphans_are_detected_despite_null_parent_key(spark):
    children = make_df(spark, [(1,), (2,), (2,), (None,)], "k int")
    parents = make_df(spark, [(1,), (1,), (None,)], "id int")
    assert bag(joins.find_orphan_rows(children, "k", parents, "id")) == {(2,): 2}
    flagged_df = joins.flag_missing_references(
        children, missing=joins.ForeignKey("k", parents, "id")
    )
    assert bag(flagged_df) == {(1, False): 1, (2, True): 2, (None, True): 1}


def test_hot_key_count_is_not_capped(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    assert (
        joins.hot_keys(spark.range(3000).selectExpr("id % 1000 AS k"), "k").count()
        == 1000
    )


def test_keep_latest_applies_tiebreaker(spark):
    df = make_df(
        spark, [("a", 1, 9), ("a", 2, None), ("a", 2, 5)], "k string, v int, t int"
    )
    assert versions.keep_latest(df, "k", "v", tiebreak=["t"]).collect() == [("a", 2, 5)]


def test_row_is_reported_once_per_violated_rule(spark):
    value = F.col("v")
    rules = [
        checks.Rule("small", value < 5, {"shown": value}),
        checks.Rule("odd", value % 2 == 1, {"shown": -value}),
    ]
    violations = checks.find_violations(
        make_df(spark, [(3,), (3,), (7,), (8,), (None,)], "v int"), rules
    )
    assert bag(violations) == {("small", 3): 2, ("odd", -3): 2, ("odd", -7): 1}


def test_connected_components_match_reference(spark):
    rng = random.Random(3)
    edges = list(pairwise(range(-100, 100)))
    edges += pairwise(rng.sample(range(1000, 1200), 200))
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(200)]
    edges += [(2**62, leaf) for leaf in range(3000, 3050)]
    nodes = {node for edge in edges for node in edge} | {9999}

    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    labelled_df = components.label_connected_components(
        make_df(spark, zip(nodes), "id long"), "id", edges_df, "root"
    )
    assert bag(labelled_df) == Counter(
        reference_connected_components(nodes, edges).items()
    )


def test_shared_value_produces_star_graph_instead_of_clique(spark):
    df = make_df(
        spark, [(node, "x") for node in (4, 2, 9, 9)] + [(1, "y")], "id int, v string"
    )
    assert bag(components.build_edges_by_shared_values(df, "id", "v")) == Counter(
        [(4, 2), (9, 2)]
    )
