"""Test fuzzy matching of duplicate customers. All personal data is synthetic."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from string import ascii_lowercase

from salesmart.queries.insights import customer_fuzzy_duplicates
from tests.support import sql_rows, write_inputs

BIRTH_DATE = date(1980, 5, 17)


def resolve_person_groups(
    spark, data_dir, *people: tuple, old_numbers: tuple = ()
) -> list[list[int]]:
    """Run fuzzy matching and return the matched customer IDs grouped by person.

    Each input is (first name, last name, birth date, country). IDs are assigned starting at 1.
    """
    tables = defaultdict(list)
    for customer_id, (first_name, last_name, birth_date, country) in enumerate(
        people, start=1
    ):
        tables["crm_cust_info"].append(
            (
                customer_id,
                f"K{customer_id}",
                first_name,
                last_name,
                "S",
                "F",
                BIRTH_DATE,
            )
        )
        tables["erp_cust_az12"].append((f"K{customer_id}", birth_date, "F"))
        tables["erp_loc_a101"].append((f"K{customer_id}", country))
    for customer_id, old_number in old_numbers:
        tables["crm_cust_info"].append(
            (customer_id, old_number, None, None, None, None, None)
        )

    ids_by_person = defaultdict(list)
    duplicates_df = customer_fuzzy_duplicates(spark, write_inputs(data_dir, tables))
    for row in sorted(duplicates_df.dropna(subset="person_id").collect()):
        ids_by_person[row.person_id].append(row.customer_id)
    return list(ids_by_person.values())


def test_matches_typos_but_not_different_people(spark, tmp_path):
    people = [
        ("Marta", "Lindqvist", BIRTH_DATE, "Germany"),
        ("MARTA ", "Lindqvsit", BIRTH_DATE, "DE"),
        ("Márta", "Lind-Qvist\t", BIRTH_DATE, None),
        ("Marta", "Lindqvist", date(1980, 5, 18), "Germany"),
        ("Berta", "Lindqvist", BIRTH_DATE, "Germany"),
        (None, "Lindqvist", BIRTH_DATE, "Germany"),
    ]
    assert resolve_person_groups(spark, tmp_path, *people) == [[1, 2, 3]]


def test_weak_evidence_produces_no_matches(spark, tmp_path):
    people = [
        ("Jon", "Aas", BIRTH_DATE, country) for country in ("Norway", "Chile", None)
    ]
    people += [
        ("Eva", "Moen", birth_date, "Norway") for birth_date in (None, date(1900, 1, 1))
    ] * 2
    people += [("", "?", BIRTH_DATE, "Norway")] * 2
    assert resolve_person_groups(spark, tmp_path, *people) == []


def test_excludes_groups_already_linked_by_customer_number(spark, tmp_path):
    people = [("Jon", "Aas", BIRTH_DATE, "Norway")] * 2 + [
        ("Eva", "Moen", BIRTH_DATE, "Norway")
    ] * 3
    existing_links = ((2, "K1"), (4, "K3"))
    assert resolve_person_groups(
        spark, tmp_path, *people, old_numbers=existing_links
    ) == [[3, 4, 5]]


def test_matches_typo_at_end_of_long_name(spark, tmp_path):
    long_name = "Moen " + "asked for a call back " * 90
    people = [
        ("Eva", long_name + suffix, BIRTH_DATE, "Norway")
        for suffix in ("today", "tdoay", "never again")
    ]
    assert resolve_person_groups(spark, tmp_path, *people) == [[1, 2]]


def test_short_names_require_exact_match(spark, tmp_path):
    names = [
        ("伟", "王"),
        ("芳", "王"),
        ("芳", "李"),
        ("娜", "李"),
        ("娜", "李"),
        ("Jo", "Li"),
        ("Bo", "Li"),
    ]
    assert resolve_person_groups(
        spark, tmp_path, *((*name, BIRTH_DATE, "China") for name in names)
    ) == [[4, 5]]


def test_precision_and_recall_on_synthetic_duplicates(spark, tmp_path):
    rng = random.Random(0)
    names = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(1500)]
    countries = ["Norway", "Chile", "Kenya", "Nepal"]
    people = []
    expected_pairs = set()
    for index in range(2000):
        first_name, last_name = rng.sample(names, 2)
        birth_date = BIRTH_DATE + timedelta(rng.randrange(9000))
        country = rng.choice(countries)
        people.append((first_name, last_name, birth_date, country))
        duplicates = [
            (first_name.upper(), last_name, birth_date, None),
            (first_name, last_name[:2] + last_name[3:], birth_date, country),
            (first_name, last_name, None, country),
            (None, last_name, birth_date, country),
        ]
        non_duplicates = [
            (first_name, last_name, birth_date + timedelta(400), country),
            (first_name, last_name, birth_date, "Fiji"),
            (rng.choice(names), last_name, birth_date, country),
        ]
        if index % 10 < len(duplicates):
            expected_pairs.add((len(people), len(people) + 1))
        people += (duplicates + non_duplicates)[index % 10 : index % 10 + 1]

    person_groups = resolve_person_groups(spark, tmp_path, *people)
    matched_pairs = {pair for ids in person_groups for pair in combinations(ids, 2)}
    assert len(matched_pairs & expected_pairs) >= 0.99 * len(matched_pairs)
    assert len(matched_pairs & expected_pairs) >= 0.97 * len(expected_pairs)


def test_unnamed_customers_are_flagged_as_insufficient_evidence(spark, any_data):
    unnamed_customers = sql_rows(
        any_data,
        "gold_dim_customers",
        "SELECT customer_id FROM result GROUP BY ALL "
        r"HAVING NOT bool_or(regexp_matches(concat(first_name, last_name), '[\pL\pN]'))",
    )
    results = customer_fuzzy_duplicates(spark, any_data).collect()
    assert len({row.customer_id for row in results}) == len(results)
    assert set(unnamed_customers) <= {
        (row.customer_id,) for row in results if row.evidence == "insufficient"
    }
    assert all(
        (row.person_id is None) == (row.evidence == "insufficient") for row in results
    )
