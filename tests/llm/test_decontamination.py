"""Tests for benchmark decontamination, using synthetic questions and their variants."""

import pytest

from salesmart.llm.decontamination import flag_contamination
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    collect_results,
)
from tests.support import make_df

QUESTION = "{} walks {} {} to see {} and then {} walks {} {} more to get home. How far is that?"
ORIGINAL = QUESTION.format("Ann", 3, "km", "Bob", "Ann", 4, "km")
VARIANT = QUESTION.format("Émile", "1,200.5", "miles", "Li", "Émile", "ten", "miles")
SHORT = "name the largest moon of jupiter"
LONG = random_text("item", 40)
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (2, SHORT),
    (2, SHORT),
    (3, LONG),
    (4, "yes"),
    (5, None),
]
BENCHMARK_ITEMS += [(6, "1 2 3 4 5 6"), (None, random_text("nameless", 15))]
MEAN_TEMPLATE = "What is the mean of {}, {}, {}, {}, {}, {}, {} and {}?"
NUMBERS_QUESTION = MEAN_TEMPLATE.format(*range(12, 34, 3))
NAMES_QUESTION = "Which Beatle was born first: John Lennon, Paul McCartney, George Harrison or Ringo Starr?"
LEAD = random_text("lead", 14)
BENCHMARK_ITEMS += [
    (7, NUMBERS_QUESTION),
    (8, NAMES_QUESTION),
    (9, f"{LEAD} 11 12 13 14 15 16 16"),
]

# Case name -> (document text, expected item IDs, whether the match is reparameterised).
CASES = {
    "verbatim": (f"Quiz: {ORIGINAL} Answer below.", [1], False),
    "upper case": (ORIGINAL.upper().replace(" ", "!!\n"), [1], False),
    "lower case": (ORIGINAL.lower(), [1], False),
    "new values": (VARIANT, [1], True),
    "a name splits": (
        QUESTION.format("Eve", 5, "km", "Max", "Tom", 6, "km"),
        [],
        False,
    ),
    "names merge": (QUESTION.format("Eve", 5, "km", "Eve", "Eve", 6, "km"), [], False),
    "a unit splits": (
        QUESTION.format("Eve", 5, "km", "Max", "Eve", 6, "hours"),
        [],
        False,
    ),
    "two items": (
        f"{SHORT}? {random_text('filler', LONG_DOC_WORD_COUNT)} {LONG}",
        [2, 3],
        False,
    ),
    "13 words": (" ".join(LONG.split()[5:18]), [3], False),
    "12 words": (" ".join(LONG.split()[5:17]), [], False),
    "no evidence": ("yes 9 8 7 6 5 4", [], False),
    "many numbers": (f"Quiz 4: {NUMBERS_QUESTION} 22.5", [7], False),
    "many names": (f"Quiz: {NAMES_QUESTION}", [8], False),
    "many names in upper case": (NAMES_QUESTION.upper(), [8], False),
    "only numbers": ("count 1 2 3 4 5 6", [6], False),
    "many new numbers": (MEAN_TEMPLATE.format(*range(40, 48)), [7], True),
    "one new name of many": (NAMES_QUESTION.replace("George", "Pete"), [8], True),
    "many names merge": (NAMES_QUESTION.replace("Ringo", "John"), [], False),
    "the list alone": ("We drew 12, 15, 18, 21, 24, 27, 30 and 33.", [], False),
    "a lead with another list": (f"{LEAD} 21 22 23 24 25 26 27", [9], True),
}


@pytest.fixture(scope="module")
def flagged(spark) -> list:
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES.values())]
    rows += [(100, random_text("nameless", 15)), *EDGE_CASE_ROWS]
    benchmark_df = make_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    return collect_results(
        flag_contamination(make_corpus(spark, rows), benchmark_df), rows
    )


@pytest.mark.parametrize("case", CASES)
def test_flags_benchmark_items_and_variants(flagged, case):
    row, (_, item_ids, reparameterised) = flagged[[*CASES].index(case)], CASES[case]
    assert (row.contaminated, row.item_ids, row.reparameterised) == (
        bool(item_ids),
        item_ids,
        reparameterised,
    )


def test_matches_benchmark_item_with_null_id(flagged):
    row = flagged[len(CASES)]
    assert (row.contaminated, row.item_ids, row.matched_tokens) == (True, [], 15)


def test_edge_case_rows_are_not_flagged(flagged):
    for row in flagged[-len(EDGE_CASE_ROWS) :]:
        assert (row.contaminated, row.matched_tokens) == (False, 0)


def test_empty_benchmark_flags_nothing(spark):
    benchmark_df = make_df(spark, [], "item_id long, text string")
    assert (
        not flag_contamination(make_corpus(spark, [(1, ORIGINAL)]), benchmark_df)
        .first()
        .contaminated
    )
