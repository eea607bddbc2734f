"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import make_df

LONG_DOC_WORD_COUNT = 30_000


def random_text(seed: object, count: int) -> str:
    """Generate `count` random words. Different seeds are unlikely to produce the same words."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(ascii_lowercase, k=5)) for _ in range(count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items: list | str, width: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(width))))


# Nulls, blanks, unusual whitespace, a duplicate row, a duplicate ID, extreme IDs and a long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "Ünï code ΣΑΣ 🙂🙂 日本語\x1ftext\x00nul  <|endoftext|> END \n it's  　 x"),
    (9005, random_text("twice", 60)),
    (9005, random_text("twice", 60)),
    (9006, random_text("one", 20)),
    (9006, random_text("other", 20)),
    (None, random_text("nobody", 20)),
    (None, None),
    (-(2**63), random_text("least", 20)),
    (2**63 - 1, random_text("least", 20)),
    (9007, random_text("long", LONG_DOC_WORD_COUNT)),
]

# Column names that could collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "text_hash",
    "row",
    "key",
    "start",
    "line",
    "root",
    "shard",
    "a.b",
    "_column_0",
)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a corpus DataFrame from IDs and texts, adding columns to expose name collisions."""
    colliding_ddl = "".join(f", `{name}` string" for name in COLLIDING_COLUMNS)
    schema = f"doc_id long, text string{extra_ddl}{colliding_ddl}"
    return make_df(
        spark, [(*row, *COLLIDING_COLUMNS) for row in rows], schema
    ).coalesce(2)


def collect_results(df: DataFrame, input_rows: list[tuple]) -> list[Row]:
    """Collect one result per input row, in input order, asserting passthrough columns are intact."""
    collected = df.collect()
    assert len(collected) == len(input_rows)
    assert all(row[name] == name for row in collected for name in COLLIDING_COLUMNS)
    rows_by_key = {(row.doc_id, row.text): row for row in collected}
    return [rows_by_key[row[:2]] for row in input_rows]
