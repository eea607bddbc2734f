"""Test reading landing files and converting them to and from the line archive.

The malformed lines are synthetic test data.
"""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.plans.bronze import find_load_warnings, parse_lines
from salesmart.sources.archive import build_archive, read_archive, restore_files
from salesmart.sources.feeds import CATEGORIES, CUSTOMERS, LOCATIONS, SALES
from salesmart.sources.landing import LandingZone
from tests.support import bag, write_landing_file


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path))


def test_skips_only_headers_and_empty_lines(landing, tmp_path):
    write_landing_file(
        tmp_path, "2026-01-08/source_erp/LOC_A101_1.csv", "a,b", "", "  ", "any,header"
    )
    write_landing_file(tmp_path, "by hand+100%/LOC_A101.csv", "no,ending", ending="")
    write_landing_file(tmp_path, "2026-01-08/source_erp/LOC_A101_2.csv")
    write_landing_file(tmp_path, "2026-01-08/source_erp/CUST_AZ12.csv", "other,feed")

    file_metadata = ("2026-01-08/source_erp/LOC_A101_1.csv", date(2026, 1, 8))
    expected = [
        (*file_metadata, "a,b"),
        (*file_metadata, "  "),
        (*file_metadata, "any,header"),
    ]
    expected += [("by hand+100%/LOC_A101.csv", None, "no,ending")]
    assert bag(landing.lines(LOCATIONS)) == Counter(expected)
    assert landing.files(LOCATIONS).count() == 3


def test_feed_without_files_has_no_lines(landing):
    assert landing.lines(SALES).isEmpty()


def test_landing_zone_accepts_uri(spark, tmp_path):
    write_landing_file(tmp_path, "monday/LOC_A101.csv", "a,b")
    lines_df = LandingZone(spark, f"{tmp_path.as_uri()}/").lines(LOCATIONS)
    assert lines_df.first().file_path == "monday/LOC_A101.csv"


@pytest.mark.parametrize(
    "content",
    [
        b"CID,CNTRY\na,b\n",
        b"CID,CNTRY\r\na,b\nc,d\r\n",
        b"CID,CNTRY\ra,b\r",
        b"CID,CNTRY\r\na\r1,b\r\n",
    ],
)
def test_non_crlf_line_endings_fail_instead_of_dropping_rows(
    landing, tmp_path, content
):
    (tmp_path / "LOC_A101.csv").write_bytes(content)
    with pytest.raises(PySparkException, match="CRLF: LOC_A101.csv"):
        landing.lines(LOCATIONS).collect()


@pytest.mark.parametrize("block_bytes", [61, 256])
def test_reads_file_split_across_partitions(landing, tmp_path, configure, block_bytes):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    lines = [
        f"{number},{'é' * (number % 5)}" if number % 9 else "" for number in range(300)
    ]
    write_landing_file(tmp_path, "LOC_A101.csv", *lines)

    assert bag(landing.lines(LOCATIONS).select("line_text")) == Counter(
        zip(filter(None, lines))
    )
    numbered_df = landing.numbered_lines(LOCATIONS).select("line_no", "line_text")
    assert bag(numbered_df) == Counter(enumerate(["any,header", *lines], start=1))


def test_fields_map_to_columns_by_position(landing, tmp_path):
    write_landing_file(tmp_path, "PX_CAT_G1V2.csv", 'a,"b,c",d\\,e', " x ")
    parsed_df = parse_lines(landing.lines(CATEGORIES), CATEGORIES)
    assert bag(parsed_df) == Counter([("a", '"b', 'c"', "d\\"), (" x ", "", "", "")])


def test_unparseable_fields_can_be_kept_as_nulls(landing, tmp_path):
    write_landing_file(tmp_path, "cust_info.csv", "n/a,,Ana,,,,31/12/2024")
    lines_df = landing.lines(CUSTOMERS)
    assert parse_lines(lines_df, CUSTOMERS).first() == (0, "", "Ana", "", "", "", None)
    with_nulls_df = parse_lines(lines_df, CUSTOMERS, keep_nulls=True)
    assert with_nulls_df.first() == (None, None, "Ana", None, None, None, None)


def test_warnings_report_source_line_numbers(landing, tmp_path):
    write_landing_file(
        tmp_path, "cust_info.csv", "1,,,,,,", "", "x,,,,,,2024-13-01,extra", "2"
    )
    warnings_df = find_load_warnings(build_archive(landing)).select(
        "line_no", "problem"
    )
    line_4_warnings = [(4, "too_many_fields"), (4, "bad_integer"), (4, "bad_date")]
    assert bag(warnings_df) == Counter(
        [(3, "empty_line"), *line_4_warnings, (5, "too_few_fields")]
    )


def test_restored_file_matches_original_bytes(spark, small_sample, tmp_path):
    lines_df = read_archive(spark, small_sample).filter(
        F.col("feed") == CATEGORIES.name
    )
    restore_files(lines_df.repartition(4), str(tmp_path))
    (restored_path,) = tmp_path.rglob("part-*.txt")
    original_text = "".join(
        f"{line.line_text}\r\n" for line in lines_df.orderBy("line_no").collect()
    )
    assert restored_path.read_bytes() == original_text.encode()


def test_chunked_restore_preserves_lines(spark, awkward, tmp_path):
    archive_df = read_archive(spark, awkward).filter(F.col("feed") == SALES.name)
    lines_df = restore_files(archive_df, str(tmp_path), lines_per_piece=10).lines(SALES)
    assert len(lines_df.inputFiles()) > 15
    data_lines_df = archive_df.filter("line_no <> 1 AND line_text <> ''")
    assert bag(lines_df) == bag(data_lines_df.select(lines_df.columns))
