"""The line archive: a table that stores every source file line by line, for audit and replay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.numbers import divide_truncated
from salesmart.operators.rows import prepend_labels, union_all
from salesmart.runtime.storage import estimate_size_bytes
from salesmart.sources.feeds import FEEDS
from salesmart.sources.landing import (
    RESTORED_PATHS_FOLDER,
    LandingZone,
    chunk_partition_folder,
)

ARCHIVE_SCHEMA = (
    "file_path string, line_no long, feed string, drop_date date, line_text string"
)
LINES_PER_CHUNK = 1_000_000

_BYTES_PER_TASK = 64 * 1024 * 1024
_MAX_TASKS = 100_000


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/feed_lines.parquet``. Line 1 of a file is its header."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{data_dir}/feed_lines.parquet")


def build_archive(landing: LandingZone) -> DataFrame:
    """Build the archive rows for all feed files in the landing zone."""
    lines_df = union_all(
        prepend_labels(landing.numbered_lines(feed), feed=feed.name) for feed in FEEDS
    )
    return lines_df.select("file_path", "line_no", "feed", "drop_date", "line_text")


def restore_files(
    archive_df: DataFrame, root: str, lines_per_piece: int = LINES_PER_CHUNK
) -> LandingZone:
    """Restore archived lines to a landing zone as CRLF files, keeping previously restored files.

    Large files are split into chunks that are written in parallel. The load skips the first line
    of every chunk, so chunks without the original header get a blank one.
    """
    spark = archive_df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(archive_df) // _BYTES_PER_TASK,
    )
    partition_cols = ["feed", "drop_date", "file"]
    chunk_index = divide_truncated(F.col("line_no") - 1, lines_per_piece)
    is_chunk_start = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy("line_no")) == 1
    )
    needs_header = is_chunk_start & (F.col("line_no") != 1)
    text = F.when(needs_header, F.concat(F.lit("\r\n"), "line_text")).otherwise(
        F.col("line_text")
    )
    archive_df.select("file_path").distinct().write.mode("append").parquet(
        f"{root}/{RESTORED_PATHS_FOLDER}"
    )
    (
        archive_df.withColumn(
            "file", chunk_partition_folder(F.col("file_path"), chunk_index)
        )
        .repartition(min(num_tasks, _MAX_TASKS), *partition_cols)
        .withColumn("value", text)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "value")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .text(root, lineSep="\r\n")
    )
    return LandingZone(spark, root)
