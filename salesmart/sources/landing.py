"""The landing zone, where the CRM and ERP systems deliver their CSV files."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from salesmart.operators.joins import join_lookup
from salesmart.operators.rows import union_all
from salesmart.runtime import storage
from salesmart.sources.feeds import Feed

RESTORED_PATHS_FOLDER = "restored_paths"

_Reader = DataFrameReader | DataStreamReader


class Delivery(NamedTuple):
    """One day's batch of files. The ``load_id`` changes if a file is added or changes size."""

    drop_date: date
    load_id: str


class LandingZone:
    """Discovers each feed's files under ``root`` and reads their lines.

    Two layouts are supported. Delivered files can be nested at any depth and are matched by name,
    e.g. ``2026-01-08/source_crm/sales_details_00000.csv``; a top-level date folder sets the drop
    date. Files restored from the line archive are stored in partition folders,
    ``feed=.../drop_date=.../file=...``, named by a hash of the original path. The lookup table in
    ``RESTORED_PATHS_FOLDER`` holds the original paths.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def lines(self, feed: Feed) -> DataFrame:
        """Read ``file_path``, ``drop_date`` and ``line_text``, skipping headers and empty lines.

        The job fails if a file contains a CR or LF that is not part of a CRLF.
        """
        return self._data_lines(self.spark.read, feed)

    def stream_lines(self, feed: Feed, files_per_batch: int = 10_000) -> DataFrame:
        """Stream the same rows as ``lines``, processing each file once as it arrives."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # A file that is moved in late keeps its old modification time but must still be loaded.
        lines_df = self._data_lines(reader.option("maxFileAge", "36500d"), feed)
        missing_path_error = F.raise_error(
            F.lit("Restart the stream to read files restored since it began")
        )
        return lines_df.withColumn(
            "file_path", F.coalesce("file_path", missing_path_error)
        )

    def numbered_lines(self, feed: Feed) -> DataFrame:
        """Read every line of a feed's files with its ``line_no``, starting at 1 for the header.

        Large files are read in blocks by multiple tasks. Lines are numbered within each block,
        then offset by the total line count of the preceding blocks.
        """
        block_keys = ["file_path", "block_start"]
        reader = self.spark.read.format("text").option("lineSep", "\r\n")
        lines_df = self._scan(reader, "line_text string", feed)
        file_window = Window.partitionBy("file_path").orderBy("block_start")
        counts_df = lines_df.groupBy(*block_keys).count()
        offsets_df = counts_df.withColumn(
            "offset", F.sum("count").over(file_window) - F.col("count")
        )
        block_line_no = F.row_number().over(
            Window.partitionBy(*block_keys).orderBy("position")
        )
        line_no = (F.col("offset") + block_line_no).alias("line_no")
        return (
            lines_df.withColumn("position", F.monotonically_increasing_id())
            .join(offsets_df, block_keys)
            .select("file_path", line_no, "drop_date", "line_text")
        )

    def files(self, feed: Feed) -> DataFrame:
        """List the ``file_path`` and ``drop_date`` of a feed's files without opening them."""
        return self._listing(feed).select("file_path", "drop_date").distinct()

    def deliveries(self, *feeds: Feed) -> list[Delivery]:
        """List the daily deliveries for the given feeds, oldest first.

        Raises ``ValueError`` for a file outside a date folder, since it cannot be ordered by date.
        """
        daily_summaries = (
            union_all(map(self._listing, feeds))
            .groupBy("drop_date")
            .agg(
                F.hex(F.bit_xor(F.xxhash64("file_path", "length"))), F.min("file_path")
            )
            .collect()
        )
        for day, _, sample_path in daily_summaries:
            if day is None:
                raise ValueError(
                    f"{sample_path} lies in no folder that is named after a day"
                )
        return sorted(
            Delivery(day, f"{day}-{digest}") for day, digest, _ in daily_summaries
        )

    def _listing(self, feed: Feed) -> DataFrame:
        schema_ddl = (
            "path string, modificationTime timestamp, length long, content binary"
        )
        files_df = self._scan(self.spark.read.format("binaryFile"), schema_ddl, feed)
        return files_df.select("file_path", "drop_date", "length")

    def _data_lines(self, reader: _Reader, feed: Feed) -> DataFrame:
        # Spark's CSV reader drops lines containing only spaces and treats the first non-blank line
        # as the header. Splitting CRLF text on CR is exact and needs no line numbers: every record
        # except the header then starts with LF, regardless of which task reads it.
        records_df = self._scan(
            reader.format("text").option("lineSep", "\r"), "value string", feed
        )
        starts_with_lf = F.col("value").startswith("\n")
        text = F.substr("value", F.lit(2))
        crlf_error = F.raise_error(
            F.concat(F.lit("Lines must end with CRLF: "), "file_path")
        )
        is_data = F.when(text.contains("\n"), crlf_error).otherwise(
            starts_with_lf & (text != "")
        )
        # A bare CR would truncate its line, and the remainder would be mistaken for a header. It is
        # only detectable when splitting on CRLF, so a second scan checks for it and emits no rows.
        crlf_lines_df = self._scan(
            reader.option("lineSep", "\r\n"), "value string", feed
        )
        validation_df = crlf_lines_df.filter(
            F.when(F.col("value").contains("\r"), crlf_error.cast("boolean"))
        )
        lines_df = records_df.filter(is_data).union(validation_df)
        return lines_df.select("file_path", "drop_date", text.alias("line_text"))

    def _scan(self, reader: _Reader, schema_ddl: str, feed: Feed) -> DataFrame:
        """Read a feed's files, adding ``file_path``, ``drop_date`` and ``block_start``."""
        restored_dir = f"{self.root}/feed={feed.name}"
        block_start = F.col("_metadata.file_block_start")
        if storage.exists(self.spark, restored_dir):
            records_df = reader.schema(
                f"{schema_ddl}, drop_date date, file string"
            ).load(restored_dir)
            return self._with_restored_path(
                records_df.withColumn("block_start", block_start)
            )

        reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter=feed.file_pattern
        )
        root_depth = (
            storage.qualified_path(self.spark, self.root).rstrip("/").count("/") + 1
        )
        relative_path = F.regexp_replace(
            "_metadata.file_path", f"^([^/]*/){{{root_depth}}}", ""
        )
        file_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
        drop_date = F.regexp_extract(relative_path, r"^(\d{4}-\d\d-\d\d)/", 1).try_cast(
            "date"
        )
        records_df = reader.schema(schema_ddl).load(self.root)
        return records_df.withColumns(
            {"file_path": file_path, "drop_date": drop_date, "block_start": block_start}
        )

    def _with_restored_path(self, records_df: DataFrame) -> DataFrame:
        paths_df = self.spark.read.schema("file_path string").parquet(
            f"{self.root}/{RESTORED_PATHS_FOLDER}"
        )
        paths_df = paths_df.groupBy(
            _path_hash(F.col("file_path")).alias("path_hash")
        ).agg(F.max("file_path").alias("file_path"))
        hashed_df = records_df.withColumn(
            "path_hash", F.substring_index("file", "~", -1)
        )
        return join_lookup(hashed_df, paths_df, "path_hash")


def chunk_partition_folder(file_path: Column, chunk_index: Column) -> Column:
    """Build the partition folder name for a restored file chunk. Hashing makes any path safe."""
    return F.concat(chunk_index.cast("string"), F.lit("~"), _path_hash(file_path))


def _path_hash(file_path: Column) -> Column:
    return F.sha2(file_path, 224)
