"""Readers for typed extracts, stored as one Parquet file or folder per feed."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.feeds import Feed, Layer


def read_extract(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read ``<data_dir>/<feed>.parquet`` with the feed's declared schema."""
    return spark.read.schema(feed.raw_schema).parquet(f"{data_dir}/{feed.name}.parquet")


def read_extracts(spark: SparkSession, data_dir: str) -> Layer:
    """Expose a folder of extracts as the bronze layer. Only the requested feeds need to exist."""
    return cache(partial(read_extract, spark, data_dir))


def stream_extract(
    spark: SparkSession, data_dir: str, feed: Feed, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an extract as a stream that also picks up files added later."""
    # The file source requires a folder or a glob; the braces turn a single file path into a glob.
    return (
        spark.readStream.schema(feed.raw_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{feed.name}.parquet}}")
    )
