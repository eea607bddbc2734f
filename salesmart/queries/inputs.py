"""Fixed reference dates and data loading helpers shared by the built-in queries."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.incremental.daily import read_deliveries
from salesmart.plans.silver import build_silver_layer
from salesmart.plans.star import StarSchema, VirtualStarSchema, build_star_schema
from salesmart.runtime.scratch import materialize, scratch_path
from salesmart.sources.archive import read_archive, restore_files
from salesmart.sources.extracts import read_extracts
from salesmart.sources.feeds import Feed, Layer
from salesmart.sources.landing import LandingZone
from salesmart.sources.warehouse import Warehouse

# A fixed as-of date keeps results reproducible. The jobs and plans accept any date.
AS_OF = date(2026, 1, 15)
LOADED_AT = datetime(2026, 1, 15, tzinfo=timezone.utc)
LAST_FULL_YEAR = AS_OF.year - 1


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def load_silver_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Return a silver layer that cleanses the extracts on demand."""
    return build_silver_layer(read_extracts(spark, data_dir), AS_OF)


def load_star_schema(spark: SparkSession, data_dir: str) -> VirtualStarSchema:
    """Build the full star schema from the extracts."""
    return build_star_schema(spark, load_silver_layer(spark, data_dir))


def load_pruned_star_schema(
    spark: SparkSession, data_dir: str, *columns: str
) -> VirtualStarSchema:
    """Build only the parts of the star schema needed for the given dimension columns."""
    return build_star_schema(spark, load_silver_layer(spark, data_dir), columns)


def materialize_fact(star_schema: StarSchema, *unused_columns: str) -> StarSchema:
    """Materialize the fact table without ``unused_columns`` for reuse across multiple passes."""
    return StarSchema(
        star_schema.customers,
        star_schema.products,
        materialize(star_schema.fact.drop(*unused_columns), "fact"),
    )


def restore_landing(spark: SparkSession, data_dir: str, *feeds: Feed) -> LandingZone:
    """Restore the archived files of the given feeds into a new landing directory."""
    archived_lines = read_archive(spark, data_dir).filter(
        F.col("feed").isin([feed.name for feed in feeds])
    )
    return restore_files(archived_lines, scratch_path(spark, "landing"))


def load_deliveries(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Restore a feed's files and read them as bronze rows with drop date and source file."""
    return read_deliveries(restore_landing(spark, data_dir, feed), feed)
