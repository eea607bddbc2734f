"""A slowly changing (SCD Type 2) customer dimension for point-in-time reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.incremental.tables import IncrementalTable
from salesmart.plans.silver import drop_invalid_keys, standardize_customer_revisions
from salesmart.runtime.scratch import materialize
from salesmart.sources.feeds import CUSTOMERS
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.warehouse import Warehouse

# Attributes that trigger a new version when they change, mapped to their CRM source columns.
TRACKED_ATTRIBUTES = {
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "marital_status": "cst_marital_status",
    "gender": "cst_gndr",
}

_SCHEMA = (
    f"customer_id long, version_no int, {', '.join(f'{name} string' for name in TRACKED_ATTRIBUTES)}, "
    "valid_from date, valid_to date, is_current boolean, drop_date date, starts_version boolean"
)


class CustomerHistory(IncrementalTable):
    """Customer versions ordered by revision date, regardless of arrival order.

    No-op revisions are also stored, since a backdated revision can turn them into real changes.
    """

    feed = CUSTOMERS

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = KeyedTable(warehouse, "customer_history", _SCHEMA, "customer_id")

    def read(self) -> DataFrame:
        """Read the customer versions, excluding no-op revisions."""
        return (
            self.table.read()
            .filter("starts_version")
            .drop("drop_date", "starts_version")
        )

    def _load(self, snapshot: DataFrame) -> None:
        self.table.replace(_build_versions(_prepare_revisions(snapshot)))

    def _merge(self, delivery_df: DataFrame, load_id: str) -> None:
        incoming_df = materialize(_prepare_revisions(delivery_df), "changes")
        existing_df = self.table.rows_of(incoming_df).select(*incoming_df.columns)
        self.table.upsert(_build_versions(existing_df.union(incoming_df)), load_id)


def _prepare_revisions(df: DataFrame) -> DataFrame:
    return standardize_customer_revisions(drop_invalid_keys(df, "cst_id")).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_create_date").alias("valid_from"),
        "drop_date",
        *(
            F.col(source_col).alias(name)
            for name, source_col in TRACKED_ATTRIBUTES.items()
        ),
    )


def _build_versions(revisions_df: DataFrame) -> DataFrame:
    """Build versions, deduplicating to one revision per customer and day to bound window sizes."""
    latest_revision = F.max(F.struct("drop_date", *TRACKED_ATTRIBUTES)).alias("winner")
    window = Window.partitionBy("customer_id")
    running_window = window.orderBy("valid_from")
    lookahead_window = window.orderBy(F.desc("valid_from")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    starts_version = F.col("starts_version")
    next_start = F.min(F.when(starts_version, F.col("valid_from"))).over(
        lookahead_window
    )
    return (
        revisions_df.groupBy("customer_id", "valid_from")
        .agg(latest_revision)
        .select("customer_id", "valid_from", "winner.*")
        .withColumn(
            "starts_version",
            ~attributes.eqNullSafe(F.lag(attributes).over(running_window)),
        )
        .withColumn("version_no", F.count_if(starts_version).over(running_window))
        .withColumns(
            {"valid_to": F.date_sub(next_start, 1), "is_current": F.isnull(next_start)}
        )
    )
