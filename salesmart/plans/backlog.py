"""Daily backlog snapshots of orders that have been placed but not yet shipped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.rows import union_all


def daily_backlog(sales: DataFrame) -> DataFrame:
    """Return open lines, orders and revenue per day, from the first order to the last shipment.

    Only lines shipped on or after their order date are included. Instead of being exploded by day,
    each line emits an open and a close event, and the backlog is their running sum. Events are
    aggregated by day first, so the date range bounds the size of both windows.
    """

    def build_event(date_col: str, delta: int) -> Column:
        return F.struct(
            F.col(date_col).alias("snapshot_date"), F.lit(delta).alias("step")
        )

    delta = F.col("step")
    events = sales.filter(F.col("sls_ship_dt") >= F.col("sls_order_dt")).select(
        "sls_ord_num",
        "sls_sales",
        F.inline(
            F.array(build_event("sls_order_dt", 1), build_event("sls_ship_dt", -1))
        ),
    )
    daily_lines = events.groupBy("snapshot_date").agg(
        F.count_if(delta > 0).alias("ordered_lines"),
        F.count_if(delta < 0).alias("shipped_lines"),
        F.sum(delta * F.col("sls_sales")).alias("sales"),
    )
    date_range = daily_lines.agg(
        F.sequence(F.min("snapshot_date"), F.max("snapshot_date")).alias("days")
    )
    date_spine = date_range.select(F.explode("days").alias("snapshot_date"))
    changes = union_all([daily_lines, _open_order_deltas(events), date_spine])
    sum_exprs = (F.zeroifnull(F.sum(name)).alias(name) for name in changes.columns[1:])
    window = Window.orderBy("snapshot_date")
    return (
        changes.groupBy("snapshot_date")
        .agg(*sum_exprs)
        .select(
            "snapshot_date",
            "ordered_lines",
            "shipped_lines",
            F.sum(F.col("ordered_lines") - F.col("shipped_lines"))
            .over(window)
            .alias("open_lines"),
            F.sum("orders").over(window).alias("open_orders"),
            F.sum("sales").over(window).alias("open_sales"),
        )
    )


def _open_order_deltas(events: DataFrame) -> DataFrame:
    """Return +1 on days an order gains its first open line and -1 when its last open line ships."""
    open_lines = F.sum("step").over(
        Window.partitionBy("sls_ord_num").orderBy("snapshot_date")
    )
    order_delta = (open_lines > 0).cast("int") - (open_lines - F.col("step") > 0).cast(
        "int"
    )
    return (
        events.filter(F.col("sls_ord_num") != "")
        .groupBy("sls_ord_num", "snapshot_date")
        .agg(F.sum("step").alias("step"))
        .select("snapshot_date", order_delta.alias("orders"))
    )
