"""Sales quality gate: quarantine lines that are still invalid after cleansing, with reasons."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.operators.checks import matching_condition_names
from salesmart.operators.joins import ForeignKey, flag_missing_references
from salesmart.runtime.scratch import temporary_scratch
from salesmart.sources.feeds import CUSTOMERS, PRODUCTS, SALES, Layer
from salesmart.sources.warehouse import Warehouse

ACCEPTED_TABLE = "sales_accepted"
QUARANTINE_TABLE = "sales_quarantine"

VALID_ORDER_DATE_RANGE = (date(1900, 1, 1), date(2050, 1, 1))


@temporary_scratch()
def gate_sales(warehouse: Warehouse, silver: Layer) -> None:
    """Split all silver sales lines between the accepted and quarantine tables, overwriting both.

    Each quarantined line has a comma-separated list of all its failed rules in ``reasons``.
    """
    lines = flag_missing_references(
        silver(SALES),
        unknown_product=ForeignKey("sls_prd_key", silver(PRODUCTS), "prd_key"),
        unknown_customer=ForeignKey("sls_cust_id", silver(CUSTOMERS), "cst_id"),
    )
    conditions = _quarantine_conditions()
    columns = SALES.clean_schema.names
    is_invalid = F.coalesce(reduce(or_, conditions.values()), F.lit(False))
    reasons = F.concat_ws(",", matching_condition_names(conditions)).alias("reasons")

    accepted = lines.filter(~is_invalid).select(*columns)
    # Invalid lines are sparse, so rebalance to avoid writing one small file per task.
    rejected = lines.filter(is_invalid).hint("rebalance").select(*columns, reasons)
    warehouse.replace_all(
        {ACCEPTED_TABLE: lambda: accepted, QUARANTINE_TABLE: lambda: rejected}
    )


def _quarantine_conditions() -> dict[str, Column]:
    order_date = F.col("sls_order_dt")
    measures = (
        F.coalesce(name, F.lit(0))
        for name in ("sls_sales", "sls_quantity", "sls_price")
    )
    return {
        "bad_order_date": order_date.isNull()
        | ~order_date.between(*VALID_ORDER_DATE_RANGE),
        "date_order": order_date > F.least("sls_ship_dt", "sls_due_dt"),
        "bad_measure": F.least(*measures) <= 0,
        "unknown_product": F.col("unknown_product"),
        "unknown_customer": F.col("unknown_customer"),
    }
