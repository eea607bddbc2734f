"""Business rules for segmentation and bucketing, with their thresholds and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MID_THRESHOLD = -10_000


def customer_segment(
    lifespan: Column,
    spend: Column,
    *,
    min_tenure_months: int = 12,
    vip_threshold: int = 5000,
) -> Column:
    """Segment a customer by tenure, then by spend. Null spend gives null unless they are new."""
    return (
        F.when(lifespan < min_tenure_months, "New")
        .when(spend > vip_threshold, "VIP")
        .when(spend <= vip_threshold, "Regular")
    )


def product_segment(
    revenue: Column, *, high_threshold: int = 50_000, mid_threshold: int = MID_THRESHOLD
) -> Column:
    """Segment a product by revenue.

    With the default thresholds, only products with heavy returns or null revenue are low
    performers. Raise ``mid_threshold`` to include products with low sales.
    """
    return (
        F.when(revenue > high_threshold, "High Performer")
        .when(revenue > mid_threshold, "Mid Range")
        .otherwise("Low Performer")
    )


def age_group(age: Column) -> Column:
    """Bucket ages by decade. Nulls fall into the last bucket."""
    return (
        F.when(age < 20, "Under 20")
        .when(age < 30, "20-29")
        .when(age < 40, "30-39")
        .when(age < 50, "40-49")
        .otherwise("50 and above")
    )


def cost_range(cost: Column) -> Column:
    """Bucket unit costs into ranges. Nulls fall into the last bucket."""
    return (
        F.when(cost < 100, "Below 100")
        .when(cost <= 500, "100-500")
        .when(cost <= 1000, "500-1000")
        .otherwise("Above 1000")
    )


def trend_label(delta: Column, *, up: str, down: str) -> Column:
    """Label a delta by its sign. Zero and null map to "No change"."""
    return F.when(delta > 0, up).when(delta < 0, down).otherwise("No change")
