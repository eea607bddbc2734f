"""Monthly revenue forecasts per category, using a linear trend with multiplicative seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.star import PRODUCT_DIMENSION, StarSchema

# Weight of a category's own seasonality; the rest goes to seasonality pooled across categories.
CATEGORY_SEASONALITY_WEIGHT = 0.8
# Monthly revenue above this multiple of the 90th percentile is treated as a data entry error.
OUTLIER_FACTOR = 10


def category_sales_forecast(
    star: StarSchema, year: int, history_years: int = 4
) -> DataFrame:
    """Forecast each month of ``year`` from prior years and return the forecasts with actuals.

    A least-squares fit of a category's annual totals predicts its total for ``year``, which is
    allocated to months by their historical revenue share. Outlier months are replaced with the
    median. The window functions process only twelve rows per category.
    """
    train_years = range(year - history_years, year)
    trend = sum(
        weight * _outlier_adjusted_revenue(yr)
        for yr, weight in _trend_weights(train_years, year).items()
    )
    historical_revenue = F.greatest(
        sum(map(_outlier_adjusted_revenue, train_years)), F.lit(0.0)
    )
    category_window = Window.partitionBy("category")
    month_window = Window.partitionBy("month")
    monthly_df = (
        _build_revenue_series(star, train_years.start, year)
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumns({"trend": trend, "own": historical_revenue})
        .withColumn("pooled", F.sum("own").over(month_window))
    )

    def monthly_share(column: str) -> Column:
        return F.coalesce(
            F.try_divide(column, F.sum(column).over(category_window)), F.lit(1 / 12)
        )

    seasonality = CATEGORY_SEASONALITY_WEIGHT * monthly_share("own") + (
        1 - CATEGORY_SEASONALITY_WEIGHT
    ) * monthly_share("pooled")
    return monthly_df.select(
        "category",
        _month_start(year).alias("forecast_month"),
        _monthly_revenue(year).alias("actual_sales"),
        _monthly_revenue(year - 1).alias("prior_year_sales"),
        (
            F.greatest(F.sum("trend").over(category_window), F.lit(0.0)) * seasonality
        ).alias("forecast_sales"),
    )


def _build_revenue_series(star: StarSchema, first_year: int, year: int) -> DataFrame:
    """Return monthly ``revenues`` and the historical median and p90 per category with history."""
    past_revenue = F.when(F.year("period") < year, F.coalesce("revenue", F.lit(0)))
    return (
        star.totals(PRODUCT_DIMENSION, period=F.trunc("order_date", "month"))
        .filter(F.year("period").between(first_year, year))
        .join(star.products.dropna(subset="category"), "product_key")
        .groupBy("category", "period")
        .agg(F.sum("sales_amount").alias("revenue"))
        .groupBy("category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("period", "revenue"))).alias(
                "revenues"
            ),
            F.median(past_revenue).alias("typical"),
            F.percentile(F.abs(past_revenue), 0.9).alias("strong"),
        )
        .dropna(subset="typical")
    )


def _month_start(year: int) -> Column:
    return F.make_date(F.lit(year), "month", F.lit(1))


def _monthly_revenue(year: int) -> Column:
    return F.coalesce(F.try_element_at("revenues", _month_start(year)), F.lit(0))


def _outlier_adjusted_revenue(year: int) -> Column:
    revenue = _monthly_revenue(year)
    is_outlier = F.abs(revenue) > OUTLIER_FACTOR * F.col("strong")
    return F.when(is_outlier, F.col("typical")).otherwise(revenue)


def _trend_weights(train_years: range, year: int) -> dict[int, float]:
    """Return each training year's weight in a least-squares linear extrapolation to ``year``."""
    mean_year = sum(train_years) / len(train_years)
    sum_squares = sum((yr - mean_year) ** 2 for yr in train_years) or 1.0
    return {
        yr: 1 / len(train_years) + (yr - mean_year) * (year - mean_year) / sum_squares
        for yr in train_years
    }
