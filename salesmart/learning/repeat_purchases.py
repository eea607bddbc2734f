"""Predict the probability that a customer makes a repeat purchase within a year."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.plans.silver import filter_customer_purchases
from salesmart.runtime.scratch import materialize


def score_repeat_purchases(sales: DataFrame, year: int) -> DataFrame:
    """Return each existing customer's probability of buying in ``year`` and the actual outcome.

    A logistic regression is trained on features as of the start of the previous year, labelled by
    whether the customer bought during that year. No data from ``year`` onwards leaks into the
    scores. If the training set is empty or has only one class, all customers get its smoothed base
    rate.
    """
    order_date = F.col("order_date")
    scoring_cutoff = date(year, 1, 1)
    training_cutoff = date(year - 1, 1, 1)
    purchase_dates = (
        filter_customer_purchases(sales).select("customer_id", "order_date").distinct()
    )
    summary = purchase_dates.groupBy("customer_id").agg(
        F.max(F.when(order_date < scoring_cutoff, order_date)).alias("last_order_date"),
        F.bool_or(F.year(order_date) == year).alias("bought_again"),
        F.bool_or(F.year(order_date) == year - 1).cast("double").alias("label"),
        _purchase_features_before(training_cutoff).alias("habits_then"),
        _purchase_features_before(scoring_cutoff).alias("habits_now"),
    )
    customers = materialize(summary.dropna(subset="last_order_date"), "habits")
    output_columns = ("customer_id", "last_order_date", "bought_again")

    examples = customers.dropna(subset="habits_then")
    total, positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        return customers.select(
            *output_columns, F.lit((positives + 1) / (total + 2)).alias("score")
        )

    training = examples.select(
        "label", array_to_vector(F.col("habits_then")).alias("features")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(training)
    scored = model.transform(
        customers.withColumn("features", array_to_vector(F.col("habits_now")))
    )
    return scored.select(
        *output_columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def _purchase_features_before(cutoff: date) -> Column:
    """Aggregate purchase dates before ``cutoff`` into a feature array, or null if there are none."""
    days_ago = F.when(
        F.col("order_date") < cutoff, F.datediff(F.lit(cutoff), "order_date")
    )
    recency, tenure = F.min(days_ago), F.max(days_ago)
    features = F.array(
        F.log1p(recency),
        F.least(recency, F.lit(730)) / 365,
        F.log1p(tenure),
        F.log1p(F.count(days_ago)),
        F.log1p(F.count_if(days_ago <= 365)),
    )
    return F.when(recency.isNotNull(), features)
