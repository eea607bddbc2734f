"""Customer clustering by recency, frequency and spend (RFM), an alternative to fixed thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.runtime.scratch import materialize

MEASURES = ("recency", "total_orders", "total_sales")


def cluster_customers(
    report: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign a k-means ``cluster_id`` to each customer report row with a non-null customer key.

    Measures are log-transformed so that a few very large accounts do not form their own clusters,
    then standardized so that they carry equal weight.
    """
    known_customers = report.dropna(subset="customer_key").select(
        "customer_key", *MEASURES
    )
    customers = materialize(known_customers, "customers")
    if customers.isEmpty():
        return customers.withColumn("cluster_id", F.lit(0))

    features = array_to_vector(F.array(*_standardize_log_measures(customers)))
    features_df = customers.withColumn("features", features)
    # Set the solver explicitly, since automatic selection takes an extra pass over all customers.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=40,
        tol=0.01,
        solver="row",
        predictionCol="cluster_id",
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .select(*customers.columns, "cluster_id")
    )


def _standardize_log_measures(customers: DataFrame) -> list[Column]:
    """Scale the logarithm of each measure to mean 0 and variance 1, or to 0 if it is constant."""
    log_measures = [F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES]
    stats = customers.agg(
        *(F.struct(F.avg(col), F.stddev(col)) for col in log_measures)
    ).first()
    return [
        (col - mean) * (1 / stddev) if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_measures, stats, strict=True)
    ]
