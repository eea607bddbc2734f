"""Spark session setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

# Defaults only: settings from spark-submit or spark-defaults.conf take precedence.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session() -> SparkSession:
    """Get or create a session and apply defaults for settings the deployment leaves unset."""
    spark = SparkSession.builder.appName("salesmart").getOrCreate()
    deployment_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if not deployment_conf.contains(name):
            spark.conf.set(name, value)
    return spark
