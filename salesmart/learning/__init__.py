"""Machine learning models trained on and applied to warehouse data with Spark."""
