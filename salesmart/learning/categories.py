"""Category prediction for products with no match in the category lookup."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.spelling import fold_case_and_accents

HOLDOUT_MODULUS = 5
NUM_FEATURES = 2**16


def suggest_categories(products: DataFrame) -> DataFrame:
    """Predict a category for every product in the dimension from its name, cost and product line.

    Trains complement naive Bayes, which handles class imbalance well, on labeled products
    (``subset_name`` 'train'). Labeled products with every fifth key are held out as 'test', so the
    output can be used to estimate accuracy on the unlabeled ('unknown') products.
    """
    subset = (
        F.when(F.isnull("category"), "unknown")
        .when(F.col("product_key") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    hasher = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    features_df = hasher.transform(
        products.withColumns({"subset_name": subset, "terms": _product_terms()})
    )
    output_columns = ("product_key", "product_name", "category", "subset_name")

    train_df = features_df.filter(F.col("subset_name") == "train")
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    if not indexer.labels:
        return features_df.select(
            *output_columns, F.lit(None).cast("string").alias("suggested_category")
        )

    model = NaiveBayes(modelType="complement", smoothing=0.3).fit(
        indexer.transform(train_df)
    )
    predicted_label = F.lit(list(indexer.labels))[F.col("prediction").cast("int")]
    return model.transform(features_df).select(
        *output_columns, predicted_label.alias("suggested_category")
    )


def _product_terms() -> Column:
    """Build feature terms from the product's name tokens, product line and log2 cost bucket."""
    name = fold_case_and_accents(F.coalesce("product_name", F.lit("")))
    name_tokens = F.regexp_extract_all(name, F.lit(r"\p{L}+"), 0)
    cost_bucket = F.floor(F.log2("cost")).cast("string")
    cost_term = F.concat_ws("=", F.lit("@cost"), cost_bucket)
    line_term = F.concat_ws("=", F.lit("@line"), "product_line")
    return F.concat(name_tokens, F.array(cost_term, line_term))
