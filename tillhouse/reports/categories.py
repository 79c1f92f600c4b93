"""Predict product categories with naive Bayes over name tokens, brand and price band.

The model is a table of weights that is joined to the products, so it scales to any vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    floor,
    isnull,
    lit,
    log,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from tillhouse.functions.text import empty_to_null, normalize_whitespace
from tillhouse.operators.joins import salted_lookup_join
from tillhouse.storage.scratch import materialize

UNINFORMATIVE_CATEGORIES = ("", "misc")
TEST_SPLIT_MODULUS = 5

# Pseudocount that smooths each token's label distribution towards the label priors.
SMOOTHING = 2.0


def label_products(products: DataFrame) -> DataFrame:
    """Add the cleaned category as `label`, and a `split_name` that holds out every fifth id for testing."""
    category = normalize_whitespace(lower("category"))
    labelled = products.withColumn(
        "label", when(~category.isin(*UNINFORMATIVE_CATEGORIES), category)
    )
    is_holdout = col("product_id") % TEST_SPLIT_MODULUS == 0
    split = (
        when(isnull("label"), "unlabelled").when(is_holdout, "test").otherwise("train")
    )
    return labelled.withColumn("split_name", split)


def predict_categories(products: DataFrame, train: DataFrame) -> DataFrame:
    """Add a `predicted` label to each product. Products with no known tokens get the most frequent label."""
    label_counts = materialize(train.groupBy("label").count())
    priors = label_counts.select(
        "label",
        (col("count") / label_counts.agg(F.sum("count")).scalar()).alias("prior"),
    )
    token_counts = materialize(
        train.select("label", _tokens()).groupBy("token", "label").count()
    )
    weights = salted_lookup_join(token_counts, priors, "label", ["token"]).select(
        "token",
        "label",
        "prior",
        log1p(col("count") / (SMOOTHING * col("prior"))).alias("weight"),
    )

    matched_weights = salted_lookup_join(
        products.select("product_id", _tokens()), weights, "token", ["product_id"]
    )
    # Round so that floating-point summation order does not break ties between labels.
    score = F.round(F.sum("weight") + log(F.max("prior")), 9)
    scores = matched_weights.groupBy("product_id", "label").agg(score.alias("score"))
    predictions = scores.groupBy("product_id").agg(
        F.max(struct("score", "label"))["label"].alias("predicted")
    )
    fallback = label_counts.agg(F.max(struct("count", "label"))["label"]).scalar()
    return products.join(predictions, "product_id", "left").withColumn(
        "predicted", coalesce("predicted", fallback)
    )


def _tokens() -> Column:
    words = regexp_extract_all(lower("product_name"), lit(r"\p{L}+"), 0)
    brand = concat(lit("brand:"), empty_to_null(normalize_whitespace(lower("brand"))))
    price_band = concat(lit("price:"), floor(log2(col("price") + 1)).cast("string"))
    return explode(array_compact(array_union(words, array(brand, price_band)))).alias(
        "token"
    )
