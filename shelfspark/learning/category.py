"""Predict the category of books whose detail page did not provide one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    floor,
    log2,
    mode,
    when,
)

from shelfspark.functions.books import known_category, valid_price
from shelfspark.learning.features import (
    classify,
    role,
    subject_tokens,
    tagged,
    title_tokens,
)
from shelfspark.operators.catalog import work_by_title
from shelfspark.operators.frames import skew_join, materialize


def predict_categories(shop_df: DataFrame, api_df: DataFrame) -> DataFrame:
    """Return each shop document's `role` and the category `predicted` from its title, price bucket and API subjects."""
    price_bucket = tagged("price", array(floor(2 * log2(valid_price()))))
    books_df = materialize(
        skew_join(shop_df, work_by_title(api_df, ["subjects"]), "title").select(
            "doc_id",
            role(known_category()).alias("role"),
            "category",
            concat(title_tokens(), subject_tokens(), price_bucket).alias("tokens"),
        )
    )
    return classify(books_df, when(col("role") == "train", col("category"))).drop(
        "tokens"
    )


def score_categories(predictions_df: DataFrame) -> dict:
    """Compute test-set accuracy for the model and for a baseline that predicts the most frequent training category."""
    majority_class = (
        predictions_df.filter(col("role") == "train")
        .agg(mode("category", deterministic=True))
        .scalar()
    )
    test_df = predictions_df.filter(col("role") == "test").withColumn(
        "commonest", majority_class
    )
    metrics_df = test_df.agg(
        count("*").alias("test_rows"),
        avg((col("category") == col("predicted")).cast("double")).alias("accuracy"),
        avg((col("category") == col("commonest")).cast("double")).alias(
            "baseline_accuracy"
        ),
    )
    return metrics_df.first().asDict()
