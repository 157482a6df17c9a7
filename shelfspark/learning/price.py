"""Impute prices that the scraper could not parse.

Log price is modelled as the category median plus the mean author effect plus the sum of the title word effects. If a
book's category is missing or has no training prices, a category is predicted from its title and subjects. Some stored
prices are a hundred times too high, so residuals are clipped to give an outlier no more influence than an ordinary
expensive book.

The model is a table of category medians and a table of effects, applied by joins, so it scales to any number of either.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    when,
    zeroifnull,
)

from shelfspark.functions.books import author_names, known_category, valid_price
from shelfspark.learning.features import (
    classify,
    exactly,
    role,
    subject_tokens,
    tagged,
    title_tokens,
)
from shelfspark.operators.catalog import work_by_title
from shelfspark.operators.frames import skew_join, materialize

MAX_RESIDUAL = 0.6
# Pseudo-counts of zero-residual books that shrink each effect toward 0. Most title words carry no price signal.
PRIOR_COUNTS = {"author": 2.0, "title": 50.0}
# Clipping log prices to this magnitude keeps exp() finite and positive.
_MAX_LOG_PRICE = 700.0


def predict_prices(shop_df: DataFrame, api_df: DataFrame) -> DataFrame:
    """Return each shop document's `role` and `predicted` price, which is null only if there are no training rows."""
    books_df = materialize(
        skew_join(
            shop_df, work_by_title(api_df, ["author", "subjects"]), "title"
        ).select(
            "doc_id",
            role(valid_price()).alias("role"),
            "price",
            known_category().alias("category"),
            concat(
                tagged("author", coalesce(author_names(), array())), title_tokens()
            ).alias("clues"),
            concat(title_tokens(), subject_tokens()).alias("tokens"),
        )
    )
    # Rounding bounds the size of the aggregation state for the exact medians.
    log_price = when(col("role") == "train", F.round(log("price"), 3))
    medians_df = materialize(
        books_df.dropna(subset="category")
        .groupBy("category")
        .agg(F.median(log_price).alias("level"))
    )

    with_median_df = materialize(skew_join(books_df, medians_df, "category"))
    is_median_missing = col("level").isNull()
    classified_df = classify(
        with_median_df,
        when(~is_median_missing, col("category")),
        wanted=is_median_missing,
    )
    base_log_price = coalesce(
        "level", "guessed_level", books_df.agg(F.median(log_price)).scalar()
    )
    classified_df = skew_join(
        classified_df.drop("tokens"),
        medians_df.toDF("predicted", "guessed_level"),
        "predicted",
    )
    base_prices_df = materialize(classified_df.withColumn("level", base_log_price))

    residual = when(
        log_price.isNotNull(), exactly(_clip(log_price - col("level"), MAX_RESIDUAL))
    )
    features_df = base_prices_df.select(
        "doc_id", residual.alias("residual"), explode("clues").alias("clue")
    )
    is_author = col("clue").startswith("author:")
    weight = col("own")
    smoothed_count = count("residual") + when(
        is_author, PRIOR_COUNTS["author"]
    ).otherwise(PRIOR_COUNTS["title"])
    weights_df = features_df.groupBy("clue").agg(
        exactly(F.sum("residual") / smoothed_count).alias("own")
    )
    effect = zeroifnull(avg(when(is_author, weight))) + zeroifnull(
        F.sum(when(~is_author, weight))
    )
    effects_df = (
        skew_join(features_df, weights_df, "clue")
        .groupBy("doc_id")
        .agg(effect.alias("effect"))
    )
    estimate = exp(_clip(col("level") + zeroifnull("effect"), _MAX_LOG_PRICE))
    predicted = when(~is_median_missing, estimate).alias("predicted")
    return base_prices_df.join(effects_df, "doc_id", "left").select(
        "doc_id", "role", "price", predicted
    )


def score_prices(predictions_df: DataFrame) -> dict:
    """Compute the test-set mean absolute log error for the model and for a median training price baseline."""
    median = (
        predictions_df.filter(col("role") == "train")
        .agg(percentile_approx("price", 0.5))
        .scalar()
    )
    test_df = predictions_df.filter(col("role") == "test").withColumn("median", median)
    metrics_df = test_df.agg(
        count("*").alias("test_rows"),
        avg(F.abs(log("predicted") - log("price"))).alias("error"),
        avg(F.abs(log("median") - log("price"))).alias("baseline_error"),
    )
    return metrics_df.first().asDict()


def _clip(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))
