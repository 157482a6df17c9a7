"""Cluster works into a few browsing themes using the API's free-form subjects.

Subjects are sparse: each work has only a few, and works in the same theme often share none. We therefore compute a
spectral embedding of subject co-occurrence, represent each work as the sum of its subject embeddings, and cluster the
works with k-means. A work whose subjects never co-occur with another subject is classified from its title and subject
tokens instead.
"""

import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    from_json,
    lit,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfspark.functions.books import normalized_subjects
from shelfspark.learning.features import classify, subject_tokens, title_tokens
from shelfspark.operators.frames import skew_join, materialize, top_n_per_group
from shelfspark.operators.subjects import subject_pairs

NUM_THEMES = 16
SUBJECTS_PER_THEME_NAME = 3

_POWER_ITERATIONS = 8
_OVERSAMPLING_DIMENSIONS = 16
# Added to the diagonal so that the largest eigenvalues are also the largest in magnitude.
_SELF_AFFINITY = 0.2


def assign_themes(api_df: DataFrame, num_themes: int = NUM_THEMES) -> DataFrame:
    """Return each API document's 1-based `theme_id`, its `theme` name and the `basis` of the assignment."""
    if num_themes < 2:
        raise ValueError("there must be at least two themes")
    affinities_df = materialize(_build_affinity_matrix(api_df))
    if affinities_df.isEmpty():
        default_theme = {
            "theme_id": lit(1),
            "theme": lit("all works"),
            "basis": lit("none"),
        }
        return api_df.select("doc_id").withColumns(default_theme)

    doc_subjects_df = api_df.select(
        "doc_id", explode(normalized_subjects()).alias("subject")
    )
    embedded_df = skew_join(
        doc_subjects_df,
        _compute_spectral_embeddings(affinities_df, num_themes),
        "subject",
        "inner",
    )
    clustered_df = materialize(_cluster_works(embedded_df, num_themes))
    works_df = api_df.select(
        "doc_id", concat(title_tokens(), subject_tokens()).alias("tokens")
    )
    works_df = materialize(works_df.join(clustered_df, "doc_id", "left"))
    is_unclustered = col("cluster").isNull()
    assigned_df = classify(works_df, col("cluster"), wanted=is_unclustered).select(
        "doc_id",
        coalesce("cluster", "predicted").alias("cluster"),
        when(is_unclustered, "words").otherwise("subjects").alias("basis"),
    )
    theme_names_df = _build_theme_names(doc_subjects_df.join(clustered_df, "doc_id"))
    return assigned_df.join(broadcast(theme_names_df), "cluster").select(
        "doc_id", (col("cluster").cast("int") + 1).alias("theme_id"), "theme", "basis"
    )


def _build_affinity_matrix(api_df: DataFrame) -> DataFrame:
    """Build a sparse symmetric matrix of (`subject`, `other`) co-occurrence counts, weighted by the `scale` of each."""
    symmetric_pairs = stack(
        lit(2), "subject_a", "subject_b", "subject_b", "subject_a"
    ).alias("subject", "other")
    pairs_df = materialize(
        subject_pairs(api_df, min_works=1).select(symmetric_pairs, "together")
    )
    degrees_df = pairs_df.groupBy("subject").agg(F.sum("together").alias("degree"))
    # Regularize with the mean degree so small components of rare subjects don't dominate the leading eigenvectors.
    mean_degree = degrees_df.agg(avg("degree")).scalar()
    scales_df = degrees_df.select(
        "subject", F.pow(col("degree") + mean_degree, -0.5).alias("scale")
    )
    scaled_df = skew_join(
        skew_join(pairs_df, scales_df, "subject"),
        scales_df.toDF("other", "other_scale"),
        "other",
    )
    diagonal_df = scales_df.select("subject", "subject", "scale", lit(_SELF_AFFINITY))
    return scaled_df.selectExpr(
        "subject", "other", "scale", "together * scale * other_scale AS affinity"
    ).union(diagonal_df)


def _compute_spectral_embeddings(
    affinities_df: DataFrame, embedding_dim: int
) -> DataFrame:
    """Compute each subject's embedding (`position`) from the leading eigenvectors, using randomized power iteration.

    Each matrix multiplication is a join and a sum. Only the small Gram matrix is collected to the driver, to
    orthogonalize the vectors.
    """
    num_vectors = embedding_dim + _OVERSAMPLING_DIMENSIONS
    random_init = transform(
        sequence(lit(1), lit(num_vectors)), lambda dim: xxhash64("other", dim) / 2.0**63
    )
    neighbors_df = affinities_df.withColumn("position", random_init)
    for _ in range(_POWER_ITERATIONS):
        product = _weighted_vector_sum(col("affinity"), num_vectors).alias("position")
        vectors_df = materialize(neighbors_df.groupBy("subject", "scale").agg(product))
        neighbors_df = skew_join(
            affinities_df,
            vectors_df.select(col("subject").alias("other"), "position"),
            "other",
        )

    by_axis = vectors_df.select(
        "position", posexplode("position").alias("axis", "value")
    ).groupBy("axis")
    gram = [
        row
        for _, row in sorted(
            by_axis.agg(_weighted_vector_sum(col("value"), num_vectors)).collect()
        )
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = (
        eigenvectors / np.sqrt(eigenvalues.clip(min=0) + 1e-9 * eigenvalues[-1])
    )[:, -embedding_dim:]

    def project_onto(axis: Column) -> Column:
        products = zip_with("position", axis, lambda a, b: a * b)
        return col("scale") * aggregate(products, lit(0.0), lambda acc, x: acc + x)

    projection_col = from_json(
        lit(json.dumps(projection.T.tolist())), "ARRAY<ARRAY<DOUBLE>>"
    )
    return vectors_df.select(
        "subject", transform(projection_col, project_onto).alias("position")
    )


def _weighted_vector_sum(weight: Column, vector_size: int) -> Column:
    return array(*(F.sum(weight * col("position")[dim]) for dim in range(vector_size)))


def _cluster_works(embedded_df: DataFrame, num_themes: int) -> DataFrame:
    works_df = embedded_df.groupBy("doc_id").agg(
        array_to_vector(_weighted_vector_sum(lit(1), num_themes)).alias("sum")
    )
    works_df = materialize(
        Normalizer(inputCol="sum", outputCol="features").transform(works_df).drop("sum")
    )
    model = KMeans(k=num_themes, seed=0, maxIter=20, tol=1e-2).fit(works_df)
    return model.transform(works_df).select(
        "doc_id", col("prediction").cast("string").alias("cluster")
    )


def _build_theme_names(cluster_subjects_df: DataFrame) -> DataFrame:
    """Name each theme after the subjects that are frequent in its cluster and rare in the others."""
    counts_df = cluster_subjects_df.groupBy("cluster", "subject").count()
    relevance = F.pow("count", 3) / F.pow(
        F.sum("count").over(Window.partitionBy("subject")), 2
    )
    scored_df = counts_df.withColumn("typical", relevance)
    top_subjects_df = top_n_per_group(
        scored_df, ["cluster"], [desc("typical"), "subject"], SUBJECTS_PER_THEME_NAME
    )
    ranked_subjects = sort_array(collect_list(struct("place", "subject")))["subject"]
    return top_subjects_df.groupBy("cluster").agg(
        array_join(ranked_subjects, " / ").alias("theme")
    )
