"""Graph algorithms over works linked by shared identifiers or authors.

Both iterative algorithms use only aggregations and lookup joins, so even a node with a third of all edges is never
collected into one task. Each iteration is written to the shared directory, which keeps query plans small and survives
executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    to_json,
    when,
)

from shelfspark.functions.books import (
    author_names,
    known_category,
    title_author_key,
    work_id,
)
from shelfspark.functions.text import fingerprint
from shelfspark.operators.catalog import offer_by_title
from shelfspark.operators.frames import skew_join, materialize, materialize_and_count
from shelfspark.sources.tables import Store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component. Roots are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Each step halves the length of a chain, and the number of edges never grows.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("least")

    def get_min_parents(links: DataFrame) -> DataFrame:
        return links.groupBy("node").agg(F.min("parent").alias("least"))

    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    links, changed_count = materialize_and_count(
        directed_edges.filter(node != parent).distinct(), lit(True)
    )
    while changed_count:
        # Large-star: redirect each edge to its parent's smallest parent.
        large_star = skew_join(
            links, get_min_parents(links).withColumnRenamed("node", "parent"), "parent"
        ).select(
            "node",
            coalesce(min_parent, parent).alias("parent"),
            min_parent.isNotNull().alias("moved"),
        )
        # Small-star: keep each node's smallest parent and attach its other parents to that one.
        small_star = skew_join(large_star, get_min_parents(large_star), "node").select(
            when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
            (col("moved") | (parent != min_parent)).alias("moved"),
        )
        links, changed_count = materialize_and_count(
            small_star.groupBy("node", "parent").agg(F.max("moved").alias("moved")),
            col("moved"),
        )
    return links.select("node", parent.alias("root"))


def resolve_entities(records: DataFrame) -> DataFrame:
    """Cluster normalized API records that are transitively linked by shared work IDs or title-author pairs.

    The graph has one node per distinct combination of ID and pair. Each node is identified by its first record and
    linked to the first record with the same ID and the first with the same pair. This keeps the graph small no matter
    how many duplicates a work has.
    """
    work_key, pair_key = work_id(), title_author_key()
    has_match_key = work_key.isNotNull() | pair_key.isNotNull()
    combination_hash = fingerprint(
        to_json(struct(work_key, pair_key, when(~has_match_key, col("seq"))))
    )
    keyed_records = records.select(
        "seq",
        work_key.alias("work"),
        pair_key.alias("pair"),
        combination_hash.alias("combination"),
    )
    nodes = materialize(
        keyed_records.groupBy("combination", "work", "pair").agg(
            F.min("seq").alias("node"), F.count("*").alias("records")
        )
    )

    linked_nodes = nodes.drop("combination")
    for key in ("work", "pair"):
        first_nodes = (
            nodes.dropna(subset=key)
            .groupBy(key)
            .agg(F.min("node").alias(f"first_of_{key}"))
        )
        linked_nodes = skew_join(linked_nodes, first_nodes, key).drop(key)
    linked_nodes = materialize(linked_nodes)
    edges = linked_nodes.select(
        "node", explode(array("first_of_work", "first_of_pair"))
    ).dropna()

    roots = connected_components(edges)
    cluster_id = coalesce("root", "node").alias("cluster_id")
    cluster_sizes = (
        linked_nodes.join(roots, "node", "left")
        .groupBy(cluster_id)
        .agg(
            F.sum("records").alias("records"),
            count_if(col("node") == col("first_of_work")).alias("work_ids"),
        )
    )
    clusters = skew_join(
        nodes.join(roots, "node", "left").select("combination", cluster_id),
        cluster_sizes,
        "cluster_id",
    )
    return skew_join(keyed_records, clusters, "combination").select(
        "seq", "cluster_id", "records", "work_ids"
    )


def propagate_categories(api: DataFrame, shop: DataFrame) -> DataFrame:
    """Label API documents with the shop's category for their title, then propagate labels through shared authors.

    In each iteration, an unlabelled document takes the most common category among its authors' documents. Once an
    author has voted, all of their documents are labelled, so only the latest frontier needs to vote. Documents with the
    same author list always receive the same votes, so propagation runs over distinct author lists.

    The index from author names to unlabelled lists is written once, and each iteration writes only the lists it labels.
    An iteration can only revisit lists labelled in the previous two, so only those need to be excluded.
    """
    categories = offer_by_title(shop, ["category"]).select(
        "title", known_category().alias("category")
    )
    documents = materialize(
        skew_join(api, categories, "title").select("doc_id", "author", "category")
    )
    author_lists = (
        documents.dropna(subset="author")
        .groupBy("author", "category")
        .agg(F.count("*").alias("documents"))
    )
    has_category = col("category").isNotNull()
    author_index = author_lists.withColumn("name", explode(author_names()))
    unlabelled_index = materialize(author_index.filter(~has_category).drop("category"))

    assignments = Store(api.sparkSession).table(
        "assigned", "author STRING, category STRING, documents BIGINT, wave INT"
    )
    voters = author_index.filter(has_category)
    recent_frontiers = []
    for iteration in count(1):
        votes = voters.groupBy("name", "category").agg(
            F.sum("documents").alias("votes")
        )
        candidates = skew_join(unlabelled_index, votes, "name", "inner")
        for previous_frontier in recent_frontiers:
            candidates = candidates.join(previous_frontier, "author", "left_anti")
        top_categories = (
            candidates.groupBy("author", "documents", "category")
            .agg(F.sum("votes").alias("votes"))
            .groupBy("author", "documents")
            .agg(F.min(struct(-col("votes"), "category"))["category"].alias("category"))
        )
        frontier = assignments.append(
            top_categories.withColumn("wave", lit(iteration)), f"wave{iteration}"
        ).read_labelled(f"wave{iteration}")
        if frontier.isEmpty():
            break
        voters = frontier.withColumn("name", explode(author_names()))
        recent_frontiers = [*recent_frontiers[-1:], frontier]

    propagated = assignments.read().select(
        "author", col("category").alias("voted"), "wave"
    )
    return skew_join(documents, propagated, "author").select(
        "doc_id",
        coalesce("category", "voted").alias("category"),
        when(has_category, 0).otherwise(col("wave")).alias("assigned_round"),
    )
