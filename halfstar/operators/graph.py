"""K-core and connected components on the bipartite user-item rating graph.

Both algorithms iterate until convergence. Each iteration uses aggregations and lookup joins, so a
high-degree node is never confined to one task. Each iteration is also checkpointed, so losing an
executor requires recomputing at most that iteration.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.operators import kernels
from halfstar.operators.joins import lookup, union_with_label
from halfstar.sources.scratch import IterationCheckpoint, materialize

LINKS_PER_TASK = 1_000_000

_SIDES = ("user_id", "item_id")
_REWRITE_AT = 0.75


def k_core_ratings(ratings: DataFrame, min_links: int = 5) -> DataFrame:
    """Return the ratings in the k-core, where every node has at least ``min_links`` neighbors.

    Low-degree users and items are pruned alternately. Each iteration only subtracts the edges of
    the newly pruned nodes from the degrees on the other side. Edges are stored twice, sorted by
    user and by item, so pruning a narrow ID range skips most files. They are compacted whenever a
    quarter of them have been removed.
    """
    spark = ratings.sparkSession
    is_low_degree = F.col("degree") < min_links
    edge_checkpoints, degree_checkpoints = (
        {side: IterationCheckpoint(spark) for side in _SIDES} for _ in range(2)
    )
    pruned_checkpoint = IterationCheckpoint(spark)

    def store_sorted_edges(rows: DataFrame) -> dict[str, DataFrame]:
        by_user = edge_checkpoints["user_id"].store(rows.orderBy("user_id", "item_id"))
        by_item = edge_checkpoints["item_id"].store(
            by_user.orderBy("item_id", "user_id")
        )
        return {"user_id": by_user, "item_id": by_item}

    edges = store_sorted_edges(ratings.select(*_SIDES).distinct())
    n_stored = edges["user_id"].count()
    degrees = {
        side: checkpoint.store(
            edges[side].groupBy(side).agg(row_count().alias("degree"))
        )
        for side, checkpoint in degree_checkpoints.items()
    }
    for iteration, (side, other) in enumerate(cycle([_SIDES, _SIDES[::-1]])):
        low_degree_id = F.when(is_low_degree, F.col(side))
        aggregates = F.sum("degree"), F.min(low_degree_id), F.max(low_degree_id)
        n_remaining, min_id, max_id = degrees[side].agg(*aggregates).first()
        if min_id is None and iteration:
            break
        if n_remaining and n_remaining <= _REWRITE_AT * n_stored:
            edges, n_stored = (
                store_sorted_edges(_induced_subgraph(edges[side], degrees)),
                n_remaining,
            )
        pruned_nodes = pruned_checkpoint.store(
            degrees[side].filter(is_low_degree).select(side)
        )
        candidate_edges = edges[side].filter(F.col(side).between(min_id, max_id))
        pruned_edges = lookup(candidate_edges, pruned_nodes, side, "left_semi")
        decrements = pruned_edges.groupBy(other).agg(row_count().alias("lost"))
        new_degree = (F.col("degree") - F.coalesce("lost", F.lit(0))).alias("degree")
        updated = (
            degrees[other].join(decrements, other, "left").select(other, new_degree)
        )
        degrees = {
            side: degrees[side].filter(~is_low_degree),
            other: degree_checkpoints[other].store(updated),
        }
    return _induced_subgraph(ratings, degrees)


def _induced_subgraph(rows: DataFrame, nodes: dict[str, DataFrame]) -> DataFrame:
    """Return the rows whose user and item are both present in ``nodes``."""
    for side in _SIDES:
        rows = lookup(rows, nodes[side], side, "left_semi")
    return rows


def components(ratings: DataFrame) -> DataFrame:
    """Return ``(kind, id, component, n_users, n_items)`` for each user and item.

    A component is identified by its smallest user ID. Each user is first contracted into one of
    their items, which leaves a smaller, item-only graph.
    """
    users = materialize(ratings.groupBy("user_id").agg(F.min("item_id").alias("node")))
    item_edges = lookup(ratings, users, "user_id").select(
        "node", F.col("item_id").alias("other")
    )
    items = ratings.select(
        F.col("item_id").alias("id"), F.col("item_id").alias("node")
    ).distinct()
    nodes = union_with_label(
        "kind", user=users.withColumnRenamed("user_id", "id"), item=items
    )
    nodes = materialize(_relabel(nodes, "node", connected_components(item_edges)))

    is_user = F.col("kind") == "user"
    summary = nodes.groupBy("node").agg(
        F.min(F.when(is_user, F.col("id"))).alias("component"),
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_items"),
    )
    return lookup(nodes, summary, "node").select(
        "kind", "id", "component", "n_users", "n_items"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, label)``, with one label per component of the ``(node, other)`` edge list.

    Uses randomized contraction. Each iteration eliminates a constant fraction of the nodes, so even
    a long path needs only a logarithmic number of iterations. Once the remaining edges fit in a
    single task, the computation finishes in memory.
    """
    checkpoint = IterationCheckpoint(links.sparkSession)
    links = checkpoint.store(links.filter("node != other").select("node", "other"))
    mappings = []
    while links.count() > LINKS_PER_TASK:
        mapping = materialize(_contraction(links, len(mappings)))
        mappings.append(mapping)
        links = checkpoint.store(
            _simplify_edges(
                _relabel(_relabel(links, "node", mapping), "other", mapping)
            )
        )

    labels = links.coalesce(1).mapInArrow(
        kernels.linked_labels, "node long, label long"
    )
    labels = materialize(labels)
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "label", labels))
    return labels


def _contraction(links: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, label)`` after two hops to the minimum-hash neighbor, self included."""

    def priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_endpoint = F.when(
        priority("node") < priority("other"), F.col("node")
    ).otherwise(F.col("other"))
    parents = (
        links.select(
            F.explode(F.array("node", "other")).alias("node"),
            min_endpoint.alias("label"),
        )
        .groupBy("node")
        .agg(F.min_by("label", priority("label")).alias("label"))
    )
    return _relabel(parents, "label", parents)


def _simplify_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, ignoring direction."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return links.filter("node != other").select(*endpoints).distinct()


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unlabeled nodes unchanged."""
    joined = lookup(rows, labels.toDF(column, "_label"), column)
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
