"""Near-duplicate search within dense groups of similar texts, such as pages from one template.

In a dense group (``crowd``) even a text's rarest shingles are frequent, so joining on them would
generate nearly all pairs. The group is partitioned into blocks instead, and the overlaps between
two blocks are computed by matrix multiplication. A task emits only the pairs that an exact
similarity bound cannot prune.

Each text is represented by its **points**: shingles that occur in exactly the same texts are merged
into one point, so a templated page has roughly one point per template slot.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.llm.batches import group_ids_and_positions
from halfstar.operators.graph import connected_components
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

# A point is a hot key if joining on it would give each of its texts more matches than this.
CROWDED_FROM = 8

BLOCK_TEXTS, BLOCK_POINTS = 2048, 1 << 20

# Approximate number of pairs in a matrix product that cost as much as one joined row.
_PAIRS_PER_JOINED_ROW = 200
_COLUMNS_AT_ONCE = 1024


def find_dense_groups(postings_df: DataFrame) -> DataFrame:
    """Return ``(point, crowd)`` for the points to compare by matrix product instead of a join.

    ``postings_df`` has the columns ``(point, node, label, largest)``. Hot points that share a text
    form one group. Sparse, chain-like groups, in which few pairs share a point, are left to the join.
    """
    n_probes = F.count_if(F.col("label") != F.col("largest"))
    hot_points = materialize(
        postings_df.groupBy("point")
        .agg(
            F.min("node").alias("other"),
            row_count().alias("n"),
            n_probes.alias("seekers"),
        )
        .filter(F.col("seekers") > CROWDED_FROM)
    )
    if hot_points.isEmpty():
        return hot_points.select("point", F.col("other").alias("crowd"))
    edges = (
        lookup(postings_df, hot_points, "point", "inner")
        .select("node", "other")
        .distinct()
    )
    groups = connected_components(materialize(edges.filter("node != other"))).toDF(
        "other", "crowd"
    )
    group_sizes = groups.groupBy("crowd").agg(row_count().alias("size"))
    hot_points = lookup(hot_points, groups, "other").withColumn(
        "crowd", F.coalesce("crowd", "other")
    )
    join_costs = hot_points.groupBy("crowd").agg(
        F.expr("sum(1D * n * seekers) AS joined")
    )
    dense_groups = join_costs.join(group_sizes, "crowd").filter(
        f"pow(size, 2) < {_PAIRS_PER_JOINED_ROW} * joined"
    )
    return materialize(
        lookup(hot_points, dense_groups, "crowd", "left_semi").select("point", "crowd")
    )


def find_candidate_pairs(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Return ``(node, other)`` candidates, including a match for any two clusters that have one.

    ``texts_df`` has the columns ``(crowd, node, label, total, repeats, top_weight, points)``, where
    each point holds the ``mass`` of the text's shingles at that point. Texts outside a group's
    largest cluster form the probe side and are compared with every text in the group.
    """

    def compare(tile: pa.Table) -> pa.Table:
        is_probe = tile["seeks"].to_numpy()
        return _compare_tile(tile.filter(is_probe), tile.filter(~is_probe), threshold)

    texts_df = materialize(texts_df)
    block_fraction = F.greatest(F.size("points") / BLOCK_POINTS, F.lit(1 / BLOCK_TEXTS))
    grids_df = (
        texts_df.groupBy("crowd", "label")
        .agg(F.sum(block_fraction).alias("blocks"))
        .groupBy("crowd")
        .agg(
            F.expr("max(struct(blocks, label)).label AS largest"),
            F.expr("floor(sum(blocks) - max(blocks)) + 1 AS n_rows"),
            F.expr("floor(sum(blocks)) + 1 AS n_columns"),
        )
    )
    texts_with_grid = lookup(texts_df, materialize(grids_df), "crowd", "inner")

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        df = df.withColumn(
            hash_axis, F.pmod(F.xxhash64("node"), F.col(f"n_{hash_axis}s"))
        )
        block_ids = F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}s") - 1))
        return df.withColumn(replicate_axis, block_ids).withColumn(
            "seeks", F.lit(hash_axis == "row")
        )

    probe_df = assign_tiles(texts_with_grid.filter("label != largest"), "row", "column")
    tiles = probe_df.unionByName(
        assign_tiles(texts_with_grid, "column", "row")
    ).groupBy("crowd", "row", "column")
    return tiles.applyInArrow(compare, "node long, other long")


def _compare_tile(probes: pa.Table, targets: pa.Table, threshold: float) -> pa.Table:
    """Return the candidate pairs in a tile that remain after pruning by similarity bounds.

    If shared shingles make up fractions ``a`` and ``b`` of two texts, their similarity is at most
    ``1 / (1 / a + 1 / b - 1)`` and at least the Jaccard index of their counts. The bounds are equal
    when no shingle repeats. One guaranteed match is enough to connect two clusters.
    """
    columns = "node", "label", "largest", "total", "repeats", "top_weight"
    x, y = (
        {name: side[name].to_numpy() for name in columns} for side in (probes, targets)
    )
    mass_x, mass_y = np.zeros((2, len(probes), len(targets)))
    for left, right in _iter_mass_matrices(probes, targets):
        mass_x += left @ np.sign(right).T
        mass_y += np.sign(left) @ right.T

    probe_labels = x["label"][:, None]
    is_canonical_pair = (y["label"] == y["largest"]) | (y["label"] < probe_labels)
    i, j = np.nonzero(
        is_canonical_pair & (mass_x >= threshold * x["total"][:, None]) & (mass_x > 0)
    )
    x, y = (
        {name: side[name][indices] for name in columns}
        for side, indices in ((x, i), (y, j))
    )
    mass_x, mass_y = mass_x[i, j], mass_y[i, j]
    is_candidate = 1 / (x["total"] / mass_x + y["total"] / mass_y - 1) >= threshold
    is_candidate &= 1 - np.abs(x["top_weight"] - y["top_weight"]) >= threshold
    min_overlap = np.maximum(mass_x - x["repeats"], mass_y - y["repeats"])
    guaranteed_matches = np.flatnonzero(
        min_overlap >= threshold * (x["total"] + y["total"] - min_overlap)
    )

    cluster_pair_ids = np.unique(
        np.column_stack([x["label"], y["label"]]), axis=0, return_inverse=True
    )[1]
    connected_pair_ids, first_indices = np.unique(
        cluster_pair_ids[guaranteed_matches], return_index=True
    )
    is_candidate &= ~np.isin(cluster_pair_ids, connected_pair_ids)
    is_candidate[guaranteed_matches[first_indices]] = True
    return pa.table({"node": x["node"][is_candidate], "other": y["node"][is_candidate]})


def _iter_mass_matrices(*sides: pa.Table) -> Iterator[list[np.ndarray]]:
    """Yield a text-by-point mass matrix for each side, one chunk of shared points at a time."""
    sparse_entries = []
    for side in sides:
        point_lists = side["points"].combine_chunks()
        points, masses = (field.to_numpy() for field in point_lists.flatten().flatten())
        order = np.argsort(points)
        rows = group_ids_and_positions(point_lists.value_lengths().to_numpy())[0]
        sparse_entries.append((rows[order], points[order], masses[order]))
    shared_points = np.intersect1d(*(points for _, points, _ in sparse_entries))
    for chunk_start in range(0, len(shared_points), _COLUMNS_AT_ONCE):
        columns = shared_points[chunk_start : chunk_start + _COLUMNS_AT_ONCE]
        matrices = [np.zeros((len(side), len(columns))) for side in sides]
        for matrix, (rows, points, masses) in zip(matrices, sparse_entries):
            starts, ends = (
                np.searchsorted(points, columns, side) for side in ("left", "right")
            )
            col_idx, offsets = group_ids_and_positions(ends - starts)
            matrix[rows[starts[col_idx] + offsets], col_idx] = masses[
                starts[col_idx] + offsets
            ]
        yield matrices
