"""NumPy kernels that run inside Spark tasks on Arrow batches of bounded size.

Spark handles the partitioning; these functions only do the numerical work. They are pickled by
value with the task, so executors need NumPy and Arrow but not this package.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from halfstar.operators.parcels import pack_by_key, serialize_rows, unpack

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a matrix of doubles to fit in the CPU cache.
_MATRIX_CELLS = 1 << 17
_PAIR_SLOTS = 1 << 21
_LEAF_MEMBERS = 32
_ROWS_AT_ONCE = 1 << 14

# Relative tolerance for score improvements. Without it, duplicate vectors would never be pruned.
NOISE = 1e-13


def first_per_key(batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    _, first_indices = np.unique(batch[key], return_index=True)
    return batch.take(first_indices)


def linked_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition's ``(node, other)`` edges with its component's smallest ID."""
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    labels = np.arange(len(nodes))
    while np.any(np.not_equal(*(roots := labels[endpoints].reshape(edges.shape)))):
        np.minimum.at(labels, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    yield pa.record_batch({"node": nodes, "label": nodes[labels]})


def solve_ridge(batch: pa.RecordBatch, penalty: float) -> pa.RecordBatch:
    """Solve the ridge normal equations in each row of ``(key, gram, moments)``.

    ``gram`` holds the upper triangle of the Gram matrix.
    """
    moments = _lists_to_matrix(batch["moments"])
    rank = moments.shape[1]
    row, column = np.triu_indices(rank)
    gram = np.empty((len(moments), rank, rank))
    gram[:, row, column] = gram[:, column, row] = _lists_to_matrix(batch["gram"])
    solution = np.linalg.solve(gram + penalty * np.eye(rank), moments[..., None])
    vectors = _matrix_to_lists(solution[..., 0])
    return pa.record_batch(
        [batch.column(0), vectors], names=[batch.schema.names[0], "vector"]
    )


def als_step(
    rows: pa.Table,
    effects: pa.Table,
    items: pa.Table,
    mu: float,
    lam: float,
    penalty: float,
    n_item_blocks: int = 0,
) -> pa.Table:
    """Fit a block's user factors to the residuals after removing item ``effects`` and user effects.

    If ``n_item_blocks`` is set, return packed input for :func:`solve_item_factors` instead. For
    each item, this is either the block's partial normal equations or the item's individual ratings
    with their user factors, whichever is smaller.
    """
    (user_ids, user_idx), item_idx = _factorize_ids(rows["user_id"]), _lookup_indices(
        rows, items, "item_id"
    )
    item_effects = effects["b_i"].to_numpy()[_lookup_indices(items, effects, "item_id")]
    residual = rows["rating"].to_numpy() - mu - item_effects[item_idx]
    residual -= (np.bincount(user_idx, residual) / (np.bincount(user_idx) + lam))[
        user_idx
    ]
    vectors = _lists_to_matrix(items["vector"])
    rank = vectors.shape[1]
    sums = _grouped_sums(
        user_idx, _normal_equation_terms(vectors, item_idx, residual), len(user_ids)
    )
    user_factors = solve_ridge(
        _build_equations_batch("user_id", user_ids, sums, rank), penalty
    )
    if not n_item_blocks:
        return pa.Table.from_batches([user_factors])

    vectors = _lists_to_matrix(user_factors["vector"])
    item_ids = items["item_id"].combine_chunks()
    is_frequent = np.bincount(item_idx, minlength=len(items)) * rank > sums.shape[1]
    frequent_rows = np.flatnonzero(is_frequent[item_idx])
    rare_rows = np.flatnonzero(~is_frequent[item_idx])
    terms = _normal_equation_terms(
        vectors, user_idx[frequent_rows], residual[frequent_rows]
    )
    sums = _grouped_sums(
        (is_frequent.cumsum() - 1)[item_idx[frequent_rows]], terms, is_frequent.sum()
    )
    equations = pa.table(
        _build_equations_batch("item_id", item_ids.filter(is_frequent), sums, rank)
    )
    # Sort by user so that copies of a user's vector are adjacent and compress well.
    rare_rows = rare_rows[np.argsort(user_idx[rare_rows])]
    user_vectors = pa.FixedSizeListArray.from_arrays(
        vectors[user_idx[rare_rows]].ravel(), rank
    )
    rare_ids = item_ids.take(item_idx[rare_rows])
    ratings = pa.table(
        {"item_id": rare_ids, "residual": residual[rare_rows], "vector": user_vectors}
    )
    parts = enumerate([equations, ratings], start=1)
    return pa.concat_tables(
        pack_by_key(table, "item_id", n_item_blocks, part) for part, table in parts
    )


def solve_item_factors(packed: pa.Table, rank: int, penalty: float) -> pa.Table:
    """Solve for ``(item_id, vector)`` from packed partial equations and individual ratings."""
    parts = packed["part"]
    tables = [
        unpack(packed.filter(pc.equal(parts, part))) for part in parts.unique().sort()
    ]
    item_ids = pa.concat_tables(table.select([0]) for table in tables)[0].unique()
    sums = 0
    for table in tables:
        if "vector" in table.column_names:
            terms = _normal_equation_terms(
                _lists_to_matrix(table["vector"]),
                slice(None),
                table["residual"].to_numpy(),
            )
        else:
            terms = [
                *_lists_to_matrix(table["gram"]).T,
                *_lists_to_matrix(table["moments"]).T,
            ]
        sums += _grouped_sums(
            pc.index_in(table["item_id"], item_ids).to_numpy(), terms, len(item_ids)
        )
    return pa.table(
        solve_ridge(_build_equations_batch("item_id", item_ids, sums, rank), penalty)
    )


def _normal_equation_terms(
    vectors: np.ndarray, indices: np.ndarray | slice, residual: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the normal equation terms for regressing ``residual`` on ``vectors[indices]``."""
    features = [feature[indices] for feature in vectors.T]
    yield from (a * b for i, a in enumerate(features) for b in features[i:])
    yield from (feature * residual for feature in features)


def _grouped_sums(
    groups: np.ndarray, terms: Iterable[np.ndarray], n_groups: int
) -> np.ndarray:
    """Sum each term by group, returning one row per group and one column per term."""
    groups = groups.astype(np.intp)
    return np.array([np.bincount(groups, term, n_groups) for term in terms], float).T


def _build_equations_batch(
    key: str, ids: pa.Array, sums: np.ndarray, rank: int
) -> pa.RecordBatch:
    gram = _matrix_to_lists(sums[:, :-rank])
    moments = _matrix_to_lists(sums[:, -rank:])
    return pa.record_batch({key: ids, "gram": gram, "moments": moments})


def user_totals(
    rows: pa.Table,
    items: pa.Table,
    mu: float,
    item_effects: Callable[[pa.Table], Iterable[np.ndarray]],
    columns: Sequence[str],
    of: str,
) -> Iterator[pa.RecordBatch]:
    """Yield ``columns`` from a block's warm rows, joined with their item and user statistics.

    ``of`` selects the output: ``"rows"`` for all warm rows, ``"judged"`` for evaluation rows only,
    or ``"users"`` for one row per user.
    """
    (user_ids, user_idx), is_eval = (
        _factorize_ids(rows["user_id"]),
        rows["judged"].to_numpy(),
    )
    item_idx = pc.index_in(rows["item_id"], items["item_id"]).fill_null(-1).to_numpy()
    train_users = user_idx[~is_eval]
    train_items = item_idx[~is_eval]
    if not len(train_users):
        return
    deviation = rows["rating"].to_numpy()[~is_eval] - mu
    user_n = np.bincount(train_users, minlength=len(user_ids))
    residuals = (deviation - effects[train_items] for effects in item_effects(items))
    user_stats = pa.table(
        {
            "user_n": user_n,
            "user_excess": _matrix_to_lists(
                _grouped_sums(train_users, residuals, len(user_n))
            ),
        }
    )
    sources = [(user_stats, user_idx), (items, item_idx), (rows, np.arange(len(rows)))]
    if "user_first_ts" in columns:
        user_split_idx = 2 * user_idx + is_eval
        first_ts = np.full(2 * len(user_ids), np.iinfo(np.int64).max)
        np.minimum.at(first_ts, user_split_idx, rows["ts"].to_numpy())
        sources.insert(0, (pa.table({"user_first_ts": first_ts}), user_split_idx))

    if of == "users":
        selected = np.zeros(len(user_ids), np.intp)
        selected[train_users] = np.flatnonzero(~is_eval)
        selected = selected[user_n > 0]
    else:
        selected = np.flatnonzero(
            (item_idx >= 0) & (user_n[user_idx] > 0) & (is_eval | (of == "rows"))
        )
    column_sources = [
        next(source for source in sources if name in source[0].column_names)
        for name in columns
    ]
    for start in range(0, len(selected), _ROWS_AT_ONCE):
        batch_rows = selected[start : start + _ROWS_AT_ONCE]
        arrays = [
            table[name].take(indices[batch_rows])
            for name, (table, indices) in zip(columns, column_sources)
        ]
        yield from pa.table(arrays, names=columns).to_batches()


def refit_users(
    rows: pa.Table, items: pa.Table, scale: float, lam: float, back_to_items: bool
) -> pa.Table:
    """Fit a block's user effects ``(user_id, n, b)`` to the scaled deviation minus item ``effect``.

    With ``back_to_items``, return each item's ``total`` of the scaled deviation minus those user
    effects instead.
    """
    (user_ids, user_idx), item_idx = _factorize_ids(rows["user_id"]), _lookup_indices(
        rows, items, "item_id"
    )
    target = scale * rows["deviation"].to_numpy()
    user_n = np.bincount(user_idx)
    user_effects = np.bincount(
        user_idx, target - items["effect"].to_numpy()[item_idx]
    ) / (user_n + lam)
    if not back_to_items:
        return pa.table({"user_id": user_ids, "n": user_n, "b": user_effects})
    totals = np.bincount(item_idx, target - user_effects[user_idx], len(items))
    return pa.table({"item_id": items["item_id"], "total": totals})


def fold_errors(
    rows: pa.Table,
    items: pa.Table,
    means: Sequence[float | None],
    lams: Sequence[float],
) -> pa.Table:
    """Return a block's cross-validation errors as ``(fold, n_scored, squared_errors)``.

    Each fold is scored with user effects fitted on the other folds.
    """
    (user_ids, user_idx), item_idx = _factorize_ids(rows["user_id"]), _lookup_indices(
        rows, items, "item_id"
    )
    folds = rows["fold"].to_numpy()
    ratings = rows["rating"].to_numpy()
    counts = _lists_to_matrix(items["item_n"]).T
    deviation_sums = _lists_to_matrix(items["item_excess"]).T
    results = []
    for fold, (mu, item_n, deviation_sum) in enumerate(
        zip(means, counts, deviation_sums)
    ):
        is_train = folds != fold
        user_n = np.bincount(user_idx[is_train], minlength=len(user_ids))
        eval_rows = np.flatnonzero(
            ~is_train & (item_n[item_idx] > 0) & (user_n[user_idx] > 0)
        )
        if not len(eval_rows):
            continue
        deviations = ratings - mu
        eval_users = user_idx[eval_rows]
        squared_errors = []
        for lam in lams:
            residuals = (
                deviations - (deviation_sum / (np.maximum(item_n, 1) + lam))[item_idx]
            )
            user_effects = np.bincount(user_idx, residuals * is_train)[eval_users] / (
                user_n[eval_users] + lam
            )
            squared_errors.append(np.square(residuals[eval_rows] - user_effects).sum())
        results.append(
            {"fold": fold, "n_scored": len(eval_rows), "squared_errors": squared_errors}
        )
    fields = {
        "fold": pa.int64(),
        "n_scored": pa.int64(),
        "squared_errors": pa.list_(pa.float64()),
    }
    return pa.Table.from_pylist(results, pa.schema(fields))


def genre_audiences(rows: pa.Table, items: pa.Table) -> pa.Table:
    """Return partial aggregates ``(genre, rating_year, n, n_users, stars)`` per batch of users.

    Batches have no users in common, so their distinct user counts can be summed.
    """
    keys = ["genre", "rating_year"]
    aggregates = [([], "count_all"), ("user_id", "count_distinct"), ("rating", "sum")]
    sums = pa.concat_tables(
        batch.group_by(keys, use_threads=False).aggregate(aggregates)
        for batch in _explode_genres(rows, items)
    )
    aliases = {
        "count_all": "n",
        "user_id_count_distinct": "n_users",
        "rating_sum": "stars",
    }
    return sums.select([*keys, *aliases]).rename_columns(aliases)


def genre_tastes(
    rows: pa.Table, items: pa.Table, users: pa.Table, mu: float
) -> pa.Table:
    """Return a block's ``(user_id, tastes)``, mapping each genre to its residual ``(n, total)``."""
    prediction = mu
    for table, key, effect_col in (items, "item_id", "b_i"), (users, "user_id", "b_u"):
        prediction = pc.add(
            prediction, table[effect_col].take(pc.index_in(rows[key], table[key]))
        )
    rows = rows.append_column("residual", pc.subtract(rows["rating"], prediction))
    results = []
    aggregates = [([], "count_all"), ("residual", "sum")]
    for batch in _explode_genres(rows, items):
        sums = batch.group_by(["user_id", "genre"], use_threads=False).aggregate(
            aggregates
        )
        sums = sums.sort_by("user_id").select(
            ["user_id", "genre", "count_all", "residual_sum"]
        )
        user_ids, user_idx = _factorize_ids(sums["user_id"])
        _, genres, *stats = (column.combine_chunks() for column in sums.columns)
        offsets = np.searchsorted(user_idx, np.arange(len(user_ids) + 1))
        stats = pa.StructArray.from_arrays(stats, ["n", "total"])
        stats_by_genre = pa.MapArray.from_arrays(offsets, genres, stats)
        results.append(pa.table({"user_id": user_ids, "tastes": stats_by_genre}))
    return pa.concat_tables(results)


def _explode_genres(rows: pa.Table, items: pa.Table) -> Iterator[pa.Table]:
    """Explode each row's item ``labels`` into ``genre``, in batches that never split a user."""
    item_idx = pc.index_in(rows["item_id"], items["item_id"])
    n_batches = len(rows) // _MATRIX_CELLS + 1
    batch_ids = _factorize_ids(rows["user_id"])[1] % n_batches
    for batch_id in range(n_batches):
        batch_rows = np.flatnonzero(batch_ids == batch_id)
        labels = items["labels"].take(item_idx.take(batch_rows)).combine_chunks()
        exploded = rows.take(batch_rows[pc.list_parent_indices(labels).to_numpy()])
        yield exploded.append_column("genre", labels.flatten())


def quadratic_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Gram matrix of the degree-2 polynomial features and the target.

    The target is the last input column. The matrix is yielded flattened, as ``(position, total)``.
    """
    gram = None
    for batch in batches:
        *features, target = (column.to_numpy() for column in batch.columns)
        linear = np.array([np.ones(len(batch)), *features])
        first, second = np.triu_indices(len(linear))
        terms = np.vstack([linear[first] * linear[second], target])
        gram = terms @ terms.T + (0 if gram is None else gram)
    if gram is not None:
        yield pa.record_batch({"position": np.arange(gram.size), "total": gram.ravel()})


def sort_chunk(packed: pa.Table) -> pa.Table:
    """Sort a chunk's entries by block, user and item, and serialize them as ``(lot, parcel)``.

    User IDs are replaced with zero-based indices local to the chunk.
    """
    entries = unpack(packed)
    entries = entries.append_column(
        "user", pa.array(_factorize_ids(entries["user_id"])[1])
    )
    order = np.lexsort(
        [entries[name].to_numpy() for name in ("item_id", "user", "block")]
    )
    payload = serialize_rows(entries.drop_columns("user_id").take(order))
    return pa.table({"lot": [packed["block"][0].as_py()], "parcel": [payload]})


def count_tile_entries(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(low, high, n)`` with each chunk's entry count for each side of a tile."""
    for _, entries in _unpack_chunks(chunks):
        sides = _iter_tile_sides(entries, wave=0, n_waves=1)
        if counts := [
            {"low": low, "high": high, "n": len(indices)}
            for low, high, _, indices in sides
        ]:
            yield pa.RecordBatch.from_pylist(counts)


def replicate_to_tiles(
    chunks: Iterator[pa.RecordBatch], wave: int, n_waves: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row of ``users``, ``items`` and ``values`` per chunk and tile side in ``wave``."""
    names = ["low", "high", "block", "lot", "users", "items", "values"]
    for chunk_id, entries in _unpack_chunks(chunks):
        columns = [entries[name].to_numpy() for name in ("user", "item_id", "value")]
        for low, high, block, indices in _iter_tile_sides(entries, wave, n_waves):
            lists = [
                pa.ListArray.from_arrays([0, len(indices)], column[indices])
                for column in columns
            ]
            yield pa.record_batch(
                [[low], [high], [block], [chunk_id], *lists], names=names
            )


def _unpack_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    for batch in chunks:
        for i, chunk_id in enumerate(batch["lot"].to_pylist()):
            yield chunk_id, unpack(batch.slice(i, 1))


def _iter_tile_sides(entries: pa.Table, wave: int, n_waves: int) -> Iterator[tuple]:
    """Yield ``(low, high, block, indices)`` for the entries that form an item pair in the tile."""
    users = entries["user"].to_numpy()
    blocks, starts = np.unique(entries["block"].to_numpy(), return_index=True)
    spans = dict(zip(blocks.tolist(), map(slice, starts, [*starts[1:], len(users)])))
    n_users = users.max() + 1
    for other_block, other_span in spans.items():
        other_counts = np.bincount(users[other_span], minlength=n_users)
        for block, span in spans.items():
            low, high = sorted((block, other_block))
            if (high * (high + 1) // 2 + low) % n_waves == wave:
                indices = np.flatnonzero(
                    other_counts[users[span]] > int(block == other_block)
                )
                if len(indices):
                    yield low, high, block, span.start + indices


def overlap_sums(tile: pa.Table, min_common: int) -> pa.Table:
    """Compute one tile of the sparse product of the user-item matrix's transpose with itself.

    ``tile`` holds the entries of its ``low`` and ``high`` item blocks. Pairs with fewer than
    ``min_common`` common users are dropped, unless ``share`` is set, which means the input covers
    only a subset of the tile's users.
    """
    min_count = 1 if tile["share"][0].is_valid else min_common
    users, item_ids, item_idx, values = _block_entries(tile, "low")
    other_users, other_ids, other_idx, other_values = _block_entries(tile, "high")
    # Entries are sorted by user and item. Within one block, pair each only with later entries.
    on_diagonal = tile["low"][0] == tile["high"][0]
    starts = (
        np.arange(len(users)) + 1
        if on_diagonal
        else np.searchsorted(other_users, users)
    )
    ends = np.searchsorted(other_users, users, "right")

    pair_counts = np.bincount(item_idx, ends - starts)
    items_per_batch = max(_PAIR_SLOTS // len(other_ids), 1)
    batch_ids = (pair_counts.cumsum() - pair_counts) // _MATRIX_CELLS
    batch_ids += np.arange(len(item_ids)) // items_per_batch
    item_order = np.argsort(item_idx)
    slots = np.empty(items_per_batch * len(other_ids), np.int64)
    results = []
    for batch_rows in np.split(
        item_order, np.flatnonzero(np.diff(batch_ids[item_idx[item_order]])) + 1
    ):
        lengths = ends[batch_rows] - starts[batch_rows]
        positions = np.arange(lengths.sum())
        left = batch_rows.repeat(lengths)
        right = positions + (ends[batch_rows] - lengths.cumsum()).repeat(lengths)
        # Use the position of one occurrence of each pair as its group ID to avoid a sort.
        pair_keys = item_idx[left] % items_per_batch * len(other_ids) + other_idx[right]
        slots[pair_keys] = positions
        groups, x, y = slots[pair_keys], values[left], other_values[right]
        n_common = np.bincount(groups)
        valid_groups = np.flatnonzero(n_common >= min_count)
        sums = [
            np.bincount(groups, terms)[valid_groups].astype(float)
            for terms in (x * y, x * x, y * y)
        ]
        ids = (
            item_ids[item_idx[left[valid_groups]]],
            other_ids[other_idx[right[valid_groups]]],
        )
        results.append([*ids, n_common[valid_groups], *sums])
    names = ["item_id", "neighbor_id", "n_common", "xy", "xx", "yy"]
    return pa.table([np.concatenate(column) for column in zip(*results)], names=names)


def _block_entries(tile: pa.Table, side: str) -> tuple[np.ndarray, ...]:
    """Return a block's users, distinct item IDs, item indices and values, in user-item order."""
    lists = tile.filter(pc.equal(tile["block"], tile[side])).sort_by("lot")
    chunk_ids = (
        lists["lot"].to_numpy().repeat(pc.list_value_length(lists["items"]).to_numpy())
    )
    users = (chunk_ids << 32) + pc.list_flatten(lists["users"]).to_numpy()
    item_ids, item_idx = _factorize_ids(pc.list_flatten(lists["items"]))
    values = pc.list_flatten(lists["values"]).to_numpy()
    return users, item_ids.to_numpy(), item_idx.astype(np.int64), values


def _factorize_ids(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``ids``, returning the distinct IDs and each row's index into them."""
    encoded = ids.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


class BoundTree:
    """Binary tree of vector groups with an upper bound on the inner product at each node.

    A member's unit vectors lie in the bounding box from ``low`` to ``high``, so the distance from a
    normalized query to the box bounds the cosine similarity, and ``norms`` bounds the magnitude.
    """

    def __init__(
        self, low: np.ndarray, high: np.ndarray, norms: np.ndarray, members=None
    ):
        self.members = np.arange(len(norms)) if members is None else members
        node_low, node_high, node_norms = (
            values[self.members] for values in (low, high, norms)
        )
        self.box = (
            node_low.min(axis=0)[None],
            node_high.max(axis=0)[None],
            node_norms.max()[None],
        )
        self.halves = []
        if len(self.members) > _LEAF_MEMBERS:
            coords = np.column_stack(
                [(node_low + node_high) / 2 * node_norms.max(), 3 * node_norms]
            )
            order = np.argsort(
                coords[:, np.ptp(coords, axis=0).argmax()], kind="stable"
            )
            splits = np.array_split(self.members[order], 2)
            self.halves = [BoundTree(low, high, norms, split) for split in splits]
            self._boxes = [
                np.concatenate(pair)
                for pair in zip(*(child.box for child in self.halves))
            ]

    def leaves(
        self,
        vectors: np.ndarray,
        thresholds: np.ndarray,
        query_idx: np.ndarray,
        best_first: bool,
    ):
        """Yield each leaf's members with the queries whose threshold is below the leaf's bound.

        Only the queries in ``query_idx`` are considered. The caller may raise ``thresholds`` during
        iteration. With ``best_first``, each query visits the child with the higher bound first, so
        the other child can often be pruned.
        """
        if len(query_idx) and not self.halves:
            yield self.members, query_idx
        elif len(query_idx):
            bounds = _score_bounds(vectors[query_idx], *self._boxes).T
            left_first = (bounds[0] >= bounds[1]) | (not best_first)
            for child, mask in (0, left_first), (1, True), (0, ~left_first):
                selected = query_idx[mask & (bounds[child] > thresholds[query_idx])]
                yield from self.halves[child].leaves(
                    vectors, thresholds, selected, best_first
                )


def assign_nearest_center(
    queries: pa.RecordBatch, cells: np.ndarray, centers: np.ndarray
):
    """Yield the queries, each assigned the ``cell`` whose center has the highest inner product."""
    thresholds = np.full(len(queries), -np.inf)
    no_exclusions = np.zeros((2, 0), np.int64)
    top_idx, _ = _top_k_scores(
        _lists_to_matrix(queries["vector"]), thresholds, centers, *no_exclusions, 1
    )
    yield queries.append_column("cell", pa.array(cells[top_idx[:, 0]]))


def find_candidate_cells(
    queries: pa.RecordBatch,
    cells: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    norms: np.ndarray,
):
    """Yield each query once for every ``cell`` whose score bound exceeds the query's ``floor``.

    Whole subtrees of cells are pruned first, so most cells are never tested individually.
    """
    vectors = _lists_to_matrix(queries["vector"])
    thresholds = queries["floor"].to_numpy()
    tree = BoundTree(low, high, norms)
    for members, query_idx in tree.leaves(
        vectors, thresholds, np.arange(len(queries)), best_first=False
    ):
        bounds = _score_bounds(
            vectors[query_idx], low[members], high[members], norms[members]
        )
        query_pos, cell_pos = np.nonzero(bounds > thresholds[query_idx, None])
        yield queries.take(query_idx[query_pos]).append_column(
            "cell", pa.array(cells[members[cell_pos]])
        )


def find_other_candidate_cells(
    queries: pa.RecordBatch,
    *bounds: np.ndarray,
    cell: int,
    axis: np.ndarray,
    outline: np.ndarray,
):
    """Run :func:`find_candidate_cells` with an extra pruning bound on all cells except ``cell``.

    ``outline`` holds the vertices bounding those cells, as components parallel and orthogonal to
    ``axis``. A query whose ``floor`` this bound does not exceed is tested against ``cell`` only.
    """
    vectors = _lists_to_matrix(queries["vector"])
    parallel = vectors @ axis
    orthogonal = np.linalg.norm(vectors - np.outer(parallel, axis), axis=1)
    upper_bound = (outline @ [parallel, orthogonal]).max(axis=0, initial=-np.inf)
    can_prune = upper_bound <= queries["floor"].to_numpy()
    for query_mask, cell_selector in (can_prune, bounds[0] == cell), (
        ~can_prune,
        slice(None),
    ):
        if query_mask.any():
            yield from find_candidate_cells(
                queries.filter(query_mask), *(bound[cell_selector] for bound in bounds)
            )


def top_k_inner_products(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` items scoring above its ``floor``, skipping ``excluded``."""
    schema = pa.schema(
        {"query_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64()}
    )
    if not len(items) or not len(queries):
        return schema.empty_table()
    items = items.sort_by("item_id")
    item_ids = items["item_id"].to_numpy()
    excluded = queries["excluded"].combine_chunks()
    top_idx, scores = _top_k_scores(
        _lists_to_matrix(queries["vector"]),
        queries["floor"].to_numpy(),
        _lists_to_matrix(items["vector"]),
        pc.list_parent_indices(excluded).to_numpy(),
        np.searchsorted(item_ids, excluded.flatten().to_numpy()),
        k,
    )
    matches = np.nonzero(top_idx >= 0)
    columns = (
        queries["query_id"].to_numpy()[matches[0]],
        item_ids[top_idx[matches]],
        scores[matches],
    )
    return pa.table(list(columns), schema=schema)


def _top_k_scores(
    vectors: np.ndarray,
    thresholds: np.ndarray,
    items: np.ndarray,
    excluded_queries: np.ndarray,
    excluded_items: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each vector's top ``k`` items.

    Indices are padded with -1 when fewer than ``k`` items score above the vector's threshold.
    """
    directions, norms = _normalize_vectors(items)
    tree = BoundTree(directions, directions, norms)
    thresholds = thresholds.copy()
    top_idx = np.full((len(vectors), k), -1)
    scores = thresholds[:, None].repeat(k, axis=1)
    item_order = np.argsort(excluded_items)
    exclusions_by_item = np.split(
        excluded_queries[item_order],
        np.bincount(excluded_items, None, len(items)).cumsum(),
    )
    for members, query_idx in tree.leaves(
        vectors, thresholds, np.arange(len(vectors)), best_first=True
    ):
        products = inner_products(vectors[query_idx], items[members])
        leaf_exclusions = np.concatenate([exclusions_by_item[item] for item in members])
        columns = np.arange(len(members)).repeat(
            [len(exclusions_by_item[item]) for item in members]
        )
        rows = np.searchsorted(query_idx[:-1], leaf_exclusions)
        is_active = query_idx[rows] == leaf_exclusions
        products[rows[is_active], columns[is_active]] = -np.inf

        products[products <= thresholds[query_idx, None]] = -np.inf
        merged_scores = np.hstack([scores[query_idx], products])
        merged_idx = np.hstack(
            [top_idx[query_idx], np.where(products > -np.inf, members, -1)]
        )
        top_pos = merged_scores.argpartition(-k)[:, -k:]
        scores[query_idx], top_idx[query_idx] = (
            np.take_along_axis(m, top_pos, 1) for m in (merged_scores, merged_idx)
        )
        thresholds[query_idx] = scores[query_idx, 0] + NOISE * np.abs(
            np.nan_to_num(scores[query_idx, 0])
        )
    return top_idx, scores


def inner_products(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    return queries @ items.T


def _score_bounds(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    directions, query_norms = _normalize_vectors(vectors)
    deltas = directions[:, None] - directions[:, None].clip(low, high)
    cosines = np.maximum(1 - np.einsum("qcd,qcd->qc", deltas, deltas) / 2, 0)
    return query_norms[:, None] * norms * cosines


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def resample_block(
    block: pa.Table, n_users: int, block_size: int, n_resamples: int, seed: int
) -> pa.Table:
    """Return a user block's partial sums of ``n`` and ``squared_error`` for every resample.

    The ``n_users`` draws of a resample are split down a binary tree of blocks by seeded binomial
    sampling. Every task traverses the same tree, so the per-block draws sum to exactly ``n_users``
    without any coordination.
    """
    block = block.sort_by("rank")
    block_id = block["block"][0].as_py()
    start, end = 0, -(-n_users // block_size)
    draws = np.full(n_resamples, n_users)
    while end - start > 1:
        middle = (start + end) // 2
        n_subtree_users = min(end * block_size, n_users) - start * block_size
        left_fraction = (middle - start) * block_size / n_subtree_users
        left_draws = np.random.default_rng([seed, start, end]).binomial(
            draws, left_fraction
        )
        if block_id < middle:
            end, draws = middle, left_draws
        else:
            start, draws = middle, draws - left_draws

    rng = np.random.default_rng([seed, start, end])
    user_stats = np.array([block["n"].to_numpy(), block["squared_error"].to_numpy()])
    size = len(block)
    draw_counts = (
        np.bincount(rng.integers(size, size=n_draws), minlength=size)
        for n_draws in draws
    )
    n, squared_error = np.transpose([user_stats @ counts for counts in draw_counts])
    return pa.table(
        {"resample": np.arange(n_resamples), "n": n, "squared_error": squared_error}
    )


def _lists_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _lookup_indices(rows: pa.Table, table: pa.Table, key: str) -> np.ndarray:
    """Return each row's index into ``table``, which must contain every key in ``rows``."""
    return pc.index_in(rows[key], table[key]).to_numpy()
