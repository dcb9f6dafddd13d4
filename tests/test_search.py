"""Test ranking, similarity and top-k search against brute force, using very small partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.operators import kernels
from halfstar.operators.ranking import with_rank
from tests.support import collect_sorted_rows, settings


def test_ranks_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_rank(spark.range(1000).repartition(5), [F.desc("id")])
    assert len(ranked_df.inputFiles()) > 1
    assert collect_sorted_rows(ranked_df) == [
        (row_id, 1000 - row_id) for row_id in range(1000)
    ]


@pytest.fixture(scope="module")
def heavy_users():
    """Generate skewed ratings of 300 items: 50 users rate about 35% each and 950 rate about 2%."""
    rng = np.random.default_rng(1)
    is_rated = (
        rng.random((1000, 300)) < np.where(np.arange(1000) < 50, 0.35, 0.02)[:, None]
    )
    values, (users, items) = rng.normal(size=is_rated.shape) * is_rated, np.nonzero(
        is_rated
    )
    return (
        is_rated,
        values,
        pd.DataFrame({"user_id": users, "item_id": items, "value": values[is_rated]}),
    )


def test_top_k_inner_product_count_grows_sublinearly_with_items(monkeypatch):
    rng = np.random.default_rng(0)
    original_inner_products = kernels.inner_products
    product_counts = {}

    def inner_products_spy(queries, items):
        product_counts[n_items] = product_counts.get(n_items, 0) + len(queries) * len(
            items
        )
        return original_inner_products(queries, items)

    monkeypatch.setattr(kernels, "inner_products", inner_products_spy)
    for n_items in (4_000, 40_000):
        items = rng.normal(size=(n_items, 4))
        items /= np.linalg.norm(items, axis=1, keepdims=True)
        queries, min_scores, empty_indices = (
            items[:300],
            np.full(300, -np.inf),
            np.zeros(0, int),
        )
        _, scores = kernels._top_k_scores(
            queries, min_scores, items, empty_indices, empty_indices, 10
        )
        np.testing.assert_allclose(
            np.sort(scores), np.sort(queries @ items.T)[:, -10:], atol=1e-12
        )
    assert product_counts[40_000] <= 1.5 * product_counts[4_000]
