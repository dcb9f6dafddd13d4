"""Jobs that analyze the bipartite graph of users and films linked by ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import graph
from halfstar.sources.dataset import Dataset


def dense_core(spark: SparkSession, data_dir: str, min_links: int = 5) -> DataFrame:
    """Return the k-core's ratings, iteratively pruning users and films with degree below ``min_links``."""
    return graph.k_core_ratings(Dataset(spark, data_dir).ratings, min_links)


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the graph's connected components. Effects are not comparable across components."""
    return graph.components(Dataset(spark, data_dir).ratings)
