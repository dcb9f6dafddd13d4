"""Small parameter grids, embedded in the query plan as literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Grid = Sequence[Mapping[str, bool | int | float | str]]

_SQL_TYPES = {bool: "boolean", int: "bigint", float: "double", str: "string"}


def cross_join_grid(df: DataFrame, grid: Grid) -> DataFrame:
    """Cross join ``df`` with the points of ``grid``, adding one column per parameter."""
    fields = ", ".join(f"{name}: {_infer_sql_type(name, grid)}" for name in grid[0])
    points = F.from_json(F.lit(json.dumps(list(grid))), f"array<struct<{fields}>>")
    return df.select("*", F.inline(points))


def complete_grid(metrics: DataFrame, grid: Grid, counts: Sequence[str]) -> DataFrame:
    """Return one row per grid point. Missing metrics are 0 for ``counts`` and null otherwise."""
    points = _grid_to_df(metrics.sparkSession, grid)
    join_keys = [name for name in points.columns if name in metrics.columns]
    joined = points.join(metrics, join_keys, "left").fillna(0, list(counts))
    return joined.select(*points.columns, *metrics.drop(*join_keys).columns)


def single_row(spark: SparkSession, **values: bool | int | float | str) -> DataFrame:
    return _grid_to_df(spark, [values])


def aggregate_to_rows(
    df: DataFrame, aggregates: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per set of named aggregates, computed in a single pass over ``df``."""
    structs = [
        F.struct(*[expr.alias(name) for name, expr in row.items()])
        for row in aggregates
    ]
    return df.agg(F.array(*structs).alias("figures")).select(F.inline("figures"))


def _grid_to_df(spark: SparkSession, grid: Grid) -> DataFrame:
    return cross_join_grid(spark.range(1, numPartitions=1), grid).drop("id")


def _infer_sql_type(name: str, grid: Grid) -> str:
    types = {type(point[name]) for point in grid}
    return "double" if float in types else _SQL_TYPES[types.pop()]
