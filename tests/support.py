"""Helpers shared by the tests."""

import os
from contextlib import contextmanager
from itertools import product
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

LAMBDA = 4.8

_RATING_FIELDS = {
    "user_id": pa.int64(),
    "item_id": pa.int64(),
    "rating": pa.float64(),
    "ts": pa.int64(),
}
ARROW_SCHEMAS = {
    "ratings": {"row_key": pa.int64(), **_RATING_FIELDS},
    "probe_ratings": {"row_key": pa.int64(), **_RATING_FIELDS},
    "films": {"item_id": pa.int64(), "title": pa.string(), "genres": pa.string()},
    "rating_feed": {
        "event_id": pa.int64(),
        **_RATING_FIELDS,
        "received_at": pa.timestamp("us", "UTC"),
    },
    "score_requests": dict.fromkeys(
        ["request_id", "user_id", "item_id", "ts"], pa.int64()
    ),
    "deletion_requests": dict.fromkeys(["deletion_id", "user_id", "ts"], pa.int64()),
}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parametrize_runs(names: str | list[str], *datasets: str):
    """Parametrize a test's ``run`` fixture over every combination of job name and dataset."""
    cases = product([names] if isinstance(names, str) else names, datasets)
    return pytest.mark.parametrize(("name", "dataset"), list(cases))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows as a Parquet dataset. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in ARROW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    assert_same_rows(actual.toArrow(), run_sql(sql, folder))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by 1e-9."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 0, 1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(tuple(row.values()) for row in table.to_pylist())


def usable(folder: str, table: str = "ratings") -> pd.DataFrame:
    rows = pd.read_parquet(
        f"{folder}/{table}.parquet", dtype_backend="numpy_nullable"
    ).dropna()
    rows = rows.astype(
        {name: "float64" if name == "rating" else "int64" for name in rows}
    )
    return rows[rows.rating.between(0, 5)]


def compute_basic_effects(
    ratings: pd.DataFrame, lam: float = LAMBDA
) -> tuple[float, pd.Series, pd.Series]:
    """Compute the global mean ``mu``, item effects ``b_i`` and user effects ``b_u`` in pandas."""
    mu = ratings.rating.mean()
    b_i = shrunk(ratings.rating - mu, ratings.item_id, lam)
    return (
        mu,
        b_i,
        shrunk(ratings.rating - mu - ratings.item_id.map(b_i), ratings.user_id, lam),
    )


def compute_basic_predictions(
    ratings: pd.DataFrame, rows: pd.DataFrame, lam: float = LAMBDA
) -> pd.DataFrame:
    """Add the unclamped ``raw`` prediction to ``rows`` in pandas, dropping cold-start rows."""
    mu, b_i, b_u = compute_basic_effects(ratings, lam)
    return rows.assign(raw=mu + rows.item_id.map(b_i) + rows.user_id.map(b_u)).dropna(
        subset="raw"
    )


def shrunk(residuals: pd.Series, keys, lam: float = LAMBDA) -> pd.Series:
    groups = residuals.groupby(keys)
    return groups.sum() / (groups.size() + lam)


def rmse(predictions: pd.Series, ratings: pd.Series) -> float:
    return float(np.sqrt(np.mean((predictions - ratings) ** 2)))


def make_ratings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(row_key, user_id, item_id, rating, ts)`` tuples."""
    return spark.createDataFrame(make_arrow_table("ratings", rows))


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = ARROW_SCHEMAS[name]
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
