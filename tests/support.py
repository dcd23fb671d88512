"""Helpers for building small tables and comparing results."""

import itertools
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from macropanel.operators.skew import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING
from macropanel.plans.equivalent_sql import get_job_sql
from macropanel.sources import files, schemas
from macropanel.sources.tables import Table

INPUT_TABLES = (
    schemas.REGISTRY,
    schemas.INDICATORS,
    schemas.FX_OVERRIDES,
    schemas.FX_RESPONSES,
    schemas.INDICATOR_RESPONSES,
    schemas.FX_DAILY,
    schemas.INDICATOR_OBS,
    schemas.STAGED_PANEL,
    schemas.DIM_COUNTRIES,
    schemas.DIM_TIME,
    schemas.FACTS,
)

# Force the large-scale code paths on small tables: skew handling, multiple tasks and no broadcast.
LARGE_SCALE_CONF = {
    GROUP_LIMIT_SETTING: "4",
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stop_at_commit(number: int, published: bool = False) -> Iterator[None]:
    """Raise Stopped just before the `number`th commit, or just after it if `published`."""
    create_text = files.create_text
    commit_counter = itertools.count(1)

    def commit_or_crash(*args) -> None:
        should_crash = next(commit_counter) == number
        if published or not should_crash:
            create_text(*args)
        if should_crash:
            raise Stopped

    with mock.patch.object(files, "create_text", commit_or_crash):
        yield


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def append_parquet_file(
    data_dir: Path, table: Table, rows: pa.Table | Iterable[tuple]
) -> None:
    """Append `rows` to the table in `data_dir` as a new Parquet file."""
    table_dir = Path(table.path_in(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def run_sql(
    data_dir: Path | str, sql: str, tables: Iterable[Table] = INPUT_TABLES
) -> pa.Table:
    """Run `sql` in DuckDB against the `tables` that exist in `data_dir`."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(table.path_in(str(data_dir)))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def run_named_sql(data_dir: Path | str, name: str) -> pd.DataFrame:
    """Run one of the library's named SQL queries and return a pandas DataFrame."""
    return run_sql(data_dir, get_job_sql(name)).to_pandas()


def assert_matches_sql(
    result_df: DataFrame, data_dir: Path | str, job_name: str
) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, get_job_sql(job_name)))


def tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a tolerance because summation order can vary.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    names = actual.column_names
    float_mask = [pa.types.is_floating(field.type) for field in actual.schema]
    sort_keys = [
        (f"c{i}", "ascending")
        for i in sorted(range(len(names)), key=float_mask.__getitem__)
    ]
    actual, expected = (
        table.rename_columns([f"c{i}" for i in range(len(names))]).sort_by(sort_keys)
        for table in (actual, expected)
    )
    for name, is_float, actual_col, expected_col in zip(
        names, float_mask, actual.columns, expected.columns
    ):
        if is_float:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{name} differs: {[(a, b) for a, b in pairs if a != b][:5]}"
            )


def assert_good_clusters(points: np.ndarray, cluster_ids: np.ndarray) -> None:
    """Assert four converged clusters with inertia within 10% of the best of 30 Lloyd runs."""
    points = points / points.std(axis=0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    rng, inertias = np.random.default_rng(0), []
    weights = 1 + ((points - points.mean(axis=0)) ** 2).sum(axis=1)
    for _ in range(30):
        initial_centroids = rng.choice(
            points, 4, replace=False, p=weights / weights.sum()
        )
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(20):
            labels = squared_distances(labels).argmin(axis=1)
        inertias.append(squared_distances(labels).min(axis=1).sum())

    assert set(cluster_ids) == {0, 1, 2, 3}
    assert (squared_distances(cluster_ids).argmin(axis=1) == cluster_ids).mean() >= 0.99
    assert squared_distances(cluster_ids)[
        np.arange(len(points)), cluster_ids
    ].sum() <= 1.1 * min(inertias)
