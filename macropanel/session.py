"""Spark session setup and shared scratch storage for intermediate data."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from macropanel.sources import files

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load overflows the default codegen cache, and streams reuse classes across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def build_session(
    app_name: str = "macropanel", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other session."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder that `spark.checkpoint.dir` names."""
    return f"{_checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back, so the result survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimiser accurate size
    statistics. Inside `temporary_tables`, the data is deleted when the block exits.
    """
    return _stored(rows, _temporary_folder.get())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all tables materialised inside the block when it exits.

    Yields a function that materialises a result for use after the block.
    """
    outer_folder = _temporary_folder.get()
    temp_folder = new_scratch_path(spark, "temporary")
    token = _temporary_folder.set(temp_folder)
    try:
        yield lambda rows: _stored(rows, outer_folder)
    finally:
        _temporary_folder.reset(token)
        files.delete_temp_folder(spark, temp_folder)


def _stored(rows: DataFrame, parent: str | None) -> DataFrame:
    spark = rows.sparkSession
    folder = (
        f"{parent}/{uuid.uuid4().hex}"
        if parent
        else new_scratch_path(spark, "intermediate")
    )
    rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # In local mode, fall back to Spark's working directory, which is cleaned up on shutdown.
    return Path(SparkFiles.getRootDirectory()).as_uri()
