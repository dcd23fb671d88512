"""Read input tables from plain `NAME.parquet` paths or from a store written by an upstream job."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.sources.store import Store
from macropanel.sources.tables import Table


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read tables from one snapshot of `folder`. Raise `FileNotFoundError` if any is missing."""
    snapshot = Store(spark, folder).snapshot()
    snapshot.require(*tables)
    return [snapshot.read(table) for table in tables]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a single table from `folder`."""
    return read_tables(spark, folder, table)[0]


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Read a log table in `folder` as a file stream, oldest file first.

    The stream also picks up uncommitted files from an interrupted ingest. Those rows are
    redelivered when the ingest resumes and are treated like any other duplicates in the log.
    """
    Store(spark, folder).snapshot().require(table)
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path_glob = f"{folder}/{{{table.name}.parquet,{table.name}/*}}"
    return reader.parquet(path_glob, recursiveFileLookup=True)
