"""Partitioned Parquet tables with atomic commits.

An in-place overwrite deletes the old data before the new data exists. Instead, each write goes to a
new folder, and a versioned manifest, written last, lists the folders of each table's partitions. If
a job fails midway, the previous manifest remains current. Files are never overwritten or deleted,
and a store supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, zeroifnull

from macropanel.session import materialize, temporary_tables
from macropanel.sources import files
from macropanel.sources.tables import Table

# Bucket count for hash-partitioned tables; defaults to one per cluster core. The count is fixed
# at the store's first commit.
BUCKETS_SETTING = "spark.macropanel.keyBuckets"

# Placeholder partition name for unpartitioned tables.
_UNPARTITIONED = "all"


class Snapshot:
    """A read-only view of a store's tables as of its latest commit."""

    def __init__(self, store: "Store"):
        self.spark = store.spark
        self.version = store.latest_version()
        self._root = store.path
        manifest = {}
        if self.version:
            manifest = json.loads(
                files.read_text(self.spark, store.manifest_path(self.version))
            )
        self.batch_id: int | None = manifest.get("batch_id")
        self._tables: dict[str, dict[str, list[str]]] = manifest.get("tables", {})
        self._buckets = manifest.get("buckets") or int(
            self.spark.conf.get(
                BUCKETS_SETTING, str(self.spark.sparkContext.defaultParallelism)
            )
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the manifest or as `NAME.parquet` in the root."""
        if table.name not in self._tables and files.exists(
            self.spark, table.path_in(self._root)
        ):
            self._tables[table.name] = {_UNPARTITIONED: [table.file_name]}
        return table.name in self._tables

    def require(self, *tables: Table) -> None:
        """Raise `FileNotFoundError` for missing tables, which would otherwise read as empty."""
        missing = [table.name for table in tables if not self.has(table)]
        if missing:
            raise FileNotFoundError(f"{self._root} has no table {', '.join(missing)}")

    def partitions(
        self, table: Table, beside: DataFrame | None = None
    ) -> dict[str, list[str]]:
        """Map partitions to folders, optionally pruned to the partitions of the `beside` rows."""
        stored = self._tables[table.name] if self.has(table) else {}
        if beside is None or set(stored) <= {_UNPARTITIONED}:
            return dict(stored)
        targets = {
            row[0]
            for row in beside.select(self._partition_of(table)).distinct().collect()
        }
        return {
            name: stored[name]
            for name in stored
            if name in targets or name == _UNPARTITIONED
        }

    def read(self, table: Table, beside: DataFrame | None = None) -> DataFrame:
        """Read the table, pruning partitions by `beside` if given. Missing tables read as empty."""
        return self._read(table, self.partitions(table, beside))

    def _read(self, table: Table, partitions: dict[str, list[str]]) -> DataFrame:
        paths = [
            f"{self._root}/{folder}"
            for folders in partitions.values()
            for folder in folders
        ]
        reader = self.spark.read.schema(table.ddl)
        return reader.parquet(*paths) if paths else table.empty(self.spark)

    def _partition_of(self, table: Table) -> Column:
        partition_id = expr(table.partition.format(buckets=self._buckets))
        return zeroifnull(partition_id).cast("string")


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes; other readers see them after the commit."""

    changed = False

    def manifest(self) -> dict:
        """Return the manifest to write on commit."""
        return {
            "batch_id": self.batch_id,
            "buckets": self._buckets,
            "tables": self._tables,
        }

    def mark_batch(self, batch_id: int) -> None:
        """Record the ID of the streaming micro-batch that this transaction applies."""
        self.batch_id, self.changed = batch_id, True

    def create(self, table: Table) -> None:
        """Create an empty table, recording its schema in an empty Parquet file."""
        table.empty(self.spark).write.parquet(f"{self._root}/{self._new_folder(table)}")
        self._tables[table.name] = {}

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        self._tables[table.name] = self._write(table, df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` without reading or rewriting existing rows."""
        stored = self.partitions(table)
        updated = {
            name: stored.get(name, []) + new
            for name, new in self._write(table, df).items()
        }
        self._tables[table.name] = stored | updated

    def merge(
        self, table: Table, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Delete the keys in `replacing`, then upsert `df`, which must have one row per key.

        Only affected partitions are read and rewritten. Both inputs are evaluated multiple times.
        """
        keys = df.select(*table.key)
        if replacing is not None:
            keys = keys.union(replacing.select(*table.key))
        affected = self.partitions(table, beside=keys)
        retained_df = self._read(table, affected).join(
            keys, list(table.key), "left_anti"
        )
        unaffected = {
            name: dirs
            for name, dirs in self.partitions(table).items()
            if name not in affected
        }
        self._tables[table.name] = unaffected
        self.append(table, retained_df.unionByName(df))

    def upsert(
        self, table: Table, df: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Materialise `df` once, `merge` it and return it for reuse within the transaction."""
        df = materialize(table.conform(df))
        self.merge(table, df, replacing)
        return df

    def _write(self, table: Table, df: DataFrame) -> dict[str, list[str]]:
        folder = self._new_folder(table)
        df = table.conform(df)
        path = f"{self._root}/{folder}"
        if table.partition is None:
            df.write.parquet(path, compression="zstd")
            return {_UNPARTITIONED: [folder]}
        # Rebalance to write one file per small partition and split large ones across tasks.
        rebalanced_df = df.withColumn("part", self._partition_of(table)).hint(
            "rebalance", "part"
        )
        rebalanced_df.write.partitionBy("part").parquet(path, compression="zstd")
        part_dirs = (
            name for name in files.names(self.spark, path) if name.startswith("part=")
        )
        return {name.removeprefix("part="): [f"{folder}/{name}"] for name in part_dirs}

    def _new_folder(self, table: Table) -> str:
        self.changed = True
        return f"{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"


class Store:
    """A folder of versioned tables, such as a warehouse or a streaming sink."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, str(path))

    def latest_version(self) -> int:
        """Return the commit count, using exponential search to avoid listing every manifest."""
        bound = 1
        while self._has_version(bound):
            bound *= 2
        return bisect_left(
            range(1, bound), True, key=lambda v: not self._has_version(v)
        )

    def manifest_path(self, version: int) -> str:
        """Return the path of the manifest for `version`."""
        return f"{self.path}/_manifests/{version:08d}.json"

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self)

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an error.

        Data materialised inside the block is deleted on exit. Raises `FileExistsError` if a
        concurrent writer has committed first.
        """
        transaction = Transaction(self)
        with temporary_tables(self.spark):
            yield transaction
        if transaction.changed:
            payload = json.dumps(transaction.manifest(), indent=1)
            files.create_text(
                self.spark, self.manifest_path(transaction.version + 1), payload
            )

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace a table in its own transaction and return the committed data."""
        with self.transaction() as transaction:
            transaction.replace(table, df)
        return self.read(table)

    def _has_version(self, version: int) -> bool:
        return files.exists(self.spark, self.manifest_path(version))
