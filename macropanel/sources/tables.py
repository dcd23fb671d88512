"""Table definitions with explicit schemas, so reads trigger no Spark job for schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and primary key.

    `partition` is a SQL expression for a row's partition ID. Rows with the same key must map to
    the same partition.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def file_name(self) -> str:
        """The file or folder name used when the table is stored as plain Parquet."""
        return f"{self.name}.parquet"

    def path_in(self, folder: str) -> str:
        return f"{folder}/{self.file_name}"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. Spark optimises away its joins and unions."""
        null_cols = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_cols)} WHERE false")


def by_bucket(column: str) -> str:
    """Return a partition expression that hashes `column` into the store's buckets."""
    return f"pmod(xxhash64({column}), {{buckets}})"


def by_month(column: str) -> str:
    """Return a monthly partition expression with values such as 202405."""
    return f"year({column}) * 100 + month({column})"


def by_day(column: str) -> str:
    """Return a daily partition expression with values such as 20240509."""
    return f"({by_month(column)}) * 100 + day({column})"
