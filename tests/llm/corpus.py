"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "id seed context score spans fingerprint component_id start length rank size hash node level "
    "position digest vector payload identity row count a b toxic grade leak_id found_id"
).split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n_words)]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(random.Random(seed), n_words))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from a DDL schema and rows."""
    schema = to_arrow_schema(DataType.fromDDL(ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from `(doc_id, text)` rows, with extra columns that operators must ignore."""
    return with_clashing_columns(make_df(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in [*CLASHING_NAMES, "odd.name"]})
