"""Checks for duplicate or null natural keys in the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from macropanel.operators.keys import has_null, find_duplicate_or_null_keys
from macropanel.sources import schemas
from macropanel.sources.inputs import read_table
from macropanel.sources.tables import Table
from macropanel.warehouse.star import STAR_TABLES

# The key expected to be unique in each table, as SQL expressions.
NATURAL_KEYS = (
    (schemas.REGISTRY, ("country_name",)),
    (schemas.DIM_COUNTRIES, ("country_name",)),
    (schemas.FACTS, ("country_key", "time_key")),
    (schemas.STAGED_PANEL, ("country_name", "year", "CAST(staged_at AS DATE)")),
    (schemas.FX_RESPONSES, ("currency_code", "CAST(fetched_at AS DATE)")),
    (schemas.FX_DAILY, ("currency_code", "obs_date")),
    (schemas.INDICATOR_OBS, ("wb_code", "indicator", "year")),
)
_KEY_PART_COLUMNS = ("key_1", "key_2", "key_3")


def find_key_violations(
    df: DataFrame, table: Table, natural_key: tuple[str, ...]
) -> DataFrame:
    """Return the `natural_key` values that are duplicated or contain a null, cast to strings."""
    key_cols = _KEY_PART_COLUMNS[: len(natural_key)]
    keyed = df.selectExpr(*table.key, *map("{} AS {}".format, natural_key, key_cols))
    key_exprs = (
        col(name) if name in key_cols else lit(None) for name in _KEY_PART_COLUMNS
    )
    return find_duplicate_or_null_keys(keyed, key_cols, table.key).select(
        lit(table.name).alias("table_name"),
        *(
            expr.cast("string").alias(name)
            for expr, name in zip(key_exprs, _KEY_PART_COLUMNS)
        ),
        "n_rows",
        "n_distinct_rows",
        has_null(key_cols).alias("has_null"),
    )


def find_all_key_violations(
    spark: SparkSession, feeds_dir: str, warehouse_dir: str
) -> DataFrame:
    """Return all natural key violations in the feeds and the star schema."""

    def read_input(table: Table) -> DataFrame:
        return read_table(
            spark, warehouse_dir if table in STAR_TABLES else feeds_dir, table
        )

    violations = (
        find_key_violations(read_input(table), table, key)
        for table, key in NATURAL_KEYS
    )
    return reduce(DataFrame.unionByName, violations)
