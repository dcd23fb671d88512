"""Data skew detection and mitigation.

Aggregations need no special handling, because each task aggregates partially before the shuffle.
Windows and joins send all rows for a key to one task, so operators that use them first call
`detect_skewed_keys` and process the skewed keys separately. Both paths return the same rows, so
the estimate only affects performance.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    rand,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from macropanel.session import materialize

GROUP_LIMIT_SETTING = "spark.macropanel.groupRowLimit"
DEFAULT_GROUP_LIMIT = 100_000
BROADCAST_LIMIT_SETTING = "spark.macropanel.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20

# Any key outside the 4,096 most frequent accounts for less than 1/4,096 of the rows.
_MAX_SKEWED_KEYS = 4096
_SAMPLED_ROWS_AT_LIMIT = 32
# Skew detection is skipped if the compressed input size is below this times the group row limit.
_BYTES_PER_ROW = 16
_SMALL_INPUT_BYTES = 8 * 2**20


class SkewSample(NamedTuple):
    """A sample for skew detection, in which each row represents `weight` input rows."""

    rows: DataFrame
    weight: int = 1


def group_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is treated as too large for a single task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def detect_skewed_keys(
    df: DataFrame, keys: Sequence[str], weight: int = 1
) -> Column | None:
    """Return a predicate matching the skewed values of `keys` in `df`, or None if there are none.

    Group sizes are estimated from a sample of the key columns; small inputs are not checked.
    `weight` is the number of rows that each row represents, for example when `df` is a dimension
    of the table to be grouped.
    """
    limit = group_limit(df.sparkSession) / weight
    if _estimated_bytes(df) < limit * _BYTES_PER_ROW:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    key_hash = xxhash64(*keys)
    key_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("group"))
        .count()
    )
    skewed_counts = key_counts.filter(col("count") > limit * fraction).orderBy(
        desc("count")
    )
    skewed_hashes = [row["group"] for row in skewed_counts.take(_MAX_SKEWED_KEYS)]
    return key_hash.isin(skewed_hashes) if skewed_hashes else None


def split_and_sample(
    df: DataFrame, is_rejected: Column
) -> tuple[DataFrame, SkewSample]:
    """Return the rejected rows and a skew sample of the rest, using a single scan of `df`.

    Only the sample and the rejected rows, which should be few, are materialized. Small inputs are
    used in full.
    """
    limit, weight = group_limit(df.sparkSession), 1
    if _estimated_bytes(df) >= limit * _BYTES_PER_ROW:
        weight = max(1, limit // _SAMPLED_ROWS_AT_LIMIT)
        df = materialize(df.filter(is_rejected | (rand(seed=0) < 1 / weight)))
    return df.filter(is_rejected), SkewSample(df.filter(~is_rejected), weight)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join `df` to a `lookup` with few rows per key, salting skewed join keys.

    Rows with a skewed key are salted by their `spread_by` column, and only that key's lookup rows
    are replicated per salt. Adaptive query execution cannot do this when the lookup comes directly
    from an aggregation. `census` is an optional, cheaper table than `df` to scan for skewed keys.
    """
    is_skewed = detect_skewed_keys(df if census is None else census, on)
    if is_skewed is None:
        return df.join(lookup, list(on), how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(is_skewed, 4 * num_partitions).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, *, spread_by: str
) -> DataFrame:
    """Broadcast-join a materialized `lookup` if it is small enough; otherwise use `salted_join`."""
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how, spread_by=spread_by)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized `df` if it is small enough, to avoid a shuffle."""
    return broadcast(df) if _fits_broadcast(df) else df


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores, round-robin or by non-skewed `keys`.

    Spark sizes tasks by compressed bytes, so expensive work on a small input would otherwise run
    in only one or two tasks. Larger inputs are returned unchanged.
    """
    if _estimated_bytes(df) > _SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated uncompressed size of `df` is within the broadcast limit.

    Supports scalar, string, binary and array-of-scalar columns.
    """
    row_bytes = lit(16 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += zeroifnull(octet_length(name))
        elif dtype.startswith("array"):
            row_bytes += 8 * zeroifnull(array_size(name))
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return limit > 0 and (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def _estimated_bytes(df: DataFrame) -> int:
    """Return the `EXPLAIN COST` size estimate, which uses file sizes and triggers no Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
