"""Point-in-time (as-of) joins that split skewed series across tasks."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from macropanel.functions import as_column
from macropanel.operators.skew import detect_skewed_keys
from macropanel.session import materialize, temporary_tables

# Splitting a series adds only one row per day, so it is worthwhile well below the usual group limit.
_SKEW_WEIGHT = 4


def as_of_join_max(
    events: DataFrame,
    probes: DataFrame,
    key: str,
    value: Column | str = "value",
    census: DataFrame | None = None,
) -> DataFrame:
    """Return each row of `probes` with the maximum `value` for its `key` as of its `moment`.

    `events` holds the key, `moment` and the columns `value` is derived from. Events at exactly the
    probe's `moment` are included. Events and probes are shuffled together once. A skewed key is
    partitioned by day, and each day's running maximum is merged with the maximum of all prior days.
    `census` is an optional, cheaper table to use for skew detection instead of both inputs.
    """
    is_probe = reduce(and_, map(isnull, events.drop(key, "moment").columns))
    combined = events.filter(~is_probe).unionByName(probes, allowMissingColumns=True)
    is_skewed = detect_skewed_keys(
        combined if census is None else census, [key], _SKEW_WEIGHT
    )
    partition_cols = (
        [key] if is_skewed is None else [key, when(is_skewed, to_date("moment"))]
    )

    # Shuffle and sort explicitly. The window's own would carry both `value` and its source columns.
    ordered = combined.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "moment"
    )
    window = Window.partitionBy(*partition_cols).orderBy("moment")
    running_max = ordered.select(
        *probes.columns,
        F.max(when(~is_probe, as_column(value))).over(window).alias("value"),
        is_probe.alias("_is_probe"),
        lead(lit(False), default=True).over(window).alias("_is_last"),
    )
    with temporary_tables(events.sparkSession) as keep_result:
        if is_skewed is not None:
            running_max = _merge_prior_day_max(running_max, key, is_skewed)
        return keep_result(
            running_max.filter("_is_probe").select(*probes.columns, "value")
        )


def _merge_prior_day_max(
    running_max: DataFrame, key: str, crowded: Column
) -> DataFrame:
    """Return the probe rows, merging in the maximum of all prior days for skewed keys."""
    is_day_end = crowded & col("_is_last")
    probes_and_day_ends = materialize(running_max.filter(col("_is_probe") | is_day_end))
    day = to_date("moment")
    # A struct join key also matches when the key or the moment is null.
    keyed = probes_and_day_ends.withColumn("_key", struct(key, day.alias("day")))
    window = (
        Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max = keyed.filter(is_day_end).select(
        "_key", F.max("value").over(window).alias("_opening")
    )

    probes = keyed.filter("_is_probe")
    skewed_probes = probes.filter(crowded).join(prior_max, "_key", "left")
    merged = skewed_probes.withColumn("value", greatest("value", "_opening")).drop(
        "_opening"
    )
    return probes.filter(~crowded).unionByName(merged)
