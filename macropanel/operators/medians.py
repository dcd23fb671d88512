"""Exact medians of groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    percentile_approx,
    rint,
    try_divide,
    when,
)

from macropanel.functions.numbers import clamp
from macropanel.operators.skew import group_limit
from macropanel.session import materialize

# A pass cuts the remaining values into this many quantiles, each off by at most a quarter step,
# and keeps at most five steps of them.
_QUANTILE_STEPS = 1000
_ACCURACY = 4 * _QUANTILE_STEPS
_SHRINK_FACTOR = _QUANTILE_STEPS // 5


def compute_exact_medians(
    rows: DataFrame, key: str, value: str, max_rows: int
) -> DataFrame:
    """The `median` of each non-null `key` that has values; no group has more than `max_rows`.

    Spark's own median holds all distinct values of a group in one task. Moving the values that lie
    outside a bracket around the median onto its ends leaves the median as it is and few distinct
    values. Mergeable sketches shrink the bracket, pass by pass, until what is inside fits a task.
    """
    values = rows.filter(col(value).isNotNull()).select(key, col(value).alias("value"))
    limit = group_limit(rows.sparkSession)
    if max_rows > limit:
        values = materialize(values)
    unbounded = lit(None).cast("double")
    bracketed = values.withColumns({"low": unbounded, "high": unbounded})
    while max_rows > limit:
        bracketed = values.join(materialize(_narrow_brackets(bracketed, key)), key)
        max_rows //= _SHRINK_FACTOR
    median = F.median(clamp("value", col("low"), col("high")))
    return bracketed.groupBy(key).agg(median.alias("median"))


def _narrow_brackets(bracketed: DataFrame, key: str) -> DataFrame:
    """Per key, a bracket within the present one that still holds both middle values.

    Values on the bracket's ends stay out of the sketch, so that ties there cannot stall it.
    """
    value = col("value")
    below = value <= col("low")
    above = value >= col("high")
    inside = when(below | above, None).otherwise(value)
    fractions = expr(
        f"array({', '.join(f'{step / _QUANTILE_STEPS}D' for step in range(_QUANTILE_STEPS + 1))})"
    )
    summary = bracketed.groupBy(key, "low", "high").agg(
        (count("*") / 2 - count_if(below)).alias("middle"),
        count(inside).alias("n_inside"),
        percentile_approx(inside, fractions, _ACCURACY).alias("quantiles"),
    )

    def moved(end: str, side: int) -> Column:
        """The quantile a good step to one side of the middle; the old end if there is none."""
        step = (
            try_divide(col("middle") + side, "n_inside") * _QUANTILE_STEPS + 1.5 * side
        )
        index = clamp(rint(step), min(side, 0), _QUANTILE_STEPS + max(side, 0)).cast(
            "int"
        )
        return coalesce(get("quantiles", index), end).alias(end)

    return summary.select(key, moved("low", -1), moved("high", 1))
