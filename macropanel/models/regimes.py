"""Regime break detection for exchange rate series."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    concat,
    expm1,
    greatest,
    hypot,
    inline,
    lag,
    least,
    lit,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from macropanel.analytics.daily import currency_date_window, with_log_returns
from macropanel.analytics.risk import DAYS_PER_YEAR, with_spike_flag

# Drift and volatility are annualised percentages. A peg stays below both PEG_MAX limits. A slide or
# rally needs a drift that meets both TREND_MIN thresholds.
PEG_MAX_VOLATILITY = 1.0
PEG_MAX_DRIFT = 2.0
TREND_MIN_DRIFT = 8.0
TREND_MIN_STANDARD_ERRORS = 2.5
# Within one regime, volatility must change by more than this factor to count as a break.
VOLATILITY_FACTOR = 2.5
# A jump is an unreversed log return that meets both an absolute threshold and a multiple of the
# mean magnitude of the surrounding returns.
JUMP_MIN_RETURN = 0.05
JUMP_MIN_SIGMAS = 8.0

_JUMP_WINDOW_ROWS = 15
_MIN_JUMP_WINDOW_ROWS = 8
_MIN_SEGMENT_RETURNS = 15
_MIN_SEGMENT_DAYS = 90
_SPLIT_PENALTY = 3.0


def detect_regime_breaks(daily: DataFrame) -> DataFrame:
    """Return one row per currency and date with a jump or regime change.

    Spikes from misplaced decimals are dropped and jumps are excluded from the estimates. The
    remaining returns are split into segments of constant drift and volatility, each classified as
    `peg`, `float`, `slide` or `rally`. `kind` is `devaluation`, `revaluation`, `peg_broken`,
    `peg_adopted`, `slide_start`, `slide_end`, `rally_start`, `rally_end`, `turbulence` or `calm`.
    """

    @pandas_udf("array<int>")
    def segment_ids_udf(
        moves: pd.Series, spans: pd.Series, jumps: pd.Series
    ) -> pd.Series:
        return pd.Series(map(_assign_segment_ids, moves, spans, jumps))

    cleaned = with_spike_flag(daily).where(~col("is_spike"))
    returns = _with_jump_flag(with_log_returns(cleaned).where(col("span").isNotNull()))
    observation = struct("rate_date", "move", "span", "is_jump")
    segmented = (
        returns.groupBy("currency_code")
        .agg(sort_array(collect_list(observation)).alias("day"))
        .withColumn("stretch", segment_ids_udf("day.move", "day.span", "day.is_jump"))
        .select("currency_code", inline(arrays_zip("day", "stretch")))
        .select("currency_code", "stretch", "day.*")
    )
    window = Window.partitionBy("currency_code").orderBy("stretch")
    segments = _summarize_segments(segmented).withColumn(
        "before", lag("after").over(window)
    )
    breaks = segments.withColumn("kind", _classify_break()).where(
        col("kind").isNotNull()
    )
    return breaks.select(
        "currency_code",
        "break_date",
        "kind",
        "jump_pct",
        *(
            col(f"{side}.regime").alias(f"regime_{side}")
            for side in ("before", "after")
        ),
        *(
            col(f"{side}.{measure}").alias(f"{measure}_{side}_pct")
            for measure in ("drift", "volatility")
            for side in ("before", "after")
        ),
    )


def _with_jump_flag(moves: DataFrame) -> DataFrame:
    """Flag outlier returns as `is_jump`, dropping outliers that an adjacent return reverses."""
    log_return = col("move")
    df = moves.withColumn("size", F.abs(log_return) / sqrt("span"))
    window = currency_date_window().rowsBetween(-_JUMP_WINDOW_ROWS, _JUMP_WINDOW_ROWS)
    n_neighbours = F.count("*").over(window) - 1
    mean_size = try_divide(F.sum("size").over(window) - col("size"), n_neighbours)
    net_return = least(
        *(
            F.abs(log_return + lag(log_return, n, 0.0).over(currency_date_window()))
            for n in (1, -1)
        )
    )
    is_outlier = (
        (F.abs(log_return) >= JUMP_MIN_RETURN)
        & (n_neighbours >= _MIN_JUMP_WINDOW_ROWS)
        & (col("size") >= JUMP_MIN_SIGMAS * mean_size)
    )
    flagged = df.withColumns(
        {"is_jump": is_outlier, "undone": net_return < F.abs(log_return) / 2}
    )
    return flagged.where(~(col("is_jump") & col("undone")))


def _assign_segment_ids(
    moves: np.ndarray, spans: np.ndarray, jumps: np.ndarray
) -> np.ndarray:
    """Assign segment IDs by binary segmentation of an irregularly sampled random walk with drift.

    Every jump starts a segment. A segment is split at the point of maximum likelihood gain, as long
    as the gain exceeds a penalty proportional to the logarithm of the number of returns.
    """
    terms = np.stack([np.ones(len(moves)), spans, moves, moves**2 / spans]) * ~jumps
    cumsum = np.pad(terms.cumsum(axis=1), ((0, 0), (1, 0)))
    variance_floor = (PEG_MAX_VOLATILITY / 200) ** 2 / DAYS_PER_YEAR

    def segment_cost(sums: np.ndarray) -> np.ndarray:
        count, days, total, sum_squares = sums
        variance = (
            np.maximum((sum_squares - total**2 / days) / count, 0) + variance_floor
        )
        return np.where(days >= _MIN_SEGMENT_DAYS, count * np.log(variance), np.inf)

    is_segment_start = jumps.copy()
    boundaries = [0, *jumps.nonzero()[0], len(moves)]
    pending = list(zip(boundaries, boundaries[1:]))
    while pending:
        start, end = pending.pop()
        splits = np.arange(start + _MIN_SEGMENT_RETURNS, end - _MIN_SEGMENT_RETURNS + 1)
        left = cumsum[:, splits] - cumsum[:, [start]]
        right = cumsum[:, [end]] - cumsum[:, splits]
        costs = segment_cost(left) + segment_cost(right)
        if not np.isfinite(costs).any():
            continue
        gain = segment_cost(cumsum[:, end] - cumsum[:, start]) - costs.min()
        if gain > _SPLIT_PENALTY * np.log(len(moves)):
            split = splits[costs.argmin()]
            is_segment_start[split] = True
            pending += [(start, split), (split, end)]
    return is_segment_start.cumsum().astype(np.int32)


def _summarize_segments(moves: DataFrame) -> DataFrame:
    """Return each segment's start date, opening jump and statistics.

    The `after` struct holds the regime, drift, volatility and standard error of the drift.
    """
    not_jump = ~col("is_jump")
    log_return = when(not_jump, col("move"))
    span = when(not_jump, col("span"))
    rss = F.sum(log_return * log_return / span) - F.sum(log_return) ** 2 / F.sum(span)
    summary = moves.groupBy("currency_code", "stretch").agg(
        F.min("rate_date").alias("break_date"),
        (100 * expm1(F.max(when(~not_jump, col("move"))))).alias("jump_pct"),
        (F.sum(span) / DAYS_PER_YEAR).alias("years"),
        (100 * DAYS_PER_YEAR * F.sum(log_return) / F.sum(span)).alias("drift"),
        (100 * sqrt(DAYS_PER_YEAR * F.abs(rss) / F.count(log_return))).alias(
            "volatility"
        ),
    )
    drift = col("drift")
    volatility = col("volatility")
    std_error = volatility / sqrt("years")
    trend_threshold = greatest(
        lit(TREND_MIN_DRIFT), TREND_MIN_STANDARD_ERRORS * std_error
    )
    regime = (
        when((volatility < PEG_MAX_VOLATILITY) & (F.abs(drift) < PEG_MAX_DRIFT), "peg")
        .when(drift >= trend_threshold, "slide")
        .when(drift <= -trend_threshold, "rally")
        .when(drift.isNotNull(), "float")
    )
    after = struct(regime.alias("regime"), drift, volatility, std_error.alias("error"))
    return summary.withColumn("after", after)


def _classify_break() -> Column:
    before = col("before.regime")
    after = col("after.regime")
    vol_before = col("before.volatility")
    vol_after = col("after.volatility")
    # Segment length alone can change the classification, so also require a significant drift change.
    drift_diff = F.abs(col("after.drift") - col("before.drift"))
    diff_std_error = hypot("before.error", "after.error")
    is_new_trend = (before != after) & (
        drift_diff > TREND_MIN_STANDARD_ERRORS * diff_std_error
    )
    return (
        when(col("jump_pct") > 0, "devaluation")
        .when(col("jump_pct") < 0, "revaluation")
        .when((before == "peg") & (after != "peg"), "peg_broken")
        .when((before != "peg") & (after == "peg"), "peg_adopted")
        .when(is_new_trend & (after == "float"), concat(before, lit("_end")))
        .when(is_new_trend, concat(after, lit("_start")))
        .when(
            (after != "peg") & (vol_after > VOLATILITY_FACTOR * vol_before),
            "turbulence",
        )
        .when((after != "peg") & (vol_before > VOLATILITY_FACTOR * vol_after), "calm")
    )
