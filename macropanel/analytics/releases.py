"""Analyses of the flat indicator release feed, where later releases revise earlier ones."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from macropanel.functions.numbers import is_finite
from macropanel.operators.latest import latest, deduplicate
from macropanel.operators.ordering import with_lag
from macropanel.operators.skew import detect_skewed_keys
from macropanel.settings import ALL_INDICATORS
from macropanel.sources.schemas import RELEASE_ORDER

OBSERVATION_KEY = ("wb_code", "indicator", "year")


def filter_valid_releases(releases: DataFrame) -> DataFrame:
    """Keep releases with a year and finite value, so missing values never override earlier ones."""
    return releases.filter(col("year").isNotNull() & is_finite("value"))


def get_latest_values(releases: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Return the latest valid `value` per country and year for each of `indicators`."""
    filtered = filter_valid_releases(releases).filter(
        col("indicator").isin(*indicators)
    )
    return latest(filtered, OBSERVATION_KEY, RELEASE_ORDER, "value")


def build_indicator_panel(
    releases: DataFrame,
    indicators: Sequence[str] = ALL_INDICATORS,
    before: datetime | None = None,
) -> DataFrame:
    """Pivot the latest values to one row per country and year, with a column per indicator.

    If `before` is set, only releases published strictly before it are used.
    """

    def get_latest_value(indicator: str) -> Column:
        sort_key = when(col("indicator") == indicator, struct(*RELEASE_ORDER))
        return max_by("value", sort_key).alias(indicator)

    filtered = filter_valid_releases(releases).filter(
        col("indicator").isin(*indicators)
    )
    if before is not None:
        filtered = filtered.filter(
            col("published_at") < lit(before.isoformat()).cast("timestamp_ntz")
        )
    return filtered.groupBy("wb_code", "year").agg(
        *map(get_latest_value, indicators),
        F.max("published_at").alias("last_published_at")
    )


def summarize_revisions(releases: DataFrame) -> DataFrame:
    """Summarize the count, size and time span of revisions for each revised observation."""
    lagged = with_lag(
        deduplicate(filter_valid_releases(releases), releases.columns),
        keys=OBSERVATION_KEY,
        order=RELEASE_ORDER,
        value="value",
        name="previous",
        crowded=detect_skewed_keys(releases, OBSERVATION_KEY),
    )
    value = col("value")
    sort_key = struct(*RELEASE_ORDER)
    is_revision = value != col("previous")
    release_date = col("published_at").cast("date")
    summary = lagged.groupBy(*OBSERVATION_KEY).agg(
        count("*").alias("n_releases"),
        count_if(is_revision).alias("n_revisions"),
        min_by(value, sort_key).alias("first_value"),
        max_by(value, sort_key).alias("latest_value"),
        (max_by(value, sort_key) - min_by(value, sort_key)).alias("net_revision"),
        F.max(F.abs(value - col("previous"))).alias("largest_step"),
        datediff(F.max(when(is_revision, release_date)), F.min(release_date)).alias(
            "days_to_settle"
        ),
    )
    return summary.filter(col("n_revisions") > 0)
