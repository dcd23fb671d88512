"""Transform staged rows into fact rows and merge them with the existing facts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from macropanel.functions.numbers import is_finite, nan_to_null
from macropanel.operators.latest import latest, deduplicate
from macropanel.operators.skew import salted_join
from macropanel.sources.schemas import FACTS, MEASURES, STAGED_PANEL, STAGING_ORDER
from macropanel.warehouse.dimensions import keys_by_name
from macropanel.warehouse.star import Star

STAGED_KEY = ("country_name", "year")
STAGED_MEASURES = ("fx_rate", "gdp", "inflation")
_STAGED_TO_FACT_COLUMNS = dict(zip(STAGED_MEASURES, MEASURES))


def drop_null_years(staged: DataFrame) -> DataFrame:
    """Drop staged rows with a null year."""
    return staged.filter(col("year").isNotNull())


def replace_nan_with_null(staged: DataFrame) -> DataFrame:
    """Replace NaN with null in the staged measure columns."""
    return staged.withColumns({name: nan_to_null(name) for name in STAGED_MEASURES})


def resolve_keys(df: DataFrame, star: Star, how: str = "inner") -> DataFrame:
    """Look up `country_key` and `time_key`. Expects input already reduced to a few rows per name."""
    with_time_key = df.join(star.calendar(), "year", how)
    return with_time_key.join(keys_by_name(star.countries), "country_name", how)


def to_facts(deduplicated: DataFrame, star: Star) -> DataFrame:
    """Convert staged rows, unique by name and year, to facts. Drop rows with an unresolved key."""
    return resolve_keys(replace_nan_with_null(deduplicated), star).withColumnsRenamed(
        _STAGED_TO_FACT_COLUMNS
    )


def incoming_facts(
    staged: DataFrame, star: Star, order_by: Sequence[str] = STAGING_ORDER
) -> DataFrame:
    """Build one fact per key pair from the latest staged row according to `order_by`."""
    candidates = drop_null_years(staged).select(
        *STAGED_KEY, *order_by, *STAGED_MEASURES
    )
    return to_facts(latest(candidates, STAGED_KEY, order_by), star)


class KeyMappingResult(NamedTuple):
    """Deduplicated staged rows: loadable if both keys resolve, else rejected with a `reason`."""

    loadable: DataFrame
    rejected: DataFrame


def split_by_mapping(staged: DataFrame, star: Star) -> KeyMappingResult:
    """Split all staged rows, including superseded ones, by whether both dimension keys resolve."""
    with_keys = salted_join(
        staged.join(star.calendar(), "year", "left"),
        keys_by_name(star.countries),
        ["country_name"],
        "left",
        spread_by="row_id",
        census=staged,
    )
    reason = (
        when(col("year").isNull(), "null_year")
        .when(col("country_key").isNull(), "unknown_country")
        .when(col("time_key").isNull(), "unknown_year")
    )
    rejected = with_keys.withColumn("reason", reason).dropna(subset="reason")
    loadable = with_keys.filter(reason.isNull())
    return KeyMappingResult(
        *(deduplicate(df, STAGED_PANEL.key) for df in (loadable, rejected))
    )


def merge_valid_measures(staged: DataFrame, star: Star) -> DataFrame:
    """Merge staged rows into the facts without overwriting them with missing or fallback values.

    The latest finite value is selected independently for each measure. A fallback rate is used only
    where the rate would otherwise be null.
    """

    def get_latest_finite(name: str, condition: Column) -> Column:
        return max_by(name, when(condition & is_finite(name), struct(*STAGING_ORDER)))

    is_fallback = col("fx_source").eqNullSafe("fallback")
    updates = (
        drop_null_years(staged)
        .groupBy(*STAGED_KEY)
        .agg(
            get_latest_finite("fx_rate", ~is_fallback).alias("real_rate"),
            get_latest_finite("fx_rate", is_fallback).alias("fallback_rate"),
            get_latest_finite("gdp", lit(True)).alias("gdp"),
            get_latest_finite("inflation", lit(True)).alias("inflation"),
        )
    )
    return star.facts.join(resolve_keys(updates, star), list(FACTS.key), "full").select(
        *FACTS.key,
        coalesce("real_rate", "fx_rate", "fallback_rate").alias("fx_rate"),
        coalesce("gdp", "gdp_growth_pct").alias("gdp_growth_pct"),
        coalesce("inflation", "inflation_rate_pct").alias("inflation_rate_pct"),
    )


def preview_upsert(staged: DataFrame, star: Star) -> DataFrame:
    """Dry-run an upsert, returning each key pair's action and changed and nulled measure counts."""
    existing = star.facts.select(
        *FACTS.key,
        struct(*(nan_to_null(name).alias(name) for name in MEASURES)).alias("old"),
    )
    measure_pairs = [(col("old")[name], col(name)) for name in MEASURES]
    n_changed = sum((~old.eqNullSafe(new)).cast("int") for old, new in measure_pairs)
    n_erased = sum(
        (old.isNotNull() & new.isNull()).cast("int") for old, new in measure_pairs
    )
    action = when(col("old").isNull(), "insert").when(n_changed > 0, "update")
    return (
        incoming_facts(staged, star)
        .join(existing, list(FACTS.key), "left")
        .select(
            *FACTS.key,
            "row_id",
            action.otherwise("unchanged").alias("action"),
            n_changed.alias("n_changed"),
            n_erased.alias("n_erased"),
            col("old.fx_rate").alias("old_fx_rate"),
            col("fx_rate").alias("new_fx_rate"),
        )
    )
