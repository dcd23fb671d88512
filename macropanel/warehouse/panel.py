"""Stage FX rate, GDP growth and inflation as a panel with one row per registry entry and year."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    flatten,
    map_contains_key,
    map_keys,
    try_element_at,
    when,
)

from macropanel.operators.skew import salted_join
from macropanel.settings import DEFAULT_SETTINGS, STORED_INDICATORS, LoadSettings
from macropanel.sources import schemas
from macropanel.sources.inputs import read_tables
from macropanel.warehouse import series

FEED_TABLES = (
    schemas.REGISTRY,
    schemas.INDICATORS,
    schemas.FX_OVERRIDES,
    schemas.FX_RESPONSES,
    schemas.INDICATOR_RESPONSES,
)


class Feeds(NamedTuple):
    """The input tables for a warehouse load."""

    registry: DataFrame
    catalogue: DataFrame
    overrides: DataFrame
    fx_responses: DataFrame
    indicator_responses: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "Feeds":
        """Read the feed tables from `input_dir`."""
        return cls(*read_tables(spark, input_dir, *FEED_TABLES))

    def rates(self) -> DataFrame:
        """Return the FX rate series as year-to-rate maps."""
        return series.extract_rates(self.fx_responses, self.overrides)

    def indicators(self) -> DataFrame:
        """Return the GDP growth and inflation series as year-to-value maps."""
        return series.extract_indicators(self.indicator_responses, self.catalogue)


def attach_series(
    registry: DataFrame,
    rates: DataFrame,
    indicators: DataFrame,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join registry entries to rate maps on `currency_code` and indicator maps on `wb_code`."""
    entries = salted_join(
        registry, rates, ["currency_code"], "left", spread_by="ordinal"
    )
    entries = salted_join(
        entries, indicators, ["wb_code"], "left", spread_by="ordinal", census=registry
    )
    return series.with_fallback(entries, settings)


def align_years(entries: DataFrame) -> DataFrame:
    """Explode each entry's three series to one row per year, equivalent to a full outer join."""
    year_arrays = array(*(map_keys(name) for name in ("rates", *STORED_INDICATORS)))
    years = array_distinct(flatten(array_compact(year_arrays)))
    year = col("year")
    return entries.withColumn("year", explode(years)).select(
        "ordinal",
        "wb_code",
        "country_name",
        "year",
        try_element_at("rates", year).alias("fx_rate"),
        *(try_element_at(name, year).alias(name) for name in STORED_INDICATORS),
        when(map_contains_key("rates", year), col("fx_source")).alias("fx_source"),
    )


def build_staged_panel(
    feeds: Feeds, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the year-aligned panel from the latest feed responses."""
    return align_years(
        attach_series(feeds.registry, feeds.rates(), feeds.indicators(), settings)
    )
