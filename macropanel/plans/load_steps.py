"""Individual load steps exposed as jobs, for tracing the lineage of a stored value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from macropanel.analytics.releases import filter_valid_releases
from macropanel.functions.dates import year_from_date_text
from macropanel.plans import get_or_copy_warehouse
from macropanel.quality.responses import (
    validate_fx_responses,
    validate_indicator_responses,
)
from macropanel.settings import STORED_INDICATORS
from macropanel.sources import fx_service, indicator_service
from macropanel.sources.inputs import read_table
from macropanel.sources.response_log import SERIES_KEY, build_response_log
from macropanel.sources.schemas import (
    DIM_COUNTRIES,
    FX_DAILY,
    INDICATOR_OBS,
    REGISTRY,
    STAGED_PANEL,
)
from macropanel.warehouse import dimensions, facts, load, panel, series
from macropanel.warehouse.panel import Feeds
from macropanel.warehouse.star import Star


def country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension that would be seeded from the registry."""
    return dimensions.build_country_dimension(read_table(spark, data_dir, REGISTRY))


def year_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the stored year dimension extended with new staged years, preserving existing keys."""
    star = Star.read(spark, warehouse_dir or data_dir)
    staged = read_table(spark, data_dir, STAGED_PANEL)
    return dimensions.extend_year_dimension(star.years, staged, star.facts)


def seed_if_empty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Initialise the target warehouse and return its country dimension, seeding it if empty."""
    warehouse = get_or_copy_warehouse(spark, data_dir, output_dir, warehouse_dir)
    load.initialise(warehouse, read_table(spark, data_dir, REGISTRY))
    return warehouse.read(DIM_COUNTRIES)


def accepted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response for each FX and indicator series, if it passes validation."""
    feeds = Feeds.read(spark, data_dir)
    response_log = build_response_log(
        validate_fx_responses(feeds.fx_responses),
        validate_indicator_responses(feeds.indicator_responses),
    )
    accepted = response_log.filter(col("is_latest") & (col("verdict") == "accepted"))
    return accepted.select(*SERIES_KEY, "response_id")


def quote_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the quote feed with its parsed year and row count."""
    quotes = read_table(spark, data_dir, FX_DAILY)
    date_counts = quotes.groupBy("obs_date").agg(count("*").alias("n_rows"))
    return date_counts.select(
        "obs_date", year_from_date_text("obs_date").alias("year"), "n_rows"
    )


def latest_response_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote that a load selects for each day in each currency's latest response."""
    latest_responses = series.latest_fx_responses(
        Feeds.read(spark, data_dir).fx_responses
    )
    return fx_service.parse_quotes(latest_responses).select(
        "currency_code", "obs_date", "fx_rate"
    )


def latest_response_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period in the latest indicator responses with its parsed year."""
    feeds = Feeds.read(spark, data_dir)
    latest_responses = series.latest_indicator_responses(
        feeds.indicator_responses, feeds.catalogue
    )
    observations = indicator_service.parse_values(latest_responses)
    return observations.select("wb_code", "indicator", "item_no", "period", "year")


def releases_with_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator releases eligible for the panel: those with a year and a value."""
    return filter_valid_releases(read_table(spark, data_dir, INDICATOR_OBS))


def overridden_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all currencies' annual rates with overrides applied, before any fallback."""
    return series.unpack_rates(Feeds.read(spark, data_dir).rates())


def fallback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback rates assigned to registry currencies with no usable series."""
    feeds = Feeds.read(spark, data_dir)
    rates = series.registry_rates(feeds.registry, feeds.rates())
    return rates.filter(col("fx_source") == "fallback")


def country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry entry's three series in long format, one row per measure and year."""
    feeds = Feeds.read(spark, data_dir)
    wide_df = panel.attach_series(feeds.registry, feeds.rates(), feeds.indicators())
    long_df = wide_df.withColumnRenamed("rates", "fx_rate").unpivot(
        ["ordinal", "country_name"],
        ["fx_rate", *STORED_INDICATORS],
        "measure",
        "series",
    )
    return long_df.select(
        "ordinal", "country_name", "measure", explode("series").alias("year", "value")
    )


def staged_with_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with a non-null year."""
    return facts.drop_null_years(read_table(spark, data_dir, STAGED_PANEL))


def staged_without_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with NaN measures replaced by null, as a load stores them."""
    return facts.replace_nan_with_null(read_table(spark, data_dir, STAGED_PANEL))


def staged_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the country and time keys of every staged row that maps to both dimensions."""
    staged = read_table(spark, data_dir, STAGED_PANEL)
    loadable = facts.split_by_mapping(
        staged, Star.read(spark, warehouse_dir or data_dir)
    ).loadable
    return loadable.select("row_id", "country_name", "year", "country_key", "time_key")
