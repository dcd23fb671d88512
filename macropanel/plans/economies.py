"""Jobs that analyse annual country data and indicator releases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from macropanel.analytics import reactions, releases, yearly
from macropanel.models import growth, imputation, inflation, outlook, similarity
from macropanel.sources.inputs import read_table, read_tables
from macropanel.sources.schemas import FX_DAILY, INDICATOR_OBS, REGISTRY
from macropanel.warehouse.star import Star


def indicator_panel_as_of(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Build the wide indicator panel as known before `cut_off`, for audits and backtests."""
    return releases.build_indicator_panel(
        read_table(spark, data_dir, INDICATOR_OBS), before=cut_off
    )


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of revisions to published indicator values."""
    return releases.summarize_revisions(read_table(spark, data_dir, INDICATOR_OBS))


def release_fx_reaction(
    spark: SparkSession, data_dir: str, hours: int = 168
) -> DataFrame:
    """Compute each currency's change in the `hours` after a release, using point-in-time quotes."""
    tables = read_tables(spark, data_dir, INDICATOR_OBS, REGISTRY, FX_DAILY)
    return reactions.compute_release_reactions(*tables, hours)


def gdp_gap_imputation(
    spark: SparkSession, data_dir: str, first_year: int = 2024
) -> DataFrame:
    """Impute recent, not yet published GDP growth values from the other indicators."""
    return imputation.impute_growth(
        read_table(spark, data_dir, INDICATOR_OBS), first_year
    )


def fx_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full country-by-year grid and interpolate missing annual rates."""
    return yearly.interpolate_gaps(Star.read(spark, data_dir))


def macro_index_levels(
    spark: SparkSession, data_dir: str, base_year: int = 2020
) -> DataFrame:
    """Compute chained growth and inflation indices and an inflation-adjusted exchange rate."""
    return yearly.compute_index_levels(_read_joined_facts(spark, data_dir), base_year)


def depreciation_streaks(
    spark: SparkSession, data_dir: str, min_years: int = 3
) -> DataFrame:
    """Find consecutive years of currency depreciation and the inflation during each streak."""
    return yearly.depreciation_streaks(_read_joined_facts(spark, data_dir), min_years)


def fx_inflation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each country's exchange rate changes with same-year and next-year inflation."""
    return yearly.compute_inflation_correlation(_read_joined_facts(spark, data_dir))


def inflation_passthrough_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate exchange rate pass-through to inflation for each region."""
    return inflation.estimate_passthrough_by_region(_read_joined_facts(spark, data_dir))


def inflation_forecast(
    spark: SparkSession, data_dir: str, first_year: int = 2023, last_year: int = 2026
) -> DataFrame:
    """Backtest one-year-ahead inflation forecasts, training on the years before `first_year`."""
    return inflation.forecast_inflation(
        _read_joined_facts(spark, data_dir), range(first_year, last_year + 1)
    )


def macro_outlook_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3, coverage: float = 0.8
) -> DataFrame:
    """Forecast each country's annual FX rate, growth and inflation, with prediction intervals."""
    return outlook.forecast_outlook(
        _read_joined_facts(spark, data_dir), horizon, coverage
    )


def gdp_trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's growth into a smooth trend and a business cycle."""
    return growth.decompose_trend_and_cycle(_read_joined_facts(spark, data_dir))


def growth_country_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose growth into a persistent country effect, a common year effect and a residual."""
    return growth.fit_country_year_effects(_read_joined_facts(spark, data_dir))


def approx_peer_economies(
    spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2024
) -> DataFrame:
    """Find each country's five nearest peers by their recent growth and inflation series."""
    return similarity.find_peer_economies(
        _read_joined_facts(spark, data_dir), range(first_year, last_year + 1)
    )


def economy_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster countries by their typical growth, inflation and exchange rate change."""
    return similarity.cluster_economies(_read_joined_facts(spark, data_dir), clusters)


def _read_joined_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star.read(spark, data_dir).joined()
