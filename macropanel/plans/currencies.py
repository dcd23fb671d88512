"""Jobs that analyse the daily FX quote feed."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.analytics import daily, risk, sketches
from macropanel.models import anchors, depreciation, regimes, similarity, volatility
from macropanel.settings import DEFAULT_SETTINGS
from macropanel.sources.inputs import read_table
from macropanel.sources.schemas import FX_DAILY, REGISTRY


def fx_annual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean rate per currency and year."""
    return daily.compute_annual_mean_rates(read_table(spark, data_dir, FX_DAILY))


def fx_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill rates over weekends and outages to cover every calendar day."""
    return daily.forward_fill_rates(_daily_rates(spark, data_dir))


def fx_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's monthly open, high, low, close, mean and year-over-year change."""
    return daily.compute_monthly_summary(_daily_rates(spark, data_dir))


def fx_cross_rates(
    spark: SparkSession, data_dir: str, base_code: str | None = None
) -> DataFrame:
    """Compute annual mean cross rates, by default against the most used non-USD currency."""
    if base_code is None:
        base_code = daily.get_most_used_currency(read_table(spark, data_dir, REGISTRY))
    return daily.compute_cross_rates(read_table(spark, data_dir, FX_DAILY), base_code)


def fx_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual volatility of daily returns, which the report's signed change does not show."""
    return risk.compute_realized_volatility(_daily_rates(spark, data_dir))


def fx_rolling_volatility(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Compute the trailing mean, range and volatility per currency and day."""
    return risk.compute_rolling_volatility(_daily_rates(spark, data_dir), window_days)


def fx_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's maximum drawdown against USD, with its dates and recovery status."""
    return risk.compute_max_drawdown(_daily_rates(spark, data_dir))


def fx_quote_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect local outliers in the daily quotes that would distort an annual mean."""
    return risk.detect_quote_spikes(_daily_rates(spark, data_dir))


def approx_fx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate return percentiles per year across all currencies, for setting alert thresholds."""
    return sketches.compute_return_quantiles(_daily_rates(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct currencies and currency-days per month, per year and overall."""
    return sketches.compute_feed_coverage(read_table(spark, data_dir, FX_DAILY))


def currency_blocs(
    spark: SparkSession, data_dir: str, tolerance_pct: float = 0.5
) -> DataFrame:
    """Find blocs of currencies that move together, such as pegs and their anchors."""
    rates = _daily_rates(spark, data_dir)
    return similarity.find_currency_blocs(rates, DEFAULT_SETTINGS.years, tolerance_pct)


def fx_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each currency's returns and forecast volatility one step ahead."""
    return volatility.fit_garch(_daily_rates(spark, data_dir))


def fx_regime_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect regime changes per currency: broken pegs, devaluations and onsets of depreciation."""
    return regimes.detect_regime_breaks(_daily_rates(spark, data_dir))


def fx_anchor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each currency's anchor and when the link ends, which its USD rate does not show."""
    return anchors.detect_anchor_links(_daily_rates(spark, data_dir))


def depreciation_risk(
    spark: SparkSession, data_dir: str, first_year: int = 2025, last_year: int = 2026
) -> DataFrame:
    """Predict the one-year-ahead probability that a currency's mean rate rises by over 10%."""
    years = range(first_year, last_year + 1)
    return depreciation.predict_depreciation_risk(_daily_rates(spark, data_dir), years)


def _daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.get_daily_rates(read_table(spark, data_dir, FX_DAILY))
