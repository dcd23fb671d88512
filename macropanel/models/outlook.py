"""Jointly forecast each country's exchange rate, growth and inflation.

The naive forecast holds each measure at the country's historical mean and extrapolates the exchange
rate at its mean drift. A pooled vector autoregression, with one set of equations per horizon,
corrects it using the means of all three measures and their latest deviations from those means.
Historical errors are split into a yearly shock common to all countries and an idiosyncratic
residual, which is scaled by the country's own dispersion. The prediction intervals combine the
variance of the shocks with quantiles of the residuals. Pegged currencies get separate equations and
intervals. Internally, exchange rates are represented as 100 * log(rate).
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    hypot,
    last,
    lead,
    lit,
    log,
    percentile,
    posexplode,
    rint,
    sqrt,
    stddev,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from macropanel.functions.numbers import clamp, positive_or_null
from macropanel.functions.series import year_window, lag_years, lead_years
from macropanel.operators.regression import fit_linear
from macropanel.session import materialize
from macropanel.settings import BASE_CURRENCY, DEFAULT_SETTINGS
from macropanel.sources.schemas import MEASURES

_FEATURES = tuple(
    f"{name}_{suffix}" for name in MEASURES for suffix in ("usual", "gap")
)
_SURPRISE_COLUMNS = tuple(f"{name}_surprise" for name in MEASURES)
_MAX_ABS_POINTS = 50.0
# When a year has no observation, the previous year's gap is carried forward with this decay factor.
_ANNUAL_GAP_PERSISTENCE = 0.5

# A currency counts as pegged while its yearly changes' standard deviation is below this, in points.
_PEG_DISPERSION = 0.5
# A country's dispersion is shrunk towards this prior, in points, weighted as `_PRIOR_YEARS` years.
_PRIOR_DISPERSION = {"fx_rate": 3.0, "gdp_growth_pct": 2.0, "inflation_rate_pct": 3.0}
_PRIOR_YEARS = 4
# With fewer historical errors than this, intervals fall back to a normal distribution.
_MIN_ERROR_SAMPLES = 30


def forecast_outlook(
    facts: DataFrame, horizon: int = 3, coverage: float = 0.8
) -> DataFrame:
    """Forecast the `horizon` years after `origin_year`, the latest year with any observation.

    Each measure has `_low` and `_high` prediction bounds at the nominal `coverage`. The exchange
    rate is null for a country that never had a rate other than the fallback.
    """
    df = materialize(
        _expand_horizons(_build_history_features(_pad_to_origin_year(facts)), horizon)
    )
    segment = col("horizon") * 2 + col("pegged").cast("int")
    model = fit_linear(df, _FEATURES, _SURPRISE_COLUMNS, segment)
    df = df.withColumns(
        {f"{name}_fit": model.predict(f"{name}_surprise") for name in MEASURES}
    )

    # The bands have only two rows per horizon, so they are safe to broadcast.
    bands = broadcast(_compute_error_bands(df, coverage))
    return (
        df.filter("is_latest")
        .join(bands, ["horizon", "pegged"])
        .select(
            "country_key",
            col("year").alias("origin_year"),
            "horizon",
            (col("year") + col("horizon")).alias("year"),
            *(column for name in MEASURES for column in _forecast_with_band(name)),
        )
    )


def _pad_to_origin_year(facts: DataFrame) -> DataFrame:
    """Drop rows with no measures, then add an empty origin-year row for countries that lack one."""
    observed = facts.dropna(how="all", subset=list(MEASURES))
    origin_year = lit(observed.agg(F.max("year")).first()[0]).cast("int")
    latest_years = observed.groupBy("country_key", "currency_code").agg(
        F.max("year").alias("year")
    )
    padding_rows = latest_years.filter(col("year") < origin_year).withColumn(
        "year", origin_year
    )
    return observed.unionByName(padding_rows, allowMissingColumns=True)


def _build_history_features(facts: DataFrame) -> DataFrame:
    """Build point-in-time features per country-year: means, latest deviations and dispersion."""
    is_base = col("currency_code") == BASE_CURRENCY
    market_rate = when(
        col("fx_rate") != DEFAULT_SETTINGS.fallback_rate, positive_or_null("fx_rate")
    )
    log_level = when(is_base, 0.0).otherwise(100 * log(market_rate))
    df = (
        facts.withColumns({"is_base": is_base, "fx_rate": log_level})
        .withColumn("fx_step", col("fx_rate") - lag_years("fx_rate"))
        .withColumn("fx_step", _clamp_points("fx_step"))
    )

    expanding_window = year_window()
    rate_observation = when(col("fx_rate").isNotNull(), struct("year", "fx_rate"))
    columns = {
        "pegged": (
            stddev("fx_step").over(expanding_window) < _PEG_DISPERSION
        ).eqNullSafe(True),
        "last_rate": last(rate_observation, ignorenulls=True).over(expanding_window),
        "is_latest": lead("year").over(expanding_window).isNull(),
    }
    for name in MEASURES:
        value = col("fx_step" if name == "fx_rate" else name)
        n_years = count(value).over(expanding_window)
        mean = avg(value).over(expanding_window)
        sum_squares = zeroifnull(var_pop(value).over(expanding_window)) * n_years
        prior_sum_squares = _PRIOR_YEARS * _PRIOR_DISPERSION[name] ** 2
        columns[f"{name}_usual"] = zeroifnull(mean)
        observation = when(value.isNotNull(), struct("year", value.alias("value")))
        last_observation = last(observation, ignorenulls=True).over(expanding_window)
        decay = F.pow(_ANNUAL_GAP_PERSISTENCE, col("year") - last_observation["year"])
        columns[f"{name}_gap"] = zeroifnull((last_observation["value"] - mean) * decay)
        columns[f"{name}_scatter"] = sqrt(
            (sum_squares + prior_sum_squares) / (n_years + _PRIOR_YEARS)
        )
    return df.withColumns(columns)


def _expand_horizons(history: DataFrame, horizon: int) -> DataFrame:
    """Expand to one row per country, year and horizon, with the naive forecast and its error."""
    outcomes = (
        lead_years(struct(*MEASURES), offset) for offset in range(1, horizon + 1)
    )
    expanded = (
        history.withColumn("outcomes", array(*outcomes))
        .select("*", posexplode("outcomes").alias("index", "outcome"))
        .withColumn("horizon", col("index") + 1)
    )
    years_elapsed = col("year") + col("horizon") - col("last_rate.year")
    naive_forecasts = {name: col(f"{name}_usual") for name in MEASURES}
    naive_forecasts["fx_rate"] = col("last_rate.fx_rate") + years_elapsed * col(
        "fx_rate_usual"
    )
    errors = (
        _clamp_points(col("outcome")[name] - naive_forecasts[name]) for name in MEASURES
    )
    # Widen the dispersion of a rate last observed in an earlier year: it has had longer to drift.
    staleness_factor = coalesce(sqrt(years_elapsed / col("horizon")), lit(1.0))
    expanded = expanded.withColumn(
        "fx_rate_scatter", col("fx_rate_scatter") * staleness_factor
    )
    return expanded.select(
        "country_key",
        "year",
        "horizon",
        "pegged",
        "is_base",
        "is_latest",
        *(_clamp_points(name).alias(name) for name in _FEATURES),
        *(f"{name}_scatter" for name in MEASURES),
        *(value.alias(f"{name}_naive") for name, value in naive_forecasts.items()),
        *(value.alias(name) for name, value in zip(_SURPRISE_COLUMNS, errors)),
    )


def _compute_error_bands(df: DataFrame, coverage: float) -> DataFrame:
    """Compute interval margins per horizon and peg status: `_shared` for the common shock, in
    points, and `_below` and `_above` for the residual, in units of a country's dispersion.
    """
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    z_score = NormalDist().inv_cdf(quantile_levels[1])
    errors = {name: col(f"{name}_surprise") - col(f"{name}_fit") for name in MEASURES}
    group_keys = ["horizon", "pegged"]

    def estimate_shock(name: str) -> Column:
        has_enough_samples = count(errors[name]) >= _MIN_ERROR_SAMPLES
        return when(has_enough_samples, avg(errors[name])).alias(f"{name}_shock")

    # There is only one row of shocks per group and year, so they are safe to broadcast.
    shocks = materialize(
        df.groupBy(*group_keys, "year").agg(*map(estimate_shock, MEASURES))
    )

    def compute_shock_margin(name: str) -> Column:
        """Compute a small-sample prediction margin around a fitted mean, using Student's t."""
        n_samples = count(f"{name}_shock")
        t_quantile = z_score + try_divide(
            lit(z_score**3 + z_score), 4 * (n_samples - 1)
        )
        prediction_std = stddev(f"{name}_shock") * sqrt(
            1 + try_divide(lit(1), n_samples)
        )
        return zeroifnull(t_quantile * prediction_std).alias(f"{name}_shared")

    def compute_residual_quantiles(name: str) -> Column:
        residual = (errors[name] - zeroifnull(f"{name}_shock")) / col(f"{name}_scatter")
        # Quantize to at most 4,001 distinct values to bound the exact percentile's memory use.
        quantized = rint(clamp(residual, -20.0, 20.0) * 100) / 100
        normal_fallback = array(*(sign * z_score * sqrt("horizon") for sign in (-1, 1)))
        has_enough_samples = count(residual) >= _MIN_ERROR_SAMPLES
        return (
            when(has_enough_samples, percentile(quantized, quantile_levels))
            .otherwise(normal_fallback)
            .alias(name)
        )

    def make_monotonic(margin: Column) -> Column:
        """Ensure the interval contains its forecast and never narrows as the horizon grows."""
        horizon_window = Window.partitionBy("pegged").orderBy("horizon")
        return greatest(lit(0.0), F.max(margin).over(horizon_window))

    grouped = df.join(broadcast(shocks), [*group_keys, "year"]).groupBy(group_keys)
    quantiles = grouped.agg(*map(compute_residual_quantiles, MEASURES))
    return quantiles.join(
        shocks.groupBy(group_keys).agg(*map(compute_shock_margin, MEASURES)), group_keys
    ).select(
        *group_keys,
        *(
            make_monotonic(col(f"{name}_shared")).alias(f"{name}_shared")
            for name in MEASURES
        ),
        *(make_monotonic(-col(name)[0]).alias(f"{name}_below") for name in MEASURES),
        *(make_monotonic(col(name)[1]).alias(f"{name}_above") for name in MEASURES),
    )


def _forecast_with_band(name: str) -> list[Column]:
    forecast = col(f"{name}_naive") + col(f"{name}_fit")
    dispersion = col(f"{name}_scatter")
    lower_margin, upper_margin = (
        hypot(col(f"{name}_{side}") * dispersion, f"{name}_shared")
        for side in ("below", "above")
    )
    values = {
        name: forecast,
        f"{name}_low": forecast - lower_margin,
        f"{name}_high": forecast + upper_margin,
    }

    def to_rate(log_level: Column) -> Column:
        return when(col("is_base"), 1.0).otherwise(exp(log_level / 100))

    return [
        (to_rate(v) if name == "fx_rate" else v).alias(label)
        for label, v in values.items()
    ]


def _clamp_points(points: Column | str) -> Column:
    """Clamp values so that a redenomination or hyperinflation cannot dominate the pooled fit."""
    return clamp(points, -_MAX_ABS_POINTS, _MAX_ABS_POINTS)
