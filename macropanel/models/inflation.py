"""Estimate exchange rate pass-through to inflation, and forecast inflation one year ahead."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, when, zeroifnull

from macropanel.analytics.yearly import with_rate_change
from macropanel.functions.numbers import clamp
from macropanel.functions.series import year_window, in_years, lag_years, lead_years
from macropanel.operators.regression import fit_linear
from macropanel.session import materialize
from macropanel.settings import DEFAULT_SETTINGS

# Yearly rate changes outside this range, in percent, are redenominations or errors.
PLAUSIBLE_CHANGE_RANGE = (-50, 100)

_MAX_FEATURE_PCT = 50.0
_COLLINEARITY_TOLERANCE = 1e-12


def with_market_change(facts: DataFrame) -> DataFrame:
    """Add the yearly FX rate `change`, null if it is implausible or involves the fallback rate."""
    fallback_rate = DEFAULT_SETTINGS.fallback_rate
    low, high = PLAUSIBLE_CHANGE_RANGE
    change = col("change")
    is_market_rate = (col("fx_rate") != fallback_rate) & (
        col("earlier_rate") != fallback_rate
    )
    return with_rate_change(facts).withColumn(
        "change", when(is_market_rate & (change > low) & (change < high), change)
    )


def estimate_passthrough_by_region(
    facts: DataFrame, min_observations: int = 20
) -> DataFrame:
    """Regress inflation on the FX rate change and last year's inflation, by OLS per region.

    With two regressors there is a closed-form solution in the covariances, which Spark aggregates.
    """
    df = with_market_change(facts).select(
        "region",
        col("change").alias("x"),
        lag_years("inflation_rate_pct").alias("z"),
        col("inflation_rate_pct").alias("y"),
    )
    covariance_pairs = ("xx", "xz", "zz", "xy", "zy", "yy")
    moments = (
        df.dropna(subset=list("xzy"))
        .groupBy("region")
        .agg(
            count("*").alias("n_obs"),
            *(avg(name).alias(name) for name in "xzy"),
            *(covar_pop(*pair).alias(pair) for pair in covariance_pairs),
        )
    )
    x, z, y, xx, xz, zz, xy, zy, yy = map(col, (*"xzy", *covariance_pairs))
    determinant = xx * zz - xz * xz
    has_variance = (xx > (_COLLINEARITY_TOLERANCE * x) ** 2) & (
        zz > (_COLLINEARITY_TOLERANCE * z) ** 2
    )
    determinant = when(
        has_variance & (determinant > _COLLINEARITY_TOLERANCE * xx * zz), determinant
    )
    slopes = {
        "passthrough": (xy * zz - zy * xz) / determinant,
        "persistence": (zy * xx - xy * xz) / determinant,
    }
    passthrough, persistence = map(col, slopes)
    residual_variance = yy - passthrough * xy - persistence * zy
    return (
        moments.filter(col("n_obs") >= min_observations)
        .withColumns(slopes)
        .select(
            "region",
            "n_obs",
            (y - passthrough * x - persistence * z).alias("intercept"),
            *slopes,
            sqrt(clamp(residual_variance, 0.0, yy)).alias("rmse"),
        )
    )


def forecast_inflation(facts: DataFrame, target_years: range) -> DataFrame:
    """Forecast inflation one year ahead for `target_years`, training on the years before them.

    The model predicts the change from the last observation using that observation, its deviation
    from the country's expanding mean and the last FX rate change. All three use earlier years only.
    """
    inflation = col("inflation_rate_pct")
    features = {
        "level": inflation,
        "reversion": avg(inflation).over(year_window()) - inflation,
        "pressure": zeroifnull("change"),
    }
    df = with_market_change(facts).select(
        "country_key",
        (col("year") + 1).alias("year"),
        inflation.alias("previous_pct"),
        lead_years(inflation).alias("actual_pct"),
        *(value.alias(name) for name, value in features.items()),
    )
    df = df.withColumn("step", col("actual_pct") - col("previous_pct"))
    clamped_columns = {
        name: clamp(name, -_MAX_FEATURE_PCT, _MAX_FEATURE_PCT)
        for name in (*features, "step")
    }
    df = materialize(
        df.filter(col("previous_pct").isNotNull()).withColumns(clamped_columns)
    )

    model = fit_linear(
        df.filter(col("year") < target_years[0]), list(features), ["step"]
    )
    return df.filter(in_years(target_years)).select(
        "country_key",
        "year",
        "previous_pct",
        "actual_pct",
        (col("previous_pct") + model.predict("step")).alias("forecast_pct"),
    )
