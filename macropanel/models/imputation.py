"""Impute GDP growth values that have not been published yet.

The baseline is nominal GDP growth deflated by inflation, which approximates real growth. Where
either input is missing, it falls back to mean historical growth. A regression then adjusts the
baseline using the country's mean growth, the year's common shock in deflated output across all
countries, and the deviations of the country's cyclical indicators from their means.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from macropanel.analytics.releases import build_indicator_panel
from macropanel.functions.numbers import clamp, finite, positive_or_null
from macropanel.functions.series import year_lookup, lag_years
from macropanel.operators.regression import COEFFICIENT_DECIMALS, fit_linear
from macropanel.session import materialize

_CYCLICAL_INDICATORS = ("inflation", "unemployment", "policy_rate", "current_account")
_SWING_COLUMNS = tuple(f"{name}_swing" for name in _CYCLICAL_INDICATORS)
_MAX_FEATURE_POINTS = 30.0


def impute_growth(releases: DataFrame, first_year: int) -> DataFrame:
    """Estimate growth from `first_year` onwards using the other indicators and earlier growth."""
    df = materialize(
        _build_country_features(build_indicator_panel(releases), first_year)
    )
    global_mean, yearly_implied_mean = _compute_global_growth_means(df)

    baseline = coalesce("implied", lit(global_mean))
    gap_features = {
        "usual_gap": _fill_and_clamp_feature(col("usual") - baseline),
        "shock_gap": _fill_and_clamp_feature(yearly_implied_mean - global_mean),
    }
    residual = clamp(col("known") - baseline, -_MAX_FEATURE_POINTS, _MAX_FEATURE_POINTS)
    df = df.withColumns({**gap_features, "departure": residual})
    model = fit_linear(
        df,
        [*gap_features, *_SWING_COLUMNS],
        ["departure"],
        segment=col("implied").isNull(),
    )

    return df.filter((col("year") >= first_year) & col("informed")).select(
        "wb_code",
        "year",
        col("gdp").alias("actual_gdp"),
        (baseline + model.predict("departure")).alias("estimated_gdp"),
    )


def _build_country_features(panel: DataFrame, first_year: int) -> DataFrame:
    """Build yearly features from each country's own data. `known` is growth before `first_year`."""
    country_window = Window.partitionBy("wb_code")
    known_growth = when(col("year") < first_year, col("gdp"))
    nominal_ratio = positive_or_null("gdp_local") / lag_years(
        positive_or_null("gdp_local"), key="wb_code"
    )
    implied_growth = 100 * (try_divide(nominal_ratio, 1 + col("inflation") / 100) - 1)
    # Use a leave-one-out mean of growth to avoid target leakage during training.
    n_other_years = count(known_growth).over(
        country_window
    ) - known_growth.isNotNull().cast("int")
    mean_growth = try_divide(
        F.sum(known_growth).over(country_window) - zeroifnull(known_growth),
        n_other_years,
    )
    deviations = (
        col(name) - avg(name).over(country_window) for name in _CYCLICAL_INDICATORS
    )

    features = panel.select(
        "wb_code",
        "year",
        "gdp",
        known_growth.alias("known"),
        implied_growth.alias("implied"),
        mean_growth.alias("usual"),
        coalesce("gdp_local", *_CYCLICAL_INDICATORS).isNotNull().alias("informed"),
        *(deviation.alias(name) for deviation, name in zip(deviations, _SWING_COLUMNS)),
    )
    plausible_growth = when(F.abs("implied") <= _MAX_FEATURE_POINTS, col("implied"))
    return features.withColumns(
        {
            "implied": plausible_growth,
            **{name: _fill_and_clamp_feature(name) for name in _SWING_COLUMNS},
        }
    )


def _compute_global_growth_means(df: DataFrame) -> tuple[float, Column]:
    """Return the mean of all known growth, and the mean implied growth for each row's year."""
    mean_exprs = (
        F.round(avg(name), COEFFICIENT_DECIMALS).alias(name)
        for name in ("known", "implied")
    )
    means_by_year = {
        row["year"]: row for row in df.rollup("year").agg(*mean_exprs).collect()
    }
    global_means = means_by_year.pop(None, {"known": None})
    implied_lookup = year_lookup(
        {year: row["implied"] for year, row in means_by_year.items()}
    )
    return global_means["known"] or 0.0, implied_lookup[col("year")]


def _fill_and_clamp_feature(feature: Column | str) -> Column:
    """Fill missing values with zero and clamp the rest so no single outlier dominates the fit."""
    return zeroifnull(clamp(finite(feature), -_MAX_FEATURE_POINTS, _MAX_FEATURE_POINTS))
