"""Early-warning model for sharp currency depreciations."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    max_by,
    min_by,
    stddev_pop,
    year,
)

from macropanel.analytics.daily import currency_date_window
from macropanel.analytics.risk import DAYS_PER_YEAR
from macropanel.functions.numbers import clamp
from macropanel.functions.series import year_window, in_years, lead_years
from macropanel.operators.regression import coefficient_array, linear_score
from macropanel.session import materialize

_FEATURES = ("carry", "drift", "long_drift", "spread")
_MAX_LOG_CHANGE = 0.3
# Extra zero-change days added to drift estimates, to shrink those of short histories towards zero.
_CALM_DAYS = 60


def predict_depreciation_risk(
    daily_rates: DataFrame, target_years: range, threshold: float = 1.1
) -> DataFrame:
    """Predict the probability that next year's mean rate grows by a factor above `threshold`.

    The model is a logistic regression trained on the years before `target_years`.
    """
    rate_ratio = lead_years("mean_rate", key="currency_code") / col("mean_rate")
    outcomes = _build_yearly_features(daily_rates).select(
        "currency_code",
        (col("year") + 1).alias("year"),
        (F.round(rate_ratio, 9) > threshold).alias("depreciated"),
        *_FEATURES,
    )
    df = materialize(outcomes)
    log_odds = _fit_log_odds(
        df.filter((col("year") < target_years[0]) & col("depreciated").isNotNull())
    )
    return df.filter(in_years(target_years)).select(
        "currency_code",
        "year",
        "depreciated",
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )


def _build_yearly_features(daily_rates: DataFrame) -> DataFrame:
    """Build log-scale features for each currency as of the end of each year.

    `carry` is the closing rate's excess over the annual mean, which carries over into next year's
    mean. `drift` is the annualized change within the year, `long_drift` is the same over all years
    to date, and `spread` is the within-year standard deviation. A rolling median of the last three
    rates filters out misplaced decimal points.
    """
    rate = col("fx_rate")
    lag_1, lag_2 = (
        coalesce(lag(rate, n).over(currency_date_window()), rate) for n in (1, 2)
    )
    lagged_rates = daily_rates.withColumns({"last": lag_1, "second_last": lag_2})
    rolling_median = greatest(
        least(rate, "last"), least(greatest(rate, "last"), "second_last")
    )
    log_close = max_by("level", "rate_date")
    yearly_stats = (
        lagged_rates.withColumn("level", log(rolling_median))
        .groupBy("currency_code", year("rate_date").alias("year"))
        .agg(
            avg(rate).alias("mean_rate"),
            (log_close - log(avg(rate))).alias("carry"),
            clamp(log_close - min_by("level", "rate_date"), -1.0, 1.0).alias("rise"),
            datediff(F.max("rate_date"), F.min("rate_date")).alias("days"),
            stddev_pop("level").alias("spread"),
        )
    )
    expanding_window = year_window("currency_code")

    def annualize(log_change: Column, days: Column) -> Column:
        return DAYS_PER_YEAR * log_change / (days + _CALM_DAYS)

    drifts = {
        "drift": annualize(col("rise"), col("days")),
        "long_drift": annualize(
            F.sum("rise").over(expanding_window), F.sum("days").over(expanding_window)
        ),
    }
    clamped_columns = {
        name: clamp(name, -_MAX_LOG_CHANGE, _MAX_LOG_CHANGE) for name in _FEATURES
    }
    return yearly_stats.withColumns(drifts).withColumns(clamped_columns)


def _fit_log_odds(training_data: DataFrame) -> Column:
    """Fit the model and return its log-odds, using the smoothed base rate if a class is missing."""
    label = col("depreciated")
    n_positive, n_negative = training_data.agg(
        count_if(label), count_if(~label)
    ).first()
    if not (n_positive and n_negative):
        return log(lit((n_positive + 1) / (n_negative + 1)))
    examples = training_data.select(
        label.cast("double").alias("label"),
        array_to_vector(array(*_FEATURES)).alias("features"),
    )
    model = LogisticRegression(regParam=2 / (n_positive + n_negative), tol=1e-5).fit(
        examples
    )
    return linear_score(
        coefficient_array([model.intercept, *model.coefficients]), _FEATURES
    )
