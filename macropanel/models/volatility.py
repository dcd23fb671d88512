"""Per-currency GARCH(1, 1) model of log returns, with variance targeting."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    struct,
)

from macropanel.analytics.daily import with_log_returns

_FIT_COLUMNS = ("alpha", "beta", "log_likelihood", "next_volatility")


def fit_garch(daily: DataFrame, min_returns: int = 250) -> DataFrame:
    """Return the fitted parameters and one-step-ahead volatility, in percent, per currency.

    Currencies with fewer than `min_returns` returns are skipped. The recursion is sequential, so
    each currency's returns (at most one per day) are collected into an array for NumPy.
    """

    @pandas_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit_udf(squares: pd.Series, mean_square: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_fit_series, squares, mean_square), columns=_FIT_COLUMNS
        )

    returns = with_log_returns(daily).where(col("span").isNotNull())
    series = (
        returns.withColumn("square", F.pow(100 * col("move"), 2))
        .groupBy("currency_code")
        .agg(
            count("*").alias("n_moves"),
            avg("square").alias("mean_square"),
            sort_array(collect_list(struct("rate_date", "square"))).square.alias(
                "squares"
            ),
        )
        .where((col("n_moves") >= min_returns) & (col("mean_square") > 0))
    )
    fitted = series.withColumn("fit", fit_udf("squares", "mean_square"))
    return fitted.select("currency_code", "n_moves", "mean_square", "fit.*")


def _fit_series(
    squares: np.ndarray, mean_square: float
) -> tuple[float, float, float, float]:
    """Fit one series by coarse-to-fine grid search. The likelihood can have several local maxima,
    so scan the full range in steps of 0.05, then refine the best result in steps of 0.01.
    """
    coarse_grid = np.arange(0, 100, 5)
    alpha, beta, *_ = _grid_search(squares, mean_square, coarse_grid, coarse_grid)
    offsets = np.arange(-4, 5)
    alpha, beta, *fit_stats = _grid_search(
        squares, mean_square, alpha + offsets, beta + offsets
    )
    return alpha / 100, beta / 100, *fit_stats


def _grid_search(
    squares: np.ndarray, mean_square: float, alphas: np.ndarray, betas: np.ndarray
) -> tuple[int, int, float, float]:
    """Return the best stationary parameters, in hundredths, with their log-likelihood and forecast.

    The conditional variance is the long-run variance plus alpha times a sum of past shocks
    discounted by beta. That sum is computed once per beta, by a prefix scan with a doubling stride.
    """
    alphas = alphas[alphas >= 0]
    betas = betas[(betas >= 0) & (betas < 100)]
    shocks = np.tile(np.append(0.0, squares - mean_square), (len(betas), 1))
    stride = 1
    while stride < len(squares):
        shocks[:, stride:] += (betas[:, None] / 100) ** stride * shocks[:, :-stride]
        stride *= 2

    candidates = []
    for beta, discounted_shocks in zip(betas, shocks):
        valid_alphas = alphas[alphas + beta < 100]
        if len(valid_alphas):
            variances = mean_square + np.outer(valid_alphas / 100, discounted_shocks)
            in_sample = variances[:, :-1]
            log_likelihoods = -0.5 * (np.log(in_sample) + squares / in_sample).sum(
                axis=1
            )
            best = log_likelihoods.argmax()
            candidates.append(
                (
                    valid_alphas[best],
                    beta,
                    log_likelihoods[best],
                    np.sqrt(variances[best, -1]),
                )
            )
    return max(candidates, key=lambda candidate: candidate[2])
