"""Test approximate FX aggregates and models against exact results or known synthetic patterns."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from macropanel.analytics.daily import get_daily_rates
from macropanel.models import anchors, depreciation, regimes, volatility
from macropanel.plans import currencies
from macropanel.sources.inputs import read_table
from macropanel.sources.schemas import FX_DAILY
from tests.support import assert_same_rows, make_df, run_sql, run_named_sql, tuples

FIRST_DAY = date(2020, 1, 1)


@pytest.fixture(params=["generated", "odd"])
def folder(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def make_daily_rates(spark, **log_returns: np.ndarray):
    """Build daily rates for each currency, starting at 1 and applying the given log returns."""
    rows = [
        (n, datetime(2026, 1, 1), code, str(FIRST_DAY + timedelta(days=n)), float(rate))
        for code, returns in log_returns.items()
        for n, rate in enumerate(np.exp(np.cumsum([0, *returns])))
    ]
    return get_daily_rates(make_df(spark, FX_DAILY, rows))


def test_approx_return_quantiles_are_within_rank_error_bound(spark, folder):
    daily_returns = run_named_sql(folder, "daily_moves").dropna(subset="change_pct")
    returns_by_year = daily_returns.groupby("year")["change_pct"]
    result = tuples(currencies.approx_fx_move_quantiles(spark, folder))
    assert [row[:2] for row in result] == [
        (y, p) for y in returns_by_year.groups for p in (1, 5, 50, 95, 99)
    ]
    for year, percentile, n_returns, estimate in result:
        values = returns_by_year.get_group(year)
        assert n_returns == len(values)
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n_returns + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n_returns - 1


def test_approx_feed_coverage_is_close_to_exact_counts(spark, folder):
    exact_counts = run_sql(
        folder,
        """
        SELECT period, count(*), count(DISTINCT currency_code),
               count(DISTINCT (currency_code, obs_date)) FILTER (obs_date IS NOT NULL)
        FROM (
          SELECT *, strftime(published_at, '%Y-%m') AS month,
                 unnest([month, left(month, 4), 'all']) AS period
          FROM fx_daily
        )
        GROUP BY period ORDER BY period
        """,
    )
    result = tuples(currencies.approx_feed_coverage(spark, folder))
    for row, expected in zip(
        result, exact_counts.to_pandas().itertuples(index=False), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)


def reference_garch(returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray):
    mean_square = np.mean(returns**2)
    variance = np.full(len(alpha), mean_square)
    log_likelihood = 0.0
    for log_return in returns:
        log_likelihood -= 0.5 * (np.log(variance) + log_return**2 / variance)
        variance = (
            mean_square * (1 - alpha - beta) + alpha * log_return**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, folder):
    returns = (
        run_named_sql(folder, "daily_moves")
        .dropna(subset="log_move")
        .sort_values("rate_date")
    )
    series = {
        code: 100 * group["log_move"].to_numpy()
        for code, group in returns.groupby("currency_code")
    }
    grid = [
        (alpha / 20, beta / 20) for alpha in range(20) for beta in range(20 - alpha)
    ]

    fits = currencies.fx_volatility_model(spark, folder).collect()
    assert {fit[0] for fit in fits} == {
        c for c, r in series.items() if len(r) >= 250 and r.any()
    }
    for (
        code,
        n_returns,
        mean_square,
        alpha,
        beta,
        log_likelihood,
        next_volatility,
    ) in fits:
        log_likelihoods, forecasts = reference_garch(
            series[code], *np.array([(alpha, beta), *grid]).T
        )
        assert min(alpha, beta) >= 0 and alpha + beta < 1
        assert (n_returns, mean_square) == pytest.approx(
            (len(series[code]), np.mean(series[code] ** 2))
        )
        assert (log_likelihood, next_volatility) == pytest.approx(
            (log_likelihoods[0], forecasts[0]), rel=1e-9
        )
        assert log_likelihood >= log_likelihoods.max() - 1e-6


def test_garch_fit_skips_constant_and_short_series(spark):
    daily_df = make_daily_rates(
        spark, FLAT=np.zeros(300), SHORT=np.full(249, 0.01), ONE=np.eye(250)[3]
    )
    assert [
        fit["currency_code"] for fit in volatility.fit_garch(daily_df).collect()
    ] == ["ONE"]


def test_depreciation_risk_has_high_auc_on_holdout_years(spark, data_root):
    predictions = (
        currencies.depreciation_risk(spark, str(data_root / "sf0.1"))
        .toPandas()
        .dropna()
    )
    is_positive = predictions["depreciated"].astype(bool)
    u_statistic = (
        predictions["probability"].rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    assert u_statistic / (is_positive.sum() * (~is_positive).sum()) > 0.8
    assert predictions["probability"].mean() == pytest.approx(
        is_positive.mean(), abs=0.05
    )


def test_depreciation_risk_scores_all_eligible_currencies_without_leakage(
    spark, folder
):
    daily_df = get_daily_rates(read_table(spark, folder, FX_DAILY))
    full_result, truncated_result = (
        depreciation.predict_depreciation_risk(df, range(2025, 2026)).toArrow()
        for df in (daily_df, daily_df.where(F.year("rate_date") < 2025))
    )
    assert_same_rows(
        full_result.drop("depreciated"), truncated_result.drop("depreciated")
    )
    assert full_result["probability"].to_pandas().between(0, 1).all()

    means = run_named_sql(folder, "yearly_rates").pivot(
        index="currency_code", columns="year", values="mean_rate"
    )
    ratios = (means[2025] / means[2024])[means[2024].notna()].round(9)
    expected = {
        code: None if pd.isna(ratio) else ratio > 1.1 for code, ratio in ratios.items()
    }
    assert (
        dict(
            zip(
                full_result["currency_code"].to_pylist(),
                full_result["depreciated"].to_pylist(),
            )
        )
        == expected
    )


def test_detects_injected_regime_breaks_without_false_positives(spark):
    rng = np.random.default_rng(0)

    def sample_returns(
        daily_volatility: float = 0.004, drift: float = 0.0
    ) -> np.ndarray:
        return rng.normal(drift, daily_volatility, 500)

    peg = np.zeros(500)
    scenarios = {
        "peg_broken": (peg, sample_returns()),
        "peg_adopted": (sample_returns(), peg),
        "devaluation": (peg, [0.4, *peg]),
        "devaluation on the last day": (peg, [0.4]),
        "revaluation": (sample_returns(), [-0.2, *sample_returns()]),
        "slide_start": (sample_returns(), sample_returns(drift=0.002)),
        "slide_end": (sample_returns(drift=0.002), sample_returns()),
        "rally_start": (sample_returns(), sample_returns(drift=-0.002)),
        "turbulence": (sample_returns(), sample_returns(0.016)),
        "calm": (sample_returns(0.016), sample_returns()),
        "steady float": (sample_returns(), sample_returns()),
        "steady slide": (sample_returns(drift=0.002), sample_returns(drift=0.002)),
        "steady peg": (peg, peg),
        "steady but for a slipped decimal": (
            sample_returns(),
            [np.log(10), -np.log(10), *sample_returns()],
        ),
        "steady but for one bad quote": (peg, [0.3, -0.3, *peg]),
        "steady with too few quotes": ([0.5], [0.0]),
    }
    daily_df = make_daily_rates(
        spark,
        **{code: np.concatenate(segments) for code, segments in scenarios.items()},
    )
    breaks = regimes.detect_regime_breaks(daily_df).collect()
    expected = sorted(
        (code, code.split()[0]) for code in scenarios if not code.startswith("steady")
    )
    assert sorted((row["currency_code"], row["kind"]) for row in breaks) == expected
    assert all(abs((row["break_date"] - FIRST_DAY).days - 501) <= 45 for row in breaks)


def test_regime_breaks_fall_on_quoted_days_and_are_rare(spark, folder):
    breaks = currencies.fx_regime_breaks(spark, folder).toPandas()
    daily_returns = run_named_sql(folder, "daily_moves").rename(
        columns={"rate_date": "break_date"}
    )
    matched = breaks.merge(
        daily_returns, on=["currency_code", "break_date"], validate="one_to_one"
    )
    assert len(matched) == len(breaks) < len(daily_returns) / 100
    jumps = matched.dropna(subset="jump_pct")
    np.testing.assert_allclose(jumps["jump_pct"], jumps["change_pct"])


def test_anchor_links_identify_tracking_and_decoupled_currencies(spark):
    rng = np.random.default_rng(0)
    n_days, decoupling_day = (
        date(year, 1, 1).toordinal() - FIRST_DAY.toordinal() for year in (2024, 2023)
    )

    def sample_returns() -> np.ndarray:
        return rng.normal(0, 0.005, n_days - 1)

    def sample_noise() -> np.ndarray:
        return np.diff(rng.normal(0, 0.001, n_days))

    anchor_returns = sample_returns()
    daily_df = make_daily_rates(
        spark,
        ANCHOR=anchor_returns,
        LOYAL=anchor_returns + sample_noise(),
        LEAVER=np.concatenate(
            [anchor_returns[:decoupling_day], sample_returns()[decoupling_day:]]
        )
        + sample_noise(),
        PEG=np.zeros(n_days - 1),
        TWIN_PEG=np.zeros(n_days - 1),
        **{f"FREE{index}": sample_returns() for index in range(10)},
    )
    in_gap = (col("currency_code") == "FREE0") & (
        trunc("rate_date", "month") == "2021-06-01"
    )
    links = anchors.detect_anchor_links(daily_df.where(~in_gap)).collect()
    bloc = {"ANCHOR", "LOYAL", "LEAVER"}
    expected = {
        row[:2]: "pegged" if "PEG" in row[0] else "independent" for row in links
    }
    expected |= {
        (code, year): "following" for code in bloc for year in (2021, 2022, 2023)
    }
    expected |= {("LEAVER", 2023): "left", ("FREE0", 2021): "incomplete"}
    assert len(links) == 15 * 4
    assert {row[:2]: row["status"] for row in links} == expected
    linked = [row for row in links if row["status"] in ("following", "left")]
    assert all(row["partner_code"] in bloc - {row["currency_code"]} for row in linked)
