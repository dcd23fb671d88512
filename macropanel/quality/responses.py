"""Response validation and outage detection for the FX and indicator services."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from macropanel.operators.grids import cross_join_distinct
from macropanel.operators.latest import latest
from macropanel.operators.ordering import with_preceding_count
from macropanel.operators.skew import repartition_small_input, detect_skewed_keys
from macropanel.settings import BASE_CURRENCY
from macropanel.sources import fx_service, indicator_service
from macropanel.sources.response_log import SERIES_KEY, build_response_log
from macropanel.sources.schemas import RESPONSE_ORDER, STATUS_OK
from macropanel.warehouse import series
from macropanel.warehouse.panel import Feeds


def validate_fx_responses(responses: DataFrame) -> DataFrame:
    """Validate each distinct FX response and flag the latest per currency."""
    return _validate_responses(
        responses, ["currency_code"], fx_service.assess_responses
    )


def validate_indicator_responses(responses: DataFrame) -> DataFrame:
    """Validate each distinct indicator response and flag the latest per series."""
    return _validate_responses(
        responses, ["wb_code", "indicator_code"], indicator_service.assess_responses
    )


def _validate_responses(
    responses: DataFrame,
    series_key: Sequence[str],
    assess: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Validate response bodies map-side, so only IDs and verdicts are shuffled."""
    verdicts = assess(repartition_small_input(responses)).drop("fetched_at", "status")
    latest_responses = latest(
        responses.select(*series_key, *RESPONSE_ORDER), series_key, RESPONSE_ORDER
    )
    latest_flags = latest_responses.select("response_id", lit(True).alias("is_latest"))
    return (
        verdicts.distinct()
        .join(latest_flags, "response_id", "left")
        .fillna({"is_latest": False})
    )


def refetch_list(feeds: Feeds) -> DataFrame:
    """Return the required series whose latest response is missing or invalid, with the `cause`.

    The base currency and currencies with overrides need no response and are excluded.
    """

    def count_countries_by(key: str) -> DataFrame:
        return feeds.registry.groupBy(key).agg(count("*").alias("n_countries"))

    currencies = count_countries_by("currency_code").filter(
        col("currency_code") != BASE_CURRENCY
    )
    currencies = currencies.join(feeds.overrides, "currency_code", "left_anti")
    fx_verdicts = fx_service.assess_responses(
        series.latest_fx_responses(feeds.fx_responses)
    )

    catalogue = series.stored_catalogue(feeds.catalogue)
    indicator_series = cross_join_distinct(
        count_countries_by("wb_code"), catalogue, "indicator_code"
    )
    latest_responses = series.latest_indicator_responses(
        feeds.indicator_responses, catalogue
    )
    indicator_verdicts = indicator_service.assess_responses(latest_responses)

    log = build_response_log(
        currencies.join(fx_verdicts, "currency_code", "left"),
        indicator_series.join(
            indicator_verdicts, ["wb_code", "indicator_code"], "left"
        ),
    )
    return log.filter(~col("verdict").eqNullSafe("accepted")).select(
        *SERIES_KEY,
        coalesce("verdict", lit("no_response")).alias("cause"),
        col("status").alias("last_status"),
        col("fetched_at").alias("last_fetched_at"),
        "n_countries",
    )


def find_outages(log: DataFrame) -> DataFrame:
    """Find runs of consecutive failed requests per series, with their recovery times.

    This is a gaps-and-islands grouping: the failures in a run and the success that ends it share
    the same count of preceding successes, so that count serves as the grouping key.
    """
    is_success = col("ok")
    attempts = log.select(
        *SERIES_KEY, *RESPONSE_ORDER, col("status").eqNullSafe(STATUS_OK).alias("ok")
    )
    runs = with_preceding_count(
        attempts.distinct(),
        keys=SERIES_KEY,
        order=RESPONSE_ORDER,
        condition=is_success,
        name="run_no",
        crowded=detect_skewed_keys(log, SERIES_KEY),
    )
    failed_at = when(~is_success, col("fetched_at"))
    summary = runs.groupBy(*SERIES_KEY, "run_no").agg(
        min_by("response_id", struct(*RESPONSE_ORDER)).alias("first_response_id"),
        F.min(failed_at).alias("started_at"),
        F.max(failed_at).alias("last_failed_at"),
        count(failed_at).alias("n_failures"),
        F.max(when(is_success, col("fetched_at"))).alias("recovered_at"),
    )
    return summary.filter(col("n_failures") > 0).select(
        "feed",
        "first_response_id",
        "series_code",
        "indicator_code",
        "started_at",
        "last_failed_at",
        "n_failures",
        "recovered_at",
    )
