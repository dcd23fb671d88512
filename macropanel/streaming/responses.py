"""Streaming jobs over ingested responses: feed health metrics and the continuous warehouse load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    octet_length,
    zeroifnull,
)

from macropanel.session import materialize
from macropanel.settings import DEFAULT_SETTINGS, LoadSettings
from macropanel.sources.response_log import build_response_log, split_log
from macropanel.sources.schemas import FACTS, RESPONSE_ORDER, STATUS_OK
from macropanel.sources.store import Store, Transaction
from macropanel.sources.tables import Table, by_bucket, by_day, by_month
from macropanel.streaming.runner import matching, newer_than, run_stream
from macropanel.warehouse import panel, series
from macropanel.warehouse.facts import incoming_facts
from macropanel.warehouse.load import initialise
from macropanel.warehouse.star import Star

FEED_HEALTH = Table(
    "feed_health",
    {
        "feed": "string",
        "fetch_date": "date",
        **dict.fromkeys(
            ("n_responses", "n_ok", "n_timeouts", "n_errors", "body_bytes"), "bigint"
        ),
    },
    key=("feed", "fetch_date"),
    partition=by_month("fetch_date"),
)

COUNTED_RESPONSES = Table(
    "counted_responses",
    {
        "fetch_date": "date",
        "feed": "string",
        "response_id": "bigint",
        "status": "int",
        "body_bytes": "int",
    },
    key=("fetch_date", "feed", "response_id"),
    partition=by_day("fetch_date"),
)

# The latest response per series as a year-to-value map, which is null for a rejected response.
_RESPONSE_COLUMNS = {"fetched_at": "timestamp_ntz", "response_id": "bigint"}
FX_SERIES = Table(
    "fx_series",
    {"currency_code": "string", **_RESPONSE_COLUMNS, "rates": "map<int, double>"},
    key=series.FX_SERIES_KEY,
    partition=by_bucket("currency_code"),
)
INDICATOR_SERIES = Table(
    "indicator_series",
    {
        "wb_code": "string",
        "indicator": "string",
        **_RESPONSE_COLUMNS,
        "figures": "map<int, double>",
    },
    key=series.INDICATOR_SERIES_KEY,
    partition=by_bucket("wb_code"),
)


def maintain_feed_health(
    fx_responses: DataFrame,
    indicator_responses: DataFrame,
    store: Store,
    interval: str | None = None,
) -> None:
    """Update `FEED_HEALTH` by recomputing the counts for the days affected by each batch.

    Duplicates must be detected however late they arrive, so no watermark could evict Spark state.
    Response IDs are tracked in a table instead. Bodies are reduced to their size before any shuffle.
    """
    responses = build_response_log(fx_responses, indicator_responses).select(
        "feed",
        "response_id",
        "status",
        col("fetched_at").cast("date").alias("fetch_date"),
        zeroifnull(octet_length("body")).alias("body_bytes"),
    )
    run_stream(responses, store, _recompute_daily_counts, interval)


def _recompute_daily_counts(transaction: Transaction, batch: DataFrame) -> None:
    upserted_df = transaction.upsert(COUNTED_RESPONSES, batch.distinct())
    responses = transaction.read(COUNTED_RESPONSES, beside=upserted_df)
    status = col("status")
    counts = responses.groupBy(*FEED_HEALTH.key).agg(
        count("*").alias("n_responses"),
        count_if(status == STATUS_OK).alias("n_ok"),
        count_if(status.isNull()).alias("n_timeouts"),
        count_if(status != STATUS_OK).alias("n_errors"),
        F.sum("body_bytes").alias("body_bytes"),
    )
    transaction.upsert(FEED_HEALTH, counts)


def maintain_warehouse(
    feeds: panel.Feeds,
    warehouse: Store,
    settings: LoadSettings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> None:
    """Initialise a warehouse and update its facts from the two response streams in `feeds`.

    Each batch parses only responses newer than the one stored for their series, then rebuilds the
    facts for the countries that use those series.
    """
    initialise(warehouse, feeds.registry, settings)

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        fx_updates, indicator_updates = _upsert_series(
            transaction, batch, feeds.catalogue
        )
        star = Star.of(transaction)
        entries, stale_facts = feeds.registry, star.facts
        rates = transaction.read(FX_SERIES)
        indicators = transaction.read(INDICATOR_SERIES)
        # The first batch is a full load, since overrides and fallbacks apply without a response.
        if transaction.batch_id is not None:
            entries = materialize(
                _affected_entries(entries, fx_updates, indicator_updates)
            )
            rates = matching(
                transaction.read(FX_SERIES, entries), entries, "currency_code"
            )
            indicators = matching(
                transaction.read(INDICATOR_SERIES, entries), entries, "wb_code"
            )
            countries = matching(star.countries, entries, "country_name")
            stale_facts = matching(
                transaction.read(FACTS, countries), countries, "country_key"
            )

        rates = series.with_overrides(rates, feeds.overrides)
        values = indicators.select("*", explode("figures").alias("year", "value"))
        joined_df = panel.attach_series(
            entries, rates, series.pack_indicators(values), settings
        )
        new_facts = incoming_facts(panel.align_years(joined_df), star, ["ordinal"])
        transaction.upsert(FACTS, new_facts, replacing=stale_facts)

    log_df = build_response_log(feeds.fx_responses, feeds.indicator_responses)
    run_stream(log_df, warehouse, apply_batch, interval)


def _upsert_series(
    transaction: Transaction, log_df: DataFrame, catalogue: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert and return the FX and indicator series that received a newer response."""
    fx, indicators = split_log(log_df)
    fx = newer_than(
        series.latest_fx_responses(fx), transaction, FX_SERIES, RESPONSE_ORDER
    )
    indicators = series.latest_indicator_responses(
        indicators, series.stored_catalogue(catalogue)
    )
    indicators = newer_than(indicators, transaction, INDICATOR_SERIES, RESPONSE_ORDER)
    return (
        transaction.upsert(FX_SERIES, series.response_rates(fx)),
        transaction.upsert(INDICATOR_SERIES, series.response_figures(indicators)),
    )


def _affected_entries(
    registry: DataFrame, fx_updates: DataFrame, indicator_updates: DataFrame
) -> DataFrame:
    """Return registry entries that use an updated series or share a country name with one that does.

    Entries with the same country name map to the same fact rows.
    """
    matched_entries = matching(registry, fx_updates, "currency_code").unionByName(
        matching(registry, indicator_updates, "wb_code")
    )
    return matching(registry, matched_entries, "country_name")
