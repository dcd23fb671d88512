"""Extract yearly FX rate and indicator series.

Series are passed between steps in packed form: one row with a year-to-value map. Joining to the
countries then shuffles one row per country, and aligning the three series needs no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    max_by,
    sequence,
    size,
    when,
)

from macropanel.functions.numbers import nan_to_null
from macropanel.functions.series import collect_year_map
from macropanel.operators.latest import latest, deduplicate
from macropanel.operators.skew import broadcast_if_small
from macropanel.settings import DEFAULT_SETTINGS, STORED_INDICATORS, LoadSettings
from macropanel.sources import fx_service, indicator_service
from macropanel.sources.schemas import RESPONSE_ORDER

FX_SERIES_KEY = ("currency_code",)
INDICATOR_SERIES_KEY = ("wb_code", "indicator")


def pack_rates(yearly_rates: DataFrame) -> DataFrame:
    """Aggregate `year` and `fx_rate` into one `rates` map per `currency_code`."""
    return yearly_rates.groupBy("currency_code").agg(
        collect_year_map(nan_to_null("fx_rate")).alias("rates")
    )


def unpack_rates(series: DataFrame) -> DataFrame:
    """Explode rate maps into one row per currency and year."""
    return series.select(
        "currency_code", explode("rates").alias("year", "fx_rate"), "fx_source"
    )


def latest_response_ids(responses: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest `response_id` per series, valid or not, without reading response bodies."""
    return latest(
        responses.select(*key_columns, *RESPONSE_ORDER), key_columns, RESPONSE_ORDER
    ).drop("fetched_at")


def latest_fx_responses(
    responses: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Return the latest response for each currency not in `overrides`, even if it is invalid."""
    latest_ids = latest_response_ids(responses, FX_SERIES_KEY)
    if overrides is not None:
        latest_ids = latest_ids.join(overrides, "currency_code", "left_anti")
    return _select_responses_by_id(responses, latest_ids, FX_SERIES_KEY)


def response_rates(responses: DataFrame) -> DataFrame:
    """Return a `rates` map of yearly means per FX response, null for rejected responses."""
    quotes = fx_service.parse_quotes(responses, keep_rejected=True)
    return _pack_by_response(
        quotes, FX_SERIES_KEY, nan_to_null(avg("fx_rate")), "rates"
    )


def last_good_rates(responses: DataFrame) -> DataFrame:
    """Return the rate map from each currency's latest accepted response.

    All responses are parsed map-side, so only their yearly means are shuffled.
    """
    return latest(
        response_rates(responses).dropna(subset="rates"), FX_SERIES_KEY, RESPONSE_ORDER
    )


def with_overrides(feed_rates: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply overrides and set `fx_source`. Any override replaces the currency's entire rate map."""
    override_rates = pack_rates(overrides).withColumnRenamed("rates", "manual")
    valid_rates = feed_rates.dropna(subset="rates")
    return valid_rates.join(override_rates, "currency_code", "full").select(
        "currency_code",
        coalesce("manual", "rates").alias("rates"),
        when(col("manual").isNotNull(), "override")
        .otherwise("feed")
        .alias("fx_source"),
    )


def with_fallback(
    df: DataFrame, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill null `rates` maps with the fallback rate for every year in the load range."""
    years = sequence(lit(settings.first_year), lit(settings.last_year))
    fallback_rates = map_from_arrays(
        years, array_repeat(lit(settings.fallback_rate), size(years))
    )
    return df.withColumns(
        {
            "rates": coalesce("rates", fallback_rates),
            "fx_source": coalesce("fx_source", lit("fallback")),
        }
    )


def extract_rates(responses: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return a rate map for each currency with overrides or a valid latest response."""
    return with_overrides(
        response_rates(latest_fx_responses(responses, overrides)), overrides
    )


def registry_rates(
    registry: DataFrame, rates: DataFrame, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per registry currency and year in its series, including fallback rates."""
    currencies = registry.select("currency_code").distinct()
    return unpack_rates(
        with_fallback(currencies.join(rates, "currency_code", "left"), settings)
    )


def with_indicator_name(
    responses: DataFrame, catalogue: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up `indicator`. The catalogue is small and manually maintained, so it is broadcast."""
    return responses.join(broadcast(catalogue), "indicator_code", how)


def latest_indicator_responses(responses: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the latest response per country and catalogued indicator, with the indicator name."""
    latest_ids = latest_response_ids(responses, ("wb_code", "indicator_code"))
    return _select_responses_by_id(
        with_indicator_name(responses, catalogue), latest_ids, INDICATOR_SERIES_KEY
    )


def indicator_values(responses: DataFrame) -> DataFrame:
    """Return one `value` per series and year. Expects one response per series."""
    items = indicator_service.parse_values(responses)
    return items.groupBy(*INDICATOR_SERIES_KEY, "year").agg(
        _last_listed_value().alias("value")
    )


def response_figures(responses: DataFrame) -> DataFrame:
    """Return a `figures` map of yearly values per indicator response, null for rejected ones."""
    items = indicator_service.parse_values(responses, keep_rejected=True)
    return _pack_by_response(
        items, INDICATOR_SERIES_KEY, _last_listed_value(), "figures"
    )


def stored_catalogue(catalogue: DataFrame) -> DataFrame:
    """Filter the catalogue to the indicators stored in the warehouse."""
    return catalogue.filter(col("indicator").isin(*STORED_INDICATORS))


def pack_indicators(values: DataFrame) -> DataFrame:
    """Aggregate yearly values into one row per `wb_code` with `gdp` and `inflation` maps."""
    map_columns = (
        collect_year_map("value", col("indicator") == name).alias(name)
        for name in STORED_INDICATORS
    )
    return values.groupBy("wb_code").agg(*map_columns)


def extract_indicators(responses: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return GDP growth and inflation maps for each `wb_code` with a valid latest response."""
    latest_responses = latest_indicator_responses(
        responses, stored_catalogue(catalogue)
    )
    return pack_indicators(indicator_values(latest_responses))


def _select_responses_by_id(
    responses: DataFrame, selected_ids: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the selected responses, deduplicated. Broadcast IDs filter out the rest map-side."""
    ids = broadcast_if_small(selected_ids.select("response_id"))
    return deduplicate(responses.join(ids, "response_id", "left_semi"), key_columns)


def _last_listed_value() -> Column:
    """Return the value with the highest `item_no`, to resolve duplicate items for a year."""
    return max_by("value", "item_no")


def _pack_by_response(
    df: DataFrame, key_columns: Sequence[str], yearly_agg: Column, output_column: str
) -> DataFrame:
    group_columns = [*key_columns, *RESPONSE_ORDER]
    yearly_values = df.groupBy(*group_columns, "year").agg(yearly_agg.alias("yearly"))
    year_map = when(
        count("year") > 0, collect_year_map("yearly", only=col("year").isNotNull())
    )
    return yearly_values.groupBy(group_columns).agg(year_map.alias(output_column))
