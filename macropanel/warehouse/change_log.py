"""Change data capture over the archive of full-history FX rate responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    map_filter,
    map_zip_with,
    struct,
    when,
)

from macropanel.operators.ordering import with_lag
from macropanel.operators.skew import detect_skewed_keys
from macropanel.session import materialize
from macropanel.sources import fx_service
from macropanel.sources.schemas import RESPONSE_ORDER
from macropanel.sources.tables import Table

QUOTE_CHANGES = Table(
    "quote_changes",
    {
        "response_id": "bigint",
        "obs_date": "string",
        "currency_code": "string",
        "fetched_at": "timestamp_ntz",
        "action": "string",
        "old_rate": "double",
        "new_rate": "double",
    },
    key=("response_id", "obs_date"),
)


def quote_changes(responses: DataFrame) -> DataFrame:
    """Return the quotes `added`, `changed` or `removed` by each response.

    Expects deduplicated `responses`. Each accepted response is diffed against the previous accepted
    response for its currency, so replaying the changes up to it reproduces its quotes exactly.
    Responses are paired by ID and compared as maps, which avoids processing a whole currency in one
    task or exploding unchanged quotes into rows.
    """
    parsed = materialize(fx_service.parse_quote_maps(responses))
    metadata = parsed.drop("quotes")
    skewed_keys = detect_skewed_keys(parsed, ["currency_code"])
    pairs = with_lag(
        metadata,
        ["currency_code"],
        RESPONSE_ORDER,
        "response_id",
        "earlier",
        skewed_keys,
    )
    quote_maps = parsed.select("response_id", "quotes")
    previous_quotes = pairs.join(quote_maps.toDF("earlier", "old"), "earlier").select(
        "response_id", "old"
    )

    def pair_rates(_: Column, old: Column, new: Column) -> Column:
        return struct(old.alias("old_rate"), new.alias("new_rate"))

    rate_pairs = map_zip_with(coalesce("old", create_map()), "quotes", pair_rates)
    changed_rates = map_filter(
        rate_pairs, lambda _, pair: ~pair["old_rate"].eqNullSafe(pair["new_rate"])
    )
    changes = parsed.join(previous_quotes, "response_id", "left").select(
        *metadata.columns, explode(changed_rates).alias("obs_date", "rates")
    )
    action = (
        when(col("old_rate").isNull(), "added")
        .when(col("new_rate").isNull(), "removed")
        .otherwise("changed")
    )
    return QUOTE_CHANGES.conform(
        changes.select("*", "rates.*").withColumn("action", action)
    )
