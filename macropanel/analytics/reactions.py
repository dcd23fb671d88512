"""Exchange rate reactions to indicator releases, based on point-in-time quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    make_dt_interval,
    struct,
    when,
)

from macropanel.functions.dates import iso_date
from macropanel.functions.numbers import is_finite, is_positive, percent_change
from macropanel.operators.as_of import as_of_join_max
from macropanel.operators.skew import salted_join
from macropanel.session import materialize
from macropanel.settings import STORED_INDICATORS


def compute_release_reactions(
    releases: DataFrame, registry: DataFrame, quotes: DataFrame, hours: int = 168
) -> DataFrame:
    """Return quotes as of each growth or inflation release and `hours` later, per registry entry.

    The as-of quote is the latest valid quote for the most recent rate date published by that time,
    with no staleness limit. `change_pct` is null unless the rate date has advanced.
    """
    valid_releases = releases.filter(
        col("indicator").isin(*STORED_INDICATORS)
        & col("year").isNotNull()
        & is_finite("value")
    )
    entries = registry.select("wb_code", "ordinal", "currency_code")
    deduped = valid_releases.distinct()
    currency_releases = materialize(
        salted_join(
            deduped,
            entries,
            ["wb_code"],
            "inner",
            spread_by="obs_id",
            census=valid_releases,
        )
    )
    published_at = col("published_at")
    as_of_times = {
        "before": published_at,
        "after": published_at + make_dt_interval(hours=lit(hours)),
    }

    valid_quotes = quotes.filter(is_positive("fx_rate")).withColumn(
        "rate_date", iso_date("obs_date")
    )
    events = valid_quotes.dropna(subset="rate_date").select(
        "quote_id",
        published_at.alias("moment"),
        "currency_code",
        "rate_date",
        "fx_rate",
    )
    quote = struct("rate_date", "moment", "quote_id", "fx_rate")
    join_keys = ["currency_code", "published_at"]
    release_keys = currency_releases.select(*join_keys).distinct()
    probes = release_keys.withColumn("moment", explode(array(*as_of_times.values())))
    currencies = quotes.select("currency_code").union(
        currency_releases.select("currency_code")
    )
    as_of_quotes = as_of_join_max(
        events, probes, "currency_code", quote, census=currencies
    )

    def get_field_as_of(label: str, field: str) -> Column:
        return F.max(when(col("moment") == as_of_times[label], col("value")[field]))

    quote_pairs = as_of_quotes.groupBy(*join_keys).agg(
        get_field_as_of("before", "rate_date").alias("date_before"),
        get_field_as_of("before", "fx_rate").alias("rate_before"),
        get_field_as_of("after", "rate_date").alias("date_after"),
        get_field_as_of("after", "fx_rate").alias("rate_after"),
    )
    has_newer_date = col("date_after") > col("date_before")
    return salted_join(
        currency_releases, quote_pairs, join_keys, "left", spread_by="obs_id"
    ).select(
        *(
            "obs_id",
            "ordinal",
            "indicator",
            "year",
            "value",
            "published_at",
            "currency_code",
        ),
        *("date_before", "rate_before", "date_after", "rate_after"),
        when(has_newer_date, percent_change("rate_after", "rate_before")).alias(
            "change_pct"
        ),
    )
