"""Parse and validate FX service responses: `{"rates": {"2024-05-09": {"EUR": 0.93}, ...}}`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from macropanel.functions.dates import year_from_date_text
from macropanel.functions.strict_json import (
    is_missing,
    is_number,
    let,
    parse_object,
    parse_variant,
)
from macropanel.sources.schemas import STATUS_OK

BODY_SCHEMA = "rates map<string, map<string, double>>"

# Nearly all bodies match the schema. The rest are reparsed as variants, which takes three times
# as long but identifies the error and whether it affects the requested currency.
_CURRENCY_QUOTE_SQL = "quotes[currency_code]"
_LENIENT_RATES_SQL = f"""transform_values(
    try_variant_get(loose, '$.rates', 'map<string, map<string, variant>>'),
    (day, quotes) -> CASE
        WHEN quotes IS NOT NULL AND ({is_missing(_CURRENCY_QUOTE_SQL)} OR {is_number(_CURRENCY_QUOTE_SQL)})
        THEN map(currency_code, try_cast({_CURRENCY_QUOTE_SQL} AS double))
    END
)"""

_VALIDATION_SQL = f"""CASE
    WHEN status IS DISTINCT FROM {STATUS_OK} THEN 'bad_status'
    WHEN typed IS NULL AND loose IS NULL THEN 'bad_json'
    WHEN days IS NULL OR size(days) = 0 THEN 'no_rates'
    WHEN exists(map_keys(days), day -> try_cast(substring_index(day, '-', 1) AS int) IS NULL)
        THEN 'bad_year'
    WHEN exists(map_values(days), quotes -> quotes IS NULL) THEN 'bad_quote'
    ELSE 'accepted'
END"""


def assess_responses(responses: DataFrame) -> DataFrame:
    """Validate responses, adding a `verdict` plus `n_dates` and `n_quotes` for accepted ones."""
    n_quotes_sql = (
        f"size(filter(map_values(days), quotes -> {_CURRENCY_QUOTE_SQL} IS NOT NULL))"
    )
    summary_sql = _parsed_body_sql(f"""struct(
        verdict AS verdict,
        if(verdict = 'accepted', size(days), NULL) AS n_dates,
        if(verdict = 'accepted', {n_quotes_sql}, NULL) AS n_quotes
    )""")
    return responses.selectExpr("* EXCEPT (body)", f"inline(array({summary_sql}))")


def parse_quotes(responses: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Explode accepted responses into one row per date, with `obs_date`, `year` and `fx_rate`.

    Dates missing the requested currency are kept with a null rate. One invalid date or quote
    rejects the whole response, which is dropped, or yields one row of nulls with `keep_rejected`.
    """
    accepted_sql = _parsed_body_sql("if(verdict = 'accepted', days, NULL)")
    explode_sql = f"{'explode_outer' if keep_rejected else 'explode'}({accepted_sql})"
    df = responses.selectExpr(
        "* EXCEPT (status, body)", f"{explode_sql} AS (obs_date, quotes)"
    )
    columns = {
        "year": year_from_date_text("obs_date"),
        "fx_rate": expr(_CURRENCY_QUOTE_SQL),
    }
    return df.withColumns(columns).drop("quotes")


def parse_quote_maps(responses: DataFrame) -> DataFrame:
    """Return accepted responses with a `quotes` map from date string to their currency's rate."""
    rates_sql = f"transform_values(days, (day, quotes) -> {_CURRENCY_QUOTE_SQL})"
    non_null_rates_sql = (
        f"array(map_filter({rates_sql}, (day, rate) -> rate IS NOT NULL))"
    )
    accepted_sql = _parsed_body_sql(
        f"if(verdict = 'accepted', {non_null_rates_sql}, NULL)"
    )
    return responses.selectExpr(
        "* EXCEPT (status, body)", f"explode({accepted_sql}) AS quotes"
    )


def _parsed_body_sql(result_sql: str) -> str:
    """Bind the body's `verdict` and `days` map for `result_sql`. Malformed days map to null."""
    return let(
        result_sql,
        typed=f"if(status = {STATUS_OK}, {parse_object('body', BODY_SCHEMA)}, NULL)",
        loose=f"if(status = {STATUS_OK} AND typed IS NULL, {parse_variant('body')}, NULL)",
        days=f"coalesce(typed.rates, {_LENIENT_RATES_SQL})",
        verdict=_VALIDATION_SQL,
    )
