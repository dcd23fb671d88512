"""Table definitions for the inputs and the star schema.

The five log tables are keyed by ID but may contain duplicates; rows with the same ID are identical.
Timestamps are UTC, stored without a time zone.
"""

from macropanel.sources.tables import Table, by_bucket, by_day

MEASURES = ("fx_rate", "gdp_growth_pct", "inflation_rate_pct")

# Sort columns for picking the latest record in each log: highest timestamp, then highest ID.
RESPONSE_ORDER = ("fetched_at", "response_id")
QUOTE_ORDER = ("published_at", "quote_id")
RELEASE_ORDER = ("published_at", "obs_id")
STAGING_ORDER = ("staged_at", "row_id")

# Bodies are only parsed for this HTTP status. The status is null after a timeout.
STATUS_OK = 200

REGISTRY = Table(
    "registry",
    {
        "ordinal": "bigint",
        "country_name": "string",
        "region": "string",
        "currency_code": "string",
        "wb_code": "string",
    },
    key=("ordinal",),
)

INDICATORS = Table(
    "indicators",
    {"indicator_code": "string", "indicator": "string"},
    key=("indicator_code",),
)

FX_OVERRIDES = Table(
    "fx_overrides",
    {"currency_code": "string", "year": "int", "fx_rate": "double"},
    key=("currency_code", "year"),
)

FX_RESPONSES = Table(
    "fx_responses",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "currency_code": "string",
        "status": "int",
        "body": "string",
    },
    key=("response_id",),
    partition=by_day("fetched_at"),
)

INDICATOR_RESPONSES = Table(
    "indicator_responses",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "wb_code": "string",
        "indicator_code": "string",
        "status": "int",
        "body": "string",
    },
    key=("response_id",),
    partition=by_day("fetched_at"),
)

FX_DAILY = Table(
    "fx_daily",
    {
        "quote_id": "bigint",
        "published_at": "timestamp_ntz",
        "currency_code": "string",
        "obs_date": "string",
        "fx_rate": "double",
    },
    key=("quote_id",),
)

INDICATOR_OBS = Table(
    "indicator_obs",
    {
        "obs_id": "bigint",
        "published_at": "timestamp_ntz",
        "wb_code": "string",
        "indicator": "string",
        "year": "int",
        "value": "double",
    },
    key=("obs_id",),
)

STAGED_PANEL = Table(
    "staged_panel",
    {
        "row_id": "bigint",
        "staged_at": "timestamp_ntz",
        "wb_code": "string",
        "country_name": "string",
        "year": "int",
        "fx_rate": "double",
        "gdp": "double",
        "inflation": "double",
        "fx_source": "string",
    },
    key=("row_id",),
)

DIM_COUNTRIES = Table(
    "dim_countries",
    {
        "country_key": "bigint",
        "country_name": "string",
        "currency_code": "string",
        "region": "string",
    },
    key=("country_key",),
)

DIM_TIME = Table("dim_time", {"time_key": "bigint", "year": "int"}, key=("time_key",))

FACTS = Table(
    "fact_macro_indicators",
    {
        "country_key": "bigint",
        "time_key": "bigint",
        **dict.fromkeys(MEASURES, "double"),
    },
    key=("country_key", "time_key"),
    partition=by_bucket("country_key"),
)

REPORT = Table(
    "yoy_report",
    {
        "country": "string",
        "year": "int",
        "fx_rate": "double",
        "fx_net_change": "double",
        "fx_yoy_volatility_pct": "double",
        "gdp_growth_pct": "double",
        "inflation_rate_pct": "double",
    },
)
