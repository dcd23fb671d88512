"""Tests for response parsing and validation. All bodies, valid or malformed, are synthetic."""

from datetime import datetime

from macropanel.sources import fx_service, indicator_service
from macropanel.sources.schemas import FX_RESPONSES, INDICATOR_RESPONSES
from tests.support import make_df, tuples

NOON = datetime(2026, 11, 2, 12)

FX_VALIDATION_CASES = {
    '{"rates":{"2020-01-02":{"EUR":0.75},"2020-01-03":{},"2021":{"EUR":null}}}': (
        "accepted",
        3,
        1,
    ),
    '{"rates":{"2020-01-02":{"EUR":1e-5,"GBP":"n/a"},"2020-01-03":{"eur":2}}}': (
        "accepted",
        2,
        1,
    ),
    '{"_seal":"x","_damaged":1,"rates":{"04-03-2021":{"EUR":0}}}': ("accepted", 1, 1),
    None: ("bad_json", None, None),
    "": ("bad_json", None, None),
    "<html></html>": ("bad_json", None, None),
    '{"rates":{"2020-01-02":{"EUR":0.75}}': ("bad_json", None, None),
    '{"rates":{"2020-01-02":{"EUR":0.75}}} trailing': ("bad_json", None, None),
    '{"rates":{"2020-01-02":{"EUR":NaN}}}': ("bad_json", None, None),
    "null": ("no_rates", None, None),
    "7": ("no_rates", None, None),
    '""': ("no_rates", None, None),
    "{}": ("no_rates", None, None),
    '{"rates":{}}': ("no_rates", None, None),
    '{"rates":[]}': ("no_rates", None, None),
    '{"Rates":{"2020":{}}}': ("no_rates", None, None),
    '{"rates":"{\\"2020\\":{}}"}': ("no_rates", None, None),
    '[{"rates":{"2020":{"EUR":1}}}]': ("no_rates", None, None),
    '{"rates":{"2020":1,"latest":{"EUR":1}}}': ("bad_year", None, None),
    '{"rates":{"2020/01/02":{"EUR":1}}}': ("bad_year", None, None),
    '{"rates":{"2020":null}}': ("bad_quote", None, None),
    '{"rates":{"2020":[]}}': ("bad_quote", None, None),
    '{"rates":{"2020":""}}': ("bad_quote", None, None),
    '{"rates":{"2020":{"EUR":"1.5"}}}': ("bad_quote", None, None),
    '{"rates":{"2020":{"EUR":"NaN"}}}': ("bad_quote", None, None),
    '{"rates":{"2020":{"EUR":""}}}': ("bad_quote", None, None),
    '{"rates":{"2020":{"EUR":true}}}': ("bad_quote", None, None),
    '{"rates":{"2020":{"EUR":{"bid":1}},"2021":{"EUR":1}}}': ("bad_quote", None, None),
}

INDICATOR_VALIDATION_CASES = {
    '[{},[{"date":"2021","value":3},{"date":"2021","value":0}]]': ("accepted", 2),
    '[null,[{"date":"2020Q1","value":null},{"date":2020,"value":1e2}],7]': (
        "accepted",
        1,
    ),
    None: ("bad_json", None),
    '[{},[{"date":"2021","value":3}]': ("bad_json", None),
    '[{},[{"date":"2021","value":3}]]]': ("bad_json", None),
    "null": ("no_list", None),
    '{"page":1}': ("no_list", None),
    '[{"message":[]}]': ("no_list", None),
    "[{},null]": ("no_list", None),
    '[{},{"date":"2021","value":3}]': ("no_list", None),
    '[{},[{"date":"2021","value":3},null]]': ("no_list", None),
    '[{},[{"date":"2021","value":3},[]]]': ("no_list", None),
    "[{},[]]": ("no_values", None),
    '[{},[{},{"country":{"value":"Aldora"},"date":"2021"}]]': ("no_values", None),
    '[{},[{"date":"2021","value":"x"},{"date":"2020Q1","value":1}]]': (
        "bad_year",
        None,
    ),
    '[{},[{"value":1}]]': ("bad_year", None),
    '[{},[{"date":"2021","value":"3"}]]': ("bad_value", None),
    '[{},[{"date":"2021","value":false}]]': ("bad_value", None),
}


def fx_responses(spark, *bodies, status=200):
    return make_df(
        spark, FX_RESPONSES, [(i, NOON, "EUR", status, b) for i, b in enumerate(bodies)]
    )


def indicator_responses(spark, *bodies, status=200):
    rows = [(i, NOON, "ALD", "GDP", status, body) for i, body in enumerate(bodies)]
    return make_df(spark, INDICATOR_RESPONSES, rows)


def test_fx_validation_verdicts(spark):
    result_df = fx_service.assess_responses(fx_responses(spark, *FX_VALIDATION_CASES))
    rows = tuples(result_df.select("response_id", "verdict", "n_dates", "n_quotes"))
    assert (
        dict(zip(FX_VALIDATION_CASES, (row[1:] for row in rows))) == FX_VALIDATION_CASES
    )


def test_indicator_validation_verdicts(spark):
    result_df = indicator_service.assess_responses(
        indicator_responses(spark, *INDICATOR_VALIDATION_CASES)
    )
    rows = tuples(result_df.select("response_id", "verdict", "n_values"))
    assert (
        dict(zip(INDICATOR_VALIDATION_CASES, (row[1:] for row in rows)))
        == INDICATOR_VALIDATION_CASES
    )


def test_valid_body_with_bad_status_is_rejected(spark):
    for status in (None, 500):
        responses_df = fx_responses(
            spark, next(iter(FX_VALIDATION_CASES)), status=status
        )
        assert (
            fx_service.assess_responses(responses_df).first()["verdict"] == "bad_status"
        )
        assert fx_service.parse_quotes(responses_df).isEmpty()


def test_parse_quotes_returns_null_rate_when_currency_is_missing(spark):
    quotes_df = fx_service.parse_quotes(fx_responses(spark, *FX_VALIDATION_CASES))
    assert tuples(quotes_df.select("response_id", "obs_date", "year", "fx_rate")) == [
        (0, "2020-01-02", 2020, 0.75),
        (0, "2020-01-03", 2020, None),
        (0, "2021", 2021, None),
        (1, "2020-01-02", 2020, 1e-5),
        (1, "2020-01-03", 2020, None),
        (2, "04-03-2021", 4, 0.0),
    ]


def test_parse_values_preserves_array_positions(spark):
    values_df = indicator_service.parse_values(
        indicator_responses(spark, *INDICATOR_VALIDATION_CASES)
    )
    assert tuples(values_df.select("response_id", "item_no", "year", "value")) == [
        (0, 1, 2021, 3.0),
        (0, 2, 2021, 0.0),
        (1, 2, 2020, 100.0),
    ]
