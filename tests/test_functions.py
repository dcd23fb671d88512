import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, to_json

from macropanel.functions import dates, numbers, strict_json


def evaluate(spark, values: list, expression: Column) -> list:
    df = spark.createDataFrame(pa.table({"x": values}))
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


def test_number_cleaning(spark):
    values = [2.0, 0.0, -1.0, math.inf, -math.inf, math.nan, None]
    assert evaluate(spark, values, numbers.nan_to_null("x")) == [
        *values[:5],
        None,
        None,
    ]
    assert evaluate(spark, values, numbers.finite("x")) == [2.0, 0.0, -1.0] + [None] * 4
    assert evaluate(spark, values, numbers.positive_or_null("x")) == [2.0] + [None] * 6


def test_percent_change_from_zero_is_null(spark):
    change = numbers.percent_change(lit(5.0), "x")
    assert evaluate(spark, [4.0, 0.0, -0.0, None], change) == [25.0, None, None, None]


def test_array_median(spark):
    arrays = [[1.0], [1.0, 2.0], [1.0, 2.0, 9.0], [], None]
    assert evaluate(spark, arrays, numbers.array_median("x")) == [
        1.0,
        1.5,
        2.0,
        None,
        None,
    ]


DATE_TEXTS = {
    "2024-02-29": (2024, True),
    "2021-02-30": (2021, False),
    "2021-3-4": (2021, False),
    "2021-03-04T00:00:00": (2021, False),
    "2021-03-04\n": (2021, False),
    "2021": (2021, False),
    "04-03-2021": (4, False),
    "0000-01-01": (0, False),
    "2021/03/04": (None, False),
    "-2021-03-04": (None, False),
    "99999999999-01-01": (None, False),
    "": (None, False),
    None: (None, False),
}


def test_year_parsing_is_lenient_and_date_parsing_is_strict(spark):
    years = evaluate(spark, list(DATE_TEXTS), dates.year_from_date_text("x"))
    is_valid_date = evaluate(spark, list(DATE_TEXTS), dates.iso_date("x").isNotNull())
    assert dict(zip(DATE_TEXTS, zip(years, is_valid_date))) == DATE_TEXTS


# Synthetic examples of malformed JSON that Spark's built-in parsers would accept.
INVALID_JSON = [
    '{"a":1} x',
    '{"a":1}{}',
    '{"a":1}]',
    '{"a":1}]}',
    '{"a":1},{"a":2}',
    "{'a':1}",
    '{"a":NaN}',
    " ",
]


def test_strict_json_requires_single_complete_value(spark):
    payloads = [' {"a": 1, "b": []}\n', *INVALID_JSON, None]
    expected_nulls = [None] * (len(INVALID_JSON) + 1)
    as_object = expr(strict_json.parse_object("x", "a double"))["a"]
    as_variant = to_json(expr(strict_json.parse_variant("x")))
    assert evaluate(spark, payloads, as_object) == [1.0, *expected_nulls]
    assert evaluate(spark, payloads, as_variant) == ['{"a":1,"b":[]}', *expected_nulls]
