"""Parse indicator service responses: `[{"page": 1}, [{"date": "2023", "value": 2.4}, ...]]`."""

from pyspark.sql import DataFrame

from macropanel.functions.strict_json import is_missing, is_number, let, parse_variant
from macropanel.sources.schemas import STATUS_OK

# The envelope mixes an object and an array, so only its second element has an explicit schema.
LIST_PATH = "$[1]"
LIST_SCHEMA = "array<struct<date: string, value: variant>>"

# Keep only items that have a value. An invalid year or value becomes null.
_ITEMS_SQL = f"""array_compact(transform(listed, (item, index) -> CASE
    WHEN NOT {is_missing("item.value")} THEN struct(
        index + 1 AS item_no,
        item.date AS period,
        try_cast(item.date AS int) AS year,
        if({is_number("item.value")}, try_cast(item.value AS double), NULL) AS value
    )
END))"""

_VALIDATION_SQL = f"""CASE
    WHEN status IS DISTINCT FROM {STATUS_OK} THEN 'bad_status'
    WHEN document IS NULL THEN 'bad_json'
    WHEN listed IS NULL OR exists(listed, item -> item IS NULL) THEN 'no_list'
    WHEN size(items) = 0 THEN 'no_values'
    WHEN exists(items, item -> item.year IS NULL) THEN 'bad_year'
    WHEN exists(items, item -> item.value IS NULL) THEN 'bad_value'
    ELSE 'accepted'
END"""


def assess_responses(responses: DataFrame) -> DataFrame:
    """Validate responses, adding a `verdict` plus `n_values` for accepted ones."""
    summary_sql = _parsed_body_sql(
        "struct(verdict AS verdict, if(verdict = 'accepted', size(items), NULL) AS n_values)"
    )
    return responses.selectExpr("* EXCEPT (body)", f"inline(array({summary_sql}))")


def parse_values(responses: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Explode accepted responses into one row per item: `item_no`, `period`, `year`, `value`.

    `item_no` is the 1-based index in the original array. Items without a value are skipped and
    never cause a rejection. With `keep_rejected`, a rejected response yields one row of nulls.
    """
    accepted_sql = _parsed_body_sql("if(verdict = 'accepted', items, NULL)")
    inline_sql = f"{'inline_outer' if keep_rejected else 'inline'}({accepted_sql})"
    return responses.selectExpr("* EXCEPT (status, body)", inline_sql)


def _parsed_body_sql(result_sql: str) -> str:
    """Bind the body's `verdict` and `items` for `result_sql`."""
    return let(
        result_sql,
        document=f"if(status = {STATUS_OK}, {parse_variant('body')}, NULL)",
        listed=f"try_variant_get(document, '{LIST_PATH}', '{LIST_SCHEMA}')",
        items=_ITEMS_SQL,
        verdict=_VALIDATION_SQL,
    )
