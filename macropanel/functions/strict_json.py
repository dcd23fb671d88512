"""Strict JSON parsing, as Spark SQL fragments that can be nested inside lambdas.

Spark's parsers stop after the first value and ignore trailing content. Both parsers here append a
hash of the input as a sentinel, and accept the input only if the sentinel is the next parsed value.
"""

_STRICT_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'timeZone', 'UTC',
    'columnNameOfCorruptRecord', '_damaged'
)"""


def let(result: str, **values: str) -> str:
    """Bind the named `values` in the SQL expression `result`, evaluating each once, in order."""
    for name, value in reversed(values.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def parse_object(text: str, fields: str) -> str:
    """Parse exactly one JSON object into a struct of the DDL `fields`, or null if invalid."""
    wrapped_json = (
        f"""concat('{{"parts":[', {text}, ',{{"_seal":', xxhash64({text}), '}}]}}')"""
    )
    schema = f"parts array<struct<{fields}, _seal bigint>>, _damaged string"
    is_valid = (
        f"sealed._damaged IS NULL AND get(sealed.parts, 1)._seal = xxhash64({text})"
    )
    return let(
        f"if({is_valid}, sealed.parts[0], NULL)",
        sealed=f"from_json({wrapped_json}, '{schema}', {_STRICT_OPTIONS})",
    )


def parse_variant(text: str) -> str:
    """Parse exactly one JSON value of any type into a variant, or null if invalid."""
    is_valid = f"try_variant_get(sealed, '$[1]', 'bigint') = xxhash64({text})"
    return let(
        f"if({is_valid}, try_variant_get(sealed, '$[0]'), NULL)",
        sealed=f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))",
    )


def is_missing(variant: str) -> str:
    """Check whether a variant is SQL NULL or JSON null."""
    return f"({variant} IS NULL OR is_variant_null({variant}))"


def is_number(variant: str) -> str:
    """Check whether a variant is a JSON number. A cast would also accept `"1.5"` and `true`."""
    type_name = f"substring_index(schema_of_variant({variant}), '(', 1)"
    return f"({type_name} IN ('BIGINT', 'DECIMAL', 'DOUBLE'))"
