"""Detect and redact credentials: known formats by regex, unknown ones by randomness tests.

Each long token is tested for randomness under its inferred encoding. A token is considered safe
only if the tests reject randomness. The false discovery rate (FDR) of those rejections is
controlled over the whole corpus, per encoding and length, so in expectation at most that fraction
of the tokens considered safe is random. The remaining tokens are reported with the kind `random`.

One pass builds a p-value histogram and a second applies the thresholds, so no text is shuffled.
Each row is scanned in full and independently, regardless of its id or any duplicates. Null and
empty texts have no spans. Offsets are in code points, and end offsets are exclusive. Other columns
are ignored regardless of their names, and empty input produces no rows.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, inline, length
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from macropanel.llm import randomness

FALSE_DISCOVERY_RATE = 0.02
PLACEHOLDER = "[SECRET]"

# Formats that are always reported: a value assigned to a credential-like name, a cloud access key
# id, and a long hexadecimal string. Each entry is (regex, minimum secret length), where the secret
# is the last capture group.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"

_MIN_TOKEN_LENGTH = min(encoding.shortest for encoding in randomness.ENCODINGS)
_TOKEN_PATTERN = re.compile(f"[A-Za-z0-9+/_-]{{{_MIN_TOKEN_LENGTH},}}")
_TOKEN_PART_PATTERN = re.compile(f"[A-Za-z0-9]{{{_MIN_TOKEN_LENGTH},}}")
_PREFILTER_PATTERN = "|".join(
    [_TOKEN_PATTERN.pattern, *(f"(?:{pattern})" for pattern, _ in PATTERNS.values())]
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(
    docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE, with_names: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, sorted by start and then `PATTERNS` order.

    Spans of different kinds may overlap. A random token fully covered by other spans is omitted.
    An `assign` span covers only the value; `with_names` extends it to the whole match, including
    the name.
    """
    thresholds = randomness.compute_rejection_thresholds(
        compute_token_p_values(docs), fdr
    )
    spans = _scan_with_prefilter(
        lambda text: _find_spans(text, thresholds, with_names),
        "array<struct<kind: string, start: long, end: long>>",
        [],
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact(
    docs: DataFrame,
    fdr: float = FALSE_DISCOVERY_RATE,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, merging overlapping spans.

    `length_column` is set to the new text length in redacted rows. Other rows are unchanged.
    """
    thresholds = randomness.compute_rejection_thresholds(
        compute_token_p_values(docs), fdr
    )

    def redact_text(text: str) -> str | None:
        parts, cursor = [], 0
        for span in _find_spans(text, thresholds):
            if span.start >= cursor:
                parts += text[cursor : span.start], placeholder
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:] if parts else None

    redacted_text = _scan_with_prefilter(redact_text, "string", None)
    updates = {"text": coalesce(redacted_text, "text")}
    if length_column in docs.columns:
        updates[length_column] = coalesce(length(redacted_text), length_column)
    return docs.withColumns(updates)


def compute_token_p_values(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `start`, `end`, `stratum` and combined `p_value` for each tested token."""
    test_results = _scan_with_prefilter(
        lambda text: list(_iter_token_p_values(text)),
        "array<struct<start: long, end: long, stratum: string, p_value: double>>",
        [],
    )
    return docs.select("doc_id", inline(test_results))


def _scan_with_prefilter(
    scan: Callable[[str], Any], result_type: str, default: Any
) -> Column:
    """Apply `scan` to texts matching a linear-time regex prefilter; use `default` for the rest."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [default] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            results[row] = scan(texts[row].as_py())
        return pa.array(results, arrow_type)

    return arrow_udf(scan_batch, spark_type)("text")


def _iter_token_p_values(text: str) -> Iterator[tuple[int, int, str, float]]:
    """Test each full token and then its long parts, since a key may follow a prefix or a path."""
    for token in _TOKEN_PATTERN.finditer(text):
        part_spans = (
            part.span() for part in _TOKEN_PART_PATTERN.finditer(text, *token.span())
        )
        for start, end in dict.fromkeys([token.span(), *part_spans]):
            if encoding := randomness.infer_encoding(text[start:end]):
                p_value = randomness.run_randomness_tests(
                    text[start:end], encoding.alphabet
                ).p_value
                yield start, end, randomness.get_stratum(encoding, end - start), p_value


def _find_spans(
    text: str, thresholds: Mapping[str, float], with_names: bool = False
) -> list[Span]:
    spans = [
        Span(kind, *match.span(0 if with_names else match.lastindex))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]
    covered = np.zeros(len(text), bool)
    for span in spans:
        covered[span.start : span.end] = True
    for start, end, stratum, p_value in _iter_token_p_values(text):
        if p_value > thresholds.get(stratum, 0.0) and not covered[start:end].all():
            spans.append(Span(RANDOM_KIND, start, end))
            covered[start:end] = True
    return sorted(spans, key=lambda span: span.start)
