"""Detect licences in documents using the Dice coefficient over word bigrams.

A licence may be a whole file or one line of a long text, so documents are first split into
candidate passages: spans dense in template bigrams, taken whole and also split by paragraph, line,
sentence and contiguous run. A passage of `n` bigrams can reach the coefficient `t` only against a
template of `n * t / (2 - t)` to `n * (2 - t) / t` bigrams, so the join is limited to those
templates. Bigrams are compared as multisets, so every occurrence counts.

Matching ignores case, punctuation and spelling variants. Texts are scanned in full; null and empty
texts have no licence. Rows with the same id, including null, are treated as one document. Ties
between templates are broken by ascending `license_id`. Other columns are ignored, and empty input
returns no rows.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    log2,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    zeroifnull,
)

from macropanel.functions import bind
from macropanel.llm.license_templates import Template, default_templates
from macropanel.llm.words import Words, split_batches
from macropanel.operators.skew import broadcast_if_small
from macropanel.session import materialize

MIN_DICE = 0.8
# Cap the total bigram count because templates are broadcast. All of SPDX has under a million.
MAX_TEMPLATE_BIGRAMS = 2_000_000

# Spellings that licence texts use interchangeably.
_SPELLING_VARIANTS = {
    "licenc": "licens",
    "https": "http",
    "non-commercial": "noncommercial",
}
# Maximum number of consecutive non-template bigrams (e.g. a name and a year) within a passage.
_MAX_GAP = 12
_SIZE_BUCKETS_PER_DOUBLING = 3


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return one row per match: `doc_id`, `license_id`, `dice`, `start_word` and `end_word`.

    Matches nested in a longer match, such as the licence name in its file header, are dropped.
    """
    spark = docs.sparkSession
    table = _build_template_table(
        default_templates() if templates is None else templates, min_dice
    )
    size_buckets = sequence(_size_bucket("min_size"), _size_bucket("max_size"))
    templates_df = spark.createDataFrame(table).withColumn(
        "size_class", explode(size_buckets)
    )

    passages = _passages(docs, table, min_dice).withColumn("size", size("bigrams"))
    candidates = passages.withColumn("size_class", _size_bucket("size"))
    candidates = candidates.join(broadcast(templates_df), "size_class").where(
        col("size").between(col("min_size"), col("max_size"))
        & forall("key_bigrams", lambda bigram: array_contains("bigrams", bigram))
    )

    def score_overlap(overlap: Column) -> Column:
        endpoints = (try_element_at(overlap, lit(index)) for index in (1, -1))
        first_pos, last_pos = (
            array_position("bigrams", bigram) for bigram in endpoints
        )
        return array(
            struct(
                (2 * size(overlap) / (col("size") + size("template_bigrams"))).alias(
                    "dice"
                ),
                (col("start") + first_pos - 1).alias("start_word"),
                (col("start") + last_pos + 1).alias("end_word"),
            )
        )

    score = bind(array_intersect("bigrams", "template_bigrams"), score_overlap)
    scored = candidates.select("doc_id", "start", "size", "license_id", inline(score))
    match = struct("license_id", "dice", "start_word", "end_word")
    best_matches = (
        scored.where(col("dice") >= min_dice)
        .groupBy("doc_id", "start", "size")
        .agg(min_by(match, struct(-col("dice"), match)).alias("match"))
        .select("doc_id", "match.*")
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start_word", desc("end_word"), desc("dice"), "license_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_end = zeroifnull(F.max("end_word").over(preceding_window))
    return (
        best_matches.withColumn("reached", max_end)
        .where("end_word > reached")
        .drop("reached")
    )


def detect_document_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each input row's sorted `licenses` and its longest match's `license_id` and `dice`."""
    sort_key = struct(col("start_word") - col("end_word"), "start_word")
    doc_licenses = materialize(
        find_license_matches(docs, templates, min_dice)
        .groupBy(col("doc_id").alias("found_id"))
        .agg(
            sort_array(collect_set("license_id")).alias("licenses"),
            *(min_by(name, sort_key).alias(name) for name in ("license_id", "dice")),
        )
    )
    join_condition = col("doc_id").eqNullSafe(col("found_id"))
    joined = docs.select("doc_id").join(
        broadcast_if_small(doc_licenses), join_condition, "left"
    )
    licenses = coalesce("licenses", array()).alias("licenses")
    return joined.select("doc_id", licenses, "license_id", "dice")


def _size_bucket(size_col: str) -> Column:
    return floor(_SIZE_BUCKETS_PER_DOUBLING * log2(size_col))


def _tokenize_normalised(texts: pa.Array) -> Words:
    texts = pc.ascii_lower(texts)
    for variant, canonical in _SPELLING_VARIANTS.items():
        texts = pc.replace_substring(texts, variant, canonical)
    return Words.of(texts)


def _disambiguate_repeats(bigrams: np.ndarray) -> np.ndarray:
    """Offset each bigram hash by its occurrence index, so set intersection counts duplicates."""
    order = np.argsort(bigrams, kind="stable")
    sorted_hashes = bigrams[order]
    result = bigrams.copy()
    result[order] += np.arange(len(sorted_hashes)) - np.searchsorted(
        sorted_hashes, sorted_hashes
    )
    return result


def _build_template_table(templates: Sequence[Template], min_dice: float) -> pa.Table:
    """Build a table of each template's bigrams and the range of passage sizes that can match it."""

    def hash_bigrams(text: str) -> np.ndarray:
        return _disambiguate_repeats(
            _tokenize_normalised(pa.array([text], pa.string())).grams("11")
        )

    min_size_ratio = min_dice / (2 - min_dice) * (1 - 1e-9)
    rows = [
        {
            "license_id": template.license_id,
            "template_bigrams": template_bigrams,
            "key_bigrams": hash_bigrams(template.key_phrase),
            "min_size": math.ceil(len(template_bigrams) * min_size_ratio),
            "max_size": math.floor(len(template_bigrams) / min_size_ratio),
        }
        for template in templates
        if len(template_bigrams := hash_bigrams(template.text))
    ]
    if sum(len(row["template_bigrams"]) for row in rows) > MAX_TEMPLATE_BIGRAMS:
        raise ValueError(
            "The templates are too long to broadcast; scan with a part at a time"
        )
    list_type = pa.list_(pa.int64())
    fields = {
        "license_id": pa.string(),
        "template_bigrams": list_type,
        "key_bigrams": list_type,
    }
    size_fields = {"min_size": pa.int64(), "max_size": pa.int64()}
    return pa.Table.from_pylist(rows, pa.schema(fields | size_fields))


def _passages(docs: DataFrame, templates: pa.Table, min_dice: float) -> DataFrame:
    """Extract passages with enough template bigrams to reach `min_dice`.

    `start` is the word offset of the passage in its text.
    """
    bigrams = templates["template_bigrams"].combine_chunks()
    sizes = templates["min_size"].take(bigrams.value_parent_indices())
    # For each bigram, the minimum passage size that can match a template containing it.
    min_sizes = (
        pd.Series(sizes.to_numpy(), bigrams.flatten().to_numpy()).groupby(level=0).min()
    )
    lookup = docs.sparkSession.sparkContext.broadcast(min_sizes)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = _tokenize_normalised(batch["text"])
            batch_bigrams = words.grams("11")
            indices = lookup.value.index.get_indexer(batch_bigrams)
            hits = words.within_text(np.flatnonzero(indices >= 0), 2)
            if not len(hits):
                continue
            spans = _find_candidate_spans(
                words, hits, lookup.value.to_numpy()[indices[hits]], min_dice
            )
            row_indices = words.text_of(spans[:, 0])
            passages = [
                _disambiguate_repeats(batch_bigrams[start:end]) for start, end in spans
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": spans[:, 0] - words.bounds[row_indices],
                    "bigrams": pa.array(passages, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id long, start long, bigrams array<long>"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        extract_passages, schema
    )


def _find_candidate_spans(
    words: Words, hits: np.ndarray, min_sizes: np.ndarray, min_dice: float
) -> np.ndarray:
    """Split bigram `hits` into runs at each granularity; return spans that can reach `min_dice`."""
    content = np.frombuffer(words.content, np.uint8)
    line_ends = np.flatnonzero(content == ord("\n"))
    periods = np.flatnonzero(content == ord("."))
    paragraph_ends = line_ends[1:][
        np.diff(np.searchsorted(words.starts, line_ends)) == 0
    ]
    sentence_ends = periods[content[periods + 1] <= ord(" ")]
    split_rules = [
        (breaks, _MAX_GAP) for breaks in ([], paragraph_ends, line_ends, sentence_ends)
    ]

    spans = []
    for breaks, max_gap in [*split_rules, ([], 0)]:
        segment, next_segment = (
            np.searchsorted(breaks, words.starts[hits + i]) for i in (0, 1)
        )
        pos, segment, min_size = (
            x[segment == next_segment] for x in (hits, segment, min_sizes)
        )
        is_run_start = np.diff(pos, prepend=-2 - max_gap) > max_gap + 1
        is_run_start[1:] |= (np.diff(segment) > 0) | (np.diff(words.text_of(pos)) > 0)
        run_ids = np.cumsum(is_run_start) - 1
        starts = pos[is_run_start]
        ends = pos[np.roll(is_run_start, -1)] + 1
        max_overlap = np.bincount(run_ids, min_size <= (ends - starts)[run_ids])
        can_match = 2 * max_overlap >= min_dice * (max_overlap + ends - starts) - 1e-9
        spans.append(np.column_stack([starts, ends])[can_match])
    return np.unique(np.concatenate(spans), axis=0)
