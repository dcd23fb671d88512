"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed is a fixed mask that ignores some word positions (Ma, Tromp and Li, "PatternHunter",
2002). Documents and benchmark items are hashed with the same masks and joined on the hashes. Each
hash includes its surrounding words, so hits are verified in the join and the corpus is scanned once
and never shuffled.

A passage matches if `window` aligned words differ in at most `substitutions` positions, ignoring
case and punctuation. Items too short for this rule must match in full. Items shorter than every
mask never match, because they are indistinguishable from ordinary language.

Null and empty texts match nothing, and long texts are not truncated. Rows with the same id,
including null, are treated as one document. If several items have identical context around a hit,
only the lowest item id is reported. Extra columns are ignored regardless of their names. An empty
corpus returns no rows, and an empty benchmark flags no documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_or,
    col,
    count,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from macropanel.functions import bind
from macropanel.llm.words import Words, split_batches
from macropanel.operators.skew import broadcast_if_small
from macropanel.session import materialize, temporary_tables

# The Bloom filter has one 64-bit cell per seed, subject to minimum and maximum sizes.
# Each seed sets four bits in a single cell.
_CELLS_PER_MB = 2**17
_PROBE_SHIFTS = (32, 38, 44, 50)


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks, validated to detect every qualifying overlap.

    `max_filter_mb` limits the size of the broadcast Bloom filter. It only affects performance;
    increase it for benchmarks with many millions of words.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    max_filter_mb: int = 64

    def __post_init__(self) -> None:
        placements = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"No mask survives substitutions at {substituted}")

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within its window."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row for each (`doc_id`, `item_id`) pair that shares a passage.

    `start_word` and `end_word` give the span of matching words in the document, and `n_hits` is
    the number of verified seed hits.
    """
    with temporary_tables(docs.sparkSession) as persist_result:
        min_matches = least("n_words", lit(seeds.window - seeds.substitutions))
        benchmark_seeds = materialize(
            _extract_seeds(benchmark, "item_id", seeds, padding=1)
            .groupBy(
                "seed",
                col("context").alias("item_context"),
                min_matches.alias("needed"),
            )
            .agg(F.min("item_id").alias("item_id"))
        )
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(benchmark_seeds, seeds.max_filter_mb)
        )
        doc_seeds = _extract_seeds(docs, "doc_id", seeds, padding=0, bloom=bloom)
        # In a shuffle join both sides are plain exchanges, so Spark can split the skewed
        # partitions caused by a frequent passage.
        hits = doc_seeds.join(broadcast_if_small(benchmark_seeds), "seed")
        verified_hits = hits.select("doc_id", "item_id", inline(_verified_span(seeds)))
        return persist_result(
            verified_hits.groupBy("doc_id", "item_id").agg(
                F.min("start").alias("start_word"),
                F.max("end").alias("end_word"),
                count("*").alias("n_hits"),
            )
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return a `contaminated` flag, matching item count and lowest item id per row of `docs`."""
    overlaps = find_overlaps(docs, benchmark, seeds)
    contaminated = materialize(
        overlaps.groupBy(col("doc_id").alias("leak_id")).agg(
            count("*").alias("n_items"), F.min("item_id").alias("first_item_id")
        )
    )
    join_condition = col("doc_id").eqNullSafe(col("leak_id"))
    joined = docs.select("doc_id").join(
        broadcast_if_small(contaminated), join_condition, "left"
    )
    return joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "first_item_id",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of `docs` that share no passage with the benchmark."""
    contaminated = broadcast_if_small(
        find_overlaps(docs, benchmark, seeds).select("doc_id")
    )
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["doc_id"]), "left_anti"
    )


def _extract_seeds(
    texts: DataFrame,
    id_col: str,
    seeds: SpacedSeeds,
    padding: int,
    bloom: Broadcast | None = None,
) -> DataFrame:
    """Extract each `seed` that passes `bloom`, with its `context` of word hashes from `origin` on.

    `padding` fills context positions outside the text. The two sides of the join use different
    values so that padded positions never match.
    """
    context_offsets = np.arange(-seeds.lead, seeds.window)

    def iter_seed_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = Words.of(batch["text"])
            for mask in seeds.masks:
                ngrams = words.grams(mask)
                candidates = (
                    np.arange(len(ngrams))
                    if bloom is None
                    else _probe_bloom_filter(ngrams, bloom.value)
                )
                candidates = words.within_text(candidates, len(mask))
                for positions in np.split(
                    candidates, range(2**15, len(candidates), 2**15)
                ):
                    text_idx = words.text_of(positions)
                    start = words.bounds[text_idx]
                    end = words.bounds[text_idx + 1]
                    context_idx = positions[:, None] + context_offsets
                    in_bounds = (context_idx >= start[:, None]) & (
                        context_idx < end[:, None]
                    )
                    context = np.where(
                        in_bounds, words.hashes.take(context_idx, mode="clip"), padding
                    )
                    list_offsets = np.arange(len(positions) + 1, dtype=np.int32) * len(
                        context_offsets
                    )
                    yield pa.record_batch(
                        {
                            id_col: batch[id_col].take(text_idx),
                            "n_words": end - start,
                            "origin": positions - start - seeds.lead,
                            "seed": ngrams[positions],
                            "context": pa.ListArray.from_arrays(
                                list_offsets, context.ravel()
                            ),
                        }
                    )

    schema = f"{id_col} long, n_words long, origin long, seed long, context array<long>"
    return texts.select(col(id_col).cast("long"), "text").mapInArrow(
        iter_seed_batches, schema
    )


def _verified_span(seeds: SpacedSeeds) -> Column:
    """Return the span of a hit's context covered by windows with enough matching words.

    The result is a single-element array, or null if no window qualifies.
    """
    positions = sequence(lit(0), lit(seeds.lead + seeds.window - 1))
    match_positions = F.filter(
        positions, lambda i: col("context")[i] == col("item_context")[i]
    )

    def find_window_bounds(matches: Column) -> Column:
        spans = transform(
            matches,
            lambda start, i: array(start, get(matches, i + col("needed") - 1) + 1),
        )
        return flatten(F.filter(spans, lambda span: span[1] - span[0] <= seeds.window))

    def to_enclosing_span(bounds: Column) -> Column:
        start = col("origin") + array_min(bounds)
        end = col("origin") + array_max(bounds)
        return when(
            size(bounds) > 0, array(struct(start.alias("start"), end.alias("end")))
        )

    return bind(bind(match_positions, find_window_bounds), to_enclosing_span)


def _build_bloom_filter(benchmark_seeds: DataFrame, max_mb: int) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds.

    A saturated filter is still correct; it only lets more false positives reach the join.
    """
    max_cells = min(
        max(2 * benchmark_seeds.count(), _CELLS_PER_MB), max_mb * _CELLS_PER_MB
    )
    cells = np.zeros(2 ** (max_cells.bit_length() - 1), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    cell_idx = col("seed").bitwiseAND(len(cells) - 1).alias("cell")
    cell_bits = (
        benchmark_seeds.groupBy(cell_idx)
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return cells


def _probe_bloom_filter(ngrams: np.ndarray, cells: np.ndarray) -> np.ndarray:
    cell_bits = cells[ngrams & (len(cells) - 1)]
    idx = np.flatnonzero(cell_bits != 0)
    for shift in _PROBE_SHIFTS:
        idx = idx[(cell_bits[idx] >> ((ngrams[idx] >> shift) & 63)) & 1 == 1]
    return idx
