"""Pack document chunks into training sequences using shortest-pack-first histogram packing.

The packing plan is computed from the length histogram (Krell et al., "Efficient sequence packing
without cross-contamination", 2021), so its size depends on the sequence length, not the corpus
size. It specifies how many sequences use each pattern of lengths. Chunks are then ranked within
each length, and a chunk's rank determines its slot in the plan.
"""

import heapq
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from macropanel.llm.tokens import unpack_ids
from macropanel.session import materialize

# Chunks of the same length are ranked in salted slices, so a common length does not skew one task.
_MAX_SLICES = 2**16
_MIN_SLICE_ROWS = 256


class Pattern(NamedTuple):
    """A layout shared by `count` sequences of `tokens` tokens, as `(length, repeats)` pairs."""

    tokens: int
    lengths_and_repeats: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, repeats: int, count: int) -> "Pattern":
        length_counts = Counter(dict(self.lengths_and_repeats))
        length_counts[length] += repeats
        return Pattern(
            self.tokens + length * repeats, tuple(length_counts.items()), count
        )


def compute_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Assign lengths in descending order to the shortest packs, opening new packs if none fits.

    Packs that share a pattern are updated in bulk. Each length splits at most one pattern and
    creates at most two, so there are never more than three patterns per length.
    """
    patterns: list[Pattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            if patterns and patterns[0].tokens + length <= capacity:
                pattern, repeats = heapq.heappop(patterns), 1
                count = min(pattern.count, remaining)
                if count < pattern.count:
                    heapq.heappush(
                        patterns, pattern._replace(count=pattern.count - count)
                    )
            else:
                pattern = Pattern(0, (), 0)
                repeats = min(capacity // length, remaining)
                count = remaining // repeats
            heapq.heappush(patterns, pattern.extended(length, repeats, count))
            remaining -= count * repeats
    return sorted(patterns, reverse=True)


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset`, packed contiguously from 0.

    Chunks need a `doc_id`, a `start` and a `length` from 1 to `capacity`; other columns are passed
    through. Every row gets its own slot, including duplicates and rows with a null id. Ties in
    length are broken by id and start, so assignments do not depend on the input partitioning.
    Existing `sequence_id` and `offset` columns are overwritten, and empty input returns no rows.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    nested = materialize(chunks).select(
        "doc_id", "start", "length", struct("*").alias("piece")
    )
    histogram = dict(nested.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    slots = broadcast(
        _build_pattern_slots(spark, compute_packing_patterns(histogram, capacity))
    )
    assigned = _rank_within_length(nested, histogram).join(slots, "length")
    assigned = assigned.filter("rank >= first_rank AND rank < end_rank")
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def build_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Build one row per sequence: `input_ids`, `n_tokens` and its chunks' `doc_ids` and `offsets`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = unpack_ids(aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)))
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        concat(ids, array_repeat(lit(pad_id), pad_length.cast("int"))).alias(
            "input_ids"
        ),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank chunks from 0 within each length, in up to `_MAX_SLICES` slices plus one per length."""
    rows_per_slice = max(_MIN_SLICE_ROWS, sum(histogram.values()) // _MAX_SLICES + 1)
    counts = [
        (length, count // rows_per_slice + 1) for length, count in histogram.items()
    ]
    slices = broadcast(
        _create_numeric_df(chunks.sparkSession, counts, "length", "n_slices")
    )
    salt = pmod(xxhash64("doc_id", "start"), "n_slices")
    salted = chunks.join(slices, "length").withColumn("slice", salt)

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    sizes = salted.groupBy("length", "slice").count()
    offsets = sizes.select(
        "length", "slice", (running_count - col("count")).alias("before")
    )
    row_num = row_number().over(
        Window.partitionBy("length", "slice").orderBy("doc_id", "start")
    )
    joined = salted.join(broadcast(offsets), ["length", "slice"])
    return joined.select("length", "piece", (col("before") + row_num - 1).alias("rank"))


def _build_pattern_slots(spark: SparkSession, patterns: Sequence[Pattern]) -> DataFrame:
    """Return the rank range for each length in each pattern. The capacity bounds the row count."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.lengths_and_repeats:
            first_rank = next_rank[length]
            next_rank[length] += pattern.count * repeats
            slots.append(
                (length, first_rank, next_rank[length], repeats, sequence_id, offset)
            )
            offset += length * repeats
        sequence_id += pattern.count
    col_names = (
        "length",
        "first_rank",
        "end_rank",
        "repeats",
        "first_sequence",
        "first_offset",
    )
    return _create_numeric_df(spark, slots, *col_names)


def _create_numeric_df(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], *col_names: str
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(col_names)).T
    return spark.createDataFrame(pa.table(dict(zip(col_names, columns))))
