import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macropanel.llm import jobs, packing, tokens
from macropanel.sources.inputs import read_table
from tests.llm.corpus import make_documents, random_text, make_df, with_clashing_columns
from tests.support import tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ΟΔΟΣ İ é ́x y\x1cz 12,5 😀<|endoftext|>a",
    "a b",
]


def tokenizer_file(name: str = jobs.TOKENIZER_NAME) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def reference_token_ids(
    texts, tokenizer_name: str = jobs.TOKENIZER_NAME
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def assert_contiguous(chunks, capacity: int) -> None:
    ordered = chunks.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (
        ends == ordered["offset"] + ordered["length"]
    ).all() and ends.max() <= capacity
    assert ordered["sequence_id"].max() + 1 == ordered["sequence_id"].nunique()


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_patterns_cover_histogram_and_match_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 32:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    patterns = packing.compute_packing_patterns(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {
                size: repeats * pattern.count
                for size, repeats in pattern.lengths_and_repeats
            }
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)
    assert sorted(p.tokens for p in patterns for _ in range(p.count)) == sorted(
        pack_sizes
    )


def test_pattern_count_is_bounded_for_large_corpus():
    patterns = packing.compute_packing_patterns(
        {n: 10**12 // n for n in range(1, 4097)}, 4096
    )
    assert len(patterns) <= 3 * 4096
    assert sum(p.tokens * p.count for p in patterns) > 0.99 * 4096 * sum(
        p.count for p in patterns
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_document_tokens_round_trip_through_packed_sequences(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 30_000),
        *(random_text(seed, seed) for seed in range(60)),
    ]
    chunks = tokens.tokenize_and_chunk(
        make_documents(spark, enumerate(texts)), tokenizer_file(name), 2, 64
    )
    packed = packing.pack(chunks, 64)
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(packed, 64, pad_id=-1).collect()
    }
    restored = [[] for _ in texts]
    for chunk in packed.orderBy("start").collect():
        ids = sequences[chunk.sequence_id].input_ids
        restored[chunk.doc_id] += ids[chunk.offset : chunk.offset + chunk.length]
    assert restored == reference_token_ids(texts, name)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(n, 0, n, bytes(4 * n)) for n in (8, 11)]
    chunks = make_df(spark, "doc_id long, start long, length long, ids binary", rows)
    padded = tuples(
        packing.build_sequences(packing.pack(chunks, 16), 16, pad_id=7).select(
            "input_ids"
        )
    )
    assert padded == [([0] * 8,), ([0] * 11 + [7] * 5,)]


def test_job_packs_generated_corpus_efficiently(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    doc_ids, texts, *_ = zip(*tuples(read_table(spark, data_dir, jobs.DOCUMENTS)))
    expected = [
        (doc_id, start, len(chunk), zlib.crc32(np.array(chunk, "<u4")), len(ids))
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
        for start in range(0, len(ids), 4096)
        if (chunk := ids[start : start + 4096])
    ]
    packed = jobs.packed_pieces(spark, data_dir)
    assert tuples(packed.drop("sequence_id", "offset")) == expected
    chunks = packed.toPandas()
    assert_contiguous(chunks, 4096)
    assert chunks["length"].sum() >= 0.99 * 4096 * chunks["sequence_id"].nunique()


def test_skewed_lengths_ties_and_duplicates_get_unique_slots_regardless_of_partitioning(
    spark,
):
    rows = [(n, 0, 7 if n % 3 else 1 + n % 50) for n in range(3000)] + [
        (None, 0, 7),
        (1, 0, 7),
    ] * 2
    chunks = make_df(spark, "doc_id long, start long, length long", rows)
    packed = packing.pack(chunks, 50)
    assert_contiguous(packed.toPandas(), 50)
    assert tuples(packed.select(chunks.columns)) == tuples(chunks)

    clashing_df = with_clashing_columns(chunks.selectExpr("struct(*) AS own")).drop(
        "start", "length"
    )
    repartitioned = clashing_df.selectExpr(
        "own.*", "*", "0 AS offset", "0 AS piece"
    ).repartition(5)
    assert tuples(packing.pack(repartitioned, 50).select(packed.columns)) == tuples(
        packed
    )


def test_accepts_empty_table_and_rejects_oversized_chunk(spark):
    assert (
        packing.pack(jobs.tokenize_documents(make_documents(spark, [])), 4096).count()
        == 0
    )
    with pytest.raises(ValueError, match="length from 1 to 2"):
        packing.pack(
            jobs.tokenize_documents(make_documents(spark, [(None, "a b c")])), 2
        )
