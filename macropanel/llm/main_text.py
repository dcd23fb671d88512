"""Extract the main text of web pages, removing menus, headers, footers, ads, forms and comments.

A conditional random field labels each page's sequence of leaf blocks. It is trained on a bounded
sample of labelled pages and then decodes all pages in one pass without a shuffle.

Each row is processed in full and independently, regardless of its id or of duplicates. Null pages,
empty pages and pages without an article yield an empty string. Malformed HTML is parsed on a
best-effort basis. Blocks with tied label scores are excluded. Other columns are ignored, and empty
input returns no rows.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    lit,
    octet_length,
    regexp_count,
    xxhash64,
)

from macropanel.llm import crf
from macropanel.llm.html_blocks import Block, leaf_blocks
from macropanel.llm.page_layouts import labelled_page

MAX_TRAINING_PAGES = 2000
MAX_TRAINING_BYTES = 200_000
NUM_SYNTHETIC_PAGES = 600
NUM_WEAK_LABEL_PAGES = 300


def main_text(html: Column | str, model: crf.LinearChainCRF) -> Column:
    """Extract the blocks that `model` classifies as main text, one per line in page order."""

    def extract(pages: pa.Array) -> pa.Array:
        sequences = (leaf_blocks(page.as_py()) for page in pages)
        return pa.array(
            (
                _join_selected_blocks(blocks, model.decode(blocks))
                for blocks in sequences
            ),
            pa.string(),
        )

    return arrow_udf(extract, "string")(html)


def train(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> crf.LinearChainCRF:
    """Train the CRF on pages with `html` and `main_text` (one block per line) columns.

    Samples at most `max_pages` pages of up to `MAX_TRAINING_BYTES` each, by a hash of the HTML.
    """

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (row for batch in batches for row in batch.to_pylist()):
            if blocks := leaf_blocks(page["html"]):
                yield pa.record_batch(
                    {
                        "features": [[block.features for block in blocks]],
                        "continues": [[block.continues for block in blocks]],
                        "labels": [_align_block_labels(blocks, page["main_text"])],
                    }
                )

    eligible_pages = labelled_pages.select("html", "main_text").dropna()
    eligible_pages = eligible_pages.filter(octet_length("html") <= MAX_TRAINING_BYTES)
    sample = eligible_pages.orderBy(xxhash64("html")).limit(max_pages)
    schema = (
        "features array<array<string>>, continues array<boolean>, labels array<boolean>"
    )
    rows = sample.mapInArrow(extract_examples, schema).collect()
    sequences = [
        [Block("", *item) for item in zip(row.features, row.continues)] for row in rows
    ]
    return crf.fit(sequences, [row.labels for row in rows])


def generate_synthetic_pages(
    spark: SparkSession, count: int = NUM_SYNTHETIC_PAGES, first_seed: int = 0
) -> DataFrame:
    """Generate labelled pages in varied layouts, so the model does not rely on semantic markup."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = map(labelled_page, batch["id"].to_pylist())
            yield pa.record_batch(list(zip(*pages)), names=["html", "main_text"])

    seeds = spark.range(first_seed, first_seed + count, numPartitions=4)
    return seeds.mapInArrow(generate_pages, "html string, main_text string")


def sample_weakly_labelled_pages(
    pages: DataFrame, count: int = NUM_WEAK_LABEL_PAGES
) -> DataFrame:
    """Sample `count` pages by id hash; keep and weakly label those with exactly one `<article>`."""

    def extract_article_text(batch: pa.Array) -> pa.Array:
        texts = []
        for blocks in map(leaf_blocks, batch.to_pylist()):
            signals = [
                {"in:article", "in:furniture"}.intersection(b.features) for b in blocks
            ]
            texts.append(
                _join_selected_blocks(
                    blocks, [flags == {"in:article"} for flags in signals]
                )
                or None
            )
        return pa.array(texts, pa.string())

    sample_ids = pages.select("page_id").orderBy(xxhash64("page_id")).limit(count)
    sample = pages.select("page_id", "html").join(
        broadcast(sample_ids), "page_id", "left_semi"
    )
    sample = sample.filter(regexp_count("html", lit(r"(?i)<article\b")) == 1)
    # Mark the UDF nondeterministic so it is not pushed below the join and run on every page.
    label_udf = arrow_udf(extract_article_text, "string").asNondeterministic()
    return sample.select("html", label_udf("html").alias("main_text")).dropna()


def _join_selected_blocks(blocks: list[Block], labels: list[bool]) -> str:
    return "\n".join(block.text for block in compress(blocks, labels))


def _align_block_labels(blocks: list[Block], text: str) -> list[bool]:
    """Label the blocks that make up `text`, resolving duplicates by the longest matching run."""
    labels = [False] * len(blocks)
    lines = [" ".join(line.split()) for line in text.split("\n")]
    matcher = SequenceMatcher(
        None, [block.text for block in blocks], lines, autojunk=False
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels
