"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints within a Hamming radius share a variant within half that radius of each. Every
distinct fingerprint is exploded into all such variants and shuffled by variant, so no match is
missed. Fingerprints are deduplicated first, so each variant has at most one row per bit-flip mask
(65 for radius 2), regardless of the size of a duplicate or near-duplicate cluster.

Texts are not truncated. Null and blank texts have fingerprint zero and match like any other. Rows
that share an id are one document. Rows with a null id never match and are never dropped. Tied bits
are set to 0. Other columns are ignored regardless of their names. Empty input produces no rows.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    min_by,
    struct,
    when,
)

from macropanel.operators.components import connected_components, relabel
from macropanel.operators.skew import broadcast_if_small, broadcast_or_salted_join
from macropanel.session import materialize, temporary_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the text's shingles.

    Repeated shingles count each time. Words are split on ASCII whitespace, and only A to Z are
    lowercased. A text with fewer than `shingle_words` words forms a single shingle.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(bits)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        contents = texts.fill_null("").cast(pa.large_binary())
        packed = b"".join(hash_text(content.as_py()) for content in contents)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return arrow_udf(hash_batch, "long")(text)


def find_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified id pairs (`a`, `b`) that connect all fingerprints within `max_distance`.

    Fingerprints that share a variant are paired with one representative instead of all pairwise.
    The representative is at most `max_distance // 2` bits from the variant, so the others are all
    within `max_distance` of it.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), n_bits)
    ]
    mask_literals = ", ".join(
        f"{mask}L" for mask in np.array(flip_masks, np.uint64).view(np.int64)
    )
    variants = distinct_fingerprints.select(
        "id", "fingerprint", explode(expr(f"array({mask_literals})")).alias("flip")
    ).selectExpr("id", "flip", "fingerprint ^ flip AS variant")

    exceeds_half_distance = bit_count("flip") > max_distance // 2
    variant_window = Window.partitionBy("variant").orderBy(exceeds_half_distance, "id")
    running_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    pairs = variants.select(
        first("id").over(running_window).alias("a"),
        col("id").alias("b"),
        bit_count(first("flip").over(running_window).bitwiseXOR(col("flip"))).alias(
            "distance"
        ),
    )
    return pairs.filter(col("distance").between(1, max_distance)).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    The component id is the smallest id in the row's connected component of near duplicates.
    """
    with temporary_tables(docs.sparkSession) as persist:
        fingerprints = persist(
            docs.select(
                "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
            )
        )
        distinct_fingerprints = materialize(
            fingerprints.dropna(subset="doc_id")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("id"), F.max("doc_id").alias("last_id"))
        )
        labels = connected_components(
            find_duplicate_edges(distinct_fingerprints, max_distance)
        )
        components = relabel(
            distinct_fingerprints, "id", labels, spread_by="fingerprint"
        ).filter("id < last_id")
        components = persist(components.select("fingerprint", "id"))
    joined = broadcast_or_salted_join(
        fingerprints, components, ["fingerprint"], "left", spread_by="doc_id"
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("id", "doc_id"))
    return joined.select("doc_id", "fingerprint", component_id.alias("component_id"))


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by the smallest text."""
    with temporary_tables(docs.sparkSession) as persist:
        components = near_duplicates(docs, shingle_words, max_distance).dropna(
            subset="doc_id"
        )
        is_canonical = (F.min("component_id") == col("doc_id")).alias("is_first")
        id_counts = components.groupBy("doc_id").agg(
            is_canonical, count("*").alias("n_rows")
        )
        duplicates = persist(id_counts.filter("NOT is_first OR n_rows > 1"))

    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("is_first").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs.select(docs["*"])
    tied_docs = docs.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
    first_row = min_by(struct(docs["*"]), struct("text")).alias("row")
    return unique_docs.select(docs["*"]).union(
        tied_docs.groupBy("doc_id").agg(first_row).select("row.*")
    )
