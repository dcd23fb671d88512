"""Find near-duplicate embeddings by linking vectors whose cosine similarity meets a threshold.

1. Deduplicate identical vectors and quantise each one to a binary code and a correction factor.
2. Group vectors within half the threshold angle of a common centre into cliques. All members of a
   clique are linked, so links are counted without enumerating pairs and a large group of
   near-duplicates takes linear time.
3. Assign the codes, rather than the full vectors, to buckets in several random-hyperplane LSH
   bands. Oversized buckets are split into blocks and never truncated.
4. Prune almost all pairs in each bucket using a similarity estimate and its confidence bound.
5. Verify the remaining candidates with the exact double-precision cosine, which alone determines a
   link. When two blocks have many candidates, compare their vectors in bulk and emit only link
   counts and a spanning tree, so a group's pairs are never enumerated. Each pair is counted only in
   the first band in which it collides.

Pairs below the threshold are never linked. A pair exactly at the threshold is missed with a
probability of about `miss_rate`, and more similar pairs are missed far less often. Vectors that are
null, empty or zero, contain a null or non-finite value, or have no id are never linked. Vectors of
different dimensions are not linked to each other. Repeated rows count as duplicates of each other.
Extra columns are ignored, and empty input returns no rows.
"""

import math
from collections.abc import Iterator
from functools import cache
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from macropanel.llm import binary_codes
from macropanel.llm.binary_codes import Codes, Quantizer
from macropanel.operators.components import connected_components, relabel
from macropanel.operators.skew import broadcast_if_small, broadcast_or_salted_join
from macropanel.session import materialize, temporary_tables

MIN_COSINE = 0.9
MISS_RATE = 0.002

_BUCKET_ROWS = 1024
_BLOCK_ROWS = 2048
_MIN_BAND_BITS = 4
_LISTED_PAIRS_PER_ROW = 2
_TILE_KEY = ["bucket", "low_block", "high_block"]
# Codes are grouped into cells by their first 32 bits, and one member of each of the largest cells
# becomes a clique centre. Any other group has under 1/4,096 of the rows and is compared blockwise.
_MAX_CLIQUES = 4096
_MIN_CLIQUE_CELL = 3


class _PruningBound(NamedTuple):
    """Prunes pairs whose estimated cosine is more than `standard_errors` below `min_cosine`."""

    min_cosine: float
    standard_errors: float

    def open_pairs(self, tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
        """Return the tile's two blocks and a candidate pair mask, excluding same-clique pairs."""
        left, right = (
            tile.filter(pc.equal(tile["block"], tile[key])) for key in _TILE_KEY[1:]
        )
        if not len(left) or not len(right):
            return left, right, np.zeros((len(left), len(right)), bool)
        codes = Codes.from_arrow(left)
        queries = Codes.from_arrow(right)
        margins = self.standard_errors * codes.standard_errors(queries, self.min_cosine)
        is_candidate = (
            codes.estimates(queries)
            >= (self.min_cosine - margins).astype("f4")[:, None]
        )
        left_cliques = left["clique"].fill_null(-1)
        right_cliques = right["clique"].fill_null(-2)
        is_candidate &= left_cliques.to_numpy()[:, None] != right_cliques.to_numpy()
        if len(left) == len(tile):
            is_candidate &= left["id"].to_numpy()[:, None] < right["id"].to_numpy()
        return left, right, is_candidate


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links` and `component_id` for each input row.

    `component_id` is the lowest id in the row's connected component.
    """
    vector = col("embedding").cast("array<double>")
    squared_norm = _dot(vector, vector)
    is_valid = (
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    digest = struct(*(xxhash64(lit(salt), "embedding").alias(salt) for salt in "ab"))
    rows = embeddings.select(
        "vec_id", "embedding", when(is_valid, digest).alias("digest")
    )

    with temporary_tables(embeddings.sparkSession) as persist_result:
        distinct_vectors = rows.dropna(subset="digest").groupBy("digest")
        distinct_vectors = distinct_vectors.agg(
            F.min("vec_id").cast("long").alias("id"),
            count("*").alias("copies"),
            first("embedding").alias("vector"),
        )
        encoded = materialize(_with_codes(distinct_vectors, seed))
        index = materialize(_build_lsh_index(encoded, min_cosine, miss_rate / 2, seed))
        bound = _PruningBound(min_cosine, NormalDist().inv_cdf(1 - miss_rate / 2))
        candidates = materialize(_find_candidates(index, bound))

        nodes = _with_groups(index)
        candidate_ids = (
            candidates.selectExpr("explode(array(a, b)) AS id").dropna().distinct()
        )
        candidate_nodes = materialize(
            nodes.join(broadcast_if_small(candidate_ids), "id", "left_semi")
        )
        links = _links_of_pairs(
            candidates.where("b IS NOT NULL"), candidate_nodes, min_cosine
        )
        links = links.union(
            _verify_dense_tiles(candidates.where("b IS NULL"), candidate_nodes, bound)
        )
        components = persist_result(_compute_components(nodes, materialize(links)))
    joined = broadcast_or_salted_join(
        rows.drop("embedding"), components, ["digest"], "left", spread_by="vec_id"
    )
    return joined.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("group", "vec_id").alias("component_id"),
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _iter_unit_vector_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of same-dimension rows, each with its matrix of unit vectors."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"])
        for dimension in dimensions.unique():
            same_dim_rows = batch.filter(pc.equal(dimensions, dimension))
            for start in range(0, len(same_dim_rows), _BUCKET_ROWS):
                rows = same_dim_rows.slice(start, _BUCKET_ROWS)
                yield rows, _l2_normalise(rows["vector"])


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_codes(vectors: DataFrame, seed: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_quantizer = cache(lambda dimension: Quantizer(dimension, seed))
        for rows, unit_vectors in _iter_unit_vector_batches(batches):
            codes = get_quantizer(unit_vectors.shape[1]).encode(unit_vectors)
            yield pa.record_batch(
                dict(zip(rows.column_names, rows.columns)) | codes.to_arrow()
            )

    return vectors.mapInArrow(
        encode, f"{vectors.schema.toDDL()}, {binary_codes.SCHEMA}"
    )


def _build_lsh_index(
    encoded: DataFrame, min_cosine: float, miss_rate: float, seed: int
) -> DataFrame:
    """Add each vector's `clique`, if any, and its LSH bucket in every band."""
    n_bits = max(_MIN_BAND_BITS, (encoded.count() // _BUCKET_ROWS).bit_length())
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** n_bits
    n_bands = math.ceil(
        math.log(miss_rate) / math.log(max(1 - collision_prob, miss_rate))
    )
    min_centre_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    centres = encoded.sparkSession.sparkContext.broadcast(_find_clique_centres(encoded))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_hyperplanes(dimension: int) -> np.ndarray:
            rng = np.random.default_rng([seed, dimension, n_bits])
            return rng.standard_normal((dimension, n_bands * n_bits))

        for rows, unit_vectors in _iter_unit_vector_batches(batches):
            dimension = unit_vectors.shape[1]
            sign_bits = (unit_vectors @ get_hyperplanes(dimension) > 0).reshape(
                len(rows), n_bands, n_bits
            )
            band_ids = dimension * n_bands + np.arange(n_bands)
            buckets = (band_ids << n_bits) + sign_bits @ (1 << np.arange(n_bits))
            is_near = (
                unit_vectors @ centres.value.get(dimension, np.zeros((1, dimension))).T
                >= min_centre_cosine
            )
            clique_ids = dimension * _MAX_CLIQUES + is_near.argmax(axis=1)
            clique = pa.array(clique_ids, mask=~is_near.any(axis=1))
            with_clique = rows.append_column("clique", clique)
            yield with_clique.append_column("buckets", pa.array(list(buckets)))

    schema = f"{encoded.schema.toDDL()}, clique long, buckets array<long>"
    return encoded.mapInArrow(assign_buckets, schema)


def _find_clique_centres(encoded: DataFrame) -> dict[int, np.ndarray]:
    """Return the clique centres for each dimension as unit vectors, largest cell first."""
    cells = encoded.groupBy(substring("code", 1, 4)).agg(
        count("*").alias("size"), min_by("id", xxhash64("id")).alias("id")
    )
    top_cells = cells.where(col("size") >= _MIN_CLIQUE_CELL).select("id", "size")
    top_cells = top_cells.orderBy(desc("size"), "id").limit(_MAX_CLIQUES)
    centres = encoded.select("id", "vector").join(broadcast(top_cells), "id").toArrow()
    chunks_by_dim: dict[int, list] = {}
    sorted_centres = centres.sort_by([("size", "descending"), ("id", "ascending")])
    for _, unit_vectors in _iter_unit_vector_batches(sorted_centres.to_batches()):
        chunks_by_dim.setdefault(unit_vectors.shape[1], []).append(unit_vectors)
    return {dimension: np.vstack(chunks) for dimension, chunks in chunks_by_dim.items()}


def _assign_tiles(index: DataFrame) -> DataFrame:
    """Replicate each code to its tiles, keyed by `bucket`, `low_block` and `high_block`.

    A tile is a pair of blocks within a bucket. The bucket's largest clique gets dedicated blocks,
    which are paired only with the blocks of the remaining rows.
    """
    rows = index.select(
        "id", "clique", *Codes._fields, explode("buckets").alias("bucket")
    )
    clique_size = when(col("clique").isNotNull(), col("count")).otherwise(0)
    oversized_buckets = materialize(
        rows.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            max_by("clique", struct(clique_size, "clique")).alias("main_clique"),
            ceil(F.max(clique_size) / _BLOCK_ROWS).alias("main_blocks"),
            ceil((F.sum("count") - F.max(clique_size)) / _BLOCK_ROWS).alias(
                "mixed_blocks"
            ),
        )
        .where(col("size") > _BLOCK_ROWS)
    )
    rows = broadcast_or_salted_join(
        rows, oversized_buckets, ["bucket"], "left", spread_by="id"
    )
    rows = rows.fillna({"main_blocks": 0, "mixed_blocks": 1}).where("mixed_blocks > 0")

    is_main = col("clique") == col("main_clique")
    id_hash = xxhash64("id")
    n_mixed = col("mixed_blocks")
    n_main = col("main_blocks")
    block = when(is_main, n_mixed + pmod(id_hash, n_main)).otherwise(
        pmod(id_hash, n_mixed)
    )
    partner_blocks = sequence(
        lit(0), when(is_main, n_mixed).otherwise(n_mixed + n_main) - 1
    )
    replicated = rows.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    return replicated.select(
        "bucket",
        least("block", "partner").alias("low_block"),
        greatest("block", "partner").alias("high_block"),
        "block",
        "id",
        "clique",
        *Codes._fields,
    )


def _find_candidates(index: DataFrame, bound: _PruningBound) -> DataFrame:
    """Return the candidates in each tile.

    Sparse tiles emit one row per candidate pair (`a`, `b`). Dense tiles emit one row per vector
    `a` that appears in any candidate pair, with a null `b`.
    """
    schema = pa.schema(dict.fromkeys([*_TILE_KEY, "block", "a", "b"], pa.int64()))

    def prune_tile(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = bound.open_pairs(tile)
        if np.count_nonzero(is_candidate) <= _LISTED_PAIRS_PER_ROW * len(tile):
            rows, columns = np.nonzero(is_candidate)
            candidates = left.take(rows)
            partner_ids = right["id"].take(columns)
        else:
            ids = left["id"].filter(is_candidate.any(axis=1)), right["id"].filter(
                is_candidate.any(axis=0)
            )
            candidates = tile.filter(np.isin(tile["id"], np.concatenate(ids)))
            partner_ids = pa.nulls(len(candidates), pa.int64())
        return pa.table(
            [*candidates.select([*_TILE_KEY, "block", "id"]).columns, partner_ids],
            schema=schema,
        )

    return (
        _assign_tiles(index)
        .groupBy(_TILE_KEY)
        .applyInArrow(prune_tile, from_arrow_schema(schema))
    )


def _links_of_pairs(pairs: DataFrame, nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Verify candidate pairs by exact cosine and emit a row for both endpoints of each link.

    Each row has the endpoint's `id` and `group`, the `other` endpoint's group, and `n_links`.
    """
    pairs = pairs.groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    pairs = pairs.agg(F.min("bucket").alias("bucket"))
    node = struct("id", "group", "copies", "vector", "buckets")
    for join_key, other_key, alias in (("a", "b", "x"), ("b", "a", "y")):
        endpoints = nodes.select(
            col("id").alias(join_key), "group", "copies", "vector", "buckets"
        )
        joined = broadcast_or_salted_join(
            pairs, endpoints, [join_key], "inner", spread_by=other_key
        )
        pairs = joined.withColumn("id", col(join_key)).select(
            *pairs.columns, node.alias(alias)
        )
    norm_product = sqrt(_dot("x.vector", "x.vector")) * sqrt(
        _dot("y.vector", "y.vector")
    )
    is_first_collision = array_min(array_intersect("x.buckets", "y.buckets")) == col(
        "bucket"
    )
    return pairs.where(
        is_first_collision & (_dot("x.vector", "y.vector") / norm_product >= min_cosine)
    ).selectExpr(
        "stack(2, x.id, x.group, y.group, y.copies, y.id, y.group, x.group, x.copies)"
        " AS (id, group, other, n_links)"
    )


def _verify_dense_tiles(
    members: DataFrame, nodes: DataFrame, bound: _PruningBound
) -> DataFrame:
    """Verify dense tiles by exact cosine and emit one row per linked vector in each block.

    The output schema matches that of `_links_of_pairs`.
    """
    schema = pa.schema(dict.fromkeys(["id", "group", "other", "n_links"], pa.int64()))

    def count_links(tile: pa.Table) -> pa.Table:
        left, right, is_linked = bound.open_pairs(tile)
        for left_buckets, right_buckets in zip(
            _to_matrix(left["buckets"]).T, _to_matrix(right["buckets"]).T
        ):
            if left_buckets[0] < tile["bucket"][0].as_py():
                is_linked &= left_buckets[:, None] != right_buckets
        cosines = _l2_normalise(left["vector"]) @ _l2_normalise(right["vector"]).T
        is_linked &= cosines >= bound.min_cosine

        link_counts = (
            is_linked @ right["copies"].to_numpy(),
            left["copies"].to_numpy() @ is_linked,
        )
        groups = left["group"].to_numpy()
        return pa.concat_tables(
            pa.table(
                [side["id"], side["group"], groups[roots], n], schema.names
            ).filter(n > 0)
            for side, roots, n in zip(
                (left, right), _find_component_roots(is_linked), link_counts
            )
        )

    rows = members.select(*_TILE_KEY, "block", col("a").alias("id")).join(nodes, "id")
    return rows.groupBy(_TILE_KEY).applyInArrow(count_links, from_arrow_schema(schema))


def _find_component_roots(is_linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest row index in each row's and column's component, or -1 if unlinked."""
    row_roots, column_roots = (np.full(size, -1) for size in is_linked.shape)
    for root in np.flatnonzero(is_linked.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(is_linked[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(is_linked[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots


def _with_groups(index: DataFrame) -> DataFrame:
    """Add `group` (the clique's lowest id, or the vector's own id) and its size, `group_rows`."""
    cliques = index.dropna(subset="clique").groupBy("clique")
    cliques = cliques.agg(
        F.min("id").alias("first_id"), F.sum("copies").alias("clique_rows")
    )
    return index.join(broadcast(materialize(cliques)), "clique", "left").select(
        *index.columns,
        coalesce("first_id", "id").alias("group"),
        coalesce("clique_rows", "copies").alias("group_rows"),
    )


def _compute_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links` and the component id (as `group`) for each `digest` with any links."""
    edges = links.where("group != other").selectExpr("group AS a", "other AS b")
    labels = connected_components(edges.distinct())
    external_counts = links.groupBy("id").agg(F.sum("n_links").alias("outer_links"))
    n_links = col("group_rows") - 1 + zeroifnull("outer_links")
    linked_nodes = (
        nodes.join(external_counts, "id", "left")
        .withColumn("n_links", n_links)
        .where("n_links > 0")
    )
    return relabel(linked_nodes, "group", labels, spread_by="id").select(
        "digest", "n_links", "group"
    )
