import math

import numpy as np
import pytest

from macropanel.llm import embedding_dedup
from macropanel.llm.binary_codes import Quantizer
from tests.llm.corpus import make_df, with_clashing_columns
from tests.support import tuples


def make_embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(rng, bases: np.ndarray, cosines) -> np.ndarray:
    orthogonal = rng.standard_normal(bases.shape)
    orthogonal = unit_vectors(
        orthogonal - (orthogonal * bases).sum(axis=1, keepdims=True) * bases
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * bases + np.sqrt(1 - cosines**2) * orthogonal


def clusters_by_brute_force(vectors: np.ndarray) -> np.ndarray:
    adjacency = unit_vectors(vectors) @ unit_vectors(vectors).T >= 0.9
    ids = labels = np.arange(len(vectors))
    while not np.array_equal(
        labels, labels := np.where(adjacency, labels, len(ids)).min(axis=1)
    ):
        pass
    return np.column_stack([ids, adjacency.sum(axis=1) - 1, labels])


def run_near_duplicates(spark, vectors: np.ndarray) -> np.ndarray:
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    return np.array(tuples(embedding_dedup.find_near_duplicates(embeddings)))


@pytest.mark.parametrize("dimension", [20, 64])
def test_cosine_estimates_are_unbiased_and_match_standard_errors(dimension):
    base = np.eye(dimension)[:1]
    neighbour = vectors_at_cosine(np.random.default_rng(0), base, 0.9)
    z_scores = []
    for seed in range(1500):
        codes, queries = map(Quantizer(dimension, seed).encode, (base, neighbour))
        z_scores.append(
            (codes.estimates(queries)[0] - 0.9) / codes.standard_errors(queries, 0.9)
        )
    assert abs(np.mean(z_scores)) < 0.08 and 0.8 < np.std(z_scores) <= 1.05


def test_finds_pairs_just_above_threshold_and_none_just_below(spark):
    rng = np.random.default_rng(1)
    bases = unit_vectors(rng.standard_normal((1500, 64)))
    cosines = np.where(np.arange(1500) % 3, 0.9001, 0.8999)
    vectors = np.vstack([bases, 3 * vectors_at_cosine(rng, bases, cosines)])
    actual = run_near_duplicates(spark, vectors)[:, 1]
    expected = clusters_by_brute_force(vectors)[:, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() == 1980


def test_exact_duplicates_clusters_and_chains_match_brute_force(
    spark, either_route, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    tight_centre, loose_centre = unit_vectors(rng.standard_normal((2, 1, 32)))
    angles = np.arange(12) * 0.3
    vectors = np.vstack(
        [
            rng.standard_normal((300, 32)),
            tight_centre.repeat(30, axis=0),
            vectors_at_cosine(rng, tight_centre.repeat(200, axis=0), 0.999),
            vectors_at_cosine(rng, tight_centre.repeat(3, axis=0), 0.96),
            vectors_at_cosine(rng, loose_centre.repeat(90, axis=0), 0.98),
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)]
            ),
        ]
    )
    rng.shuffle(vectors)
    np.testing.assert_array_equal(
        run_near_duplicates(spark, vectors), clusters_by_brute_force(vectors)
    )


@pytest.mark.parametrize(
    "cosine_to_centre", [0.995, 0.955], ids=["clique", "loose cloud"]
)
def test_counts_large_cluster_without_enumerating_pairs(
    spark, monkeypatch, cosine_to_centre
):
    pair_counts = []
    original_links_of_pairs = embedding_dedup._links_of_pairs

    def spy_links_of_pairs(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links_of_pairs(pairs, *args)

    monkeypatch.setattr(embedding_dedup, "_links_of_pairs", spy_links_of_pairs)
    rng = np.random.default_rng(3)
    cluster = vectors_at_cosine(
        rng, np.eye(64)[:1].repeat(3000, axis=0), cosine_to_centre
    )
    vectors = np.vstack([cluster, rng.standard_normal((2000, 64))])
    actual = run_near_duplicates(spark, vectors)
    expected = clusters_by_brute_force(vectors)
    assert (actual[:, 2] == expected[:, 2]).all() and (
        actual[:, 1] <= expected[:, 1]
    ).all()
    assert actual[:, 1].sum() >= 0.995 * expected[:, 1].sum() > 5_000_000
    assert pair_counts[0] < 20_000


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    valid_rows = [
        (20, [1, 0]),
        (20, [1, 0]),
        (21, [2, -0.0]),
        (22, [1, 0, 0]),
        (23, [5]),
        (-3, [1]),
    ]
    embeddings = make_embeddings(
        spark, [(None, [1, 0]), *enumerate(invalid_vectors), *valid_rows]
    )
    assert tuples(embedding_dedup.find_near_duplicates(embeddings)) == [
        (None, 0, None),
        (-3, 1, -3),
        *((vec_id, 0, vec_id) for vec_id in range(12)),
        *((vec_id, 2, 20) for vec_id in (20, 20, 21)),
        (22, 0, 22),
        (23, 1, -3),
    ]
    assert embedding_dedup.find_near_duplicates(embeddings.limit(0)).count() == 0
