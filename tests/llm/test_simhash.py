import random
import re

import pytest
import xxhash

from macropanel.llm import jobs, simhash
from macropanel.operators.components import connected_components
from tests.llm.corpus import make_documents, random_text, make_df
from tests.support import append_parquet_file, tuples


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components_by_brute_force(fingerprints: list[int], radius: int) -> list[int]:
    labels = list(range(len(fingerprints)))
    for i, left in enumerate(fingerprints):
        for j, right in enumerate(fingerprints[:i]):
            if labels[i] != labels[j] and (left ^ right).bit_count() <= radius:
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_duplicate_edges_yield_same_components_as_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = {rng.getrandbits(64) for _ in range(10)} | {0, 2**63, 2**64 - 1}
    while len(fingerprints) < 120:
        bits_to_flip = rng.sample(range(64), rng.randint(1, radius + 1))
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in bits_to_flip)
        )
    fingerprints = list(fingerprints)
    signed = (value - (value >> 63 << 64) for value in fingerprints)
    edges = simhash.find_duplicate_edges(
        make_df(spark, "id long, fingerprint long", enumerate(signed)), radius
    )
    pairs = tuples(edges)
    assert len(pairs) == len(set(pairs))
    assert all(
        (fingerprints[a] ^ fingerprints[b]).bit_count() == distance <= radius
        for a, b, distance in pairs
    )
    labels = dict(tuples(connected_components(edges)))
    assert [labels.get(i, i) for i in range(120)] == components_by_brute_force(
        fingerprints, radius
    )


def test_job_matches_brute_force(spark, tmp_path, either_route):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "a b c d",
        "É É\x1cx y\x0bz",
        random_text(9, 40_000),
    ]
    texts += [
        f"{random_text(seed % 4, 600)} {random_text(seed, seed % 7)}"
        for seed in range(120)
    ]
    append_parquet_file(
        tmp_path, jobs.DOCUMENTS, [(*row, None, None, None) for row in enumerate(texts)]
    )
    fingerprints = list(map(plain_fingerprint, texts))
    labels = components_by_brute_force(fingerprints, 2)
    assert len(set(labels)) < len(set(fingerprints)) < len(fingerprints)
    expected = [(i, f"{value:016x}", labels[i]) for i, value in enumerate(fingerprints)]
    assert tuples(jobs.simhash_duplicates(spark, str(tmp_path))) == expected


def test_keeps_one_row_per_duplicate_cluster(spark, either_route):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, text_a),
        (3, text_a),
        (4, text_a.upper()),
        (None, text_a),
        (5, text_b),
    ]
    deduped = simhash.remove_near_duplicates(make_documents(spark, rows))
    assert tuples(deduped) == tuples(
        make_documents(spark, [(None, text_a), (1, None), (3, text_a), (5, text_b)])
    )


def test_handles_empty_table(spark):
    assert simhash.remove_near_duplicates(make_documents(spark, [])).count() == 0
