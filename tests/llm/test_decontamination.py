import random
from itertools import combinations

import pytest

from macropanel.llm import decontamination, jobs
from macropanel.llm.decontamination import SpacedSeeds
from macropanel.sources.inputs import read_tables
from tests.llm.corpus import make_documents, random_text, make_df, random_words
from tests.support import tuples

BENCHMARK_ITEM = random_text(1, 30)


def make_benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def overlap_by_brute_force(text: list[str], item: list[str]) -> bool:
    for offset in range(-len(item), len(text)):
        matches = [
            0 <= offset + i < len(text) and text[offset + i] == w
            for i, w in enumerate(item)
        ]
        if any(sum(matches[i : i + 13]) >= 11 for i in range(len(item))):
            return True
    return False


def test_overlaps_match_brute_force(spark, either_route):
    rng = random.Random(0)
    items = [random_words(rng, rng.randint(13, 30)) for _ in range(6)]
    texts = []
    for _ in range(150):
        noise_rate = rng.choice([0, 0.15, 0.3, 0.5])
        noisy_item = [
            "other" if rng.random() < noise_rate else word for word in rng.choice(items)
        ]
        texts.append(
            random_words(rng, rng.randrange(9))
            + noisy_item[rng.randrange(5) :]
            + random_words(rng, 2)
        )
    overlaps = decontamination.find_overlaps(
        make_documents(spark, enumerate(map(" ".join, texts))),
        make_benchmark(spark, enumerate(map(" ".join, items))),
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if overlap_by_brute_force(text, item)
    ]
    assert 40 < len(expected) < 130
    assert tuples(overlaps.select("doc_id", "item_id")) == expected


def test_matching_tolerates_any_two_substitutions_but_not_three(spark):
    item = BENCHMARK_ITEM.split()[:13]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = (
        " ".join("x" if i in positions else w for i, w in enumerate(item))
        for positions in substitutions
    )
    flags = decontamination.flag_contamination(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark, [(1, " ".join(item))]),
    )
    assert [row[1] for row in tuples(flags)] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="No mask survives"):
        SpacedSeeds(masks=("1111111",))


def test_locates_overlap_at_end_of_long_document_ignoring_case_and_punctuation(spark):
    docs = make_documents(
        spark,
        [
            (
                1,
                f"{random_text(2, 400_000)} “{BENCHMARK_ITEM.upper().replace(' ', ', ')}”",
            )
        ],
    )
    overlaps = decontamination.find_overlaps(
        docs,
        make_benchmark(
            spark, [(9, BENCHMARK_ITEM), (7, BENCHMARK_ITEM), (7, BENCHMARK_ITEM)]
        ),
    )
    assert tuples(overlaps.drop("n_hits")) == [(1, 7, 400_000, 400_030)]


def test_short_items_require_full_match_and_overlaps_do_not_span_documents(spark):
    short_item = random_text(3, 8)
    too_short_item = random_text(4, 5)
    halves = (BENCHMARK_ITEM.split()[:7], BENCHMARK_ITEM.split()[7:14])
    texts = [
        f"a {short_item} b",
        short_item.rsplit(" ", 1)[0],
        too_short_item,
        *map(" ".join, halves),
    ]
    overlaps = decontamination.find_overlaps(
        make_documents(spark, enumerate(texts))
        .coalesce(1)
        .sortWithinPartitions("doc_id"),
        make_benchmark(spark, enumerate([short_item, too_short_item, BENCHMARK_ITEM])),
    )
    assert tuples(overlaps.select("doc_id", "item_id")) == [(0, 0)]


def test_handles_nulls_empty_text_and_duplicates(spark, either_route):
    docs = make_documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, BENCHMARK_ITEM),
            (3, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (4, "fine"),
        ],
    )
    items = make_benchmark(spark, [(None, BENCHMARK_ITEM), (1, None), (2, "")])
    flags = decontamination.flag_contamination(docs, items).select("doc_id", "n_items")
    assert tuples(flags) == [(None, 1), (1, 0), (2, 0), (3, 1), (3, 1), (4, 0)]
    clean_docs = decontamination.remove_contaminated(docs, items)
    assert tuples(clean_docs) == tuples(docs.filter("doc_id IN (1, 2, 4)"))


def test_handles_empty_tables(spark):
    docs = make_documents(spark, [(1, BENCHMARK_ITEM)])
    items = make_benchmark(spark, [(1, BENCHMARK_ITEM)])
    assert decontamination.flag_contamination(docs.limit(0), items).count() == 0
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == 1


def test_job_flags_all_generated_documents_containing_benchmark_items(spark, data_root):
    input_dir = data_root / "sf0.01"
    docs, items = map(
        tuples, read_tables(spark, str(input_dir), jobs.DOCUMENTS, jobs.BENCHMARK)
    )
    passages = [" ".join(text.split()) for _, text in items]
    exact_match_ids = {
        row[0] for row in docs if any(p in " ".join(row[1].split()) for p in passages)
    }
    contaminated = jobs.benchmark_contamination(spark, str(input_dir)).filter(
        "contaminated"
    )
    flagged_ids = {row[0] for row in tuples(contaminated)}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(exact_match_ids)
    )
