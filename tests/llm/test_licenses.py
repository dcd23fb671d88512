import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from macropanel.llm import jobs, licenses
from macropanel.llm.license_templates import Template, default_templates
from macropanel.sources.inputs import read_table
from tests.llm.corpus import make_documents, random_text, random_words
from tests.support import tuples

NOTICE = "Released under the MIT Licence."


def dice_by_brute_force(left: list[str], right: list[str]) -> float:
    shared_bigrams = Counter(pairwise(left)) & Counter(pairwise(right))
    return 2 * shared_bigrams.total() / (len(left) + len(right) - 2)


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    base_words = random_words(rng, 30) * 2 + random_words(rng, 340)
    template_words = [
        base_words[:size] for size in (12, 20, 30, 45, 70, 110, 170, 260, 400)
    ]
    texts = []
    for _ in range(200):
        text, noise_rate = base_words[: rng.randint(8, 400)], rng.choice(
            [0, 0.04, 0.1, 0.15]
        )
        text[2:-2] = [
            "other" if rng.random() < noise_rate else word for word in text[2:-2]
        ]
        texts.append(text)
    templates = [
        Template(f"L{i}", " ".join(words)) for i, words in enumerate(template_words)
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    actual = tuples(licenses.detect_document_licenses(docs, templates))
    n_matches = 0
    for text, (_, _, license_id, score) in zip(texts, actual, strict=True):
        scores = [dice_by_brute_force(text, words) for words in template_words]
        if max(scores) >= 0.8:
            n_matches += 1
            assert license_id == f"L{scores.index(max(scores))}"
            assert score == pytest.approx(max(scores))
    assert n_matches > 80


def test_detects_every_template_when_rewrapped_inside_document(spark):
    templates = default_templates()
    comments = (textwrap.indent(textwrap.fill(t.text, 50), " * ") for t in templates)
    docs = make_documents(
        spark,
        enumerate(f"{random_text(0, 50)}\n{c}\n{random_text(1, 50)}" for c in comments),
    )
    actual = tuples(licenses.find_license_matches(docs))
    assert actual == [
        (
            doc_id,
            template.license_id,
            1.0,
            50,
            50 + len(re.findall(r"\w+", template.text)),
        )
        for doc_id, template in enumerate(templates)
    ]


def test_handles_substituted_names_adjacent_notices_and_near_misses(spark):
    bsd_text = next(
        t.text for t in default_templates() if t.license_id == "BSD-3-Clause"
    )
    texts = [
        re.sub("(?i)the copyright holder", "Example Widgets Limited", bsd_text),
        "All rights reserved. Licensed under the Apache License, Version 2.0.",
        "Licensed under CC BY-NC-SA 4.0.\nCode: licensed under the GNU GPL v2",
        "Licensed under the Apache License, Version 1.1. He studied at MIT under the dean.",
    ]
    actual = tuples(
        licenses.detect_document_licenses(make_documents(spark, enumerate(texts)))
    )
    assert [row[1] for row in actual] == [
        ["BSD-3-Clause"],
        ["Apache-2.0", "LicenseRef-All-Rights-Reserved"],
        ["CC-BY-NC-SA-4.0", "GPL-2.0"],
        [],
    ]


def test_handles_edge_case_rows_and_ties(spark, either_route):
    long_text = f"{random_text(0, 300_000)} {NOTICE}"
    rows = [
        (1, None),
        (2, ""),
        (3, NOTICE),
        (3, NOTICE),
        (None, NOTICE),
        (4, long_text),
    ]
    docs = make_documents(spark, [*rows, (5, f"{NOTICE}\n" * 3000)])
    result = licenses.detect_document_licenses(
        docs, [Template("B", NOTICE), Template("A", NOTICE)]
    )
    assert [row[2] for row in tuples(result)] == ["A", None, None, "A", "A", "A", "A"]


def test_handles_no_documents_or_no_templates(spark):
    docs = make_documents(spark, [(1, NOTICE)])
    assert licenses.detect_document_licenses(docs.limit(0)).count() == 0
    assert tuples(licenses.detect_document_licenses(docs, [])) == [(1, [], None, None)]


def test_job_detects_notices_in_generated_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = read_table(spark, data_dir, jobs.DOCUMENTS).filter(
        "text RLIKE '(?i)license|reserved'"
    )
    actual = jobs.document_licenses(spark, data_dir).filter("licenses != ''")
    assert tuples(actual.select("doc_id")) == tuples(expected.select("doc_id")) != []
