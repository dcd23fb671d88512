"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from macropanel.llm import jobs, randomness, secret_scan
from tests.llm.corpus import make_documents, random_text, make_df
from tests.support import append_parquet_file, tuples

BASE62 = next(
    encoding for encoding in randomness.ENCODINGS if encoding.name == "base62"
)
TERMS = "get set user account balance order item list request handler factory total value".split()


def random_token(seed: int, length: int = 40, alphabet: str = BASE62.alphabet) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_spans(text: str) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assign_pattern, text, re.I | re.A)
    matches = [
        *((m.start(), 0, m.end(), 8) for m in assignments if len(m[2]) >= 8),
        *((m.start(), 1, m.end(), 16) for m in re.finditer("AKIA[A-Z0-9]+", text)),
        *((m.start(), 2, m.end(), 32) for m in re.finditer("[0-9a-f]+", text)),
    ]
    kinds = ("assign", "access", "hex")
    return [
        (kinds[k], start, end)
        for start, k, end, min_len in sorted(matches)
        if end - start >= min_len
    ]


def test_job_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "Token",
        "API_key",
        "passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEF123456",
    ]
    parts += ["token=", "0123456789abcdef", "0f" * 16, "short", "😀é", "\n"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)] + [None, ""]
    append_parquet_file(
        tmp_path, jobs.DOCUMENTS, [(*row, None, None, None) for row in enumerate(texts)]
    )
    rows = tuples(jobs.secret_spans(spark, str(tmp_path)))
    for (_, *counts, digest, spans, _), text in zip(rows, texts, strict=True):
        expected = reference_spans(text or "")
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert counts == [
            sum(s[0] == kind for s in expected) for kind in secret_scan.PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", spans) == formatted_spans


def test_job_includes_key_name_in_assignment_span(spark, tmp_path):
    text = f'😀 Token = "{"0a" * 16}" password=1234567 api_key:AKIA{"A" * 12}'
    append_parquet_file(tmp_path, jobs.DOCUMENTS, [(1, text, None, None, None)])
    spans = "assign:2:43,hex:11:43,assign:62:86,access:70:86"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert tuples(jobs.secret_spans(spark, str(tmp_path))) == [
        (1, 2, 1, 1, digest, spans, 0)
    ]


def test_span_covers_only_value_unless_with_names_is_set(spark):
    docs = make_documents(spark, [(1, "my passwd: 12345678")])
    assert tuples(secret_scan.find_secrets(docs)) == [(1, [("assign", 11, 19)])]
    assert tuples(secret_scan.find_secrets(docs, with_names=True)) == [
        (1, [("assign", 3, 19)])
    ]


@pytest.mark.parametrize(
    "encoding", randomness.ENCODINGS, ids=lambda encoding: encoding.name
)
def test_infers_encoding_and_rarely_rejects_random_tokens(encoding):
    assert randomness.infer_encoding(encoding.alphabet * 4) == encoding
    for length in (encoding.shortest, 200):
        tokens = (random_token(seed, length, encoding.alphabet) for seed in range(1000))
        p_values = np.array(
            [
                randomness.run_randomness_tests(t, encoding.alphabet).p_value
                for t in tokens
            ]
        )
        assert (p_values <= 0.02).mean() <= 0.04


@pytest.mark.parametrize(
    ("structured", "telling_test"),
    [
        ("aZ3kEq" * 6, "uniform_symbols"),
        ("theSessionHandlerListensOnPort80", "uniform_classes"),
        ("AzH1CxJ3EvQ5GtN7IrP9KpBn", "runs"),
        (BASE62.alphabet, "serial_correlation"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(structured, telling_test):
    assert (
        getattr(
            randomness.run_randomness_tests(structured, BASE62.alphabet), telling_test
        )
        < 1e-3
    )


def test_rejection_thresholds_follow_benjamini_hochberg_per_stratum(spark):
    rng = np.random.default_rng(0)
    mixed = [*rng.random(500), *rng.random(500) ** 9]
    strata = {"mixed": mixed, "random": [0.3, 0.9], "zero": [0]}
    rows = [(name, float(p)) for name, p_values in strata.items() for p in p_values]
    thresholds = randomness.compute_rejection_thresholds(
        make_df(spark, "stratum string, p_value double", rows), 0.05
    )
    ranked = np.sort(strata["mixed"])
    exact = ranked[ranked <= 0.05 * np.arange(1, 1001) / 1000].max()
    assert set(thresholds) == {"mixed", "zero"}
    assert (
        0.85 * exact <= thresholds["mixed"]
        and (ranked[ranked <= thresholds["mixed"]] <= exact).all()
    )


def test_tokens_are_stratified_by_length():
    assert (
        len(
            {
                randomness.get_stratum(BASE62, length)
                for length in (20, 22, 40, 80, 2000)
            }
        )
        == 4
    )


def test_distinguishes_random_secrets_from_identifiers(spark):
    rng = random.Random(1)
    identifiers = [
        "".join(map(str.title, rng.choices(TERMS, k=6))) + "2" for _ in range(1000)
    ]
    texts = (
        [random_token(seed, 24 + seed % 30) for seed in range(200)]
        + identifiers
        + ["4111111111111111"]
    )
    result = secret_scan.find_secrets(
        make_documents(spark, enumerate(f"é {text}." for text in texts))
    )
    spans = [row[1] for row in tuples(result)]
    assert (
        sum(s == [("random", 2, 2 + len(t))] for s, t in zip(spans[:200], texts)) >= 190
    )
    assert sum(map(len, spans[200:])) <= 10


def test_detects_key_at_end_of_url_path(spark):
    base_url = "https://example.org/web-hooks/send_message/"
    result = secret_scan.find_secrets(
        make_documents(spark, [(1, base_url + random_token(3))])
    )
    assert tuples(result) == [(1, [("random", len(base_url), len(base_url) + 40)])]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    secret_text = f'😀 token="{"0a" * 20}" and {random_token(3)}'
    long_text = random_text(0, 300_000)
    rows = [
        (1, secret_text),
        (1, secret_text),
        (2, None),
        (3, ""),
        (None, f"{long_text} {random_token(2)}"),
        (4, "fine"),
    ]
    docs = make_documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    redacted = secret_scan.redact(docs, length_column="n_chars")
    expected_text = '😀 token="[SECRET]" and [SECRET]'
    assert redacted.dtypes == docs.dtypes
    assert tuples(redacted.select("doc_id", "text", "n_chars")) == [
        (None, f"{long_text} [SECRET]", len(long_text) + 9),
        *[(1, expected_text, len(expected_text))] * 2,
        (2, None, -1),
        (3, "", -1),
        (4, "fine", -1),
    ]


def test_handles_empty_table(spark):
    assert secret_scan.find_secrets(make_documents(spark, [])).count() == 0
    assert secret_scan.redact(make_documents(spark, [])).count() == 0
