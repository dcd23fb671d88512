"""The abusive words and the credential in this file are synthetic test data."""

import runpy
from collections import Counter

import pytest

import corpus_pipeline
from macropanel.llm import jobs
from macropanel.session import materialize
from macropanel.sources.inputs import read_table
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import append_parquet_file, tuples

CLEAN, TOXIC = range(100, 200), range(200, 230)
BENCHMARK_ITEM = random_text(1, 25)
EDGE_CASE_TEXTS = {
    1: None,
    2: "",
    3: f"{random_text(3, 40)} password=correct-horse",
    4: f"{random_text(4, 40)} {BENCHMARK_ITEM}",
    5: random_text(5, 20_000),
    6: f"{random_text(5, 20_000)} and more",
}


def write_corpus(data_dir, rows: list[tuple]) -> str:
    append_parquet_file(
        data_dir,
        jobs.DOCUMENTS,
        [(i, text, "en", None, len(text or "")) for i, text in rows],
    )
    append_parquet_file(
        data_dir,
        jobs.LABELS,
        [(i, int(i in TOXIC)) for i, _ in rows if i >= 100 and i % 5],
    )
    append_parquet_file(data_dir, jobs.BENCHMARK, [(0, BENCHMARK_ITEM)] if rows else [])
    return str(data_dir)


@pytest.fixture
def corpus(tmp_path) -> str:
    rows = [
        (i, random_text(i, 60) + " blarg snork" * (i in TOXIC))
        for i in [*CLEAN, *TOXIC, 100]
    ]
    return write_corpus(tmp_path, [*EDGE_CASE_TEXTS.items(), *rows])


def test_each_stage_changes_only_targeted_rows(spark, corpus):
    docs = with_clashing_columns(read_table(spark, corpus, jobs.DOCUMENTS))
    changes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, corpus))
        assert result.dtypes == docs.dtypes
        before = Counter(tuples(docs))
        after = Counter(tuples(result))
        removed, added = before - after, after - before
        changes.append(
            ([row[0] for row in removed], [(row[1], row[4]) for row in added])
        )
        docs = result
    redacted = EDGE_CASE_TEXTS[3].replace("correct-horse", "[SECRET]")
    assert changes == [
        (list(TOXIC), []),
        ([2, 6, 100], []),
        ([4], []),
        ([3], [(redacted, len(redacted))]),
    ]


def test_pipeline_packs_documents_that_pass_filters(spark, corpus):
    chunks = corpus_pipeline.run(spark, corpus).toPandas()
    assert set(chunks["doc_id"]) == {1, 3, 5, *CLEAN}
    assert (
        chunks.groupby("doc_id")["length"].transform("sum") == chunks["doc_tokens"]
    ).all()
    assert (chunks["ids"].map(len) == 4 * chunks["length"]).all()
    assert chunks.groupby("sequence_id")["length"].sum().max() == 4096


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0


def test_cli_runs_job_and_saves_output(spark, corpus, tmp_path, monkeypatch):
    output_path = str(tmp_path / "spans")
    monkeypatch.setattr(
        "sys.argv", ["llm", "secret_spans", corpus, "--save", output_path]
    )
    runpy.run_module("macropanel.llm", run_name="__main__")
    assert tuples(
        spark.read.parquet(output_path).where("n_assign = 1").select("doc_id")
    ) == [(3,)]
