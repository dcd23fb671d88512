"""The abusive words in this file are synthetic test data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from macropanel.llm import jobs, toxicity
from macropanel.sources.inputs import read_tables
from tests.llm.corpus import make_documents, random_text, make_df, random_words
from tests.support import tuples

INSULTS = {1: ["dull", "meh"], 2: ["blarg", "snork"], 3: ["grrr", "zonk"]}


def make_toxicity_text(seed: int) -> str:
    rng = random.Random(seed)
    words = random_words(rng, rng.randint(10, 200))
    return " ".join(words + rng.choices(INSULTS[seed % 4], k=2) if seed % 4 else words)


def labels(spark, rows):
    return make_df(spark, "doc_id long, severity int", rows)


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, ((seed, make_toxicity_text(seed)) for seed in range(1200))
    )
    labels_df = labels(spark, ((seed, seed % 4) for seed in range(1200)))
    return toxicity.fit(toxicity.sample_labelled_examples(docs, labels_df, "severity"))


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, 1.0, -1.5]
    thresholds = [0.5, 1.5, 3.5]
    counts = rng.poisson(1, (20_000, 3))
    grades = np.searchsorted(
        thresholds, np.log1p(counts) @ weights + rng.logistic(size=20_000)
    )
    features = toxicity.Features(
        *counts.nonzero(), counts[counts > 0], np.zeros(20_000)
    )
    fitted = toxicity.fit(toxicity.TrainingExamples(pd.RangeIndex(3), features, grades))
    np.testing.assert_allclose(fitted.weights[:3], weights, atol=0.1)
    np.testing.assert_allclose(fitted.thresholds, thresholds, atol=0.1)


def test_predicts_grades_of_held_out_documents(spark, model):
    held_out = make_documents(
        spark, ((seed, make_toxicity_text(seed)) for seed in range(2000, 2400))
    )
    scored = toxicity.score_severity(held_out, model).toPandas()
    true_grades = scored["doc_id"] % 4
    assert (scored["grade"] == true_grades).mean() >= 0.95
    assert (scored["toxic"] == (true_grades > 0)).all()
    severities = scored.groupby(true_grades)["expected_severity"].mean()
    np.testing.assert_allclose(severities, range(4), atol=0.2)


def test_held_out_accuracy_on_generated_corpus(spark, data_root):
    docs, labels_df = read_tables(
        spark, str(data_root / "sf0.1"), jobs.DOCUMENTS, jobs.LABELS
    )
    is_held_out = col("doc_id") % 5 == 0
    examples = toxicity.sample_labelled_examples(
        docs, labels_df.where(~is_held_out), "toxic"
    )
    fitted = toxicity.fit(toxicity.grade_by_intensity(examples))
    assert list(fitted.grades) == [0, 1, 2, 3]
    scored = toxicity.score_severity(docs.where(is_held_out), fitted)
    predictions = scored.join(labels_df.toDF("doc_id", "label"), "doc_id").toPandas()
    false_positive_rate, recall = predictions.groupby("label")["toxic"].mean()
    assert false_positive_rate <= 0.01 and recall >= 0.85


def test_handles_edge_case_rows(spark, model):
    toxic_text = "Zonk, GRRR!"
    long_text = "fine " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, toxic_text),
        (3, toxic_text),
        (None, toxic_text),
        (4, long_text + toxic_text),
        (5, long_text),
    ]
    docs = make_documents(spark, rows)
    toxic_ids = tuples(
        toxicity.score_severity(docs, model).where("toxic").select("doc_id")
    )
    assert toxic_ids == [(None,), (3,), (3,), (4,)]
    assert tuples(toxicity.remove_toxic(docs, model)) == tuples(
        docs.where("doc_id IN (1, 2, 5)")
    )
    assert toxicity.score_severity(docs.limit(0), model).count() == 0


def test_sample_respects_max_examples_and_uses_highest_conflicting_label(spark):
    docs = make_documents(spark, [(1, "same"), (2, "same"), (3, None), (4, "other")])
    labels_df = labels(
        spark, [(1, 0), (1, 2), (2, 1), (3, 0), (4, None), (None, 1), (9, 1)]
    )
    assert sorted(
        toxicity.sample_labelled_examples(docs, labels_df, "severity").grades
    ) == [0, 2]
    assert (
        len(
            toxicity.sample_labelled_examples(
                docs, labels_df, "severity", max_examples=1
            ).grades
        )
        <= 1
    )


@pytest.mark.parametrize("rows", [[], [(1, 0)]], ids=["no labels", "only clean labels"])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    docs = make_documents(spark, [(1, random_text(0, 20))])
    examples = toxicity.sample_labelled_examples(docs, labels(spark, rows), "severity")
    fitted = toxicity.fit(toxicity.grade_by_intensity(examples))
    assert tuples(toxicity.score_severity(docs, fitted)) == [(1, False, 0.0, 0.0, 0)]
