"""Score toxicity severity with cumulative-link ordinal regression (McCullagh, 1980).

Each text has one latent score, a weighted sum of sparse word features. The probability that its
grade exceeds the k-th grade is `sigmoid(score - threshold[k])`, so all grades share the weights.
The model is fitted on a bounded sample of labelled documents and then scores the corpus in one pass
without a shuffle.

Each row is scored in full and independently, regardless of its id or any duplicates. Null text is
treated as empty. If no label is above grade 0, nothing is toxic. A probability exactly at the
toxicity threshold counts as toxic. Other columns are ignored regardless of their names, and empty
input produces no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    exp,
    lit,
    log,
    xxhash64,
    zeroifnull,
)

from macropanel.llm.optimize import minimize
from macropanel.llm.words import Words, iter_chunk_slices, split_batches
from macropanel.session import materialize, temporary_tables

MAX_EXAMPLES = 40_000
MAX_VOCABULARY = 16_384
TOXICITY_THRESHOLD = 0.5

# A word becomes a feature if it is at least this many times as common in toxic documents as in
# clean ones, and the likelihood-ratio test of that difference is significant at the 0.5% level.
_MIN_LIFT = 3.0
_MIN_EVIDENCE = 7.88
# An L1 penalty, smoothed near zero, encourages sparse weights.
_PENALTY = 0.3
_ROUNDING = 0.1


class Features(NamedTuple):
    """Sparse term `counts` in COO format, by text (`rows`) and vocabulary word (`columns`)."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pd.Index) -> "Features":
        words = Words.of(texts)
        columns = vocabulary.get_indexer(words.hashes)
        in_vocab = np.flatnonzero(columns >= 0)
        vocab_size = max(1, len(vocabulary))
        flat_indices, counts = np.unique(
            words.text_of(in_vocab) * vocab_size + columns[in_vocab], return_counts=True
        )
        return cls(*np.divmod(flat_indices, vocab_size), counts, np.diff(words.bounds))

    def entries(self, vocab_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse design matrix of log counts, with log length in column `vocab_size`.

        The length feature lets the model discount incidental matches in long texts.
        """
        text_indices = np.arange(len(self.n_words))
        return (
            np.concatenate([self.rows, text_indices]),
            np.concatenate([self.columns, np.full(len(text_indices), vocab_size)]),
            np.log1p(np.concatenate([self.counts, self.n_words / 1000])),
        )


@dataclass(frozen=True)
class TrainingExamples:
    """The vocabulary, features and grades of a labelled training sample."""

    vocabulary: pd.Index
    features: Features
    grades: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with shared `weights` and increasing `thresholds` between observed `grades`."""

    vocabulary: pd.Index
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Compute the latent score of a text."""

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk in iter_chunk_slices(texts):
                features = Features.of(texts[chunk], self.vocabulary)
                rows, columns, values = features.entries(len(self.vocabulary))
                scores[chunk] = np.bincount(rows, values * self.weights[columns])
            return pa.array(scores)

        return arrow_udf(score_batch, "double")(text)

    def expectation(self, score: Column, values: np.ndarray) -> Column:
        """Return the expectation of `values`, one per grade, given the latent `score`."""
        total = lit(float(values[0]))
        for increment, threshold in zip(np.diff(values.astype(float)), self.thresholds):
            total += float(increment) / (1 + exp(float(threshold) - score))
        return total


def score_severity(
    docs: DataFrame,
    model: SeverityModel,
    toxicity_threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return each row's toxic flag, P(grade > 0), expected severity and median grade."""
    score = col("score")
    toxic_probability = model.expectation(score, model.grades > 0)
    grade_index = sum(
        ((score >= float(threshold)).cast("int") for threshold in model.thresholds),
        lit(0),
    )
    return docs.select("doc_id", model.score("text").alias("score")).select(
        "doc_id",
        (toxic_probability >= toxicity_threshold).alias("toxic"),
        toxic_probability.alias("toxic_probability"),
        model.expectation(score, model.grades).alias("expected_severity"),
        lit(model.grades.tolist())[grade_index].alias("grade"),
    )


def remove_toxic(
    docs: DataFrame,
    model: SeverityModel,
    toxicity_threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Drop the rows of `docs` that `score_severity` would flag as toxic."""
    return docs.where(
        model.expectation(model.score("text"), model.grades > 0) < toxicity_threshold
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, grade: str, max_examples: int = MAX_EXAMPLES
) -> TrainingExamples:
    """Sample at most `max_examples` labelled documents by id hash and extract their features.

    `grade` names an integer column of `labels`, where 0 means clean. Null labels are ignored.
    Identical texts are deduplicated, keeping the highest grade when labels conflict.
    """
    doc_grades = labels.select(
        "doc_id", col(grade).cast("long").alias("grade")
    ).dropna()
    doc_grades = doc_grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sampled_grades = doc_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_grades), "doc_id")
    with temporary_tables(docs.sparkSession):
        sample = materialize(texts.groupBy("text").agg(F.max("grade").alias("grade")))
        vocabulary = _select_vocabulary(sample)
        table = _extract_feature_rows(sample, vocabulary).toArrow().sort_by("key")

    def flatten_column(name: str) -> np.ndarray:
        return table[name].combine_chunks().flatten().to_numpy()

    rows = table["columns"].combine_chunks().value_parent_indices().to_numpy()
    features = Features(
        rows,
        flatten_column("columns"),
        flatten_column("counts"),
        table["n_words"].to_numpy(),
    )
    return TrainingExamples(vocabulary, features, table["grade"].to_numpy())


def grade_by_intensity(examples: TrainingExamples, levels: int = 3) -> TrainingExamples:
    """Convert binary labels to grades 0 to `levels`, for data without severity ratings.

    Toxic examples are binned into quantiles by their count of abusive words. A word is abusive if
    it at least doubles the odds in an initial fit on the binary labels.
    """
    is_toxic = examples.grades > 0
    features = examples.features
    if not is_toxic.any():
        return examples
    is_abusive = fit(examples).weights[features.columns] >= 1
    abusive_counts = np.bincount(
        features.rows, features.counts * is_abusive, minlength=len(is_toxic)
    )
    bin_edges = np.unique(
        np.quantile(abusive_counts[is_toxic], np.arange(1, levels) / levels)
    )
    return replace(
        examples, grades=is_toxic * (1 + np.searchsorted(bin_edges, abusive_counts))
    )


def fit(examples: TrainingExamples) -> SeverityModel:
    """Fit the model by penalised maximum likelihood.

    Gaps between thresholds are optimised in log space, which keeps the thresholds increasing.
    """
    n_features = len(examples.vocabulary) + 1
    grades, ranks = np.unique(examples.grades, return_inverse=True)
    if len(grades) < 2:
        single_grade = grades if len(grades) else np.zeros(1, int)
        return SeverityModel(
            examples.vocabulary, np.zeros(n_features), np.zeros(0), single_grade
        )
    rows, columns, values = examples.features.entries(n_features - 1)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = np.bincount(rows, values * weights[columns])
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        # P(grade = k) is P(grade <= k) * P(grade >= k) times a factor that depends only on the
        # gap between that grade's thresholds.
        log_p_at_most = -np.logaddexp(0, scores - cutpoints[ranks + 1])
        log_p_at_least = -np.logaddexp(0, cutpoints[ranks] - scores)
        gap_factor = -np.expm1(-np.diff(cutpoints))[ranks]
        p_above = -np.expm1(log_p_at_most)
        p_below = -np.expm1(log_p_at_least)
        gap_term = 1 / gap_factor - 1

        smooth_abs = np.hypot(weights, _ROUNDING)
        loss = (
            _PENALTY * (smooth_abs - _ROUNDING).sum()
            - (log_p_at_most + log_p_at_least).sum()
        )
        weight_grad = np.bincount(
            columns, values * (p_above - p_below)[rows], minlength=n_features
        )
        threshold_grad = (
            np.bincount(ranks, p_below + gap_term)[1:]
            - np.bincount(ranks, p_above + gap_term)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [1, *np.diff(thresholds)]
        gradient = np.concatenate(
            [weight_grad + _PENALTY * weights / smooth_abs, gap_grad]
        )
        return loss - np.log(gap_factor).sum(), gradient

    best_params = minimize(objective, np.zeros(n_features + len(grades) - 1))
    return SeverityModel(examples.vocabulary, *unpack(best_params), grades)


def _select_vocabulary(sample: DataFrame) -> pd.Index:
    """Select the words most strongly associated with toxic examples."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = Words.of(batch["text"])
            codes, unique_hashes = pd.factorize(words.hashes)
            text_indices = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
            codes, text_indices = np.divmod(
                pd.unique(codes * len(batch) + text_indices), len(batch)
            )
            is_toxic = batch["grade"].to_numpy()[text_indices] > 0
            yield pa.record_batch(
                {
                    "word": unique_hashes,
                    "toxic": np.bincount(codes[is_toxic], minlength=len(unique_hashes)),
                    "clean": np.bincount(
                        codes[~is_toxic], minlength=len(unique_hashes)
                    ),
                }
            )

    n_toxic, n_total = sample.agg(count_if(col("grade") > 0), F.count("*")).first()
    if not 0 < n_toxic < n_total:
        return pd.Index([], np.int64)
    counts = sample.mapInArrow(count_documents, "word long, toxic long, clean long")
    counts = counts.groupBy("word").agg(
        *(F.sum(label).alias(label) for label in ("toxic", "clean"))
    )
    toxic = col("toxic")
    clean = col("clean")
    toxic_rate = n_toxic / n_total
    g_statistic = 2 * sum(
        count * zeroifnull(log(count / (toxic + clean) / expected))
        for count, expected in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    is_predictive = (toxic / toxic_rate >= _MIN_LIFT * clean / (1 - toxic_rate)) & (
        g_statistic >= _MIN_EVIDENCE
    )
    top_words = (
        counts.where(is_predictive)
        .orderBy(g_statistic.desc(), "word")
        .limit(MAX_VOCABULARY)
    )
    return pd.Index(np.sort(top_words.select("word").toArrow()["word"].to_numpy()))


def _extract_feature_rows(sample: DataFrame, vocabulary: pd.Index) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            features = Features.of(batch["text"], vocabulary)
            offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "grade": batch["grade"],
                    "n_words": features.n_words,
                    "columns": pa.ListArray.from_arrays(offsets, features.columns),
                    "counts": pa.ListArray.from_arrays(offsets, features.counts),
                }
            )

    schema = (
        "key long, grade long, n_words long, columns array<long>, counts array<long>"
    )
    return sample.withColumn("key", xxhash64("text")).mapInArrow(
        extract_features, schema
    )
