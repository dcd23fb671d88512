"""Five-stage pipeline from raw documents to packed training data, materialized between stages.

Every stage but the last preserves its input columns, including extra ones, and leaves clean
documents unchanged. Null and empty texts pass the filters; deduplication keeps one of them, which
is packed as a single end-of-text token. Deduplication also removes duplicate rows and breaks ties
by lowest `doc_id`. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from macropanel.llm import (
    decontamination,
    jobs,
    packing,
    secret_scan,
    simhash,
    toxicity,
)
from macropanel.session import materialize, temporary_tables
from macropanel.sources.inputs import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents classified as toxic by a model trained on the labelled corpus."""
    return toxicity.remove_toxic(docs, jobs.train_severity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of similar SimHash fingerprints."""
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that share a passage with the benchmark."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, jobs.BENCHMARK)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`. No documents are dropped."""
    return secret_scan.redact(docs, length_column="n_chars")


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids` and position in a training sequence."""
    chunks = jobs.tokenize_documents(docs).withColumn("ids_crc32", crc32("ids"))
    return packing.pack(chunks, jobs.SEQUENCE_LENGTH).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, jobs.DOCUMENTS)
    *filter_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as persist_result:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
