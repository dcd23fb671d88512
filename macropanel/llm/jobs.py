"""Predefined corpus jobs. Each applies one operator to a full table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    transform,
)

from macropanel.llm import (
    archive,
    decontamination,
    embedding_dedup,
    licenses,
    main_text,
    packing,
    quotations,
    secret_scan,
    simhash,
    tokens,
    toxicity,
    warc,
)
from macropanel.session import new_scratch_path
from macropanel.sources import files
from macropanel.sources.inputs import read_table
from macropanel.sources.store import Store
from macropanel.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
LABELS = Table("labels", {"doc_id": "bigint", "toxic": "bigint"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

SEQUENCE_LENGTH = 4096
END_ID = 2
TOKENIZER_NAME = "word_bpe_49k.json"

# DuckDB SQL equivalent of `archived_pages`, reading from the `pages` view.
ARCHIVED_PAGES_SQL = """
WITH sized AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(coalesce(html, '')) AS payload_bytes
    FROM pages
), owned AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 AND page_id IS NOT NULL
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM sized
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM owned
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a passage with the benchmark and count the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return decontamination.flag_contamination(docs, benchmark)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of pattern matches, and all spans.

    A pattern's span covers the full match, so an assignment's span starts at the variable name.
    """

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    docs = read_table(spark, data_dir, DOCUMENTS)
    return secret_scan.find_secrets(docs, with_names=True).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, load them into a content-addressed archive, and return record metadata.

    If `output_dir` is set, the outputs are retained in its `warc` and `archive` subdirectories.
    Otherwise the WARC files are temporary and are deleted once they have been archived.
    """
    scratch_dir = new_scratch_path(spark, "output")
    base_dir = output_dir or scratch_dir
    warc.write_warc(
        warc.build_page_records(read_table(spark, data_dir, PAGES)), f"{base_dir}/warc"
    )
    store = Store(spark, f"{base_dir}/archive")
    archive.add_records(store, warc.read_warc(spark, f"{base_dir}/warc"))
    if not output_dir:
        files.delete_temp_folder(spark, f"{scratch_dir}/warc")
    return archive.read_resolved_records(store.snapshot()).select(
        warc.header_field("Page-ID").cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        warc.header_field("Page-ID", "referred_header").cast("long").alias("refers_to"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and expected severity on a scale of 0 to 3."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return toxicity.score_severity(docs, train_severity_model(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and score the longest match against its template."""
    doc_licenses = licenses.detect_document_licenses(
        read_table(spark, data_dir, DOCUMENTS)
    )
    return doc_licenses.withColumn("licenses", array_join("licenses", ","))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack token chunks into training sequences and return each chunk's position and checksum."""
    chunks = tokenize_documents(read_table(spark, data_dir, DOCUMENTS), tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack(chunk_metadata, SEQUENCE_LENGTH)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine >= 0.9, its component, and whether to keep it."""
    components = embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, EMBEDDINGS)
    )
    return components.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text.

    The model is trained on synthetic pages with common layouts and a weakly labelled input sample.
    """
    pages = read_table(spark, data_dir, PAGES)
    model = main_text.train(
        main_text.generate_synthetic_pages(spark).union(
            main_text.sample_weakly_labelled_pages(pages)
        )
    )
    texts = pages.select(
        "page_id", "url", main_text.main_text("html", model).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and duplicate group (Hamming distance <= 2)."""
    components = simhash.near_duplicates(read_table(spark, data_dir, DOCUMENTS))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a chat transcript in reply order, with quoted text removed."""
    return format_chats(read_table(spark, data_dir, CONVERSATIONS))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Format `conversations` as transcripts, with `turns` as a comma-separated string."""
    chats = quotations.format_transcripts(quotations.thread_messages(conversations))
    return chats.withColumn(
        "turns", array_join(col("turns").cast("array<string>"), ",", "")
    )


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a toxicity model on the corpus, deriving three severity grades from binary labels."""
    docs, labels = (read_table(spark, data_dir, table) for table in (DOCUMENTS, LABELS))
    examples = toxicity.sample_labelled_examples(docs, labels, grade="toxic")
    return toxicity.fit(toxicity.grade_by_intensity(examples))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs` into chunks of token ids. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokens.tokenize_and_chunk(
        docs, f"{base_dir}/{TOKENIZER_NAME}", END_ID, SEQUENCE_LENGTH
    )
