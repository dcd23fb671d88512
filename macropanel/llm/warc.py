"""Build and write WARC 1.1 records from pages, and read arbitrary WARC archives.

A record is three binary columns whose concatenation is exactly its bytes: the `header` (the WARC
fields, plus the HTTP headers if present), the `payload`, and the closing `trailer`.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    when,
)

from macropanel.functions import as_column
from macropanel.llm.words import split_batches
from macropanel.operators.skew import broadcast_or_salted_join
from macropanel.session import materialize
from macropanel.sources import files

MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Standard profile URI for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 4
_GZIP_WBITS = 31
_BATCH_BYTES = 4 * 2**20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
        "trailer": pa.binary(),
        "digest_matches": pa.bool_(),
    }
)


def header_field(name: str, header: Column | str = "header") -> Column:
    """Return the value of a WARC field, or null. HTTP headers with the same name are ignored."""
    fields = substring_index(as_column(header).cast("string"), "\r\n\r\n", 1)
    value = regexp_extract(fields, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Build one record per row of `pages`, with `html` as the payload and its id in `Page-ID`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    `page_id` becomes a response record and the others become revisit records that refer to it.
    Duplicate rows produce duplicate records. A null html becomes an empty payload, a null url is
    written as `about:blank`, and a page without an id is always a response. Payloads are never
    truncated. Other columns are ignored, and empty input produces no records.
    """
    uri = coalesce("url", lit("about:blank"))
    for unsafe_char in "\r\n\t ":
        uri = replace(uri, lit(unsafe_char), lit(f"%{ord(unsafe_char):02X}"))
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select("page_id", uri.alias("uri"), payload.alias("payload"))
    df = df.withColumn("digest", sha2("payload", 256))

    digest_groups = df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_groups = digest_groups.agg(
        F.max("page_id").alias("owner"), F.min("page_id").alias("first")
    )
    duplicate_digests = materialize(digest_groups.filter("first < owner").drop("first"))
    df = broadcast_or_salted_join(
        df, duplicate_digests, ["digest"], "left", spread_by="page_id"
    )

    is_revisit = col("page_id") < col("owner")
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id("owner")),
            "Page-ID": col("page_id"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + F.length(stored_payload),
        },
    )
    return df.select(
        concat(warc_header, http_header).cast("binary").alias("header"),
        stored_payload.alias("payload"),
        lit(b"\r\n\r\n").alias("trailer"),
    )


def write_warc(records: DataFrame, folder: str, file_mb: int = 128) -> None:
    """Write `.warc.gz` files, with one gzip member per record, to a new `folder`.

    Each file holds about `file_mb` megabytes of uncompressed records. Output goes through Spark's
    text writer, which commits each task's files exactly once on any file system.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "record"):
            members = [
                _compress_record(record) for record in batch["record"].to_pylist()
            ]
            # The writer appends a NUL separator to each row, so omit the last byte. That byte is
            # zero for any member under 16 MB; after a larger one, append an empty member.
            if members[-1][-1] != 0:
                members.append(_compress_record(b""))
            yield pa.record_batch({"members": [b"".join(members)[:-1]]})

    spark = records.sparkSession
    serialized = records.select(concat("header", "payload", "trailer").alias("record"))
    compressed = serialized.mapInArrow(compress_batches, "members binary").select(
        col("members").cast("string")
    )
    compressed.write.option("maxRecordsPerFile", file_mb).text(
        folder, compression="none", lineSep="\0"
    )
    for name in files.names(spark, folder):
        if name.endswith(".txt"):
            files.rename(
                spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('txt')}warc.gz"
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files at `path`, adding `file` and `record_no`.

    `digest_matches` indicates whether the payload matches the digest declared in its header; it is
    null for revisits and when no digest is declared. Each task holds one compressed file in memory
    at a time. A truncated or non-WARC file fails the job with an error that names the file.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record_no, record in enumerate(
                    _parse_records(file_path, content.as_py())
                ):
                    rows.append((file_path, record_no, *record))
                    buffered_bytes += len(record[0]) + len(record[1])
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)

    contents = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    return contents.select("path", "content").mapInArrow(
        parse_batches,
        "file string, record_no long, header binary, payload binary, trailer binary, "
        "digest_matches boolean",
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block with one line per non-null field, terminated by a blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same records."""
    name_hash = md5(concat_ws("/", col(page_id_col).cast("string"), "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _compress_record(record: bytes) -> bytes:
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS)


def _parse_records(
    file_path: str, content: bytes
) -> Iterator[tuple[bytes, bytes, bytes, bool | None]]:
    raw = io.BytesIO(content)
    stream = io.BufferedReader(
        gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw
    )
    try:
        line = stream.readline()
        while line:
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            parts = (field_line.partition(b":") for field_line in header_lines[1:-1])
            fields = {key.lower(): value.strip() for key, _, value in parts}
            length = int(fields[b"content-length"])
            block, trailer = stream.read(length), b""
            if not line.startswith(b"WARC/") or len(block) != length:
                raise ValueError("incomplete record")
            while (line := stream.readline()).isspace():
                trailer += line

            is_http = fields.get(b"content-type", b"").startswith(b"application/http")
            payload_start = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
            header, payload = (
                b"".join(header_lines) + block[:payload_start],
                block[payload_start:],
            )
            yield header, payload, trailer, _digest_matches(fields, payload)
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        raise ValueError(f"{file_path} is not an intact WARC file") from error


def _digest_matches(fields: dict[bytes, bytes], payload: bytes) -> bool | None:
    algorithm, _, declared = (
        fields.get(b"warc-payload-digest", b"").lower().partition(b":")
    )
    if (
        algorithm not in (b"md5", b"sha1", b"sha256")
        or fields.get(b"warc-type") == b"revisit"
    ):
        return None
    digest = hashlib.new(algorithm.decode(), payload).digest()
    encode = base64.b16encode if len(declared) == 2 * len(digest) else base64.b32encode
    return encode(digest).rstrip(b"=").lower() == declared.rstrip(b"=")
