import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import concat, lit

from macropanel.llm import archive, jobs, warc
from macropanel.sources.store import Store
from tests.llm.corpus import random_text, make_df, with_clashing_columns
from tests.support import append_parquet_file, assert_same_rows, run_sql

LARGE = "é" * 500
TRICKY = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\nPage-ID: 9\r\n\r\n\0" * 30
PAGES = [
    *((page_id, f"https://example.org/{page_id}", LARGE) for page_id in range(20, 60)),
    *((page_id, "https://example.org/small", "x" * 999) for page_id in (1, 2)),
    *(
        (page_id, "https://example.org/a b\r\nPage-ID: 0", TRICKY)
        for page_id in (3, 3, 4, 4)
    ),
    (5, None, None),
    (6, "", ""),
    (None, "https://example.org/none", LARGE),
    (-7, "https://example.org/long", random_text(0, 400_000)),
]


def make_external_record(record_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type:  {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def collect_record_bytes(records) -> list[bytes]:
    ordered = records.orderBy("file", "record_no").select(
        concat("header", "payload", "trailer")
    )
    return [bytes(row[0]) for row in ordered.collect()]


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_job_matches_reference_sql(spark, tmp_path, pages, either_route):
    append_parquet_file(tmp_path, jobs.PAGES, pages)
    expected = run_sql(tmp_path, jobs.ARCHIVED_PAGES_SQL, [jobs.PAGES])
    assert_same_rows(jobs.archived_pages(spark, str(tmp_path)).toArrow(), expected)
    assert expected["record_type"].to_pylist().count("revisit") == (41 if pages else 0)


def test_writes_one_gzip_member_per_record_and_round_trips_bytes(spark, tmp_path):
    pages = with_clashing_columns(
        make_df(spark, jobs.PAGES.ddl, [*PAGES, (8, "u", "y" * 2**24)])
    )
    warc.write_warc(warc.build_page_records(pages), str(tmp_path / "warc"), file_mb=1)
    members = []
    for path in sorted((tmp_path / "warc").glob("*.warc.gz")):
        content = path.read_bytes()
        while content:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(content))
            assert decompressor.eof
            content = decompressor.unused_data
    members = list(filter(None, members))
    assert len(members) == len(PAGES) + 1

    store = Store(spark, tmp_path / "archive")
    archive.add_records(store, warc.read_warc(spark, str(tmp_path / "warc")))
    assert (
        collect_record_bytes(archive.read_original_records(store.snapshot())) == members
    )
    assert store.read(archive.PAYLOADS).count() == 6


def test_ingesting_external_files_is_idempotent_and_deduplicates_payloads(
    spark, tmp_path
):
    body = bytes(range(256))
    content_type = "Content-Type: application/http; msgtype=response"
    digest = f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}"
    first_batch = [
        make_external_record("warcinfo", b"software: test\r\n") + b"\r\n",
        make_external_record(
            "response", b"HTTP/1.1 200 \xff\n\n" + body, content_type, digest
        ),
        # Deliberately alter the payload so it no longer matches its declared digest.
        make_external_record(
            "response", b"HTTP/1.1 200 OK\r\n\r\naltered", content_type, digest
        ),
    ]
    dangling_revisit = make_external_record("revisit", b"", "WARC-Refers-To: <x>")
    second_batch = [make_external_record("resource", body), dangling_revisit]
    store = Store(spark, tmp_path / "archive")
    (tmp_path / "a.warc").write_bytes(b"".join(first_batch))
    archive.add_records(store, warc.read_warc(spark, f"{tmp_path}/*.warc*"))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second_batch)))
    archive.add_records(store, warc.read_warc(spark, f"{tmp_path}/*.warc*"))

    assert (
        collect_record_bytes(archive.read_original_records(store.snapshot()))
        == first_batch + second_batch
    )
    assert store.read(archive.PAYLOADS).count() == 4
    resolved = (
        archive.read_resolved_records(store.snapshot())
        .orderBy("file", "record_no")
        .collect()
    )
    assert [row.digest_matches for row in resolved] == [None, True, False, None, None]
    assert [row.payload for row in resolved[3:]] == [body, None]

    store.publish(
        archive.PAYLOADS, store.read(archive.PAYLOADS).withColumn("payload", lit(b"?"))
    )
    with pytest.raises(SparkRuntimeException, match="Lost or altered payload"):
        archive.read_original_records(store.snapshot()).collect()


def test_truncated_file_raises_error_with_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_external_record("resource", b"0123456789")[:-9]
    )
    with pytest.raises(PythonException, match="cut.warc is not an intact WARC file"):
        warc.read_warc(spark, str(tmp_path)).collect()
