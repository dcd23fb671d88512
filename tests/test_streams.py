"""Tests for streaming with arbitrary arrival order, batch boundaries and restarts."""

import json
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from macropanel.sources import schemas
from macropanel.sources.store import Store
from macropanel.streaming import landing
from tests.support import (
    tuples,
)

RESPONSE_TABLES = (schemas.FX_RESPONSES, schemas.INDICATOR_RESPONSES)


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def output(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))


def build_quote_row(
    quote_id: int, obs_date: str, rate: float | None, published_at: str = "2024-01-20"
) -> tuple:
    return quote_id, datetime.fromisoformat(published_at), "ALD", obs_date, rate


def test_ingest_preserves_bodies_quarantines_corrupt_records_and_deduplicates(
    spark, inbox, output
):
    def to_json(response_id: int, body: str | None) -> str:
        equivalent_times = [
            "03:04:05.000006",
            "03:04:05.000006Z",
            "05:04:05.000006+02:00",
        ]
        fetched_at = f"2026-11-02T{equivalent_times[int(response_id) % 3]}"
        fields = {"fetched_at": fetched_at, "currency_code": "ALD", "status": None}
        return json.dumps({"response_id": response_id, **fields, "body": body})

    bodies = ['a "b"\r\n\\ \u2028\U0001d4b1', "", None]
    # Synthetic corrupt records: truncated, concatenated, wrong data type and missing fields.
    corrupt_lines = [
        to_json(7, "x")[:-1],
        to_json(8, "x") + to_json(9, "x"),
        to_json(1.5, "x"),
        '{"response_id": 6}',
    ]
    feed_dirs = {feed: inbox / feed for feed in landing.RESPONSE_TABLES}
    for feed_dir in feed_dirs.values():
        feed_dir.mkdir(parents=True)
    (feed_dirs["fx"] / "first.jsonl").write_text(
        "\n".join([*map(to_json, range(3), bodies), "", *corrupt_lines])
    )
    paths = {feed: str(feed_dir) for feed, feed_dir in feed_dirs.items()}
    landing.ingest(paths, output)
    landing.ingest(paths, output)
    (feed_dirs["fx"] / "second.jsonl").write_text(
        "\n".join([to_json(1, ""), to_json(3, "new"), to_json(3, "new")])
    )
    landing.ingest(paths, output)

    fetched_at = datetime(2026, 11, 2, 3, 4, 5, 6)
    expected = [
        (n, fetched_at, "ALD", None, body) for n, body in enumerate([*bodies, "new"])
    ]
    assert tuples(output.read(schemas.FX_RESPONSES)) == expected
    quarantined = [
        (feed, Path(source_file).name, line)
        for feed, source_file, line in tuples(output.read(landing.CORRUPT_RECORDS))
    ]
    assert quarantined == [
        ("fx", "first.jsonl", line) for line in sorted(corrupt_lines)
    ]
