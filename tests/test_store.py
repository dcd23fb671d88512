import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from macropanel.session import materialize, new_scratch_path, temporary_tables
from macropanel.sources.store import BUCKETS_SETTING, Store
from macropanel.sources.tables import Table, by_bucket
from tests.support import append_parquet_file, configured, make_df, tuples

PRICES = Table("prices", {"id": "bigint", "price": "double"}, ("id",), by_bucket("id"))
NOTES = Table("notes", {"note": "string"})


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store = Store(spark, str(tmp_path / "a store"))
    store.publish(PRICES, make_df(spark, PRICES, [(1, 1.0), (2, 2.0)]))
    return store


def snapshot_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_table_can_be_overwritten_by_query_on_itself(store):
    snapshot = store.snapshot()
    doubled_df = snapshot.read(PRICES).withColumn("price", col("price") * 2)
    assert tuples(store.publish(PRICES, doubled_df)) == [(1, 2.0), (2, 4.0)]
    assert tuples(snapshot.read(PRICES)) == [(1, 1.0), (2, 2.0)]


def test_failed_write_rolls_back_transaction(spark, store):
    failing_df = store.read(PRICES).withColumn("price", raise_error("made-up failure"))
    with pytest.raises(
        PySparkException, match="made-up failure"
    ), store.transaction() as transaction:
        transaction.append(NOTES, make_df(spark, NOTES, [("written first",)]))
        transaction.replace(PRICES, failing_df)
    assert tuples(store.read(PRICES)) == [(1, 1.0), (2, 2.0)]
    assert not store.snapshot().has(NOTES)


def test_uncommitted_writes_are_visible_only_within_transaction(spark, store):
    with store.transaction() as transaction:
        transaction.upsert(PRICES, make_df(spark, PRICES, [(2, None), (3, 3.0)]))
        assert tuples(transaction.read(PRICES)) == [(1, 1.0), (2, None), (3, 3.0)]
        assert tuples(store.read(PRICES)) == [(1, 1.0), (2, 2.0)]


def test_commit_fails_after_concurrent_write(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stale_transaction:
        stale_transaction.replace(PRICES, make_df(spark, PRICES, [(8, 8.0)]))
        store.publish(PRICES, make_df(spark, PRICES, [(9, 9.0)]))
    assert tuples(store.read(PRICES)) == [(9, 9.0)]


def test_upserts_match_dict_semantics_when_bucket_setting_changes(spark, store):
    rng, expected = random.Random(1), {1: 1.0, 2: 2.0}
    for step in range(7):
        *upsert_keys, deleted_key = rng.sample(range(5), 3)
        bucket_override = configured(spark, {BUCKETS_SETTING: str(step + 1)})
        with bucket_override, store.transaction() as transaction:
            updates_df = make_df(
                spark, PRICES, [(key, float(step)) for key in upsert_keys]
            )
            replaced_keys_df = make_df(
                spark, PRICES, [(deleted_key, None), (upsert_keys[0], None)]
            )
            transaction.upsert(PRICES, updates_df, replacing=replaced_keys_df)
        expected.update(dict.fromkeys(upsert_keys, float(step)))
        expected.pop(deleted_key, None)
        assert tuples(store.read(PRICES)) == sorted(expected.items())
        assert store.latest_version() == step + 2


def test_upsert_reads_and_rewrites_only_affected_partitions(spark, store):
    store.publish(PRICES, make_df(spark, PRICES, [(key, 0.0) for key in range(100)]))
    before = store.snapshot().partitions(PRICES)
    updates_df = make_df(spark, PRICES, [(7, 1.0)])
    with store.transaction() as transaction:
        assert len(transaction.read(PRICES, beside=updates_df).inputFiles()) == 1
        transaction.upsert(PRICES, updates_df)
    after = store.snapshot().partitions(PRICES)
    assert len(after) == 8 and sum(after[name] != before[name] for name in after) == 1


def test_first_upsert_partitions_plain_parquet(spark, tmp_path):
    append_parquet_file(tmp_path, PRICES, [(key, 0.0) for key in range(10)])
    store = Store(spark, tmp_path)
    with store.transaction() as transaction:
        transaction.append(
            PRICES, make_df(spark, PRICES, [(key, 0.0) for key in range(10, 20)])
        )
    for key in (1, 2):
        with store.transaction() as transaction:
            transaction.upsert(PRICES, make_df(spark, PRICES, [(key, 1.0)]))
    assert tuples(store.read(PRICES)) == [
        (key, float(key in (1, 2))) for key in range(20)
    ]


def test_publish_does_not_modify_or_delete_existing_files(spark, store, tmp_path):
    before = snapshot_files(tmp_path)
    store.publish(PRICES, PRICES.empty(spark))
    assert before.items() <= snapshot_files(tmp_path).items()


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "trial").startswith(checkpoint_dir)
    assert new_scratch_path(spark, "trial") != new_scratch_path(spark, "trial")
    data_files = materialize(spark.range(3)).inputFiles()
    assert data_files and all(
        checkpoint_dir.removeprefix("file:") in path for path in data_files
    )


def test_temporary_tables_are_deleted_on_context_exit_even_on_error(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with pytest.raises(ZeroDivisionError), temporary_tables(spark):
        with temporary_tables(spark) as retain:
            inner_df = materialize(spark.range(3))
            retained_df = retain(inner_df)
        assert not exists_on_disk(inner_df) and retained_df.count() == 3
        raise ZeroDivisionError
    assert not exists_on_disk(retained_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "trial")
