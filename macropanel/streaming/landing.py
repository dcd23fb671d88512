"""Ingest JSON Lines files from the landing zone into the response tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, sha2, trim, when

from macropanel.functions.strict_json import parse_object
from macropanel.operators.keys import has_null
from macropanel.operators.latest import deduplicate
from macropanel.session import materialize
from macropanel.sources.response_log import FX_FEED, INDICATOR_FEED, build_response_log
from macropanel.sources.schemas import FX_RESPONSES, INDICATOR_RESPONSES
from macropanel.sources.store import Store, Transaction
from macropanel.sources.tables import Table
from macropanel.streaming.runner import run_stream

RESPONSE_TABLES = {FX_FEED: FX_RESPONSES, INDICATOR_FEED: INDICATOR_RESPONSES}
CORRUPT_RECORDS = Table(
    "quarantine", {"feed": "string", "file_name": "string", "line": "string"}
)

# Both are null when a request times out. A record missing any other field is corrupt.
_OPTIONAL_FIELDS = ("status", "body")


def ingest(
    landing_dirs: Mapping[str, str], store: Store, interval: str | None = None
) -> None:
    """Ingest new files from each feed's landing folder into its response table.

    The Spark checkpoint tracks processed files so none is read twice, and responses that are
    already stored are skipped. Corrupt lines go to `CORRUPT_RECORDS` with their source file name.
    """
    streams = (
        store.spark.readStream.text(folder).select(
            lit(feed).alias("feed"),
            col("_metadata.file_path").alias("file_name"),
            col("value").alias("line"),
        )
        for feed, folder in sorted(landing_dirs.items())
    )

    def apply_batch(transaction: Transaction, lines: DataFrame) -> None:
        corrupt_dfs = [_ingest_feed(transaction, lines, feed) for feed in landing_dirs]
        transaction.append(CORRUPT_RECORDS, reduce(DataFrame.unionByName, corrupt_dfs))

    run_stream(reduce(DataFrame.unionByName, streams), store, apply_batch, interval)


def _ingest_feed(transaction: Transaction, lines: DataFrame, feed: str) -> DataFrame:
    """Append the feed's new responses and return its corrupt records."""
    table = RESPONSE_TABLES[feed]
    feed_lines = lines.filter((col("feed") == feed) & (trim("line") != ""))
    # Timestamps may have any offset; those without one are already in UTC.
    json_schema = table.ddl.replace("timestamp_ntz", "timestamp_ltz")
    to_utc_sql = (
        "timestampadd(MICROSECOND, unix_micros(fetched_at), TIMESTAMP_NTZ '1970-01-01')"
    )
    parsed_df = feed_lines.selectExpr(
        "*", f"inline(array({parse_object('line', json_schema)}))"
    )
    parsed_df = parsed_df.withColumn("fetched_at", expr(to_utc_sql))
    is_corrupt = has_null(
        [name for name in table.columns if name not in _OPTIONAL_FIELDS]
    )
    parsed_df = materialize(parsed_df.withColumn("line", when(is_corrupt, col("line"))))

    # Duplicates are exact copies, so only the matching day partitions need to be checked.
    valid_df = table.conform(parsed_df.filter(~is_corrupt))
    existing_df = transaction.read(table, beside=valid_df)
    new_df = deduplicate(valid_df, table.key).join(
        existing_df, list(table.key), "left_anti"
    )
    transaction.append(table, new_df)
    return CORRUPT_RECORDS.conform(parsed_df.filter(is_corrupt))


def list_stored_responses(store: Store) -> DataFrame:
    """Return one row per stored response, with the body replaced by its SHA-256 digest."""
    snapshot = store.snapshot()
    return build_response_log(
        snapshot.read(FX_RESPONSES), snapshot.read(INDICATOR_RESPONSES)
    ).select(
        "feed",
        "response_id",
        "series_code",
        "indicator_code",
        "fetched_at",
        "status",
        sha2("body", 256).alias("body_sha256"),
    )
