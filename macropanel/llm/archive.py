"""A content-addressed archive of WARC records.

Payloads are deduplicated and keyed by SHA-256. Raw header bytes are stored in a separate table with
their payload's address, so a join reconstructs the original records. Addresses are computed from
the payload bytes, never taken from a header, and are verified on every read.

Empty payloads and duplicate records get no special handling. An empty archive returns no rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from macropanel.llm.warc import header_field
from macropanel.operators.skew import broadcast_if_small, salted_join
from macropanel.session import materialize, temporary_tables
from macropanel.sources.store import Snapshot, Store
from macropanel.sources.tables import Table

HEADERS = Table(
    "record_headers",
    {
        "file": "string",
        "record_no": "bigint",
        "record_type": "string",
        "record_id": "string",
        "refers_to": "string",
        "header": "binary",
        "trailer": "binary",
        "address": "binary",
        "digest_matches": "boolean",
    },
    key=("file", "record_no"),
)
PAYLOADS = Table(
    "payloads", {"address": "binary", "payload": "binary"}, key=("address",)
)

_RECORD_KEY = list(HEADERS.key)


def add_records(archive: Store, records: DataFrame) -> None:
    """Append records from `read_warc` in one commit, skipping those already archived.

    Deduplication runs on the headers, so payloads are written without a shuffle unless the list
    of duplicate record keys is too large to broadcast.
    """
    address = unhex(sha2("payload", 256))
    metadata_cols = {
        "record_type": header_field("WARC-Type"),
        "record_id": header_field("WARC-Record-ID"),
        "refers_to": header_field("WARC-Refers-To"),
        "address": address,
    }
    with temporary_tables(archive.spark), archive.transaction() as transaction:
        headers = materialize(HEADERS.conform(records.withColumns(metadata_cols)))
        first_keys = headers.groupBy("address").agg(
            F.min(struct(*_RECORD_KEY)).alias("place")
        )
        new_keys = first_keys.join(
            transaction.read(PAYLOADS), "address", "left_anti"
        ).select("place.*")
        duplicate_keys = materialize(
            headers.select(_RECORD_KEY).join(new_keys, _RECORD_KEY, "left_anti")
        )

        new_payloads = records.join(
            broadcast_if_small(duplicate_keys), _RECORD_KEY, "left_anti"
        )
        transaction.append(PAYLOADS, new_payloads.withColumn("address", address))
        transaction.append(
            HEADERS, headers.join(transaction.read(HEADERS), _RECORD_KEY, "left_anti")
        )


def read_original_records(archive: Snapshot) -> DataFrame:
    """Every record as it was added, byte for byte. A lost or altered payload fails the job."""
    return _with_payloads(archive.read(HEADERS), archive)


def read_resolved_records(archive: Snapshot) -> DataFrame:
    """Read all records, resolving each revisit to the payload of the record it references.

    `referred_header` holds that record's header. Both are null if it is not in the archive.
    """
    headers = archive.read(HEADERS)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = headers.filter(is_revisit).drop("address")
    non_revisits = headers.filter(~is_revisit)
    targets = non_revisits.select(
        col("record_id").alias("refers_to"),
        "address",
        col("header").alias("referred_header"),
    ).join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
    target = F.min(struct("address", "referred_header")).alias("target")
    targets = targets.groupBy("refers_to").agg(target).select("refers_to", "target.*")
    revisits = salted_join(
        revisits, targets, ["refers_to"], "left", spread_by="record_no"
    )
    resolved = non_revisits.unionByName(materialize(revisits), allowMissingColumns=True)
    return _with_payloads(resolved, archive)


def _with_payloads(headers: DataFrame, archive: Snapshot) -> DataFrame:
    valid_payloads = archive.read(PAYLOADS).filter(
        unhex(sha2("payload", 256)) == col("address")
    )
    joined = salted_join(
        headers, valid_payloads, ["address"], "left", spread_by="record_no"
    )
    is_missing = col("address").isNotNull() & col("payload").isNull()
    error = raise_error(concat(lit("Lost or altered payload "), F.hex("address")))
    return joined.withColumn(
        "payload", when(is_missing, error).otherwise(col("payload"))
    )
