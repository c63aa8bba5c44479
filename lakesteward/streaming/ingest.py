"""Incremental ingestion: lake objects arrive as a stream and every unseen incoming report is
added to the ledger, batch by batch, against the ledger as it grows.

The ledger is the only deduplication state. Each micro-batch is anti-joined with the ledger as
it stands (plus any read-only ledgers of other namespaces), then appended to it. A batch
replayed after a failure (appended but not yet committed to the checkpoint) therefore finds its
hashes already recorded and adds nothing. No watermark is used, so late objects are never
dropped and old hashes are never forgotten.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakesteward import policy
from lakesteward.operators import ingest
from lakesteward.schemas import LAKE_MANIFEST, LEDGER
from lakesteward.sources import tables
from lakesteward.sources.tables import union_all
from lakesteward.streaming.sources import read_parquet_stream


def _known(spark: SparkSession, ledger_path: str, also_known: Sequence[str]) -> DataFrame:
    ledgers = [tables.read_table(spark, p, LEDGER, missing_ok=True)
               for p in (ledger_path, *also_known)]
    return union_all(ledgers)


def ingest_batch(spark: SparkSession, batch: DataFrame, ledger_path: str, collection: str,
                 also_known: Sequence[str] = (), now: datetime | None = None) -> None:
    """Append the ledger rows of one batch of fingerprinted candidates."""
    stamp = now or datetime.now(timezone.utc)
    new = ingest.new_objects(batch, _known(spark, ledger_path, also_known))
    rows = ingest.audit_rows(new, collection, stamp)
    tables.append_table(rows, ledger_path, LEDGER)


def ingest_stream(spark: SparkSession, source: str, ledger_path: str, checkpoint: str,
                  collection: str = policy.DEFAULT_COLLECTION, also_known: Sequence[str] = (),
                  available_now: bool = True, max_files_per_trigger: int | None = None,
                  prefix: str = policy.INCOMING_PREFIX, suffix: str = policy.REPORT_SUFFIX
                  ) -> StreamingQuery:
    """Start the ingestion stream over lake objects landing as Parquet under ``source``.

    Candidates are chosen and hashed as in batch ingestion, inside the stream. Each batch's new
    rows are appended to ``ledger_path`` (created if absent); ``also_known`` ledgers count as
    known but are never written. The checkpoint makes a restart resume after the last
    committed batch. With ``available_now`` the query stops once everything present is read.
    """
    objects = read_parquet_stream(spark, source, LAKE_MANIFEST, max_files_per_trigger)
    candidates = ingest.fingerprint_objects(ingest.select_incoming(objects, prefix, suffix))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, ledger_path, collection, also_known)

    writer = candidates.writeStream.foreachBatch(each_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()
