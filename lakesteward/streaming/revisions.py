"""Revision detection on metric rows arriving as a stream, late rows included.

Each batch is reduced to the newest two revisions of every key in it, which are stored with the
batch's number. The newest two revisions of a key overall are among them, in whatever order rows
arrive, so comparing the stored rows gives the result of the whole table. A key with a large
share of a batch is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakesteward import policy
from lakesteward.operators import revisions
from lakesteward.sources import tables
from lakesteward.streaming.sources import read_parquet_stream


def streaming_revisions(spark: SparkSession, source: str, schema, newest: str, checkpoint: str,
                        value: str = revisions.VALUE, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the revision stream over metric rows landing as Parquet under ``source``.

    The newest revisions are appended to the table at ``newest``; read the result with
    :func:`current_revisions`. A batch that is run again after a restart is stored once.
    """
    rows = read_parquet_stream(spark, source, schema, max_files_per_trigger)
    started = False

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        # Only the first batch after a start can have been stored before.
        again = not started and tables.table_exists(newest) and not tables.read_table(
            batch.sparkSession, newest).where(F.col("batch") == batch_id).isEmpty()
        if not again:
            top = revisions.newest_rows(batch, values=(value,)).drop("_rn")
            tables.append_table(top.withColumn("batch", F.lit(batch_id).cast("long")), newest)
        started = True

    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_revisions(spark: SparkSession, newest: str, value: str = revisions.VALUE,
                      sentinel=policy.SENTINEL) -> DataFrame:
    """The keys revised by their latest row so far: Hash, Year, new_val, old_val."""
    return revisions.detect_revisions(tables.read_table(spark, newest), value=value, sentinel=sentinel)
