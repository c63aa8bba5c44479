"""A lake inventory per zone, kept up to date as object listings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakesteward.operators.governance import inventory_by_prefix
from lakesteward.schemas import OBJECT_LISTING
from lakesteward.sources import tables
from lakesteward.streaming.sources import read_parquet_stream


def streaming_inventory(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None
                        ) -> StreamingQuery:
    """Start the inventory stream; each batch writes the complete inventory as the sink's next
    version. The per-zone aggregates live in the state store, so a restart resumes from the
    checkpoint. No watermark: late listings still count."""
    listing = read_parquet_stream(spark, source, OBJECT_LISTING, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tables.replace_table(batch, sink)

    writer = inventory_by_prefix(listing).writeStream.outputMode("complete") \
        .foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()
