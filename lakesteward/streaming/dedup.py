"""Whole-row copies of metric rows dropped as they stream into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakesteward.streaming.sources import read_parquet_stream


def streaming_dedup(spark: SparkSession, source: str, schema: StructType, sink: str,
                    checkpoint: str, identity: Sequence[str] | None = None,
                    available_now: bool = True, max_files_per_trigger: int | None = None
                    ) -> StreamingQuery:
    """Start the dedup stream: a row reaches the sink unless an identical row already did.

    ``identity`` names the columns that identify a row (all columns when None). For the
    environmental metrics the load sequence is equal only on whole-row copies, so it identifies
    rows exactly with far less state. The Parquet file sink commits each batch once in its
    own log, so a restart neither loses nor repeats rows.
    """
    rows = read_parquet_stream(spark, source, schema, max_files_per_trigger)
    unique = rows.dropDuplicates(list(identity) if identity else None)
    writer = unique.writeStream.format("parquet").outputMode("append") \
        .option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()
