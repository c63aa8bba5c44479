"""Stream sources over Parquet folders (or a single Parquet file)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakesteward.sources import storage

_GLOB_CHARS = re.compile(r"([\[\]*?{}\\])")


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob
    that matches exactly that file (the source watches folders and patterns, not files)."""
    path = path.rstrip("/")
    if storage.is_dir(path) or not storage.exists(path):
        return path
    folder, name = path.rsplit("/", 1)
    escaped = _GLOB_CHARS.sub(r"\\\1", name[:-1])
    return f"{folder}/{escaped}[{name[-1]}]"


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving under ``path``, with a declared schema.

    ``maxFileAge`` is not limited, so files that arrive late with old times are still read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(path))
