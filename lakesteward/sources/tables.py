"""Warehouse tables stored as Parquet.

A table written by these functions is a folder of versions, ``<table>/v000001``, ``v000002`` ...
A version is committed once Spark has written its ``_SUCCESS`` marker; readers take the newest
committed version. Replacing a table writes the next version, so a failed or empty replacement
never touches the data readers see, and nothing is deleted. Appends add files to the current
version. A plain Parquet file or folder (as handed over by another system) is read as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesteward.sources import storage

_VERSION = re.compile(r"^v(\d{6,})$")
# Report hashes fill much of a table. As random hex digits they have no repeats for Spark's default codec to find.
_CODEC = "zstd"


def _versions(path: str) -> list[tuple[int, bool]]:
    """(number, committed) of every version folder of a table."""
    found = []
    for entry in storage.children(path):
        m = _VERSION.match(entry.base_name)
        if m and entry.type == storage.pafs.FileType.Directory:
            found.append((int(m.group(1)), storage.exists(f"{path}/{entry.base_name}/_SUCCESS")))
    return sorted(found)


def _version_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/v{number:06d}"


def current_path(path: str) -> str | None:
    """The folder or file readers should read, or None when the table does not exist."""
    path = path.rstrip("/")
    if not storage.exists(path):
        return None
    committed = [n for n, done in _versions(path) if done] if storage.is_dir(path) else []
    if committed:
        return _version_path(path, committed[-1])
    if storage.is_dir(path) and any(storage.data_files(_version_path(path, n)) for n, _ in _versions(path)):
        raise RuntimeError(f"{path} has data files but no committed version")
    if storage.is_dir(path) and not storage.data_files(path):
        return None
    return path


def table_exists(path: str) -> bool:
    return current_path(path) is not None


def conform(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Select the schema's columns in order, cast to its types; NOT NULL columns are enforced."""
    if schema is None:
        return df
    cols = []
    for field in schema:
        c = F.col(field.name).cast(field.dataType) if field.name in df.columns \
            else F.lit(None).cast(field.dataType)
        if not field.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null in NOT NULL column {field.name}"))) \
                .otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               missing_ok: bool = False) -> DataFrame:
    """Read a table. A missing table is empty when ``missing_ok``; any other failure raises."""
    current = current_path(path)
    if current is None:
        if missing_ok and schema is not None:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no table at {path}")
    if schema is None:
        return spark.read.parquet(current)
    stored = {c.lower() for c in spark.read.parquet(current).columns}
    missing = [f.name for f in schema if f.name.lower() not in stored]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(current)


def append_table(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Append rows, creating the table when it does not exist. Existing rows stay untouched."""
    path = path.rstrip("/")
    current = current_path(path)
    if current is None:
        numbers = [n for n, _ in _versions(path)] if storage.exists(path) else []
        target = _version_path(path, (numbers[-1] + 1) if numbers else 1)
    elif current == path and not storage.is_dir(path):
        raise ValueError(f"{path} is a single Parquet file; appends need a table folder")
    else:
        target = current
    conform(df, schema).write.mode("append").option("compression", _CODEC).parquet(target)


def replace_table(df: DataFrame, path: str, schema: StructType | None = None,
                  skip_empty: bool = False) -> bool:
    """Write the rows as the table's next version. Returns False when skipped as empty.

    The source of ``df`` may be the table itself: the old version stays readable while the new
    one is written, and becomes invisible only once the new one is committed. That also holds
    for a folder of plain Parquet files, which stay where they are.
    """
    path = path.rstrip("/")
    if skip_empty and df.isEmpty():
        return False
    if storage.exists(path) and not storage.is_dir(path):
        raise ValueError(f"{path} is a single Parquet file; replacing needs a table folder")
    numbers = [n for n, _ in _versions(path)] if storage.exists(path) else []
    conform(df, schema).write.mode("errorifexists").option("compression", _CODEC).parquet(
        _version_path(path, (numbers[-1] + 1) if numbers else 1))
    return True


def table_files(path: str) -> list[storage.pafs.FileInfo]:
    """The data files of the table's current version."""
    current = current_path(path)
    return storage.data_files(current) if current else []


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
