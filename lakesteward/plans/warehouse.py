"""Locating and loading the tables of a warehouse folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakesteward import policy
from lakesteward.schemas import LEDGER
from lakesteward.sources import tables

T = TypeVar("T")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
         missing_ok: bool = False) -> DataFrame:
    return tables.read_table(spark, table_path(folder, name), schema, missing_ok)


def load_many(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: load(spark, folder, n) for n in names}


def metric_tables(spark: SparkSession, folder: str,
                  names: Iterable[str] = policy.METRIC_TABLES) -> dict[str, DataFrame]:
    return load_many(spark, folder, names)


def lake_manifest(spark: SparkSession, folder: str, name: str = "lake_objects") -> DataFrame:
    """The lake as its manifest table records it: one row per object, bytes included."""
    return load(spark, folder, name)


def ledger(spark: SparkSession, folder: str, name: str = "hash_ledger",
           missing_ok: bool = True) -> DataFrame:
    """The hash ledger with its declared schema; a missing ledger reads as empty."""
    return load(spark, folder, name, LEDGER, missing_ok)


def storage_stats(path: str) -> tuple[int, object, str]:
    """(stored bytes, last change time, description) of a table from its file listing."""
    files = tables.table_files(path)
    size = sum(f.size or 0 for f in files)
    modified = max((f.mtime for f in files if f.mtime is not None), default=None)
    return size, modified, ""


def per_table(work: Callable[[str], T], names: Iterable[str], workers: int = 8
              ) -> dict[str, T | BaseException]:
    """Run ``work(name)`` for each table as concurrent Spark jobs; a failure is returned as the
    exception for that table and does not stop the others."""
    names = list(names)
    results: dict[str, T | BaseException] = {}
    if not names:
        return results

    def attempt(name: str):
        try:
            return work(name)
        except Exception as exc:
            return exc

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(names)))) as pool:
        for name, result in zip(names, pool.map(attempt, names)):
            results[name] = result
    return results


def table_names(folder: str) -> list[str]:
    """The names of all tables that a warehouse folder holds."""
    names = (entry.base_name for entry in tables.storage.children(folder))
    return sorted(n.removesuffix(".parquet") for n in names if n.endswith(".parquet") and n[0] not in "_.")
