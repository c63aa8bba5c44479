"""Lake objects: listings and contents, read on the executors.

Spark's own file sources skip names that start with '_' or '.' and skip empty files, while the
lake counts them all. So the listing and the reading are done here, in Arrow batches inside
Spark tasks: the driver only starts the work, it never holds a listing or a byte of content.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward.schemas import LAKE_OBJECT, OBJECT_LISTING
from lakesteward.session import fresh_run_dir
from lakesteward.sources.files import spread
from lakesteward.sources.storage import filesystem

_LISTING_ARROW = pa.schema([("name", pa.string()), ("size", pa.int64()),
                            ("time_created", pa.timestamp("us", tz="UTC")),
                            ("is_dir", pa.bool_())])
_OBJECT_ARROW = pa.schema([("name", pa.string()), ("size", pa.int64()),
                           ("time_created", pa.timestamp("us", tz="UTC")),
                           ("content", pa.binary())])
_LISTING_DDL = "name string, size bigint, time_created timestamp, is_dir boolean"
# Content batches are cut at about this many bytes so that no Arrow batch grows unbounded.
_BATCH_BYTES = 4 * 1024 * 1024
# Listed files that are turned into rows at once.
_LISTED = 4096


def _starts_with(name: Column, prefix: str) -> Column:
    return name.startswith(prefix) if prefix else F.lit(True)


def list_objects(manifest: DataFrame, prefix: str = "") -> DataFrame:
    """Metadata of every object of a lake manifest under ``prefix``; no content is read.

    The manifest is the complete record of the lake (name, size, time_created[, content]). With
    column pruning the scan reads the three metadata columns only.
    """
    return manifest.where(_starts_with(F.col("name"), prefix)) \
        .select(*[F.col(f.name).cast(f.dataType) for f in OBJECT_LISTING])


def _lister(root: str):
    """List the direct entries of each given folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            for folder in batch.column("name").to_pylist():
                found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
                for at in range(0, len(found), _LISTED):
                    rows = [{"name": info.path[len(base):].lstrip("/"), "time_created": info.mtime,
                             "size": info.size, "is_dir": info.type == pafs.FileType.Directory}
                            for info in found[at:at + _LISTED]
                            if info.type in (pafs.FileType.File, pafs.FileType.Directory)]
                    yield pa.RecordBatch.from_pylist(rows, schema=_LISTING_ARROW)
    return run


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List every file under ``root`` whose relative name starts with ``prefix``, at any depth.

    Folders are listed level by level, each by itself, with the folders of a level spread over
    all cores. The listing is written to the shared folder, so it stays as it was found. Hidden
    and empty files are included; time_created is the modification time the store reports.
    """
    out = fresh_run_dir(spark, "listing")
    start = prefix.rsplit("/", 1)[0] if "/" in prefix else ""
    folders, levels = spark.range(1).select(F.lit(start).alias("name")), []
    while not levels or not folders.isEmpty():
        path = f"{out}/level{len(levels)}"
        spread(folders, "name").mapInArrow(_lister(root), _LISTING_DDL).write.parquet(path)
        levels.append(path)
        within = F.concat("name", F.lit("/"))
        folders = spark.read.schema(_LISTING_DDL).parquet(path).where("is_dir") \
            .where(_starts_with(within, prefix) | F.lit(prefix).startswith(within)).select("name")
    return spark.read.schema(_LISTING_DDL).parquet(*levels).where("not is_dir") \
        .where(_starts_with(F.col("name"), prefix)).select(*[F.col(f.name) for f in OBJECT_LISTING])


def _reader(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        rows = {"name": [], "size": [], "time_created": [], "content": []}
        held = 0
        for batch in batches:
            for name, created in zip(batch.column("name").to_pylist(),
                                     batch.column("time_created").to_pylist()):
                with fs.open_input_stream(f"{base}/{name}") as handle:
                    data = handle.read()
                rows["name"].append(name)
                rows["size"].append(len(data))
                rows["time_created"].append(created)
                rows["content"].append(data)
                held += len(data)
                if held >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict(rows, schema=_OBJECT_ARROW)
                    rows, held = {k: [] for k in rows}, 0
        if rows["name"]:
            yield pa.RecordBatch.from_pydict(rows, schema=_OBJECT_ARROW)
    return run


def read_objects(listing: DataFrame, root: str) -> DataFrame:
    """Read the bytes of listed objects; size becomes the byte length actually read."""
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LAKE_OBJECT)
    return spread(listing.select("name", "time_created"), "name") \
        .mapInArrow(_reader(root), ddl)


def scan_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every object under ``root`` whose name starts with ``prefix``, with its bytes."""
    return read_objects(list_files(spark, root, prefix), root)
