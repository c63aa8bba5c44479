"""Moving and retiring lake objects, one status row per object.

The work runs in Spark tasks over a plan DataFrame. Each object is handled on its own, so one
failure gives an 'error' row and the others go on. Both operations are safe to retry: a file
already moved reads as 'moved', an object already retired as 'deleted'. No bytes are destroyed:
a move relocates the object and never replaces other bytes at its destination, and a deletion
moves the object out of the lake into a retention area the caller names. Names that lead out of
the lake are refused.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.sources.storage import filesystem

_MOVE_ARROW = pa.schema([("src", pa.string()), ("dst", pa.string()), ("status", pa.string())])
_DELETE_ARROW = pa.schema([("name", pa.string()), ("status", pa.string())])


def spread(df: DataFrame, column: str) -> DataFrame:
    """Deal rows that stand for files over all cores.

    The number is given because adaptive execution, which sees only short names, would otherwise
    put thousands of files in one task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, F.col(column))


def _inside(base: str, name: str) -> str:
    """The path of a lake object; fails for a name that leads out of the lake."""
    if not name or name.startswith("/") or ".." in name.split("/"):
        raise ValueError(f"not a name within the lake: {name!r}")
    return f"{base}/{name}"


def _present(fs: pafs.FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type == pafs.FileType.File


def _digest(fs: pafs.FileSystem, path: str) -> str:
    digest = sha256()
    with fs.open_input_stream(path) as handle:
        while chunk := handle.read(1 << 22):
            digest.update(chunk)
    return digest.hexdigest()


def _relocate(fs: pafs.FileSystem, src: str, dst: str) -> None:
    """Move a file, also when an interrupted move has left a whole copy at ``dst``."""
    if _present(fs, dst) and _digest(fs, src) != _digest(fs, dst):
        raise FileExistsError(dst)
    fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
    fs.move(src, dst)


def _move(fs: pafs.FileSystem, src: str, dst: str, file_hash: str | None) -> str:
    if _present(fs, src):
        _relocate(fs, src, dst)
        return "moved"
    done = _present(fs, dst) and file_hash in (None, _digest(fs, dst))
    return "moved" if done else "error"


def _mover(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                try:
                    status = "collision" if row["collision"] else _move(
                        fs, _inside(base, row["src"]), _inside(base, row["dst"]), row["file_hash"])
                except Exception:
                    status = "error"
                out.append({"src": row["src"], "dst": row["dst"], "status": status})
            yield pa.RecordBatch.from_pylist(out, schema=_MOVE_ARROW)
    return run


def move_objects(plan: DataFrame, root: str) -> DataFrame:
    """Carry out an archive plan (src, dst, collision): one (src, dst, status) row per row.

    status is 'moved' when dst holds the bytes and src is gone, 'collision' when the plan flags
    the destination as taken (nothing changes), 'error' when the move failed. When src is already
    gone, dst counts as moved only if it has the plan's ``file_hash``, where the plan has one.
    """
    file_hash = F.col("file_hash") if "file_hash" in plan.columns else F.lit(None).cast("string")
    rows = plan.select("src", "dst", F.coalesce("collision", F.lit(False)).alias("collision"),
                       file_hash.alias("file_hash"))
    return spread(rows, "src").mapInArrow(_mover(root), "src string, dst string, status string")


def _retirer(root: str, retention_root: str | None, dry_run: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        keep_base = filesystem(retention_root)[1] if retention_root else None
        for batch in batches:
            out = {"name": [], "status": []}
            for name in batch.column("name").to_pylist():
                status = "planned"
                if not dry_run:
                    try:
                        path = _inside(base, name)
                        if _present(fs, path):
                            _relocate(fs, path, _inside(keep_base, name))
                        status = "error" if _present(fs, path) else "deleted"
                    except Exception:
                        status = "error"
                out["name"].append(name)
                out["status"].append(status)
            yield pa.RecordBatch.from_pydict(out, schema=_DELETE_ARROW)
    return run


def delete_objects(plan: DataFrame, root: str, dry_run: bool = True,
                   retention_root: str | None = None) -> DataFrame:
    """Take the planned objects (a ``name`` column) out of the lake: one (name, status) row each.

    With ``dry_run`` nothing changes and every status is 'planned'. Otherwise each object is moved
    to ``retention_root`` (on the lake's file system) and reads 'deleted' once its name is gone
    from the lake, 'error' when that failed. Objects already gone read 'deleted'.
    """
    if not dry_run and not retention_root:
        raise ValueError("deleting needs a retention_root to move expired objects to")
    return spread(plan.select("name"), "name") \
        .mapInArrow(_retirer(root, retention_root, dry_run), "name string, status string")
