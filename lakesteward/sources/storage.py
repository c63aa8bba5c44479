"""Small file-system helpers over pyarrow.fs, which reaches local disks, HDFS and object stores."""

from __future__ import annotations

import pyarrow.fs as pafs


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), local.rstrip("/") or "/"
    if "://" in path:
        fs, inner = pafs.FileSystem.from_uri(path)
        return fs, inner.rstrip("/")
    return pafs.LocalFileSystem(), path.rstrip("/") or "/"


def exists(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def is_dir(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type == pafs.FileType.Directory


def children(path: str) -> list[pafs.FileInfo]:
    """Direct entries of a folder (empty when it does not exist)."""
    fs, p = filesystem(path)
    return fs.get_file_info(pafs.FileSelector(p, allow_not_found=True, recursive=False))


def data_files(path: str) -> list[pafs.FileInfo]:
    """Data files of a table folder (or the file itself), without markers and hidden files."""
    fs, p = filesystem(path)
    info = fs.get_file_info(p)
    if info.type == pafs.FileType.File:
        return [info]
    if info.type == pafs.FileType.NotFound:
        return []
    found = fs.get_file_info(pafs.FileSelector(p, recursive=True))
    return [f for f in found if f.type == pafs.FileType.File
            and not any(part.startswith(("_", ".")) for part in f.path[len(p):].split("/") if part)]
