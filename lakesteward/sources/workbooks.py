"""Rows of spreadsheet workbooks (.xlsx), as they stand in the file.

Python only unpacks the archives, one workbook at a time in each task. What the cells mean is left to
DataFrame steps.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from lakesteward.sources.files import spread

# Kinds of cells: number, boolean, text.
NUMBER, BOOLEAN, TEXT = "n", "b", "t"
_DDL = "name string, sheet string, row int, cells array<struct<header string, kind string, value string>>"
_ROWS = pa.schema([("name", pa.string()), ("sheet", pa.string()), ("row", pa.int32()), ("cells", pa.list_(pa.struct(
    [("header", pa.string()), ("kind", pa.string()), ("value", pa.string())])))])
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _text(node: ElementTree.Element) -> str:
    """The text of an inline or shared string, without phonetic hints."""
    return "".join(t.text or "" for part in ([node], node.findall(f"{_MAIN}r")) for run in part for t in run.findall(f"{_MAIN}t"))


def _cells(row: ElementTree.Element, shared: list[str]) -> Iterator[tuple[str, str, str]]:
    """Column letters, kind and value of each filled cell of a row."""
    for number, cell in enumerate(row.findall(f"{_MAIN}c")):
        column = re.match("[A-Z]*", cell.get("r", "")).group() or str(number)
        kind, value = cell.get("t", "n"), cell.findtext(f"{_MAIN}v")
        if kind == "inlineStr":
            inline = cell.find(f"{_MAIN}is")
            value = None if inline is None else _text(inline)
        elif kind == "s" and value:
            value = shared[int(value)]
        if value:
            yield column, kind if kind in (NUMBER, BOOLEAN) else TEXT, value


def unpack(content: bytes) -> Iterator[tuple[str, int, list[dict]]]:
    """Sheet, row number and cells of every row below the first, which holds the headers.

    A sheet's first row gives row 1 without cells, so that empty sheets appear too. Raises where the file is
    not a whole workbook.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        tree = lambda name: ElementTree.fromstring(archive.read(name))
        shared = [_text(s) for s in tree("xl/sharedStrings.xml")] if "xl/sharedStrings.xml" in archive.namelist() else []
        targets = {link.get("Id"): posixpath.normpath(posixpath.join("/xl", link.get("Target")))[1:]
                   for link in tree("xl/_rels/workbook.xml.rels")}
        for sheet in tree("xl/workbook.xml").iter(f"{_MAIN}sheet"):
            name, headers = sheet.get("name"), {}
            yield name, 1, []
            for place, row in enumerate(tree(targets[sheet.get(_LINK)]).iter(f"{_MAIN}row"), 1):
                number = int(row.get("r", place))
                if number == 1:
                    headers = {column: value for column, _, value in _cells(row, shared)}
                else:
                    yield name, number, [{"header": headers[c], "kind": kind, "value": value}
                                         for c, kind, value in _cells(row, shared) if c in headers]


def _unpacker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column("name").to_pylist(), batch.column("content")):
            try:
                rows = [*unpack(content.as_py() or b"")]
            except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, ValueError, IndexError):
                rows = [(None, 0, [])]
            yield pa.RecordBatch.from_pylist([{"name": name, "sheet": s, "row": r, "cells": c} for s, r, c in rows], schema=_ROWS)


def read_workbooks(files: DataFrame) -> DataFrame:
    """name, sheet, row and cells (header, kind, value) of the rows of workbooks (name, content).

    Every sheet has a row 1 without cells. A damaged workbook gives one row without a sheet.
    """
    return spread(files.select("name", "content"), "name").mapInArrow(_unpacker, _DDL)
