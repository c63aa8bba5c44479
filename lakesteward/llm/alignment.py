"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are linked, and
the text between two such places is a group of tokens that correspond as a whole.

An inverted index says which documents link a pair of tokens. Documents are numbered in blocks, and per block
and pair there is one bitmap for each binary digit of the number of links in a document: a bit in plane k counts
2**k links. Bytes without a bit are left out. All planes joined by OR give the documents of a pair, and a pair's
links are the sum of its planes' weighted bits. A pair has one short row per block, however many documents link
it, so common pairs don't weigh on one task; the same postings then carry the pair's score back to the documents.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from lakesteward.llm.packing import load_encoder
from lakesteward.llm.text import stored

# Documents of a block, and the characters after which a block ends early.
BLOCK, BLOCK_SIZE = 4096, 1 << 23
# Characters of the documents whose tokens are held at once.
CHUNK = 1 << 20
# Characters that are encoded at once; longer texts are cut between words, where no token goes on.
PART = 1 << 20
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# One byte of a bitmap: 64 * (which eight documents) + plane, and their bits.
ENTRY = np.dtype([("place", "<u2"), ("bits", "u1")])
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class ByteLevel:
    """Ids by a byte-level vocabulary in a tokenizer JSON file, and how many bytes each id stands for."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # such files write every byte as one character
            self.lengths[i] = len(token)
        self.encode = load_encoder(path)


class Pieces:
    """Ids by a SentencePiece model, likewise, and the bytes themselves."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("\u2581", " ").encode()
                      for i, name in enumerate(names)]
        self.lengths = np.array([len(b) for b in self.bytes])
        self.encode = model.encode


@cache
def tokenizers(path_a: str, path_b: str) -> tuple[ByteLevel, Pieces]:
    return ByteLevel(path_a), Pieces(path_b)


@cache
def _written(n: int) -> list[bytes]:
    """Every id below n in decimal with a comma, then all with a bar, then all with a semicolon."""
    return [b"%d%s" % (i, end) for end in (b",", b"|", b";") for i in range(n)]


def _parts(text: str) -> list[str]:
    """Cut a long text at single blanks, which are left out."""
    found, start = [], 0
    while len(text) - start > PART:
        cut = _BETWEEN_WORDS.search(text, start + PART)
        if not cut:
            break
        found.append(text[start:cut.start()])
        start = cut.end()
    return [*found, text[start:]]


def _encode(texts: list[str], a: ByteLevel, b: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all texts by both tokenizers, end to end, and how many each text has.

    Texts that either tokenizer changes have none.
    """
    flat_a, flat_b, counts = [], [], np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts):
        if not text:
            continue
        parts = _parts(text)
        of_a, of_b = [a.encode(" " + part) for part in parts], b.encode(parts, num_threads=1)
        if all(a.lengths[x].sum() == 1 + len(part) and b"".join(map(b.bytes.__getitem__, y)) == b" " + part
               for part, x, y in zip((p.encode() for p in parts), of_a, of_b)):
            flat_a += of_a
            flat_b += [np.array(y, np.int64) for y in of_b]
            counts[:, row] = sum(map(len, of_a)), sum(map(len, of_b))
    none = [np.zeros(0, np.int64)]
    return np.concatenate(none + flat_a).astype(np.int64), np.concatenate(none + flat_b), *counts


class Links:
    """The links between the tokens of some documents."""

    def __init__(self, texts: list[str], a: ByteLevel, b: Pieces):
        self.a, self.b, self.n_a, self.n_b = _encode(texts, a, b)
        ends_a, ends_b = np.cumsum(a.lengths[self.a]), np.cumsum(b.lengths[self.b])
        self.last_a = np.flatnonzero(np.isin(ends_a, ends_b, assume_unique=True))  # the last token of each group
        self.last_b = np.searchsorted(ends_b, ends_a[self.last_a])
        self.doc = np.repeat(np.arange(len(texts)), self.n_a)[self.last_a]
        self.n_groups = np.bincount(self.doc, minlength=len(texts))
        self.pair = self.a[self.last_a] * len(b.lengths) + self.b[self.last_b]

    def groups(self) -> Iterator[bytes]:
        """The groups of each document, as ``a1,a2|b1;a3|b2,b3``."""
        n = max(self.a.max(initial=0), self.b.max(initial=0)) + 1
        n = 1 << int(n).bit_length()
        written, a, b = _written(n), self.a.copy(), self.b.copy()
        a[self.last_a] += n
        b[self.last_b] += 2 * n
        # A group's tokens of b come right after those of a.
        sizes_a, sizes_b = np.diff(self.last_a, prepend=-1), np.diff(self.last_b, prepend=-1)
        group_a, group_b = np.repeat(np.arange(len(sizes_a)), sizes_a), np.repeat(np.arange(len(sizes_b)), sizes_b)
        joined = np.zeros(len(a) + len(b), np.int64)
        joined[np.arange(len(a)) + (self.last_b - sizes_b + 1)[group_a]] = a
        joined[np.arange(len(b)) + (self.last_a + 1)[group_b]] = b
        start = 0
        for n_tokens in (self.n_a + self.n_b).tolist():
            yield b"".join(map(written.__getitem__, joined[start:start + n_tokens].tolist()))[:-1]
            start += n_tokens

    def columns(self, keep_groups: bool) -> dict[str, pa.Array]:
        groups = [*self.groups()]
        found = dict(zip(COUNTS, map(pa.array, (self.n_a, self.n_b, self.n_groups, self.n_groups))))
        found["groups_sha256"] = pa.array([sha256(g).hexdigest() if g else "" for g in groups], pa.string())
        return found | ({"groups": pa.array([g.decode() for g in groups], pa.string())} if keep_groups else {})

    def keys(self, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Each pair with each document that links it, numbered from ``first`` in its block, and how often."""
        return np.unique(self.pair * BLOCK + self.doc + first, return_counts=True)


def _bitmaps(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The pairs of a block, the number of documents and of links of each, and its bitmaps."""
    planes = []
    for plane in range(int(times.max(initial=0)).bit_length()):
        held = keys[times >> plane & 1 == 1]
        planes.append(((held >> 3) * 64 + plane) * 8 + (held & 7))
    bits = np.sort(np.concatenate([np.zeros(0, np.int64), *planes]))
    place, first = np.unique(bits >> 3, return_index=True)
    if not len(place):
        return place, place, place, pa.array([], pa.binary())
    byte = np.bitwise_or.reduceat(1 << (bits & 7), first)
    eight, start = np.unique(place >> 6, return_index=True)  # all planes of the same eight documents
    pair, begin = np.unique(eight // (BLOCK // 8), return_index=True)
    n_docs = np.add.reduceat(np.bitwise_count(np.bitwise_or.reduceat(byte, start)).astype(np.int64), begin)
    n_links = np.add.reduceat(np.bitwise_count(byte).astype(np.int64) << (place & 63), start[begin])
    entries = np.empty(len(place), ENTRY)
    entries["place"], entries["bits"] = place % (BLOCK * 8), byte
    ends = np.append(start[begin], len(place)) * ENTRY.itemsize
    bitmaps = pa.Array.from_buffers(pa.binary(), len(pair), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(entries)])
    return pair, n_docs, n_links, bitmaps


def _index(path_a: str, path_b: str, keep_groups: bool, schema: pa.Schema):
    """A row for each document, and one for each pair of tokens that a block of documents links."""
    def rows(n: int, **columns) -> pa.RecordBatch:
        return pa.record_batch([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokenizers(path_a, path_b)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, sizes = batch.column("doc_id"), pc.utf8_length(batch.column("text")).to_pylist()
            end = 0
            while end < len(sizes):
                start, size, found = end, 0, []
                while end < len(sizes) and end - start < BLOCK and size < BLOCK_SIZE:
                    first, held = end, 0
                    while end < len(sizes) and end - start < BLOCK and held < CHUNK:
                        held += sizes[end]
                        end += 1
                    size, n = size + held, end - first
                    links = Links(batch.column("text").slice(first, n).to_pylist(), a, b)
                    found.append(links.keys(first - start))
                    yield rows(n, block=pa.array([number] * n), place=pa.array(range(first - start, end - start), pa.int32()),
                               doc_id=ids.slice(first, n), **links.columns(keep_groups))
                pair, n_docs, n_links, bitmaps = _bitmaps(*map(np.concatenate, zip(*found)))
                yield rows(len(pair), block=pa.array([number] * len(pair), pa.int64()), pair=pa.array(pair),
                           n_docs=pa.array(n_docs), n_links=pa.array(n_links), bitmaps=bitmaps)
                number += 1
    return index


def _scores(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the pairs' counts over the links of each document of a block, and its links of best pairs."""
    sums, seen = np.zeros((2, BLOCK), np.int64), np.zeros(BLOCK, bool)
    for batch in batches:
        bitmaps = batch.column("bitmaps")
        ends = np.frombuffer(bitmaps.buffers()[1], np.int32)[bitmaps.offset:bitmaps.offset + len(bitmaps) + 1]
        entries = np.frombuffer(bitmaps.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(ENTRY)
        entry, bit = np.nonzero(np.unpackbits(entries["bits"][:, None], axis=1, bitorder="little"))
        place = entries["place"][entry].astype(np.int64)
        doc, links = (place >> 6) * 8 + bit, 1 << (place & 63)
        row = np.repeat(np.arange(len(bitmaps)), np.diff(ends) // ENTRY.itemsize)[entry]
        for total, column in zip(sums, ("best", "count")):
            value = batch.column(column).to_numpy(zero_copy_only=False).astype(np.int64)
            np.add.at(total, doc, value[row] * links)
        seen[doc] = True
    found = np.flatnonzero(seen)
    yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()] * len(found), pa.int64()), "place": pa.array(found, pa.int32()),
                                      "n_best": sums[0][found], "count_sum": sums[1][found]})


def _pair_counts(pairs: DataFrame, n_b: int) -> DataFrame:
    """Documents and links of each pair in the whole corpus, and whether no other pair of its second token has more."""
    counts = pairs.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair") % n_b))
    return counts.withColumn("best", F.col("count") == most)


class Alignment:
    """The alignment of two tokenizers on a corpus, computed once and written to the shared folder.

    ``tokenizer`` is a byte-level vocabulary (JSON), ``model`` a SentencePiece model that puts a blank before
    each text; the first gets that blank too. Strings of special tokens in a text are ordinary text. A text
    that is null, empty or changed by either tokenizer has no tokens. Rows of one id are kept apart. An empty
    table gives empty results; further columns are ignored.
    """

    def __init__(self, docs: DataFrame, tokenizer: str, model: str, keep_groups: bool = True):
        kind = dict(docs.dtypes)["doc_id"]
        ddl = (f"block long, place int, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "groups_sha256 string, pair long, n_docs long, bitmaps binary")
        schema = to_arrow_schema(docs.sparkSession.createDataFrame([], ddl).schema)
        found = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                       .mapInArrow(_index(tokenizer, model, keep_groups, schema), ddl), "token-pairs")
        self.docs = found.filter("pair is null").drop("pair", "n_docs", "bitmaps", *([] if keep_groups else ["groups"]))
        self.postings = found.filter("pair is not null").select("block", "pair", "n_docs", "n_links", "bitmaps")
        self.n_b = SentencePieceProcessor(model_file=model).get_piece_size()

    def pairs(self) -> DataFrame:
        """Every linked pair of ids, ``a`` and ``b``: its documents, its links, and whether ``a`` is the best match of ``b``."""
        return _pair_counts(self.postings, self.n_b).select(
            F.expr(f"pair div {self.n_b}").alias("a"), (F.col("pair") % self.n_b).alias("b"), "n_docs",
            F.col("count").alias("n_links"), "best")

    def documents(self) -> DataFrame:
        """Each document's tokens, groups and links, and how common its links are.

        Returns doc_id, n_a, n_b, n_groups, n_links, ``n_best`` (links whose pair is a best match), ``count_sum`` (the
        corpus-wide links of the pair, summed over all links), ``groups`` where kept and ``groups_sha256``.
        """
        scored = (self.postings.select("block", "pair", "bitmaps").join(_pair_counts(self.postings, self.n_b), "pair")
                  .select("block", "bitmaps", "count", "best").groupBy("block")
                  .applyInArrow(_scores, "block long, place int, n_best long, count_sum long"))
        zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
        rest = [c for c in ("groups", "groups_sha256") if c in self.docs.columns]
        return self.docs.join(scored, ["block", "place"], "left").select("doc_id", *COUNTS, *zero, *rest)
