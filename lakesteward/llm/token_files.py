"""Token ids in Arrow files of equal-length sequences, for training jobs that read at random.

The texts are encoded in ascending order of their ids and laid end to end. Each file holds record
batches of the same number of sequences, each sequence a fixed-size list of ids and one of mask
values, uncompressed. So the place of any sequence follows from its number, and a reader that maps
the file into memory gets both lists as arrays without copying. Only the end of a file is padded.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakesteward.sources.files import spread
from lakesteward.sources.storage import filesystem, pafs

# Sequences in each record batch but a file's last.
BATCH = 256
MANIFEST = "part int, file string, n_tokens long, n_documents long, length int"
_CLOSING = re.compile(r"(?<=[A-Za-z0-9])[,.;:!?]+$")


class Encoder(dict):
    """Token ids of texts by a tokenizer that never joins characters across white space.

    Maps each plain word, lower-cased where the tokenizer does that too, to the bytes of its ids, so that the
    tokenizer sees a word once. Closing punctuation after a letter or digit always has tokens of its own.
    """

    LIMIT, LONGEST = 1_000_000, 100

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        same = lambda *texts: len({tuple(self._ids(t)) for t in texts}) == 1
        self.any_case = same("Word", "word") and same("A", "a")
        self.by_word = same("a b", "a  b ", "a\nb") and self._ids("ab, c.") == [i for t in ("ab", ",", "c", ".") for i in self._ids(t)]
        # Words of a-z can go straight to the vocabulary where the steps before it leave them alone.
        self.direct = all(self._ids(t) == [token.id for token in self.model.tokenize(t)] for t in ("a", "word", "qzxjkv"))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _bytes(self, text: str) -> bytes:
        return np.array(self._ids(text), self.dtype).tobytes()

    def __missing__(self, piece: str) -> bytes:
        closing = _CLOSING.search(piece)
        if closing:
            return self[piece[:closing.start()]] + self[closing.group()]
        word = piece.isascii() and piece.isalpha()
        if word and self.any_case and not piece.islower():
            return self[piece.lower()]
        if word and self.direct and piece.islower():
            found = np.array([token.id for token in self.model.tokenize(piece)], self.dtype).tobytes()
        else:
            found = self._bytes(piece)
        if len(piece) <= self.LONGEST:
            if len(self) >= self.LIMIT:
                self.clear()
            self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._bytes(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, so that pieces stay known from task to task."""
    return Encoder(path)


class SequenceWriter:
    """Writes documents end to end into one file of sequences."""

    def __init__(self, sink: pa.NativeFile, length: int, dtype: np.dtype, id_type: pa.DataType):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.uint8(), length)),
            ("documents", pa.list_(pa.struct([("doc_id", id_type), ("at", pa.int32())])))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held, self.starts, self.written, self.n_documents = bytearray(), [], 0, 0

    def add(self, doc_id, ids: bytes) -> None:
        self.starts.append((doc_id, len(self.held) // self.dtype.itemsize))
        self.held += ids
        self.n_documents += 1
        size = BATCH * self.length
        while len(self.held) >= size * self.dtype.itemsize:
            self._write(size)

    def _write(self, n_tokens: int) -> None:
        rows = -(-n_tokens // self.length)
        ids, mask = np.zeros(rows * self.length, self.dtype), np.zeros(rows * self.length, np.uint8)
        n_bytes = n_tokens * self.dtype.itemsize
        ids[:n_tokens] = np.frombuffer(bytes(self.held[:n_bytes]), self.dtype)
        mask[:n_tokens] = 1
        del self.held[:n_bytes]
        documents = [[] for _ in range(rows)]
        for doc_id, at in self.starts:
            if at < n_tokens:
                documents[at // self.length].append({"doc_id": doc_id, "at": at % self.length})
        self.starts = [(doc_id, at - n_tokens) for doc_id, at in self.starts if at >= n_tokens]
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.array(documents, self.schema.field("documents").type)], schema=self.schema))
        self.written += n_tokens

    def close(self) -> None:
        if self.held:
            self._write(len(self.held) // self.dtype.itemsize)
        self.file.close()


def _writer(folder: str, tokenizer: str, length: int, end_id: int):
    """Write the documents of a task to a file of its own and name it; a repeated task writes another file."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode = TaskContext.get().partitionId(), encoder(tokenizer)
        end, out = np.array([end_id], encode.dtype).tobytes(), None
        fs, base = filesystem(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}.arrow"
        for batch in batches:
            if out is None and batch.num_rows:
                sink = fs.open_output_stream(f"{base}/{name}", compression=None)
                out = SequenceWriter(sink, length, encode.dtype, batch.schema.field("doc_id").type)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                out.add(doc_id, encode.encode(text.as_py()) + end)
        if out is not None:
            out.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name], "n_tokens": [out.written],
                                              "n_documents": [out.n_documents], "length": pa.array([length], pa.int32())})
    return write


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 1024,
                    file_bytes: int = 1 << 28) -> DataFrame:
    """Encode all documents and write them to ``folder`` in ascending order of doc_id.

    Each document is its ids by the file ``tokenizer`` and ``end_id``. A file takes about ``file_bytes`` of
    text, less where that would leave cores idle. Returns the list of files, also stored as ``folder``/files:
    part, file, n_tokens, n_documents and length. Files that it doesn't name come from lost tasks.

    A null text is empty and gives its end id alone. Null ids come first; rows of one id are ordered by a
    hash of their text. An empty table gives an empty list; further columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n_files = max(total // file_bytes + 1, 4 * spark.sparkContext.defaultParallelism)
    fs, base = filesystem(folder)
    fs.create_dir(base, recursive=True)
    (rows.repartitionByRange(n_files, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
     .mapInArrow(_writer(folder, tokenizer, length, end_id), MANIFEST)
     .write.parquet(f"{folder}/files"))
    return list_sequences(spark, folder)


def list_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The files of sequences in a folder, in order by ``part``."""
    return spark.read.schema(MANIFEST).parquet(f"{folder}/files")


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open one file; a local one is mapped into memory, so its arrays are read without copying."""
    fs, inner = filesystem(path)
    return pa.ipc.open_file(pa.memory_map(inner) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(inner))


def sequence(file: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The token ids and the mask of one sequence of a file; the mask is 0 where the ids are padding."""
    batch, row = file.get_batch(number // BATCH), number % BATCH
    return tuple(batch.column(c)[row].values.to_numpy() for c in ("ids", "mask"))


def _reader(folder: str):
    """Read each document of the given files: where it starts in the file, and its ids as a count and a checksum."""
    def documents(file: pa.ipc.RecordBatchFileReader) -> Iterator[tuple]:
        doc, start, crc, read = None, None, 0, 0
        for i in range(file.num_record_batches):
            batch = file.get_batch(i)
            ids, mask = (batch.column(c).flatten().to_numpy() for c in ("ids", "mask"))
            ids, length = ids[:np.count_nonzero(mask)].astype("<u4"), batch.schema.field("ids").type.list_size
            at = 0
            for row, starts in enumerate(batch.column("documents").to_pylist()):
                for begun in starts:
                    to = row * length + begun["at"]
                    crc = zlib.crc32(ids[at:to], crc)
                    if start is not None:
                        yield doc, start, read + to - start, crc
                    doc, start, crc, at = begun["doc_id"], read + to, 0, to
            crc, read = zlib.crc32(ids[at:], crc), read + len(ids)
        if start is not None:
            yield doc, start, read - start, crc

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                file = open_sequences(f"{folder}/{name}")
                docs, starts, *rest = zip(*documents(file))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, file.schema.field("documents").type.value_type.field("doc_id").type),
                     pa.array([before + s for s in starts], pa.int64()), *(pa.array(c, pa.int64()) for c in rest)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return read


def read_documents_back(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """What the files of a folder hold of each document.

    Returns doc_id, ``start`` (the tokens of all documents before it), ``n_tokens`` and ``ids_crc32``, the
    checksum of its ids as little-endian 32-bit numbers.
    """
    # One row per file, so their running total may be made by one task.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = list_sequences(spark, folder).select("file", before.alias("before"))
    return spread(files, "file").mapInArrow(_reader(folder), f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
