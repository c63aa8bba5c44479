"""Streams over several arriving files equal the batch results, across restarts and replays."""

import hashlib
import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from lakesteward.operators import governance as gov
from lakesteward.operators import revisions
from lakesteward.schemas import LEDGER
from lakesteward.sources import tables
from lakesteward.streaming.dedup import streaming_dedup
from lakesteward.streaming.ingest import ingest_stream
from lakesteward.streaming.inventory import streaming_inventory
from lakesteward.streaming.revisions import current_revisions, streaming_revisions

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
OBJECTS = pa.schema([("name", pa.string()), ("size", pa.int64()),
                     ("time_created", pa.timestamp("us", tz="UTC")),
                     ("content_type", pa.string()), ("content", pa.binary())])
ENV = pa.schema([("Hash", pa.string()), ("Year", pa.int64()), ("Carbon_emissions", pa.float64()),
                 ("processed_at", pa.timestamp("us", tz="UTC")), ("load_seq", pa.int64())])


def drop(folder, n, schema, rows):
    os.makedirs(folder, exist_ok=True)
    cols = {f.name: [r[i] for r in rows] for i, f in enumerate(schema)}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"part-{n:03d}.parquet"))


def obj(name, content, days=0):
    return (name, len(content), T0 - timedelta(days=days), None, content)


def sha(b):
    return hashlib.sha256(b).hexdigest()


def test_ingest_stream_never_adds_a_known_hash_twice(spark, scratch):
    src, ledger, ck = (os.path.join(scratch, p) for p in ("in", "ledger", "ck"))
    start = os.path.join(scratch, "start")
    tables.append_table(spark.createDataFrame([("acme", "c", "k.pdf", sha(b"K"), T0)], LEDGER),
                        start, LEDGER)
    drop(src, 1, OBJECTS, [obj("incoming/a.pdf", b"A"), obj("incoming/a2.pdf", b"A"),
                           obj("incoming/k.pdf", b"K"), obj("incoming/x.PDF", b"X")])
    drop(src, 2, OBJECTS, [obj("incoming/b.pdf", b"B", days=900), obj("processed/p.pdf", b"P")])
    ingest_stream(spark, src, ledger, ck, also_known=[start],
                  max_files_per_trigger=1).awaitTermination()
    drop(src, 3, OBJECTS, [obj("incoming/sub/a3.pdf", b"A"), obj("incoming/e.pdf", b"")])
    ingest_stream(spark, src, ledger, ck, also_known=[start],
                  max_files_per_trigger=1).awaitTermination()
    rows = tables.read_table(spark, ledger, LEDGER).collect()
    hashes = [r.file_hash for r in rows]
    assert set(hashes) == {sha(b"A"), sha(b"B"), sha(b"")}
    # Copies inside one batch are both recorded; the copy in a later batch is not.
    assert hashes.count(sha(b"A")) == 2
    assert {r.file_name for r in rows} == {"a.pdf", "a2.pdf", "b.pdf", "e.pdf"}
    assert {r.collection_name for r in rows} == {"annual_reports"}


def forget_last_commit(checkpoint):
    """As if the run had stopped after appending but before committing."""
    commits = os.path.join(checkpoint, "commits")
    last = max(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_batch_adds_nothing(spark, scratch):
    src, ledger, ck = (os.path.join(scratch, p) for p in ("in", "ledger", "ck"))
    drop(src, 1, OBJECTS, [obj("incoming/a.pdf", b"A")])
    drop(src, 2, OBJECTS, [obj("incoming/b.pdf", b"B")])
    ingest_stream(spark, src, ledger, ck, max_files_per_trigger=1).awaitTermination()
    assert tables.read_table(spark, ledger).count() == 2
    forget_last_commit(ck)
    ingest_stream(spark, src, ledger, ck, max_files_per_trigger=1).awaitTermination()
    assert tables.read_table(spark, ledger).count() == 2


def env_row(h, year, value, day, seq):
    return (h, year, value, T0 + timedelta(days=day), seq)


def test_revision_stream_with_late_rows_equals_batch(spark, scratch):
    src, newest, ck = (os.path.join(scratch, p) for p in ("in", "newest", "ck"))
    batches = [
        [env_row("a", 2023, 1.0, 1, 1), env_row("b", 2023, 5.0, 1, 2), env_row(None, 2023, 1.0, 1, 3)],
        [env_row("a", 2023, 2.0, 2, 4), env_row("b", 2023, -1.0, 3, 5), env_row("c", 2023, 7.0, 5, 6)],
        # Late rows: stamped before what is already known.
        [env_row("c", 2023, 9.0, 2, 7), env_row("a", 2023, 3.0, 0, 8), env_row("b", 2023, 6.0, 4, 9)],
    ]
    for i, rows in enumerate(batches[:2]):
        drop(src, i, ENV, rows)
    schema = spark.read.parquet(src).schema
    streaming_revisions(spark, src, schema, newest, ck, max_files_per_trigger=1).awaitTermination()
    # Restart from the checkpoint after the late rows have arrived; the last batch runs again.
    stored = tables.read_table(spark, newest).count()
    forget_last_commit(ck)
    streaming_revisions(spark, src, schema, newest, ck, max_files_per_trigger=1).awaitTermination()
    assert tables.read_table(spark, newest).count() == stored
    drop(src, 2, ENV, batches[2])
    streaming_revisions(spark, src, schema, newest, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, current_revisions(spark, newest).collect()))
    want = sorted(map(tuple, revisions.detect_revisions(spark.read.parquet(src)).collect()))
    assert got == want
    assert {r[0] for r in got} == {"a", "c"}


def test_dedup_stream_writes_each_distinct_row_once(spark, scratch):
    src, sink, ck = (os.path.join(scratch, p) for p in ("in", "sink", "ck"))
    drop(src, 1, ENV, [env_row("a", 2023, 1.0, 1, 1), env_row("a", 2023, 1.0, 1, 1)])
    drop(src, 2, ENV, [env_row("b", 2023, None, 1, 2)])
    schema = spark.read.parquet(src).schema
    streaming_dedup(spark, src, schema, sink, ck, identity=("load_seq",),
                    max_files_per_trigger=1).awaitTermination()
    drop(src, 3, ENV, [env_row("a", 2023, 1.0, 1, 1), env_row("b", 2023, None, 1, 2),
                       env_row("c", 2023, 3.0, 1, 3)])
    streaming_dedup(spark, src, schema, sink, ck, identity=("load_seq",),
                    max_files_per_trigger=1).awaitTermination()
    out = spark.read.parquet(sink)
    assert sorted(r.load_seq for r in out.collect()) == [1, 2, 3]


def test_inventory_stream_equals_batch_inventory(spark, scratch):
    src, sink, ck = (os.path.join(scratch, p) for p in ("in", "inv", "ck"))
    listing = pa.schema([("name", pa.string()), ("size", pa.int64()),
                         ("time_created", pa.timestamp("us", tz="UTC"))])
    drop(src, 1, listing, [("incoming/a", 1500, T0), ("root_file", None, T0)])
    streaming_inventory(spark, src, sink, ck, max_files_per_trigger=1).awaitTermination()
    drop(src, 2, listing, [("incoming/b", 499, T0 - timedelta(days=400)), ("snapshots/s", 2_000_000, None)])
    streaming_inventory(spark, src, sink, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, tables.read_table(spark, sink).collect()))
    want = sorted(map(tuple, gov.inventory_by_prefix(spark.read.parquet(src)).collect()))
    assert got == want
    assert dict((p, c) for p, c, _ in got) == {"incoming": 2, "root": 1, "snapshots": 1}


def test_streams_start_from_a_single_table_file(spark, scratch):
    path = os.path.join(scratch, "env_metrics.parquet")
    pq.write_table(pa.table({f.name: [] for f in ENV}, schema=ENV), path)
    drop(scratch, 9, ENV, [])
    schema = spark.read.parquet(path).schema
    streaming_dedup(spark, path, schema, os.path.join(scratch, "sink"),
                    os.path.join(scratch, "ck")).awaitTermination()
    assert spark.read.parquet(os.path.join(scratch, "sink")).count() == 0
