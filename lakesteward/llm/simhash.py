"""Near-duplicate documents by SimHash, searched with the generalised pigeonhole principle.

The 64 bits of the fingerprints are grouped into partitions of correlated bits. Two fingerprints
that differ in few bits must come close in one partition at least, however the allowed
differences are dealt out, as long as the thresholds of the partitions and their number sum to
one more than the allowed difference. Thresholds are chosen by dynamic programming on estimated
candidate counts, so a partition with few different values may not be probed at all.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.components import connected_components, join_groups
from lakesteward.llm.text import ROW_KEY, keyed, stored, texts

BITS = 64
# Fingerprints on which correlation and candidate counts are estimated; the search covers all.
SAMPLE = 2000
# Work of shuffling one probe, in comparisons of two fingerprints.
PROBE_COST = 500


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text: a bit is set if it is in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - size + 1].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())],
                      dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle: int):
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(text, shingle) for text in texts(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", *ROW_KEY)), prints],
                                             names=["doc_id", *ROW_KEY, "fingerprint"])
    return made


def _group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits out to partitions of like size, correlated ones together."""
    spread = bits.std(0)
    centred = (bits - bits.mean(0)) / np.where(spread > 0, spread, 1)
    like = np.abs(centred.T @ centred)
    left, groups = list(range(BITS)), []
    for i in range(parts):
        group = [max(left, key=lambda b: like[b, left].sum())]
        left.remove(group[0])
        while len(group) < (BITS + i) // parts:
            group.append(max(left, key=lambda b: like[b, group].sum()))
            left.remove(group[-1])
        groups.append(group)
    return groups


def _number(bits: Collection[int]) -> int:
    """The signed 64-bit number with these bits set."""
    return sum(1 << b for b in bits) - (1 << BITS) * (BITS - 1 in bits)


def _within(bits: np.ndarray, group: list[int], most: int) -> np.ndarray:
    """The estimated share of pairs that differ in at most 0, 1 ... ``most`` bits of the group.

    Counted over the pairs of the sample, and computed as if bits were independent for shares too
    small to be seen there; the greater counts.
    """
    own = bits[:, group].astype(np.float32)
    apart = np.rint(own @ (1 - own).T + (1 - own) @ own.T).astype(np.int64)
    pairs = max(1, len(bits) * (len(bits) - 1))
    seen = (np.bincount(apart.ravel(), minlength=BITS + 1).cumsum()[:most + 1] - len(bits)) / pairs
    chance = np.zeros(most + 1)
    chance[0] = 1
    for p in own.mean(0):
        differ = 2 * p * (1 - p)
        chance[1:] = chance[1:] * (1 - differ) + chance[:-1] * differ
        chance[0] *= 1 - differ
    return np.maximum(seen, chance.cumsum())


def plan_probes(sample: np.ndarray, n: int, distance: int) -> list[tuple[int, int]]:
    """The probes that find all pairs of ``n`` fingerprints within ``distance`` bits.

    A probe is (mask, flips): fingerprints meet in the bucket ``(fingerprint & mask) ^ flips``.
    """
    bits = np.unpackbits(sample.astype("<i8").view(np.uint8), bitorder="little").reshape(-1, BITS)
    best = (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = _group_bits(bits, parts)
        # plans[k]: the cheapest thresholds so far that leave k differences uncovered.
        plans = {distance + 1: (0.0, [])}
        for group in groups:
            share = _within(bits, group, distance)
            following: dict[int, tuple] = {}
            for left, (cost, chosen) in plans.items():
                for most in range(-1, min(left, 4)):
                    probes = sum(comb(len(group), k) for k in range(most + 1))
                    more = cost + (probes * n * (PROBE_COST + n * share[most]) if probes else 0)
                    if more < following.get(left - most - 1, (float("inf"),))[0]:
                        following[left - most - 1] = (more, [*chosen, most])
            plans = following
        if 0 in plans and plans[0][0] < best[0]:
            best = (plans[0][0], list(zip(groups, plans[0][1])))
    return [(_number(group), _number(flips)) for group, most in best[1]
            for k in range(most + 1) for flips in combinations(group, k)]


def _link(distance: int):
    """Links that join all fingerprints of a bucket which chains of near pairs connect.

    Each fingerprint reached is compared with those not reached yet, so a group of n near copies
    takes n - 1 links and about n comparisons, not one for each pair.
    """
    def spanning(members: np.ndarray) -> Iterator[tuple[int, int]]:
        members = np.unique(members).view(np.uint64)
        while len(members) > 1:
            queue, members = [members[0]], members[1:]
            while queue and len(members):
                one = queue.pop()
                near = np.bitwise_count(members ^ one) <= distance
                if near.any():
                    found = members[near]
                    members = members[~near]
                    queue.extend(found)
                    yield from ((one.view(np.int64), other) for other in found.view(np.int64))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["mask", "bucket", "fingerprint"]
        rest = np.zeros((3, 0), np.int64)
        for batch in chain(batches, [None]):  # the last bucket ends with the last batch
            if batch is not None:
                rest = np.concatenate((rest, [batch.column(c).to_numpy() for c in names]), axis=1)
            change = np.flatnonzero((rest[0, 1:] != rest[0, :-1]) | (rest[1, 1:] != rest[1, :-1])) + 1
            edges = [0, *change.tolist()] + ([rest.shape[1]] if batch is None else [])
            links = [link for a, b in zip(edges, edges[1:]) if b > a + 1 for link in spanning(rest[2, a:b])]
            rest = rest[:, edges[-1]:]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])
    return linked


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits, or are linked by such.

    Returns the row key, doc_id, ``fingerprint`` (as a signed long) and ``component_id``, the least
    doc_id of the group, one row per document. Upper-case A-Z count as lower case.

    Null and empty texts have fingerprint zero and are linked like any other. Shorter texts than a
    shingle count as one shingle. A null id is never the least, unless a group has no other.
    Repeated rows share a group. An empty table gives an empty result.

    Only different fingerprints are compared, so exact copies add no work.
    """
    docs = keyed(docs)
    kind = dict(docs.dtypes)["doc_id"]
    made = stored(docs.select("doc_id", *ROW_KEY, "text").mapInArrow(
        _fingerprints(shingle), f"doc_id {kind}, _id long, _hash long, fingerprint long"), "fingerprints")
    nodes = stored(made.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "nodes")
    sample = nodes.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"]
    # Two fixed values, so that there is always something to estimate from.
    probes = plan_probes(np.append(sample.to_numpy(np.int64), [0, -1]), nodes.count(), distance)
    found = (nodes.select("fingerprint", F.explode(F.array(*(F.struct(F.lit(m).alias("mask"), F.lit(f).alias("flips"))
                                                             for m, f in probes))).alias("probe"))
             .select("probe.mask", F.col("fingerprint").bitwiseAND(F.col("probe.mask"))
                     .bitwiseXOR(F.col("probe.flips")).alias("bucket"), "fingerprint")
             .repartition("mask", "bucket").sortWithinPartitions("mask", "bucket")
             .mapInArrow(_link(distance), "a long, b long"))
    groups = connected_components(found).withColumnRenamed("node", "fingerprint")
    grouped = stored(nodes.join(groups, "fingerprint", "left")
                     .withColumn("component", F.coalesce("component", "fingerprint")), "grouped")
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n"))
    # One large component, or one text with very many copies, must not end in a single task.
    named = stored(join_groups(grouped, least, "component").select("fingerprint", "component_id", "n"), "components")
    return join_groups(made, named, "fingerprint").select(*ROW_KEY, "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the least id.

    Columns stay as they are. Of rows that repeat both id and text, one stays. Documents without
    an id stay only where their whole group has none; of these the least text hash stays.
    """
    kept = (near_duplicates(docs, shingle, distance)
            .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("alone"))
            .agg(F.min(F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.struct(*ROW_KEY))).alias("row"))
            .select("row.*"))
    text = F.coalesce("text", F.lit(""))
    own = docs.select(F.struct("*").alias("document"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("_id"),
                      F.xxhash64("doc_id", text).alias("_hash"))
    return own.join(kept, ROW_KEY).dropDuplicates(ROW_KEY).select("document.*")
