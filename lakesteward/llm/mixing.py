"""Mixing of documents to target weights by source, language and topic at once.

Iterative proportional fitting rakes the words of each combination of the three until every
target is met. The result over what is there gives each combination the chance with which its
documents are sampled. Topics come from a small clustering of hashed words, fitted on all documents.

Scale: every source has a target of its own, and there may be any number of them: their sums stay in
Spark, one row per source. Only sums per language and topic, and per topic and word hash, reach the
driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.text import stored, texts, word_hashes

TOPICS, FEATURES = 8, 256
# Passes over the sums of all sources, if shares don't settle before.
ROUNDS = 50
# Without targets, shares are evened out: each is raised to this power.
EVENNESS = 0.7
ATTRIBUTES = ("source", "lang", "topic")


def _counts(words: np.ndarray) -> np.ndarray:
    return np.bincount((words >> np.uint64(40)).astype(np.int64) % FEATURES, minlength=FEATURES)


def _vectors(counts: np.ndarray) -> np.ndarray:
    """Texts as directions, one row each, by how often they use each of the hashed words."""
    found = np.log1p(counts)
    return found / np.maximum(np.linalg.norm(found, axis=-1, keepdims=True), 1e-9)


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return _vectors(np.frombuffer(b"".join(batch.column("counts").to_pylist()), "<u4").reshape(-1, FEATURES))


def _cluster_sums(centres: np.ndarray):
    """The sum of the vectors nearest to each centre, in whole units so that their order doesn't matter."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape, np.int64)
        for batch in batches:
            points = _points(batch)
            near = (points @ centres.T).argmax(1)
            for i in range(len(centres)):
                sums[i] += np.rint(points[near == i] * (1 << 20)).astype(np.int64).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "total"])
    return summed


def fit_topics(docs: DataFrame) -> np.ndarray:
    """Cluster all texts by the words they use, from the texts with the least hashes on.

    There are fewer topics than ``TOPICS`` only where there are fewer different texts.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array([_counts(word_hashes(text)).astype("<u4").tobytes() for text in texts(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("hash"), counts], names=["hash", "counts"])

    known = stored(docs.filter(F.col("text").rlike(r"[^ \t-\r]")).select("text", F.xxhash64("text").alias("hash"))
                   .mapInArrow(counted, "hash long, counts binary"), "word-counts")
    first = [r.hash for r in known.select("hash").distinct().orderBy("hash").limit(TOPICS).collect()]
    if not first:
        return np.zeros((1, FEATURES))
    rows = known.filter(F.col("hash").isin(first)).groupBy("hash").agg(F.min("counts").alias("counts")).orderBy("hash").collect()
    centres = _vectors(np.array([np.frombuffer(r.counts, "<u4") for r in rows]))
    for _ in range(20):
        sums = np.zeros(centres.size)
        for place, total in (known.mapInArrow(_cluster_sums(centres), "place long, total long")
                             .groupBy("place").agg(F.sum("total")).collect()):
            sums[place] = total
        sums = sums.reshape(centres.shape)
        before, size = centres, np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
        if np.abs(centres - before).max() < 1e-6:
            break
    return centres


def with_topics(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``_topic`` and ``_words``, the number of words, to every document."""
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(text or b"") for text in texts(batch)]
            topics = [str(int((centres @ _vectors(_counts(w))).argmax())) for w in words]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(topics, pa.string()), pa.array([len(w) for w in words], pa.int64())],
                names=[*batch.schema.names, "_topic", "_words"])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(assigned, f"{fields}, _topic string, _words long")


def rake(weights: np.ndarray, targets: list[np.ndarray], rounds: int = 200) -> np.ndarray:
    """Scale a table so that its sums along each axis meet the targets, as far as empty cells allow."""
    weights = weights / weights.sum()
    for _ in range(rounds):
        before = weights
        for axis, target in enumerate(targets):
            sums = weights.sum(tuple(i for i in range(weights.ndim) if i != axis))
            factor = np.divide(target, sums, out=np.zeros_like(sums), where=sums > 0)
            weights = weights * factor.reshape([-1 if i == axis else 1 for i in range(weights.ndim)])
        if np.abs(weights - before).max() < 1e-12:
            break
    return weights / weights.sum()


def _targets(cells: DataFrame, attribute: str, shares: Mapping[str, float] | None) -> DataFrame:
    """The share that each value of an attribute should have, as ``wanted``; they sum to one."""
    sums = cells.groupBy(attribute).agg(F.sum("words").alias("words"))
    if shares:
        given = cells.sparkSession.createDataFrame([(v, float(s)) for v, s in shares.items()], f"`{attribute}` string, share double")
        sums = sums.join(given, attribute, "left")
        named, least, others = sums.agg(F.sum("share"), F.min("share"), F.sum(F.when(F.col("share").isNull(), F.col("words")))).first()
        rest = max(0.0, 1 - (named or 0)) if others else 0.0
        total = rest + (named or 0)
        if (least or 0) < 0 or not total:
            raise ValueError("shares must not be negative, nor all zero")
        wanted = F.coalesce("share", F.col("words") * (rest / (others or 1)))
    else:
        wanted = F.pow("words", F.lit(EVENNESS))
        total = sums.agg(F.sum(wanted)).first()[0]
    return sums.select(attribute, (wanted / total).alias("wanted"))


def _scaled(factors: np.ndarray, each: bool):
    """Scale the words of each source, times the factors of their kinds, to the target of the source.

    Gives the sums per kind without these factors, or with ``each`` the whole factor of every cell.
    """
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(factors))
        for batch in batches:
            kinds, words = (batch.column(c).flatten().to_numpy() for c in ("kinds", "words"))
            row = np.repeat(np.arange(len(batch)), batch.column("kinds").value_lengths().to_numpy())
            totals = np.bincount(row, words * factors[kinds], len(batch))
            scale = np.divide(batch.column("wanted").to_numpy(), totals, out=np.zeros(len(batch)), where=totals > 0)[row]
            if each:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("source").take(pa.array(row)), pa.array(kinds), pa.array(words), pa.array(scale * factors[kinds])],
                    names=["source", "kind", "words", "factor"])
            sums += np.bincount(kinds, words * scale, len(factors))
        if not each:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["kind", "words"])
    return scaled


def _ratios(cells: DataFrame, targets: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Add ``ratio`` to each combination: its share of the words in the mixture over its present share."""
    spark = cells.sparkSession
    (langs, of_lang), (topics, of_topic) = (
        zip(*sorted(map(tuple, _targets(cells, a, targets.get(a)).collect()))) for a in ("lang", "topic"))
    pairs = [(lang, topic, i * len(topics) + j) for i, lang in enumerate(langs) for j, topic in enumerate(topics)]
    kinds = spark.createDataFrame(pairs, "lang string, topic string, kind long")
    sources = stored(cells.join(F.broadcast(kinds), ["lang", "topic"]).groupBy("source")
                     .agg(F.collect_list(F.struct("kind", F.col("words").cast("double").alias("words"))).alias("cells"))
                     .join(_targets(cells, "source", targets.get("source")), "source")
                     .select("source", "wanted", F.col("cells.kind").alias("kinds"), F.col("cells.words").alias("words")), "sources")
    factors, before = np.ones((len(langs), len(topics))), 0.0
    for _ in range(ROUNDS):
        sums = np.zeros(factors.size)
        for kind, words in (sources.mapInArrow(_scaled(factors.ravel(), False), "kind long, words double")
                            .groupBy("kind").agg(F.sum("words")).collect()):
            sums[kind] = words
        sums = sums.reshape(factors.shape)
        raked = rake(sums * factors, [np.array(of_lang), np.array(of_topic)])
        factors = np.divide(raked, sums, out=np.zeros_like(sums), where=sums > 0)
        last = before
        if np.abs(raked - before).max() < 1e-7:
            break
        before = raked
    else:
        warnings.warn(f"the shares of the mixture still changed by {np.abs(raked - last).max():.1e} after {ROUNDS} rounds")
    total = cells.agg(F.sum("words")).first()[0]
    return (sources.mapInArrow(_scaled(factors.ravel(), True), "source string, kind long, words double, factor double")
            .join(F.broadcast(kinds), "kind").select(*ATTRIBUTES, "words", (F.col("factor") * total).alias("ratio")))


def _multiple(cells: DataFrame, fraction: float) -> float:
    """By what to multiply the ratios so that, as chances of at most one, they keep ``fraction`` of all words."""
    total, least, most = cells.filter("ratio > 0").agg(F.sum("words"), F.min("ratio"), F.max("ratio")).first()
    wanted = fraction * cells.agg(F.sum("words")).first()[0]
    if wanted >= total:
        return 1 / least
    low, high = min(1.0, fraction) / most / 2, 1 / least
    for _ in range(5):
        steps = np.geomspace(low, high, 50).tolist()
        kept = cells.agg(*(F.sum(F.col("words") * F.least(F.lit(1.0), F.col("ratio") * step)) for step in steps)).first()
        at = min(max(int(np.searchsorted(kept, wanted)), 1), len(steps) - 1)
        low, high = steps[at - 1], steps[at]
    return high


def sampling_chances(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
                     fraction: float | None = None, thin: bool = False) -> DataFrame:
    """Add ``topic``, ``n_words``, ``chance`` and ``sampled`` to every document.

    ``targets`` may give shares of the words by ``source``, ``lang`` or ``topic``; values that it doesn't
    name share what is left to one, in their present proportion. An attribute without targets is evened
    out: its shares are raised to the power 0.7. As many words are sampled as meet all targets: the combination
    that is scarcest for its share is taken whole. With ``thin``, only combinations with more than
    their share are thinned, down to it, and all others are taken whole: this keeps more text but misses the targets.
    With ``fraction``, about that part of all words is sampled, and combinations that are too scarce for
    it are taken whole. ``mixture_shares`` tells what shares come out. A document's draw depends on its id and text.

    A null source or language is a value like any other. Null and empty texts have no words and the
    chance of their combination. Repeated rows are drawn together. An empty table gives an empty
    result. Columns of ``docs`` with the name of a result are replaced.
    """
    docs = docs.drop("topic", "n_words", "chance", "sampled")
    known = with_topics(docs, fit_topics(docs))
    value = {"source": F.coalesce(F.col("source").cast("string"), F.lit("")),
             "lang": F.coalesce(F.col("lang").cast("string"), F.lit("")), "topic": F.col("_topic")}
    # A document without words counts as one word, so that its combination has a chance.
    cells = stored(known.groupBy(*(value[a].alias(a) for a in ATTRIBUTES))
                   .agg(F.sum(F.greatest("_words", F.lit(1))).alias("words")), "cells")
    if cells.isEmpty():
        chances = cells.withColumn("chance", F.lit(1.0))
    else:
        ratios = stored(_ratios(cells, targets or {}), "ratios")
        if fraction is not None:
            multiple = _multiple(ratios, fraction)
        else:
            multiple = 1.0 if thin else 1 / ratios.agg(F.max("ratio")).first()[0]
        # Rounded, so that shares that are met already give a chance of exactly one.
        chances = ratios.withColumn("chance", F.least(F.lit(1.0), F.round(F.col("ratio") * multiple, 9)))
    names = [f"_of_{a}" for a in ATTRIBUTES]
    chances = chances.select(*(F.col(a).alias(n) for n, a in zip(names, ATTRIBUTES)), "chance")
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("draw")), F.lit(1 << 53)) / (1 << 53)
    return (known.withColumns({n: value[a] for n, a in zip(names, ATTRIBUTES)}).join(chances, names)
            .withColumn("sampled", draw < F.col("chance"))
            .select(*docs.columns, F.col("_topic").alias("topic"), F.col("_words").alias("n_words"), "chance", "sampled"))


def mixture_shares(chances: DataFrame, attribute: str) -> DataFrame:
    """How the words are shared among the values of an attribute: ``present``, ``expected`` by chances, and ``sampled``."""
    words = F.greatest("n_words", F.lit(1))
    sums = chances.groupBy(attribute).agg(F.sum(words).alias("present"), F.sum(words * F.col("chance")).alias("expected"),
                                          F.sum(F.when(F.col("sampled"), words).otherwise(0)).alias("sampled"))
    columns = ("present", "expected", "sampled")
    total = sums.agg(*(F.sum(c).alias(f"_{c}") for c in columns))  # one row
    return sums.join(F.broadcast(total), how="cross").select(attribute, *(F.try_divide(c, F.col(f"_{c}")).alias(c) for c in columns))
