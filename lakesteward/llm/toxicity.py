"""Toxicity classifier on pieces of words, for texts with misspelt or disguised insults.

Every word is the mean of the embeddings of its character sequences, and short phrases are the mean
of their words. A linear softmax gives each phrase a chance of being toxic. A text is toxic if
any of its phrases is, so one insult counts as much in a long text as in a short one. Embeddings
and softmax are trained together from labelled texts; no phrase needs a label of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.text import texts

BUCKETS = 1 << 16
SIZES = (3, 4, 5, 6)
PHRASE = 3
# Labelled texts of each class that the model is fitted on; all texts are scored.
SAMPLE = 2000
MIN_SHARE = 0.3
DIMENSIONS, ROUNDS, RATE, DECAY = 8, 150, 0.05, 1e-5
_LETTERS = bytes(b + 32 if 65 <= b < 91 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _plain(text: bytes) -> np.ndarray:
    """The text in lower case, with one or more blanks around each word and nothing but words."""
    return np.frombuffer(b"  " + text.translate(_LETTERS) + b" " * max(SIZES), np.uint8)


def _words(plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff((plain != 32).astype(np.int8))) + 1
    return edges[::2], edges[1::2]


def _pieces(plain: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The hash bucket of the character sequence at each place, for each size."""
    code = plain.astype(np.uint64)
    value = code.copy()
    for size in range(2, max(SIZES) + 1):
        value = value[:-1] + (code[size - 1:] << np.uint64(8 * (size - 1)))
        if size in SIZES:
            yield size, ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def word_scores(plain: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The mean weight of the character sequences in each word, the blanks beside it included."""
    starts, ends = _words(plain)
    total, count = np.zeros(len(starts)), np.zeros(len(starts))
    for size, buckets in _pieces(plain):
        sums = np.concatenate(([0], np.cumsum(weights[buckets], dtype=np.float64)))
        n = np.maximum(ends - starts + 3 - size, 0)
        total += np.where(n > 0, sums[np.minimum(starts - 1 + n, len(buckets))] - sums[starts - 1], 0)
        count += n
    return total / np.maximum(count, 1)


def _phrases(scores: np.ndarray) -> np.ndarray:
    """The mean of each run of PHRASE words; fewer words are one phrase."""
    if not len(scores):
        return scores
    size = min(PHRASE, len(scores))
    sums = np.concatenate(([0], np.cumsum(scores)))
    return (sums[size:] - sums[:-size]) / size


def _any(phrases: np.ndarray) -> float:
    """The chance that at least one phrase is toxic."""
    return float(-np.expm1(-np.logaddexp(0, phrases).sum()))


def train(samples: list[tuple[bytes, int]], share: float) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax; returns what each character sequence adds, and the bias.

    ``share`` is how many of all labelled texts are toxic; the sample may have another share.
    """
    ids: dict[bytes, int] = {}
    docs, labels = [], []
    for text, label in samples:
        words = text.translate(_LETTERS).split()
        if words:
            docs.append(np.array([ids.setdefault(w, len(ids)) for w in words] + [ids[words[-1]]] * (PHRASE - len(words))))
            labels.append(label)
    labels = np.array(labels)
    if len(set(labels.tolist())) < 2:
        return np.zeros(BUCKETS, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))) - 2
    plain = _plain(b" ".join(ids))
    starts, ends = _words(plain)
    owner, bucket = [], []
    place = np.repeat(np.arange(len(starts)), np.diff(np.append(starts - 1, len(plain))))
    for size, buckets in _pieces(plain):
        at = np.arange(starts[0] - 1, len(buckets))
        word = place[at - starts[0] + 1]
        inside = at + size <= ends[word] + 1
        owner.append(word[inside])
        bucket.append(buckets[at[inside]])
    owner, bucket = np.concatenate(owner), np.concatenate(bucket)
    parts = np.maximum(np.bincount(owner, minlength=len(ids)), 1)
    # Phrases as places in one long list of words.
    words = np.concatenate(docs)
    lengths = np.array([len(d) for d in docs])
    first = np.concatenate([np.arange(n - PHRASE + 1) + at for n, at in zip(lengths, np.cumsum(lengths) - lengths)])
    counts = lengths - PHRASE + 1
    bounds, doc = np.cumsum(counts) - counts, np.repeat(np.arange(len(docs)), counts)
    # A missed insult costs more than a doubtful text, so rare toxic texts weigh more.
    share = max(share, MIN_SHARE)
    balance = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean())) / len(labels)

    random = np.random.default_rng(5)
    table = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax, bias = random.normal(0, 1, DIMENSIONS), np.array([-6.0])
    values = [table, softmax, bias]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, ROUNDS + 1):
        score = np.bincount(owner, (table @ softmax)[bucket], len(ids)) / parts
        phrase = sum(score[words[first + i]] for i in range(PHRASE)) / PHRASE + bias
        total = np.add.reduceat(np.logaddexp(0, phrase), bounds)
        slope = balance * np.where(labels == 1, np.exp(-total) / np.expm1(-np.maximum(total, 1e-6)), 1)
        by_phrase = slope[doc] / (1 + np.exp(-phrase))
        by_word = sum(np.bincount(words[first + i], by_phrase, len(ids)) for i in range(PHRASE)) / PHRASE
        by_bucket = np.bincount(bucket, (by_word / parts)[owner], BUCKETS)
        slopes = [np.outer(by_bucket, softmax) + DECAY * table, table.T @ by_bucket, by_phrase.sum(keepdims=True)]
        for value, slope_, m, s in zip(values, slopes, mean, square):  # Adam
            m += 0.1 * (slope_ - m)
            s += 0.01 * (slope_ ** 2 - s)
            value -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return (table @ softmax).astype(np.float32), float(bias[0])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Train on at most ``sample`` labelled documents of each class, picked by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); rows without either are left out.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)")
    share = usable.agg(F.avg("toxic")).first()[0] or 0.0
    pick = lambda kind: usable.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = F.broadcast(pick(0).union(pick(1)))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").filter("text is not null").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.text))
    return train([(r.text.encode(), r.toxic) for r in rows], share)


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """The chance, from 0 to 1, that each whole text is toxic: doc_id and ``score``.

    Null and empty texts score 0, repeated rows alike. An empty table gives an empty result;
    further columns are ignored.
    """
    weights, bias = model

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [_any(_phrases(word_scores(_plain(text or b""), weights)) + bias) for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
