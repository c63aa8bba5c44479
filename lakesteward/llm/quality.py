"""Quality filter: the likelihood of a text under trusted documents against the whole corpus.

Two multinomials over hashed words and word pairs are compared: one counted over documents that
were marked as good, one over all documents. A text whose mean log-likelihood ratio is far below
zero is made of symbols, markup or word lists that trusted documents hardly have. Simple counts
of the text come first and reject what is too short or repeats itself.

Everything runs as column expressions. The model has a fixed number of hash buckets, so it is
the same size for any corpus and goes into the plan as a constant: scoring shuffles nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.text import WHITE_SPACE, word_array

BUCKETS = 1 << 14
# Marked documents used to fit the trusted model; every other count covers the whole table.
TRUSTED = 20_000
# Weight of the corpus in the trusted model, in n-grams: rare ones then tell little.
PRIOR = 100_000
# Least mean log-likelihood ratio that is kept.
THRESHOLD = -0.1
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8


def text_counts(docs: DataFrame) -> DataFrame:
    """Add ``words`` and the counts that the rules use to the columns of ``docs``.

    word_chars: characters in words; n_symbols: characters of ``# * $ % & | < >``; n_dup_lines: lines
    with a word that equal an earlier line; n_repeat_words: words in 8-word windows that the text
    holds twice or more, the first included.
    """
    text = F.coalesce("text", F.lit(""))
    blank = WHITE_SPACE.decode()
    without = lambda value, chars: F.length(F.translate(value, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, blank) > 0)
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    # Equal windows are neighbours once sorted; only texts that have some are sorted.
    ordered = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda hash, i: F.struct(hash.alias("hash"), i.alias("at")))))
    same = lambda one, other: F.coalesce(F.get("_ordered", one)["hash"] == other["hash"], F.lit(False))
    places = F.sort_array(F.transform(F.filter("_ordered", lambda w, i: same(i - 1, w) | same(i + 1, w)),
                                      lambda w: w["at"]))
    covered = F.aggregate(F.transform("_places", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    return (docs.withColumns({
        "words": word_array(F.col("text")),
        "word_chars": without(text, blank).cast("long"),
        "n_symbols": (F.length(text) - without(text, "#*$%&|<>")).cast("long"),
        "_lines": lines})
        .withColumns({"n_words": F.size("words").cast("long"),
                      "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                      "_windows": windows})
        .withColumn("_ordered", ordered).withColumn("_places", places)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_lines", "_windows", "_ordered", "_places"))


def _grams(words: Column) -> Column:
    """The hash bucket of each word and of each pair of neighbouring words."""
    bucket = lambda value: F.pmod(F.hash(value), F.lit(BUCKETS))
    pairs = F.when(F.size(words) > 1, F.transform(F.sequence(F.lit(1), F.size(words) - 1),
                                                  lambda i: bucket(F.slice(words, i, 2))))
    return F.concat(F.transform(words, bucket), F.coalesce(pairs, F.array().cast("array<int>")))


def fit_ratios(docs: DataFrame, trusted: DataFrame, sample: int = TRUSTED) -> list[float]:
    """The log-likelihood ratio of each hash bucket, trusted documents against all.

    ``trusted`` has the doc_id of documents marked as good, of which at most ``sample`` are used.
    Without any, all ratios are zero.
    """
    marked = (trusted.select("doc_id").filter("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id")).limit(sample).withColumn("trusted", F.lit(1)))
    counts = (docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id", "left")
              .select("trusted", word_array(F.col("text")).alias("words"))
              .select("trusted", F.explode(_grams(F.col("words"))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("good")).collect())
    every, good = np.zeros((2, BUCKETS))
    for row in counts:  # one row per bucket
        every[row.bucket], good[row.bucket] = row.n, row.good
    share = (every + 1) / (every.sum() + BUCKETS)
    return np.log((good + PRIOR * share) / (good.sum() + PRIOR) / share).round(4).tolist()


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add the counts, ``base_failed``, ``score`` and ``kept`` to every document.

    ``base_failed``: under 20 words, or over 30 % of them in repeated windows. ``score`` is the mean
    log-likelihood ratio of the text's words and word pairs. A document is kept if it does not fail
    and scores at least ``threshold``.

    Null and empty texts have no words and fail. Repeated rows are judged alike, and rows without
    an id like any other. An empty table gives an empty result. Columns of ``docs`` with the name
    of a result are replaced.
    """
    # One string that the optimiser turns into a single constant.
    ratios = F.split(F.lit(",".join(map(str, fit_ratios(docs, trusted)))), ",").cast("array<float>")
    total = F.aggregate("_grams", F.lit(0.0), lambda sum, bucket: sum + F.get(ratios, bucket))
    return (text_counts(docs)
            .withColumn("_grams", _grams(F.col("words")))
            .withColumn("score", F.when(F.size("_grams") > 0, total / F.size("_grams")).otherwise(0.0))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
            .drop("words", "_grams"))


def drop_rejected(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that ``judge`` keeps, in the columns that they had."""
    # As an array of no or one row: a filter would be moved below the steps that compute the verdict
    # and repeat them inside each other.
    row = F.struct(*(F.col(f"_docs.{c}") for c in docs.columns))
    judged = judge(docs.select(F.struct(*docs.columns).alias("_docs"), "doc_id", "text"), trusted, threshold)
    return judged.select(F.explode(F.when(F.col("kept"), F.array(row))).alias("row")).select("row.*")
