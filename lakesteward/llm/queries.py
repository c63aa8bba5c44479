"""The corpus jobs over a folder of tables, each with the settings used in production.

Every function reads its whole table from ``<folder>/<name>.parquet`` and returns one row per
document, page, piece or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward.llm import (alignment, chat, mixing, packing, quality, simhash, substring_dedup, suffix_dedup,
                             target_sampling, token_files, toxicity, url_filters)
from lakesteward.llm.text import read_documents
from lakesteward.session import fresh_run_dir


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 35-word windows found elsewhere, as a digest."""
    kept = substring_dedup.remove_repeated_windows(read_documents(spark, folder), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of 50 or more words that each document shares, and its text without spare copies."""
    return suffix_dedup.remove_repeated_passages(read_documents(spark, folder), min_words=50)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document over 4-word shingles, and its group within 4 differing bits."""
    found = simhash.near_duplicates(read_documents(spark, folder), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return packing.pack(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                        length=1024, keep_ids=False).drop("ids")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the quality verdict of each document."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1")
    return quality.judge(read_documents(spark, folder), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The training text of every logged conversation that no longer one continues."""
    return chat.render_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a third of all ids is held out from training."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    return toxicity.score(docs, toxicity.fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filters.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """With what chance each document is sampled for an evened-out mixture, and whether it is."""
    return mixing.sampling_chances(read_documents(spark, folder)).drop("text", "n_chars")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """What the Arrow files of training sequences hold of each document, after writing them."""
    files = fresh_run_dir(spark, "sequences")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_sequences(read_documents(spark, folder), files, tokenizer, end_id=1)
    return token_files.read_documents_back(spark, files)


def target_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents that is drawn for its likeness to the benchmark texts, in order of rank."""
    return target_sampling.resample(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), percent=10)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document."""
    tokenizer, model = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.Alignment(read_documents(spark, folder), tokenizer, model, keep_groups=False).documents()
