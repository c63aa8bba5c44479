"""From raw documents to packed training sequences, in stages that are each written out.

Every stage takes (spark, docs, folder) and works on all documents that the one before it kept.
``docs`` has the columns of the documents table; ``folder`` holds the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakesteward.llm import mixing, packing, quality, simhash, suffix_dedup
from lakesteward.llm.text import read_documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1")
    return quality.drop_rejected(docs, trusted)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one copy of every passage of 50 or more words."""
    return suffix_dedup.keep_one_copy(docs, min_words=50)


def sample_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out sources, languages and topics that have more than their share; keep all others whole."""
    return mixing.sampling_chances(docs, thin=True).filter("sampled").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 1024."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=1024)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("mixture sampling", sample_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; returns the pieces of the packed sequences."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
