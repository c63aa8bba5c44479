"""Text vectors for semantic search, by feature hashing.

Every word adds to one of a fixed number of dimensions, so a vector follows from its text alone: nothing
is fitted, and vectors made in different runs can be compared.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512


def has_text(column: str = "text") -> F.Column:
    """Whether a text has a character other than white space; false for null."""
    return F.coalesce(F.col(column).rlike(r"(?U)\S"), F.lit(False))


def with_vectors(rows: DataFrame, text: str = "text", name: str = "vector", dimensions: int = DIMENSIONS) -> DataFrame:
    """Add a vector of length 1 to each row with text.

    Words of four or more letters count once each, since repeated and short words say little about the
    subject. A text without them is described by all that stands between its white space.
    """
    lower = F.lower(text)
    words = F.regexp_extract_all(lower, F.lit(r"\p{L}{4,}"), F.lit(0))
    rest = F.array_remove(F.split(lower, r"(?U)\s+"), "")
    counted = HashingTF(numFeatures=dimensions, binary=True, inputCol="_words", outputCol="_counts") \
        .transform(rows.withColumn("_words", F.when(F.size(words) > 0, words).otherwise(rest)))
    scaled = Normalizer(inputCol="_counts", outputCol="_scaled").transform(counted)
    return scaled.select(*rows.columns, vector_to_array("_scaled", "float32").alias(name))
