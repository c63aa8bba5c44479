"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.text import stored

# Keys whose rows are joined where they are. Any other key has at most this part of all rows.
LARGEST = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join rows to a table with one row for each key and, in ``n``, how many rows have that key.

    The groups with most rows are broadcast, a fixed number of them, so their rows need not meet in one
    task. All others are joined by key. ``rows`` is read twice and should be a stored table; keys are not null.
    """
    large = F.broadcast(groups.orderBy(F.desc("n"), key).limit(LARGEST).drop("n"))
    return rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(groups.drop("n"), key))


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself.

    ``both_ways`` looks at all neighbours and moves the greater ones, else at the lesser ones.
    """
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if both_ways:
        pairs = pairs.union(pairs.select("other", "node"))
    least = stored(pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"), F.count("*").alias("n")), "least")
    moved = join_groups(pairs, least, "node")
    moved = (moved.filter("other > node").select("other", "least") if both_ways
             else moved.select("other", "least").union(least.select("node", "least")))
    return stored(moved.toDF("a", "b").filter("a != b").distinct(), "links")


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each other linked node reaches: rows of ``node`` and ``component``.

    ``edges`` has the node columns ``a`` and ``b``. Each round links greater neighbours, then
    lesser ones, to the least in reach, until every component is a star around its least node.
    Rounds grow with the logarithm of the longest path. Every round writes its links to the shared
    folder, and nodes with very many links are not gathered in one place.
    """
    edges = stored(edges.filter("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64(F.greatest("a", "b"), F.least("a", "b")))).first()
        if now == state:
            return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        state = now
        edges = _to_least(_to_least(edges, True), False)
