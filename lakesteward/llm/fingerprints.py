"""Fingerprints that tell which paragraphs differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is combined into three of
its cells. Subtracting the tables of two versions cancels what they share. A cell left with one
digest gives it away; taking that digest out of its other cells frees further ones. This peeling
recovers all differing digests, unless too many meet in too few cells: then larger tables are made
from the digests of that pair, as often as needed.

The size of a table follows from the number of paragraphs, in powers of two, so that the larger table of a
pair folds onto the smaller one. Cells are rows, and every step sums them per cell. All cells of a text
stay in the partition of its row, so only digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.text import stored

# A line, cut behind a sentence where it is long, so that an edit changes only a part of it.
PARAGRAPH = r"[^\n]{1,160}(?:[.!?] |\n|$)|[^\n]{1,160}|\n"
# The fingerprint of a text without paragraphs.
EMPTY = "1"
# The hashes that each pick a cell from their own third of a table.
HASHES = range(3)
# Where peeling keeps the number of digests that it has found.
FOUND = -1
# Steps of peeling before a larger table is tried. Each looks at one third of the cells.
STEPS = 9
# Digests for which one task makes and peels the tables.
TASK_DIGESTS = 1 << 20


def paragraph_digests(text: Column) -> Column:
    """The different 64-bit digests of a text's paragraphs; a null text has none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), 0)
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _bits(digests: Column) -> Column:
    """The power of two of cells per hash that suits this many digests."""
    return F.ceil(F.log2(digests + 2)).cast("int")


def _check(digest: Column) -> Column:
    """A second, short hash that tells a single digest from several combined ones."""
    return F.xxhash64(digest, F.lit("check")).bitwiseAND(0xFFFFFFFF)


def _fold(place: Column, bits: Column) -> Column:
    return place.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)


def _cell(digest: Column, n: Column, third: int, bits: Column, seed: int) -> Column:
    return F.struct(F.lit(third).alias("third"), _fold(F.xxhash64(digest, F.lit(seed), F.lit(third)), bits).alias("place"),
                    n.cast("long").alias("n"), digest.alias("digest"), _check(digest).alias("check"))


def _summed(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine the contents of equal cells, and leave out the empty ones."""
    return (cells.groupBy(*keys, "third", "place")
            .agg(F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
            .filter("n != 0 or digest != 0 or check != 0"))


def _tables(digests: DataFrame, keys: Sequence[str], seed: int = 0) -> DataFrame:
    """The cells of tables with 2**``bits`` cells per hash; ``digest`` is added ``n`` times over."""
    cells = F.array(*(_cell(F.col("digest"), F.col("n"), i, F.col("bits"), seed) for i in HASHES))
    return _summed(digests.select(*keys, F.inline(cells)), keys)


def _peel(cells: DataFrame, keys: Sequence[str], seed: int = 0) -> DataFrame:
    """Per table how many digests were ``found``, and how many cells are ``left`` that don't peel.

    A digest has one cell in each third of a table, so a step that looks at one third finds none twice.
    Tables without cells have no row.
    """
    keys = [*keys, "bits"]
    own = F.struct("third", "place", "n", "digest", "check")
    zero = F.lit(0).cast("long")
    one_more = F.struct(F.lit(FOUND).alias("third"), zero.alias("place"), F.lit(1).cast("long").alias("n"),
                        zero.alias("digest"), zero.alias("check"))
    for step in range(STEPS):
        third = step % len(HASHES)
        alone = (F.col("third") == third) & (F.abs("n") == 1) & (F.col("check") == _check(F.col("digest")))
        others = (_cell(F.col("digest"), -F.col("n"), i, F.col("bits"), seed) for i in HASHES if i != third)
        cells = _summed(cells.select(*keys, F.inline(F.when(alone, F.array(one_more, *others)).otherwise(F.array(own)))), keys)
    found = F.col("third") == FOUND
    return cells.groupBy(*keys[:-1]).agg(F.sum(F.when(found, F.col("n")).otherwise(0)).alias("found"),
                                         F.count_if(~found).alias("left"))


def fingerprints(versions: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """The fingerprints of the digests in the columns ``names``, as strings, for each value of the unique ``key``.

    A string has the power of two of cells per hash, then each cell that isn't empty: its third and place, how many
    digests it has, and their combined digests and checks. Equal lists have equal fingerprints. An empty list has
    the fingerprint ``EMPTY``; where all lists are empty, there is no row.
    """
    lists = F.array(*(F.struct(F.lit(i).alias("version"), F.col(n).alias("digests")) for i, n in enumerate(names)))
    rows = (versions.select(key, F.inline(lists))
            .select(key, "version", _bits(F.size("digests")).alias("bits"), F.lit(1).alias("n"), F.explode("digests").alias("digest")))
    cell = F.concat_ws(":", "third", "place", "n", "digest", "check")
    made = (_tables(rows, [key, "version", "bits"]).groupBy(key, "version", "bits")
            .agg(F.array_join(F.sort_array(F.collect_list(cell)), " ").alias("cells"))
            .groupBy(key).agg(*(F.max(F.when(F.col("version") == i, F.concat_ws(" ", "bits", "cells"))).alias(n)
                                for i, n in enumerate(names))))
    return made.select(key, *(F.coalesce(n, F.lit(EMPTY)).alias(n) for n in names))


def differences(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Subtract the fingerprint strings ``other`` from ``one`` and peel what is left.

    Returns ``keys``, ``found``, how many digests only one of both has, and ``left``, which is above zero where the
    fingerprints are too small to tell. Pairs without a difference have no row.
    """
    part = lambda i: F.split_part("cell", F.lit(":"), F.lit(i)).cast("long")
    # An empty table fits any size.
    size = lambda name: F.when(F.col(name) != EMPTY, F.split_part(name, F.lit(" "), F.lit(1)).cast("int"))
    both = F.array(*(F.struct(F.lit(sign).alias("sign"), F.slice(F.split(name, " "), 2, 1 << 30).alias("cells"))
                     for sign, name in ((1, "one"), (-1, "other"))))
    cells = (pairs.filter("one != other").select(*keys, F.least(size("one"), size("other")).alias("bits"), F.inline(both))
             .select(*keys, "bits", "sign", F.explode("cells").alias("cell"))
             .select(*keys, "bits", part(1).cast("int").alias("third"), _fold(part(2), F.col("bits")).alias("place"),
                     (part(3) * F.col("sign")).alias("n"), part(4).alias("digest"), part(5).alias("check")))
    return _peel(_summed(cells, [*keys, "bits"]), keys)


def _larger(pairs: DataFrame, keys: Sequence[str], attempt: int) -> DataFrame:
    """Like ``differences``, with tables made for the digests of both versions, larger with each attempt."""
    both = F.array(*(F.struct(F.lit(n).alias("n"), F.col(name).alias("digests")) for n, name in ((1, "one"), (-1, "other"))))
    rows = (pairs.select(*keys, (_bits(F.size("one") + F.size("other")) + attempt - 1).alias("bits"), F.inline(both))
            .select(*keys, "bits", "n", F.explode("digests").alias("digest")))
    return _peel(_tables(rows, [*keys, "bits"], attempt), keys, attempt)


def _dealt(versions: DataFrame, key: str, lists: Sequence[str]) -> DataFrame:
    """Deal rows out by key to as many tasks as their digests need."""
    total = versions.agg(F.sum(sum(F.size(name) for name in lists))).first()[0] or 0
    return versions.repartition(total // TASK_DIGESTS + versions.sparkSession.sparkContext.defaultParallelism, key)


def compare_versions(versions: DataFrame, one: str, others: Sequence[str]) -> DataFrame:
    """Fingerprint texts and compare each with other versions of it.

    ``one`` and ``others`` name columns of ``versions`` that hold the digests of texts, as made by
    ``paragraph_digests``. Each is replaced by its fingerprint, and ``<name>_likeness`` is added for
    the others: the share of paragraphs that both have in common (0 to 1).

    The likeness follows from the two fingerprints. Only where these are too small for the differences, larger
    tables are made. Null texts are empty and have no paragraphs; two of them are alike. Repeated rows and ids are
    compared each. An empty table gives an empty result. Other columns are kept as they are.
    """
    names, keys = [one, *others], ["_row", "_other"]
    made = stored(versions.select(F.struct(*(c for c in versions.columns if c not in names)).alias("_rest"), *names)
                  .withColumn("_row", F.monotonically_increasing_id()), "digests")
    lists = _dealt(made.select("_row", *names), "_row", names)
    pairs = lambda table: table.select("_row", F.inline(F.array(*(
        F.struct(F.lit(i).alias("_other"), F.col(one).alias("one"), F.col(name).alias("other")) for i, name in enumerate(others)))))
    prints = fingerprints(lists, "_row", names)
    results = [stored(differences(pairs(prints), keys), "peeled")]
    while not (failed := results[-1].filter("left > 0").select(*keys)).isEmpty():
        again = stored(pairs(made).join(failed, keys), "again")
        results.append(stored(_larger(_dealt(again, "_row", ["one", "other"]), keys, len(results)), "peeled"))
    found = (reduce(DataFrame.union, results).filter("left = 0").groupBy("_row")
             .agg(*(F.max(F.when(F.col("_other") == i, F.col("found"))).alias(f"_found_{i}") for i in range(len(others)))))
    sizes = made.select("_row", "_rest", *(F.size(n).alias(f"_size_{i}") for i, n in enumerate(names)))

    def likeness(i: int) -> Column:
        total, apart = F.col("_size_0") + F.col(f"_size_{i + 1}"), F.coalesce(f"_found_{i}", F.lit(0))
        return F.when(total == 0, 1.0).otherwise((total - apart) / (total + apart))
    return (sizes.join(prints, "_row", "left").join(found, "_row", "left")
            .select("_rest.*", *(F.coalesce(n, F.lit(EMPTY)).alias(n) for n in names),
                    *(likeness(i).alias(f"{name}_likeness") for i, name in enumerate(others))))
