"""Chat logs to training text: drop conversations that a longer one continues, render the rest.

Chat services often log the whole conversation anew after every turn. Each turn gets a hash of
all turns up to it; a conversation whose last hash is that of an earlier turn elsewhere is such a
snapshot. An anti-join on these hashes keeps the longest form of each conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CONV = ["_id", "_own"]
_PREFIX = ["n_turns", "_a", "_b"]


def _rendered(role: Column, text: Column) -> Column:
    """One turn between markers; marker-like strings in its text are broken up."""
    plain = lambda value, default: F.replace(F.coalesce(value, F.lit(default)), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), plain(role, "unknown"), F.lit("\n"), plain(text, ""), F.lit("<|im_end|>\n"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """Render each conversation that is not the beginning of a longer one.

    ``turns`` has conv_id, turn, role and text. Returns conv_id, ``n_turns``, ``copies`` (how many
    logged conversations are equal to it; the least conv_id stands for them) and ``text``.

    Turns are in order of ``turn``; where it ties or is null, in a fixed order by content. A row that is
    repeated as a whole counts once. A null text is empty, a null role ``unknown``. A row without
    conv_id is a conversation of its own. An empty table gives an empty result; further columns are
    ignored.
    """
    hashed = turns.select("conv_id", "turn", "role", "text", F.xxhash64("role", "text").alias("_h"),
                          F.xxhash64(F.lit("second"), "text", "role").alias("_k")).withColumns({
        "_id": F.coalesce(F.col("conv_id").cast("long"), F.lit(0)),
        "_own": F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).otherwise(0)})
    order = Window.partitionBy(*_CONV).orderBy("turn", "_h", "_k")
    prefixes = (hashed.select(*_CONV, "turn", "_h", "_k").distinct()
                .withColumns({"n_turns": F.row_number().over(order), "_last": F.lead(F.lit(False), 1, True).over(order)})
                .withColumns({"_a": F.bit_xor(F.xxhash64("n_turns", "_h")).over(order.rowsBetween(Window.unboundedPreceding, 0)),
                              "_b": F.bit_xor(F.xxhash64("n_turns", "_k")).over(order.rowsBetween(Window.unboundedPreceding, 0))}))
    longest = (prefixes.filter("_last").groupBy(*_PREFIX)
               .agg(F.min(F.struct(*_CONV)).alias("conv"), F.count("*").alias("copies"))
               .join(prefixes.filter("not _last").select(*_PREFIX).distinct(), _PREFIX, "left_anti")
               .select("conv.*", "n_turns", "copies"))
    texts = (hashed.join(longest, _CONV).groupBy("conv_id", *_CONV, "n_turns", "copies")
             .agg(F.sort_array(F.collect_set(F.struct("turn", "_h", "_k", _rendered(F.col("role"), F.col("text")).alias("text"))))
                  .alias("turns")))
    return texts.select("conv_id", "n_turns", "copies", F.array_join("turns.text", "").alias("text"))
