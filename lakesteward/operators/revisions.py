"""Revised metric values: ranking revisions, detecting changes, type 1 updates.

A metric key (``Hash``, ``Year`` by default) holds one row per extraction. Revisions are ordered
newest first by ``processed_at`` and then ``load_seq``, which breaks ties between extractions
stamped at the same time (rows equal in both are whole-row copies and carry equal values).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesteward import policy
from lakesteward.functions import as_of_literal
from lakesteward.operators.numbering import skew_safe_row_number

KEYS = ("Hash", "Year")
ORDER = ("processed_at", "load_seq")
VALUE = "Carbon_emissions"
METRIC_COLUMNS = ("Carbon_emissions", "scope1_t", "scope2_t", "scope3_t", "energy_mwh",
                  "water_m3")


def _newest_first(keys: Sequence[str], order_by: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])


def _keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.where(F.lit(True) if not keys else
                    F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))


def rank_revisions(df: DataFrame, keys: Sequence[str] = KEYS, order_by: Sequence[str] = ORDER,
                   columns: Sequence[str] = (VALUE,)) -> DataFrame:
    """Every row with ``rn``: 1 for the newest revision of its key, counting up.

    Null keys form groups of their own (nulls equal to nulls), as in SQL's PARTITION BY. The
    numbering of a key that holds a large share of the rows is cut into slices, for
    several tasks (see :mod:`lakesteward.operators.numbering`).
    """
    cols = [*keys, *columns, *[c for c in order_by if c not in columns]]
    return skew_safe_row_number(df.select(*cols), keys, [(c, True) for c in order_by])


def newest_rows(df: DataFrame, keys: Sequence[str] = KEYS, order_by: Sequence[str] = ORDER,
                values: Sequence[str] = (VALUE,)) -> DataFrame:
    """The newest two rows of each non-null key, numbered by ``_rn``.

    ``row_number() <= 2`` is planned as a window group limit: each task keeps the newest two rows
    of every key before the shuffle, so a key with millions of revisions moves two rows per task.
    """
    return _keyed(df, keys).select(*keys, *values, *order_by) \
        .withColumn("_rn", F.row_number().over(_newest_first(keys, order_by))) \
        .where(F.col("_rn") <= 2)


def newest_two(df: DataFrame, keys: Sequence[str] = KEYS, order_by: Sequence[str] = ORDER,
               values: Sequence[str] = (VALUE,)) -> DataFrame:
    """Per non-null key: ``_revisions_seen`` (1 or 2) and, per value, ``<v>__new`` and ``<v>__old``.

    The aggregate reuses the partitioning of :func:`newest_rows` and adds no shuffle.
    """
    top = newest_rows(df, keys, order_by, values)
    aggs = [F.count(F.lit(1)).alias("_revisions_seen")]
    for v in values:
        aggs.append(F.min_by(v, "_rn").alias(f"{v}__new"))
        aggs.append(F.max_by(v, "_rn").alias(f"{v}__old"))
    return top.groupBy(*keys).agg(*aggs)


def _changed(new: Column, old: Column, seen: Column, sentinel) -> Column:
    return (seen == 2) & new.isNotNull() & old.isNotNull() & (new != old) \
        & (new != sentinel) & (old != sentinel)


def _sentinel_blocked(new: Column, old: Column, seen: Column, sentinel) -> Column:
    return (seen == 2) & new.isNotNull() & old.isNotNull() & (new != old) \
        & ((new == sentinel) | (old == sentinel))


def detect_revisions(df: DataFrame, keys: Sequence[str] = KEYS, value: str = VALUE,
                     order_by: Sequence[str] = ORDER, sentinel=policy.SENTINEL) -> DataFrame:
    """Keys whose newest two values are both known, not the sentinel, and differ.

    Only the newest two rows are compared: a null or sentinel there gives no change, without
    falling back to older rows. Returns keys, new_val (newest) and old_val (second newest).
    """
    two = newest_two(df, keys, order_by, (value,))
    new, old = F.col(f"{value}__new"), F.col(f"{value}__old")
    return two.where(_changed(new, old, F.col("_revisions_seen"), sentinel)) \
        .select(*keys, new.alias("new_val"), old.alias("old_val"))


def revisions_by_metric(df: DataFrame, metrics: Sequence[str] = METRIC_COLUMNS,
                        keys: Sequence[str] = KEYS, order_by: Sequence[str] = ORDER,
                        sentinel=policy.SENTINEL) -> DataFrame:
    """Per metric column: changed_keys (the rule of detect_revisions) and sentinel_blocked
    (newest two known and different, but one is the sentinel). One pass for all columns."""
    two = newest_two(df, keys, order_by, metrics)
    seen = F.col("_revisions_seen")
    aggs = []
    for i, m in enumerate(metrics):
        new, old = F.col(f"{m}__new"), F.col(f"{m}__old")
        aggs.append(F.count_if(_changed(new, old, seen, sentinel)).alias(f"_c{i}"))
        aggs.append(F.count_if(_sentinel_blocked(new, old, seen, sentinel)).alias(f"_b{i}"))
    row = two.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(m).alias("column_name"),
                               F.col(f"_c{i}").cast("long").alias("changed_keys"),
                               F.col(f"_b{i}").cast("long").alias("sentinel_blocked"))
                      for i, m in enumerate(metrics)])
    return row.select(F.inline(cells))


def latest_metric_values(df: DataFrame, keys: Sequence[str] = KEYS,
                         order_by: Sequence[str] = ORDER, values: Sequence[str] = (VALUE,)
                         ) -> DataFrame:
    """Per non-null key: the newest row's values (even null or sentinel) and ``revisions``.

    A single aggregate (``max_by`` over the ordering) that combines map-side, so a key with a
    large share of the rows costs one partial result per task.
    """
    ordering = F.struct(*order_by)
    picked = F.struct(*values, *[c for c in order_by if c not in values])
    agg = _keyed(df, keys).groupBy(*keys).agg(F.max_by(picked, ordering).alias("_newest"),
                                              F.count(F.lit(1)).alias("revisions"))
    return agg.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in values],
                      *[F.col(f"_newest.{c}").alias(c) for c in order_by if c not in values],
                      "revisions")


def scd1_apply(df: DataFrame, changes: DataFrame, as_of: datetime, keys: Sequence[str] = KEYS,
               value: str = VALUE, stamp_col: str = "last_updated_at") -> DataFrame:
    """Type 1 update: every row of a changed key takes ``new_val`` and is stamped ``as_of``.

    Old, null and sentinel rows of the key are overwritten too, so a second detection finds no
    change. One left join on the key; the other rows and columns pass unchanged.
    """
    hits = changes.select(*keys, F.col("new_val").alias("_new_val"),
                          F.lit(True).alias("_hit"))
    joined = df.join(hits, list(keys), "left")
    out = []
    for c in df.columns:
        if c == value:
            out.append(F.when(F.col("_hit"), F.col("_new_val").cast(df.schema[c].dataType))
                       .otherwise(F.col(c)).alias(c))
        elif c == stamp_col:
            out.append(F.when(F.col("_hit"), as_of_literal(as_of)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def revision_magnitude(df: DataFrame, keys: Sequence[str] = KEYS, value: str = VALUE,
                       order_by: Sequence[str] = ORDER, factor: float = 10.0,
                       sentinel=policy.SENTINEL) -> DataFrame:
    """How much the latest extraction moved each value: keys whose newest two values are both
    known, not the sentinel, and the older one not zero; ``ratio`` is new over old, and
    ``suspicious`` flags a move by ``factor`` or more in either direction (in absolute value),
    the typical mark of a unit or scale error in extraction."""
    two = newest_two(df, keys, order_by, (value,))
    new, old = F.col(f"{value}__new"), F.col(f"{value}__old")
    known = (F.col("_revisions_seen") == 2) & new.isNotNull() & old.isNotNull() \
        & (new != sentinel) & (old != sentinel) & (old != 0)
    ratio = new / old
    return two.where(known).select(
        *keys, new.alias("new_val"), old.alias("old_val"), ratio.alias("ratio"),
        ((F.abs(ratio) >= factor) | (F.abs(ratio) <= 1 / factor)).alias("suspicious"))
