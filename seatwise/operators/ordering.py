"""Numbering rows 1..n within groups without putting a whole group in one task.

``Window.partitionBy(group).orderBy(...)`` hash-partitions by the group and
sorts each group inside one task, so one run holding a third of all rows would
be sorted by a single core.  :func:`number_within` instead range-partitions on
(group, order keys) - Spark samples the keys, so a hot group is spread over
many tasks - sorts each range, and turns each row's position in its range into
its number in the group with a small per-(range, group) offset table.

:func:`top_within` covers "first k per group": ``row_number() <= k`` is planned
with a partial ``WindowGroupLimit`` before the shuffle, so each map task sends
at most k rows per group and skew does not matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.session import checkpoint_root

_LOCAL_BITS = 33


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def number_within(df: DataFrame, group: list[str], order: list[Column], out: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..n within each ``group`` in ``order``.

    ``order`` must make a total order within a group (end with a unique
    tie-breaker) so the numbering is deterministic across task retries.

    Rows are sorted by range over all groups, so a large group is spread over
    many tasks (see the module doc).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_mid", mid)
    # Reliable checkpoint: both uses below must see the same partition numbering,
    # and a lost executor must not force re-sampling the range boundaries.
    tagged = tagged.checkpoint(eager=True)
    tagged = (tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    blocks = tagged.groupBy("_part", *group).agg(F.min("_pos").alias("_first"),
                                                   F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    b = blocks.alias("b")
    t = tagged.alias("t")
    on = _null_safe_on(t, b, ["_part", *group])
    joined = t.join(b, on, "inner")
    numbered = joined.select(
        *[F.col(f"t.`{c}`") for c in df.columns],
        (F.col("b._before") + F.col("t._pos") - F.col("b._first") + 1).alias(out),
    )
    return numbered


def top_within(df: DataFrame, group: list[str], order: list[Column], k: int, out: str = "rank") -> DataFrame:
    """Rows numbered 1..k within each group (all rows when a group has fewer)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("long")).where(F.col(out) <= k)


def prefix_within(df: DataFrame, group: list[str], step: str, value: str, out: str,
                  op: str = "sum", block: int = 4096) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` over dense integer steps 1..n
    within each group, inclusive of the current step.

    Steps are cut into blocks of ``block``; a window never spans more than one
    block, and the (much smaller) table of block totals gets its own running
    total, so a group with millions of steps is spread over many tasks."""
    agg = F.sum if op == "sum" else F.max
    b = df.withColumn("_blk", F.floor((F.col(step) - 1) / block))
    inner = Window.partitionBy(*group, "_blk").orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_in", agg(value).over(inner))
    totals = b.groupBy(*group, "_blk").agg(agg(value).alias("_bt"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_bp", agg("_bt").over(before)).drop("_bt")
    j = b.join(totals, [*group, "_blk"], "left")
    if op == "sum":
        res = F.coalesce(F.col("_bp"), F.lit(0)) + F.col("_in")
    else:
        res = F.greatest(F.col("_bp"), F.col("_in"))
    return j.withColumn(out, res).drop("_blk", "_in", "_bp")
