"""A semi-join that leaves most of a wide table where it is; intermediate tables
lie in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import stored

#: Bits of the filter that goes to all tasks: one megabyte, however many keys there are.
FILTER_BITS = 1 << 23


def marked(wide: DataFrame, keys: DataFrame, key: str, mark: str) -> DataFrame:
    """``wide`` with a column ``mark``, false only where ``key`` does not occur in ``keys``.

    A bitmap of the keys' hashes, of fixed size, goes to all tasks.  Null keys get false."""
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    parts = keys.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("_part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("_bits"))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = F.col(key).isNotNull() & F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8))) == 1, F.lit(False))
    return wide.join(F.broadcast(parts), F.bitmap_bucket_number(place) == F.col("_part"), "left") \
        .withColumn(mark, found).drop("_part", "_bits")


def with_keys(wide: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``wide`` whose ``key`` occurs in ``keys``.

    Only keys are moved to find those that the filter lets pass by mistake.  While
    these are few, they go to all tasks, and the wide rows stay where they are."""
    keys = keys.select(key).distinct()
    maybe = marked(wide, keys, key, "_maybe").where("_maybe").drop("_maybe")
    mistaken = stored(maybe.select(key).distinct().join(keys, key, "left_anti"), "mistaken-keys")
    return maybe.join(mistaken, key, "left_anti")
