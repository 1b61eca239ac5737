"""Counts, competition ratio, acceptance chance and competition band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise import profile
from seatwise.functions.text import col_of, count_text_to_long

COUNT_COLUMNS = ["workdays", "quota", "applicants", "attempts"]


def coerce_counts(df: DataFrame, cols: list[str] = COUNT_COLUMNS) -> DataFrame:
    """Text counts to nullable longs; junk becomes null; absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: count_text_to_long(c) for c in present})


def ratio_expr(quota="quota", applicants="applicants") -> Column:
    """Applicants per seat to two decimals, half to even, when quota > 0."""
    q, a = col_of(quota), col_of(applicants)
    return F.when((q > 0) & a.isNotNull(), F.rint(a.cast("double") / q.cast("double") * 100.0) / 100.0)


def chance_expr(quota="quota", applicants="applicants") -> Column:
    """Seats per applicant in percent, capped at 100, to two decimals."""
    q, a = col_of(quota), col_of(applicants)
    c = F.least(q.cast("double") / a.cast("double") * 100.0, F.lit(100.0))
    return F.when((q > 0) & (a > 0), F.rint(c * 100.0) / 100.0)


def band_expr(ratio="ratio") -> Column:
    """Competition band of an already rounded ratio; null stays null."""
    r = col_of(ratio)
    e = None
    for bound, label in profile.BAND_BOUNDS:
        e = F.when(r <= bound, F.lit(label)) if e is None else e.when(r <= bound, F.lit(label))
    return e.when(r > profile.BAND_BOUNDS[-1][0], F.lit(profile.BAND_VERY_HIGH))


def score(df: DataFrame) -> DataFrame:
    """Add ratio, chance_pct and band from long quota and applicants."""
    return (df.withColumn("ratio", ratio_expr())
              .withColumn("chance_pct", chance_expr())
              .withColumn("band", band_expr("ratio")))


def rank_order(title_tiebreak: bool = True, seq: str = "seq") -> list[Column]:
    """Least contested first: ratio, applicants, (title), nulls last; then seq."""
    keys = [F.col("ratio").asc_nulls_last(), F.col("applicants").asc_nulls_last()]
    if title_tiebreak:
        keys.append(F.col("title").asc_nulls_last())
    keys.append(F.col(seq).asc_nulls_last())
    return keys


def listing_order() -> list[Column]:
    """Least contested first, ties by title then url (for cross-run views)."""
    return [F.col("ratio").asc_nulls_last(), F.col("applicants").asc_nulls_last(),
            F.col("title").asc_nulls_last(), F.col("url").asc_nulls_last()]
