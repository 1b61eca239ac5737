"""Numbering within groups against a brute-force count, with one hot group."""

import random

from pyspark.sql import functions as F

from seatwise.operators.ordering import number_within, top_within


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.6 else f"g{rnd.randrange(20)}"
        out.append((g, rnd.choice([None, 0.0, 1.5, 2.0, 7.25]), rnd.choice([None, 0, 3, 9]), i))
    return out


def _brute(rows):
    def key(r):
        return (r[1] is None, r[1] or 0, r[2] is None, r[2] or 0, r[3])
    want = {}
    for g in {r[0] for r in rows}:
        for i, r in enumerate(sorted([r for r in rows if r[0] == g], key=key), start=1):
            want[r[3]] = i
    return want


def test_number_within_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, ratio double, applicants long, seq long")
    order = [F.col("ratio").asc_nulls_last(), F.col("applicants").asc_nulls_last(), F.col("seq").asc()]
    want = _brute(rows)
    for parts in (1, 3, 16):
        got = {r.seq: r.rank for r in number_within(df.repartition(parts), ["g"], order, partitions=parts).collect()}
        assert got == want
    assert {r.seq: r.rank for r in number_within(df, ["g"], order).collect()} == want


def test_a_large_group_is_spread_over_tasks(spark):
    """A run with most of the rows is numbered 1..n by several tasks."""
    df = spark.range(20000).select(F.when(F.col("id") % 10 == 0, "small").otherwise("hot").alias("g"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would end in one task
    try:
        got = number_within(df, ["g"], [F.col("id").desc()], partitions=8).where("g = 'hot'")
        hot = got.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
        tasks = got.groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert hot == (1, 18000, 18000) and tasks >= 2


def test_top_within(spark):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "g string, ratio double, applicants long, seq long")
    order = [F.col("ratio").asc_nulls_last(), F.col("applicants").asc_nulls_last(), F.col("seq").asc()]
    got = {r.seq: r.rank for r in top_within(df, ["g"], order, 5).collect()}
    want = {k: v for k, v in _brute(rows).items() if v <= 5}
    assert got == want


def test_prefix_within_small_blocks(spark):
    from seatwise.operators.ordering import prefix_within

    rnd = random.Random(5)
    rows = [(g, s, rnd.randrange(0, 5)) for g in ("a", "b") for s in range(1, 60 if g == "a" else 7)]
    df = spark.createDataFrame(rows, "g string, step int, v int")
    for op, fold in (("sum", lambda xs: sum(xs)), ("max", lambda xs: max(xs))):
        got = {(r.g, r.step): r.out for r in prefix_within(df, ["g"], "step", "v", "out", op=op, block=4).collect()}
        for g, s, _ in rows:
            assert got[(g, s)] == fold([v for gg, ss, v in rows if gg == g and ss <= s])


def test_rankings_do_not_depend_on_partitioning(spark, data_root):
    from seatwise.plans import capture_jobs, rowlog_jobs

    root = f"{data_root}/sf0.1"
    jobs_ = [(rowlog_jobs.rank_row_log, ["run_id", "url", "rank"]),
             (capture_jobs.union_pages, ["run_id", "url", "seq"])]
    base = {j.__name__: sorted(tuple(r) for r in j(spark, root).select(*c).collect()) for j, c in jobs_}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 16):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            for j, c in jobs_:
                assert sorted(tuple(r) for r in j(spark, root).select(*c).collect()) == base[j.__name__]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
