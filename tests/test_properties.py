"""Laws checked on generated values (each example is one Spark job over a list)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seatwise.functions.text import count_text_to_long, normalize_ws
from seatwise.functions.urls import canonical_url
from seatwise.operators.dedup import dedup_last

SPACES = " \t\r\n\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0        　"
texts = st.text(alphabet=st.sampled_from(list(SPACES) + list("abcXYZ,.:-é")), max_size=30)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(texts, min_size=1, max_size=40))
def test_normalisation_is_idempotent_and_tidy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(normalize_ws("v").alias("a"), normalize_ws(normalize_ws("v")).alias("b")).collect()
    for v, r in zip(values, rows):
        assert r.a == r.b == (" ".join(v.split()) or None)
        if r.a is not None:
            assert r.a == r.a.strip() and "  " not in r.a


segments = st.text(alphabet=st.sampled_from(list("ab-1.%")), min_size=1, max_size=6)
hrefs = st.builds(lambda pre, segs, tail: pre + "/".join(segs) + tail,
                  st.sampled_from(["/magang-nasional/lowongan/", "//h.example/magang-nasional/lowongan/",
                                   "https://X.example/magang-nasional/lowongan/", "magang-nasional/lowongan/",
                                   "/a/../magang-nasional/lowongan/", ""]),
                  st.lists(segments, min_size=1, max_size=3),
                  st.sampled_from(["", "/", "?q=1", "#f", "/?x#y", "//"]))


@SLOW
@given(st.lists(hrefs, min_size=1, max_size=40))
def test_canonical_urls_are_fixed_points(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(canonical_url("v").alias("u"))
    for r in once.select("u", canonical_url("u").alias("again")).collect():
        if r.u is not None:
            assert r.again == r.u


@SLOW
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=40),
       st.sampled_from(["{}", " {} ", "{}.0", "{}.000", "+{}"]))
def test_counts_round_trip(spark, values, form):
    df = spark.createDataFrame([(form.format(v) if not form.startswith("+") or v >= 0 else str(v),) for v in values],
                               "v string")
    got = [r.c for r in df.select(count_text_to_long("v").alias("c")).collect()]
    assert got == values
    again = spark.createDataFrame([(str(v),) for v in got], "v string").select(count_text_to_long("v").alias("c"))
    assert [r.c for r in again.collect()] == got


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["u1", "u2", "u3"]),
                          st.integers(min_value=1, max_value=50), st.sampled_from(["Berhasil", "Gagal"])),
                min_size=1, max_size=40, unique_by=lambda t: (t[0], t[2])))
def test_dedup_keeps_the_latest_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "run_id string, url string, seq long, status string")
    once = dedup_last(df, ["run_id", "url"])
    twice = dedup_last(once, ["run_id", "url"])
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    want = {}
    for r in rows:
        if (r[0], r[1]) not in want or r[2] > want[(r[0], r[1])][2]:
            want[(r[0], r[1])] = r
    assert a == sorted(want.values())
