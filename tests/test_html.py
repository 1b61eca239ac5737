"""Per-page HTML helpers on pages written for the test (made-up content)."""

from seatwise.functions import html as H
from seatwise.operators import pages

LIST_PAGE = """<html><head><title>T</title><script>var s="</p><b>";</script></head><body>
<nav><a href="/magang-nasional/lowongan/">Lowongan</a></nav>
<p class="progress">Menampilkan 2 dari 5 lowongan</p>
<article><h3>Analis &amp; Data</h3><p>Kota Alfa<p>Kuota: 3
<a href="/magang-nasional/lowongan/analis-data-1?x=1" class="btn">Lihat</a></article>
<li><div class="rounded card-body"><h3>Staf</h3><a href="/magang-nasional/lowongan/staf-2"><svg></svg></a></div></li>
<a href="/magang-nasional/lowongan/long-3">A long enough anchor text</a>
<button class="btn disabled">&lsaquo;</button>
<button aria-label="Halaman berikutnya" class="btn disabled:opacity-50">&rsaquo;</button>
<span role="button" disabled>x</span>
</body></html>"""


def test_links_and_card_text():
    links = H.detail_links(LIST_PAGE)
    assert [l[0] for l in links] == [0, 1, 2, 3]
    assert links[0][2] == "Lowongan"
    assert links[1][1] == "/magang-nasional/lowongan/analis-data-1?x=1"
    assert links[1][2] == "Analis & Data Kota Alfa Kuota: 3 Lihat"
    assert links[2][2] == "Staf"
    assert links[3][2] == "A long enough anchor text"


def test_controls_usable_and_progress():
    ctl = H.controls(LIST_PAGE)
    by_text = {c["text"]: c for c in ctl}
    assert by_text["‹"]["usable"] is False
    assert by_text["›"]["usable"] is True
    assert by_text["x"]["disabled"] is True and by_text["x"]["usable"] is False
    assert by_text["Lowongan"]["after_progress"] is False
    assert by_text["›"]["after_progress"] is True


def test_headings_skip_generic():
    page = "<main><h1>Lowongan Magang</h1><h1>Second</h1></main><h2>Other</h2>"
    assert H.heading(page) is None
    page = "<main><h1> </h1><h1>Real <b>Title</b></h1></main>"
    assert H.heading(page) == "Real Title"
    page = "<div><h2>Outside</h2></div><main><h2>Inside</h2></main>"
    assert H.heading(page) == "Inside"


def test_body_text_drops_head_script_style_comments():
    page = "<head><title>X</title></head><body><!-- c --><style>.a{}</style><p>A&nbsp;b</p><script>z</script>c</body>"
    assert H.html_text(page) == "A b c"
    assert H.html_text("<p> </p>") is None


def test_pages_are_read_once_for_details(spark):
    captures = spark.createDataFrame([(1, "r", "detail", "u", 1, None, None, "<h1>Tukang Kayu</h1>")],
                                     "capture_id long, run_id string, kind string, url string, attempt int, error string, text string, html string")
    found = pages.detail_pages(captures).where("page_text is not null")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert found.first()["title"] == found.first()["page_text"] == "Tukang Kayu"
