"""Main text of invented pages."""

import time

import pytest

from martwright.llm import html_text

BODY = "<p>" + "Running text of the article goes on here. " * 8 + "</p>"
TEXT = ("Running text of the article goes on here. " * 8).strip()


@pytest.mark.parametrize(("page", "text"), [
    (f"<body><header>Site</header><article><header class='entry-header'><h1>Title</h1></header>{BODY}</article><footer>f</footer></body>", f"Title\n{TEXT}"),
    (f"<body><article><h1>Title</h1><div class='notice-period'>Three months</div>{BODY}</article></body>", f"Title\nThree months\n{TEXT}"),
    (f"<body><div class='hero'><h1>Title</h1><p>Lead.</p></div><div class='cookie-notice'>ok?</div><div class='text'>{BODY}{BODY}</div>"
     "<div class='related-posts'>Other</div></body>", f"Title\nLead.\n{TEXT}\n{TEXT}"),
    (f"<nav>Menu</nav><div id=comments><p>First!</p></div>{BODY}<aside>Side</aside>", TEXT),
    ("<p>a &amp; b&nbsp;&#233;\n c<br>d<script>x='</p>'</script></p><p>5 > 4</p>", "a & b é c d\n5 > 4"),
    ("<p>text <a href='never closed", "text"), ("", ""), ("plain", "plain"), ("<p></p>", "")])
def test_main_text(page, text):
    assert html_text.main_text(page, None) == text


@pytest.mark.parametrize("part", ["<a ", "<div>x", "<a \"", "<p class=\"x>", "<div></p></div x", "<!-"])
def test_a_long_broken_page_takes_seconds(part):
    start = time.process_time()
    html_text.main_text(part * (1_000_000 // len(part)), None)
    assert time.process_time() - start < 20


def test_pages_of_a_host_agree_on_a_path(spark):
    side = "<div class='box2'><p>" + "A long word from our editor, the same on every page. " * 12 + "</p></div>"
    rows = [(k, "https://a.example/x", f"<div class='text{k}'>{BODY * 4}</div>{side}") for k in range(5)]
    rows += [(5, "https://A.example/y", f"<div class='text5'><p>Short.</p></div>{side}"), (6, None, side), (7, "https://b.example", None), (7, "no url", "")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "id long, url string, html string, key string")
    found = sorted((r.id, r.text) for r in html_text.extract(df, "id").collect())
    assert found[:5] == [(k, "\n".join([TEXT] * 4)) for k in range(5)] and found[5] == (5, "Short.")
    assert found[6][1].startswith("A long word") and found[7:] == [(7, ""), (7, "")]


def test_no_pages(spark):
    assert html_text.extract(spark.createDataFrame([], "id long, url string, html string"), "id").collect() == []
