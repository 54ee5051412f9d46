"""Main text of pages: blocks, held-out accuracy, and odd pages."""

from __future__ import annotations

from flowmart.llm import main_text as m
from flowmart.llm.blocks import page_blocks
from flowmart.llm.labelled_pages import labelled_pages


def test_blocks():
    texts = lambda html: [b.text for b in page_blocks(html)]
    assert texts("<p>a<b>b</b>\n c&amp;&nbsp;d<p>e<br>f<!-- x --><script>var t='</p>';</script>") == ["ab c& d", "e", "f"]
    assert texts("<ul><li>one<li>two</ul></div></i>three<td>four") == ["one", "two", "three", "four"]
    assert texts("<head><title>t</title><body>x") == ["x"]
    assert texts(None) == texts("") == texts("<p> </p>") == []


def test_held_out_pages():
    tagger, right = m.default_tagger(), []
    for page in labelled_pages(150, seed=1234):
        blocks = page_blocks(page)
        right += [got == m.label(block) for got, block in zip(tagger.main(blocks), blocks)]
    assert sum(right) / len(right) >= 0.98


def test_whole_page():
    html = """<html><body><div class="cookie-banner"><p>We use cookies.</p></div><header><p>The Site</p></header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>A  title</h1><p>First part, with words.</p>
    <div class="ad">Buy things now.</div><p>Second part &lt;here&gt;.</p></article>
    <section class="comments"><h3>Comments</h3><p>I liked this article, it is a good one.</p></section>
    <aside><p>Related stories.</p></aside><footer>&copy; 2020 The Site</footer>"""
    assert m.main_text(html, m.default_tagger()) == "A title First part, with words. Second part <here>."


def test_rows(spark):
    long = "<article>" + "<p>Some words here.</p>" * 30_000 + "</article>"
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, long, "x"), (None, "<nav><a>Home</a></nav>", "x")], "page_id long, html string, text string")
    got = sorted(((r.page_id or 0, len(r.text)) for r in m.extract_main_text(pages, m.default_tagger()).collect()))
    assert got == [(0, 0), (1, 0), (2, 0), (2, 0), (3, 30_000 * 17 - 1)]
    assert m.extract_main_text(pages.limit(0), m.default_tagger()).count() == 0


def test_deep_nesting_costs_no_more_than_its_length():
    tagger = m.default_tagger()
    for tag in ("div", "b", "x"):
        page = f"<{tag}>text here " * 100_000
        assert len(page_blocks(page)) == (1 if tag == "b" else 100_000)
        assert set(m.main_text(page, tagger).split()) <= {"text", "here"}
