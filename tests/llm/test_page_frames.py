"""Articles in elements whose names look like boilerplate."""

from __future__ import annotations

import time

import pytest

from zonewatch.llm.html_extraction import blocks, extract_text, fill

STORY = "<h1>Title</h1><p>first part of the story<p>second part of the story"


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ('<body><nav>Home</nav><div class="layout sidebar-right"><article>{}</article><div class=sidebar>side</div></div>', None),
        ("<body><form id=aspnet><div>{}</div><div class=comments>a reader</div></form><footer>Legal</footer>", None),
        ('<body><article><div class="entry-header"><h1>Title</h1></div><p>first part of the story<p>second part of the story</article>', None),
        ('<body><article>{}<div class="share-prices"><p>prices fell</p></div><div class="share-buttons">Tell friends</div></article>', " prices fell"),
        ('<body><article><h1>Title</h1>short</article><div id=comments><p>a very long answer of a reader, longer than all else</div>', "short"),
        ("<body><article>{}</article><form>Your address, please, and many more words than the story has, to get our weekly letter</form>", None),
    ],
)
def test_frames_and_articles_keep_their_text(spark, page, want):
    whole = "Title first part of the story second part of the story"
    expected = "Title short" if want == "short" else whole + (want or "")
    assert fill(page.format(STORY), set(), set(), set()) == expected
    # On a host with a template as well, whose pages tell different stories.
    rows = [(i, "http://h.example/x", page.replace("Title", f"Title {i}").format(STORY.replace("Title", f"Title {i}").replace("part", f"part {i}"))) for i in range(6)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in found:
        own = expected.replace("Title", f"Title {r['page_id']}")
        assert r["text"] in (own, own.replace("part", f"part {r['page_id']}"))


def test_unclosed_tags_take_linear_time():
    started = time.perf_counter()
    assert [text for _, text, _ in blocks("start <b>x</b> " + "<div class=x " * 100_000)] == ["start x"]
    assert time.perf_counter() - started < 5
