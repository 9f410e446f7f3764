"""Main text of web pages; all pages are made up for these tests."""

from __future__ import annotations

import time

import pytest

from cargoline.llm.main_text import best_path, extract, main_text
from cargoline.llm.page_blocks import Page

STORY = "A long first paragraph that tells the story, with commas and more than a few words."
MENU = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News and weather</a></li></ul></nav>'


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<html><body>{MENU}<article><h1>Title</h1><p>{STORY}</p></article><footer>&copy; us</footer></body></html>", f"Title\n{STORY}"),
        # No closing tags, a bold run over two paragraphs, and a page that ends within a tag.
        (f"<body>{MENU}<article><h1>Title<p><b>{STORY}<br><p>Second &amp; last</b> one<p>Third <a href='x", f"Title\n{STORY}\nSecond & last one\nThird"),
        # References, white space of all kinds, and text that only looks like markup.
        (f"<div><p>{STORY}</p><p>a&nbsp;&lt;b&gt;\n\t c &#233;&#x1F600; 1 < 2</p></div>", f"{STORY}\na <b> c é😀 1 < 2"),
        # Plain containers: furniture is known by class names, ids, roles and tags.
        (
            f'<body class="no-sidebar"><div id="header"><p>My site, the best of all sites there are</p></div><div class="cookieNotice">We use cookies. {STORY}</div>'
            f'<div class="content"><h1>Title</h1><p>{STORY}</p><div class="ad">Buy this</div><p>End <span class="ad-label">advert</span>of it.</p>'
            f'<form><p>Your name</p><input></form><section id="comments"><p>First! {STORY}</p></section></div>'
            f'<div role="complementary">{STORY}</div><aside>{STORY}</aside><script>var s = "<p>{STORY}</p>";</script><style>p {{}}</style></body>',
            f"Title\n{STORY}\nEnd of it.",
        ),
        # An article's own header holds its title; comments and hidden parts are not the article.
        (
            f'<main><article><header><h1>Title</h1></header><p>{STORY}</p><p hidden>no</p><p style="display: none">no</p></article>'
            f'<div class="comments"><article class="comment"><p>{STORY}{STORY}{STORY}</p></article></div></main>',
            f"Title\n{STORY}",
        ),
        (f"<!-- {STORY} --><p>kept</p><!-- cut off", "kept"),
        ("only words", "only words"),
        ("<nav>menu</nav>", ""),
        ("", ""),
        (None, ""),
    ],
)
def test_text_of_single_pages(html, text):
    assert extract(html, {}) == text


def test_paths_are_general():
    one, other = (best_path(f'<div class="post-{n} story" id="p{n}"><p>{STORY}</p></div>') for n in (17, 2048))
    assert one == other == "div.p#.post-#.story"


def test_pages_follow_their_host(spark):
    page = lambda story, teasers: f'<body><div class="text"><p>{story}</p></div><div class="more"><p>{teasers}</p></div></body>'
    rows = [(i, f"http://news.example/{i}", page(f"{i} {STORY * 3}", "Next week"), "x", 1) for i in range(30)]
    # On its own, this page would give its teasers.
    rows += [(100, "http://user@NEWS.example:80/short", page("Short news.", STORY), "x", 1), (101, "http://other.example/", page("Short news.", STORY), "x", 1)]
    rows += [(102, None, page("Short news.", STORY), "x", 1), (103, "http://news.example/none", None, "x", 1), (103, "no url", "", "x", 1), (None, "http://news.example/plain", "<p>No such part", "x", 1)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host int")
    found = {(r["page_id"], r["url"]): r["text"] for r in main_text(df).collect()}
    assert len(found) == len(rows)
    assert found[100, rows[30][1]] == "Short news." and STORY in found[101, rows[31][1]] and STORY in found[102, None]
    assert found[103, rows[33][1]] == found[103, "no url"] == "" and found[None, rows[35][1]] == "No such part"
    assert all(found[i, rows[i][1]].startswith(f"{i} A long") for i in range(30))
    assert main_text(df.where("false")).count() == 0


def test_time_grows_with_the_page_only():
    start = time.time()
    assert len(extract("<div>" * 100_000 + "deep", {})) == 4
    for hostile in ("<a '", "<!--", "<script>", '<p class="', "</b>", "<b>", "<", "<li><p>", "&amp", "<td>"):
        Page(hostile * 100_000)
    assert len(extract(f"<p>{'word ' * 2_000_000}</p>", {})) == 9_999_999
    assert time.time() - start < 60
