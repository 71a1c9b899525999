import os
import time

import pytest

from moodledger.llm.html_text import extract_text, main_text, page_text_report

LONG = "A sentence of the article that is long enough to count. " * 3


@pytest.mark.parametrize("source, text", [
    (None, ""),
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>one<b>two</b>\n three<br>four</p><p>five", "onetwo three four five"),
    ("<title>t</title><script>var a = '</p>' < 3;</script><p>x</p><!-- <p>no</p> --><style>p{}</style>", "x"),
    ("<article><h1>Head</h1><p><b>Bold.<br><p>Next &eacute;&#33;</p><form>f</form></article><footer>no</footer>", "Head Bold. Next é!"),
    ("<nav><a href='/'>Home</a></nav><article>Short.</article><div class='comments'>" + LONG + "</div>", "Short."),
    (f"<div id=page><div class=top>Site</div><h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p><p>Ok.</p></div>"
     f"<div><a href=a>More</a> <a href=b>Links</a></div></div>", " ".join(f"Title {LONG} {LONG} Ok.".split())),
    ("<p title='a > b'>quoted</p><p title=it's>bare</p><p", "quoted bare <p"),
    ("<div>" * 5000 + "deep", "deep"),
])
def test_pages(source, text):
    assert main_text(source) == text


@pytest.mark.parametrize("page", [
    "<div><p>{0}</p><div>" + "<p>{0}</p>" * 10 + "</div></div>",
    "<div id=page><h1>Title</h1><p>Short lead.</p><div><h2><a href='#a'>First</a></h2><p>{0}</p><p>{0}</p><p>{0}</p></div>"
    "<h2>Second</h2><div><p>Brief.</p><p>So is this.</p></div><div><h2>Third</h2><ul><li>one</li></ul><p>{0}</p></div>"
    "<p><a href=r>Full report</a></p></div>",
    "<table><tr><th>Year<th>Event</tr><tr><td>1900<td>{0}</tr><tr><td>1901<td>None</tr></table>",
    "<div>Opening words.<div><p>{0}</p><p>{0}</p></div><div>Last words.</div></div>",
])
def test_articles_without_article_element_come_out_whole(page):
    page = page.format(LONG)
    links = "<div><a href=a>More</a> <a href=b>Links</a></div>"
    assert main_text(f"<body><div>Site</div>{links}{page}{links}</body>") == main_text(f"<article>{page}</article>")


@pytest.mark.parametrize("page", [
    "<div class='site has-sidebar'><article>{0}</article></div>",
    "<main class=no-comments><p>{0}</p></main>",
    "<article class='post category-social'>{0}</article>",
    "<div class=sidebar><article class=social>{0}<div class=comments><article class=comment>No.</article></div></article></div>",
    "<div id=widget><p>{0}</p><p class='cookie-notice'>No.</p><div class='ad-300'>No.</div></div>",
])
def test_names_do_not_drop_the_article(page):
    assert main_text(page.format(LONG) + "<div class='comments'>No.</div>") == LONG.strip()


@pytest.mark.parametrize("attributes, shown", [
    ("href='/hidden-gems'", True),
    ('title="The hidden city"', True),
    ("data-hidden=false", True),
    ("data-class='ad' title='a class=ad b'", True),
    ("aria-hidden=false", True),
    ("title=x hidden", False),
    ("data-x='1'HIDDEN", False),
    ("title = 'x' aria-hidden = 'true'", False),
    ("id=x style='color: red; display: none'", False),
    ("data-x class='wide ad'", False),
])
def test_only_whole_attributes_hide_an_element(attributes, shown):
    assert main_text(f"<article>One <a {attributes}>two</a></article>") == ("One two" if shown else "One")


BODY = "The council met on Monday and agreed on the new bridge, which opens next year after long delays. "
ARTICLE = f"<h1>Bridge agreed</h1><p>{BODY}</p><p>Short.</p><p>{BODY}</p>"
SHOWN = f"Bridge agreed {BODY}Short. {BODY}".strip()
MENU = "<ul><li><a href=1>Home</a></li><li><a href=2>News</a></li><li><a href=3>Sport</a></li></ul>"


# Made-up page layouts, each with the text that a reader would take for the article.
@pytest.mark.parametrize("page, text", [
    (f"<header>Daily</header><nav>{MENU}</nav><main>{ARTICLE}</main><footer>Imprint</footer>", SHOWN),
    (f"<main>{MENU}{ARTICLE}</main>", SHOWN),
    (f"<main><div>{MENU}</div><section>{ARTICLE}</section></main>", SHOWN),
    (f"<article>{MENU}{ARTICLE}</article>", SHOWN),
    (f"<article>{ARTICLE}<div><a href=1>One</a> | <a href=2>Two</a></div></article>", SHOWN),
    (f"<div id=wrap><div>{MENU}</div><div class=text>{ARTICLE}</div><div>{MENU}</div></div>", SHOWN),
    (f"<table><tr><td>{MENU}<td>{ARTICLE}</table>", SHOWN),
    (f"<div><div>Daily News</div><div>4 May 2021</div>{ARTICLE}</div>", "4 May 2021 " + SHOWN),
    (f"<div><div>Daily News</div><div><time>Monday</time></div>{ARTICLE}</div>", "Monday " + SHOWN),
    (f"<article>{ARTICLE}<ul><li>See <a href=1>One</a></li><li>and <a href=2>Two</a></li></ul></article>", SHOWN + " See One and Two"),
    (f"<article>{ARTICLE}<p>As <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", SHOWN + " As x=2 holds."),
    (f"<div class='site-header'>Daily</div><div>{ARTICLE}</div><div class=site-footer><p>{BODY}</p></div>", SHOWN),
    (f"<div class=entry-header><h1>Bridge agreed</h1></div><div><p>{BODY}</p><p>Short.</p><p>{BODY}</p></div>", SHOWN),
])
def test_layouts(page, text):
    assert main_text(f"<html><body>{page}</body></html>") == text


@pytest.mark.parametrize("name", [
    "comment-list", "article-comments", "cookie-notice-wrapper", "ad-slot", "share-buttons", "main-menu", "related-posts",
])
def test_named_blocks_inside_an_article_go(name):
    assert main_text(f"<article>{ARTICLE}<div class='{name}'><p>{BODY}</p></div></article>") == SHOWN


@pytest.mark.parametrize("unit", ["<a ", "<span></b>", "<span>", '<a x=">"', "<li>", "<div class=a>", "</p>", "<!", "<p '>"])
def test_time_grows_with_length_alone(unit):
    start = time.process_time()
    main_text(unit * (1_000_000 // len(unit)))
    main_text("<b><div>" + "<span>" * 50_000 + "</b>" * 50_000)
    assert time.process_time() - start < 20  # takes about two seconds; hours if it grew with the square


def test_articles_of_invented_pages_come_out_whole(spark, data_root):
    rows = page_text_report(spark, os.path.join(data_root, "sf0.001")).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(data_root, "sf0.001/pages.parquet")).collect()}
    assert len(rows) == len(pages)
    for r in rows:
        article = pages[r.page_id].partition("<article>")[2].partition("</article>")[0]
        assert r.text == main_text(article) and r.n_chars == len(r.text)


def test_columns_and_empty_table(frame):
    schema = "html string, page_id long, text int, n_chars string"
    got = extract_text(frame([("<p>x", None, 1, "y"), ("<p>x", None, 1, "y"), (None, 2, 1, None)], schema))
    assert got.columns == ["page_id", "text", "n_chars"]
    assert sorted(r.text for r in got.collect()) == ["", "x", "x"]
    assert extract_text(frame([], schema)).collect() == []
