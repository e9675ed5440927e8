import re
import time
from html import unescape

from pyspark.sql import functions as F

from aerolake.llm.main_text import main_text, main_texts
from tests.conftest import data_dir

PROSE = "This is a sentence of some length, with a comma. And here comes another one."


def test_article_is_found_without_semantic_tags():
    page = f"""<html><head><title>No</title></head><body><div class="top"><a href=/a>Home</a> <a href=/b>News</a></div>
      <div id="c"><h2>Head&shy;ing &amp; more</h2><div><p>{PROSE}<p>Short.<div class="ad">Buy, now.</div><p>{PROSE}</div></div>
      <div class="user-comments"><p>{PROSE}</p></div><ul><li>One</li><li>Two</li></ul>
      <form><p>{PROSE}</p></form><script>if (a < b) "</p>"</script></body>"""
    assert main_text(page) == f"Head\xading & more {PROSE} Short. {PROSE}"


def test_all_of_an_article_is_kept():
    quote, short = PROSE * 4, PROSE + " More, of it."
    inside = f"<h1>Title</h1><div><p>{short}</p><blockquote><p>{quote}</p></blockquote><ul><li>One</li></ul><p>{short}</p></div>"
    whole = f"Title {short} {quote} One {short}"
    menu = "<div><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></div>"
    for page in (f"<article>{inside}</article>", f"<main>{inside}</main>", f"<div>{inside}</div>",
                 f"<div><h1>Title</h1><div><p>{short}</p><blockquote><p>{quote}</p></blockquote></div>"
                 f"<div><ul><li>One</li></ul><p>{short}</p></div></div>"):
        assert main_text(f"<html><body>{menu}{page}{menu}</body></html>") == whole


def test_names_that_only_mention_something_else_hide_nothing():
    for page in ('<body class="has-sidebar"><div>{}</div></body>', '<div id="content" class="no-comments">{}</div>',
                 '<article class="related-topic">{}</article>', '<form id="page">{}</form>'):
        text = page.format(f'<p>{PROSE}</p><p>{PROSE}</p><div class="left-sidebar"><p>Also, this.</p></div>')
        assert main_text(text) == f"{PROSE} {PROSE}"


def test_reader_comments_are_left_out_however_long_they_are():
    comments = f"<p>{PROSE} {PROSE}</p>" * 12
    for page in (f"<div><h1>Post</h1><p>{PROSE}</p><p>Short.</p></div>" + f'<article class="comment-body">{comments}</article>' * 3,
                 f'<article><h1>Post</h1><p>{PROSE}</p><p>Short.</p><div id="comments">{comments}</div></article>',
                 f'<main><h1>Post</h1><p>{PROSE}</p><p>Short.</p></main><section class="user-comments">{comments}</section>'):
        assert main_text(f"<html><body><nav><a>Home</a></nav>{page}</body></html>") == f"Post {PROSE} Short."


def test_prose_decides_between_articles():
    teasers = "<article><h3>Other</h3><p>Read on</p></article>" * 4
    page = f"<main><div><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></div></main><div>{teasers}</div>"
    assert main_text(page) == f"Title {PROSE} {PROSE}"


def test_long_broken_pages_take_linear_time():
    for part in ("<a ", "<font>x<div>y", '<a "', "<p>x<b>", "</b>", "<!-- "):
        started = time.process_time()
        main_text(part * 30_000)
        assert time.process_time() - started < 5, part


def test_odd_pages():
    assert [main_text(x) for x in (None, "", "<", "<p", "<nav>Menu</nav>", "</p></b>", "plain &lt;b&gt; text")] == [
        "", "", "<", "<p", "", "", "plain <b> text"]
    assert main_text("<div>" * 3000 + "deep " * 3000).startswith("deep deep")
    assert main_text("<p>a<b>b</b>c<br>d</p>") == "abc d"


def test_articles_of_the_pages_table(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    found = main_texts(pages.withColumn("text", F.lit("clash"))).join(pages.select("page_id", "html"), "page_id").collect()
    assert len(found) == pages.count()
    for row in found:
        article = re.search(r"<article>(.*)</article>", row.html or "", re.S)
        assert row.text == " ".join(unescape(re.sub(r"<[^>]+>", " ", article[1] if article else "")).split())
