"""Main text of made-up pages: what neighbours share goes, the article stays whole."""

from __future__ import annotations

from functools import lru_cache

from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm.html_lines import ASIDE, BODY, OPEN, text_lines
from tillroll.llm.main_text import common_lines, extract_main_text

ARTICLE = """<html><body class="has-sidebar"><header>Site</header><div class="cookie-notice">We use <b>cookies</b></div>
<main><article><header><h1>T&amp;T</h1></header><p>One<p>Two <b>x</b>y<br>z<ul><li>a<li>b</ul><div>Read on</div>
<section class="comments"><article><p>nice</p></article></section><form>f<input></form></article>
<aside>side</aside></main><footer>foot</footer><script>var t = "</p><p>no</p>"</script></body>"""


@given(st.lists(st.integers(0, 3), max_size=9), st.lists(st.integers(0, 3), max_size=9))
def test_common_lines_are_a_longest_common_subsequence(left, right):
    @lru_cache(None)
    def longest(i, j):
        if i == len(left) or j == len(right):
            return 0
        return longest(i + 1, j + 1) + 1 if left[i] == right[j] else max(longest(i + 1, j), longest(i, j + 1))

    both = common_lines(left, right)
    assert len(both) == longest(0, 0)
    assert all(left[i] == right[j] for i, j in both)
    assert all(a < c and b < d for (a, b), (c, d) in zip(both, both[1:]))


def test_lines_know_their_part_of_the_page():
    assert text_lines(ARTICLE) == [
        ("Site", ASIDE), ("We use cookies", ASIDE), ("T&T", BODY), ("One", BODY), ("Two xy z", BODY), ("a", BODY), ("b", BODY),
        ("Read on", OPEN), ("nice", ASIDE), ("f", ASIDE), ("side", ASIDE), ("foot", ASIDE),
    ]
    assert text_lines("a < b &lt;p&gt; <span class='ad'>buy <span>now</span> x</span> c<!-- d") == [
        ("a < b <p>", OPEN), ("buy now", ASIDE), ("x", ASIDE), ("c", OPEN)
    ]
    assert text_lines("<div class=\"a'b>c\">t</div><p title=x>u") == [("t", OPEN), ("u", OPEN)]
    assert text_lines(None) == text_lines("") == text_lines("<p> </p>") == []


def test_labels_do_not_put_the_article_aside():
    for page in (
        '<article style="overflow:hidden"><p>text</article>',
        '<div aria-hidden="false"><article><p>text</article></div>',
        '<main><article class="post category-social"><p>text</article></main>',
        '<div class="content-with-sidebar"><article><p>text</article><div class="comments"><article><p>no</article></div></div>',
    ):
        assert [line for line, part in text_lines(page) if part == BODY] == ["text"]
    assert text_lines("<article hidden><p>text</article>") == [("text", ASIDE)]
    beside = '<div class="sidebar"><article><p>short</article></div><p>a longer text'
    assert text_lines(beside) == [("short", ASIDE), ("a longer text", OPEN)]


def test_shared_lines_go(spark):
    def page(*lines):
        return "<body>" + "".join(f"<div>{line}</div>" for line in lines)

    rows = [
        (1, "http://a.example/x/1", page("Home", "first story", "Call us")),
        (2, "http://A.example/x/2?q=1", page("Home", "second story", "Call us")),
        (3, "http://a.example/x/2#top", page("Home", "second story", "Call us")),  # the same page again
        (4, "http://b.example/x/3", page("Home", "alone on its host")),
        (5, "http://c.example/1", ARTICLE),
        (6, "http://c.example/2", ARTICLE),
        (7, None, None),
        (7, None, None),
    ]
    df = spark.createDataFrame([(*r, 0) for r in rows], "page_id bigint, url string, html string, lines int")
    got = sorted((r["page_id"], r["text"]) for r in extract_main_text(df).collect())
    whole = "T&T One Two xy z a b"
    assert got[0] == (1, "first story") and got[3:] == [
        (4, "Home alone on its host"), (5, whole), (6, whole), (7, ""), (7, ""),
    ]
    assert got[1][1] == "second story" or got[2][1] == "second story"
    assert extract_main_text(df.limit(0)).count() == 0


def test_articles_keep_parts_that_sound_like_furniture():
    for page, whole in (
        ('<form id="aspnetForm"><header>h</header><article><p>one</p></article></form>', "one"),
        ('<form method="post"><div><p>one</p><p>two</p></div></form>', "one two"),
        ('<article><h2 id="related-work">Related</h2><p>one</p><h3 id="search">Search</h3><p>two</p></article>', "Related one Search two"),
        ('<article><h2 id="sharing-data">Sharing</h2><section id="comment-on-method"><p>one</p></section></article>', "Sharing one"),
        ('<article><pre><code><span class="token comment"># note</span> run()</code></pre><p>one</p></article>', "# note run() one"),
        ('<article><code><span class="comment"># note</span></code><p>one</p></article>', "# note one"),
        ('<article><svg/><p>one</p><svg viewBox="0"><text>no</text></svg><p>two</p></article>', "one two"),
        ('<article><p>one</p><div class="related-posts">no</div><div id="comments"><p>no</p></div><form>no</form></article>', "one"),
    ):
        assert " ".join(line for line, part in text_lines(page) if part != ASIDE) == whole


def test_copies_at_neighbouring_urls_keep_their_text(spark):
    def page(*lines):
        return "<body><div>Home</div>" + "".join(f"<div>{line}</div>" for line in lines) + "<div>Call us</div>"

    story = ["a long story that stands on two pages of this host", "and its second part"]
    rows = [
        (1, "http://a.example/1", page(*story)), (2, "http://a.example/2", page(*story)),
        (3, "http://a.example/3", page("another story, told once, with words of its own")),
        (4, "http://b.example/1", page(*story)), (5, "http://b.example/2", page(*story)),
    ]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got[2] == " ".join(story) and got[3] == "another story, told once, with words of its own"
    assert all(" ".join(story) in got[key] for key in (1, 4, 5))


def test_a_very_long_page():
    page = "<article>" + "<p>word &amp; word</p>" * 100_000 + "</article>"
    assert text_lines(page) == [("word & word", BODY)] * 100_000
