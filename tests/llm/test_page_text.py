"""Main text of web pages, from made-up pages of several kinds."""

import html
import re

from vidstack.llm import page_text

SCHEMA = "page_id bigint, url string, html string, site string"


def extracted(spark, pages):
    rows = page_text.with_main_text(spark.createDataFrame(pages, SCHEMA)).collect()
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    return {row["page_id"]: row["text"] for row in rows}


def test_named_furniture_goes(spark):
    # Made-up markup: unclosed elements, a script with markup in it, an advert inside the article, comments as articles.
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a = "<p>no</p>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li>About</ul></nav>
    <div class="cookieNotice">We use cookies</div><form><input value="x"><label>Find</label></form>
    <article class="post"><header><h1>A &amp; B</h1></header><p>First <b>bold
      text&nbsp;here<p>Second<br>line &lt;p&gt; &#x263A;<div class="ad-slot">Buy</div><ul><li>One<li>Two</ul>
    <table><tr><td>x<td>y</table><section id="comments"><article>Nice post!</article></section>
    <p class="article-footer-text">End</article><aside>More</aside><footer>&copy; Site</footer></body></html>"""
    form = "<form id=aspnet><div class=menu>Menu</div><main><p>All in a form</p></main></form>"
    pages = [(1, "http://a.example/1", page, "x"), (2, None, form, None), (3, "no address", None, None), (4, "", "", None),
             (5, "http://a.example/2", "plain text", None), (6, "http://a.example/3", "<nav>Menu</nav>", None),
             (6, "http://a.example/3", "<nav>Menu</nav>", None), (7, "http://a.example/4", "<p>" + "long word " * 50_000, None)]
    found = extracted(spark, pages)
    assert found[1].split("\n") == ["A & B", "First bold text here", "Second line <p> ☺", "One", "Two", "x", "y", "End"]
    assert [found[i] for i in range(2, 7)] == ["All in a form", "", "", "plain text", ""]
    assert found[7] == ("long word " * 50_000).strip()
    assert extracted(spark, []) == {}


def test_repeated_parts_of_a_site_go(spark):
    # Made-up sites without telling names: every page of one has the same links and last line, but a text of its own.
    def page(i):
        text = "".join(f"<p>Story {i} part {k} of {i % 7 + 2}</p>" for k in range(i % 7 + 2))
        return f"<div class=q1><ul><li>Home<li>Shop<li>Jobs</ul></div><div class=q2><h2>Story {i}</h2>{text}</div><div class=q3>All rights kept</div>"
    # A third of the pages are copies of one.
    pages = [(i, "https://same.example:80/p", page(i if i % 3 else 3), None) for i in range(60)]
    pages += [(100, "https://other.example/p", page(5), None)]
    found = extracted(spark, pages)
    assert found[1].split("\n") == ["Story 1", "Story 1 part 0 of 3", "Story 1 part 1 of 3", "Story 1 part 2 of 3"]
    assert found[0] == found[3] == found[57] and "Home" not in found[0] and found[0].startswith("Story 3\n")
    assert "Home" in found[100]  # one page tells nothing about a site


def test_pages_of_one_text_keep_it(spark):
    pages = [(i, "https://same.example/p", "<div><p>The same text</p></div>", None) for i in range(40)]
    assert set(extracted(spark, pages).values()) == {"The same text"}


def test_articles_are_whole(spark, sf):
    rows = spark.read.parquet(f"{sf}/pages.parquet").collect()
    found = {row["page_id"]: row["text"] for row in page_text.page_main_texts(spark, sf).collect()}
    for row in rows:
        article = re.search("<article>(.*)</article>", row["html"], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split()) for part in re.split("</?(?:p|h1)>", article)]
        assert found[row["page_id"]] == "\n".join(block for block in blocks if block)
