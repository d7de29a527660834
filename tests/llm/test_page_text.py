"""Main text: structure, differencing, and odd markup. The pages are made up."""

import random
import time

from promolens.llm.page_text import extract_text, shared_blocks, text_blocks

SCHEMA = "page_id bigint, url string, html string, text string"


def texts(spark, rows):
    return {r.page_id: r.text for r in extract_text(spark.createDataFrame([(*r, "old") for r in rows], SCHEMA)).collect()}


def test_marked_article(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Home</li></ul></nav>
      <div class="cookie-notice"><div>OK?</div></div><article><header><h1>Big &amp;
      small</h1></header><p>One<b> two</b>&nbsp;three<br>four<p>Five</p><form>Name <input></form><aside>More</aside>
      <section class="comments"><p>First!</p></section></article><footer>End</footer></body></html>"""
    assert texts(spark, [(1, "http://a.b/1", page)]) == {1: "Big & small\nOne two three four\nFive"}


def test_wrappers_around_the_content():
    said = lambda page: [b.text for b in text_blocks(page) if b.in_article]
    aside = "<div class=sidebar><article>Teaser</article></div>"
    for tag in ("article", "main"):
        content = f"<{tag} class=has-sidebar><p>The whole story of the day</p></{tag}>"
        comments = "<div class=comments><article>A comment that is longer than the story</article></div>"
        assert said(f"{aside}<div class='content-sidebar-wrap'><div>{content}</div>{aside}</div>{aside}") == ["The whole story of the day"]
        assert said(f"{content}{comments}") == ["The whole story of the day"]


def test_templates_without_markup_go_by_differencing(spark):
    page = lambda k: f"<div>Site name</div><div>Article {k} begins</div><div>and goes on {k}</div><div>All rights</div>"
    rows = [(k, f"http://a.b/news/{k}", page(k)) for k in range(6)] + [(9, "http://c.d/", page(9))]
    got = texts(spark, rows)
    assert all(got[k] == f"Article {k} begins\nand goes on {k}" for k in range(6))
    assert got[9].startswith("Site name")  # no neighbour on its host
    copies = texts(spark, [(k, f"http://a.b/{k}", page(1)) for k in range(2)])
    assert copies[0] == copies[1] != "" and "Article 1 begins" in copies[0]


def test_short_articles_in_a_long_template(spark):
    menu = "".join(f"<div>Menu {k}</div>" for k in range(15))
    page = lambda k: menu + "".join(f"<div>Article {k} line {j}</div>" for j in range(5))
    got = texts(spark, [(k, f"http://a.b/{k}", page(k)) for k in range(6)])
    assert all(got[k] == "\n".join(f"Article {k} line {j}" for j in range(5)) for k in range(6))


def test_names_that_only_contain_a_purpose():
    page = "<article>{}</article>"
    for name in ("share-price", "search-results", "related-work", "comment-free", "notice-period"):
        assert [b.text for b in text_blocks(page.format(f"<div class='{name}'>kept</div>"))] == ["kept"]
    for name in ("ad", "share-buttons", "related-posts", "cookie-notice", "site-footer", "box comments", "user_comments-list", "top-ad-2"):
        assert text_blocks(page.format(f"<div class='{name}'>gone</div>")) == []


def test_apostrophes_in_attributes():
    said = lambda page: "|".join(b.text for b in text_blocks(page))
    assert said("<a href=/o'brien>O'Brien said</a> it's <b title='a>b'>so</b>") == "O'Brien said it's so"
    assert said('<p title=">" x = \'"\' y="open>text</p>') == "text"


def test_text_does_not_depend_on_ranges(spark):
    rng = random.Random(5)
    page = lambda k: "".join(f"<div>{w}</div>" for w in ["Site", f"Part {k % 7}", *(f"{rng.randrange(12)} words" for _ in range(6)), f"Own {k}", "End"])
    rows = [(k, f"http://{'ab'[k % 3 > 0]}.c/{k // 4}/{rng.randrange(9)}", page(k)) for k in range(60)] + [(None, None, "x"), (None, None, "x")]
    found = []
    for parts in (1, 7, 50):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        found.append(sorted(map(str, extract_text(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found[0]) == len(rows) and found[0] == found[1] == found[2]


def test_long_pages_take_time_in_proportion():
    def seconds(n):
        page = "<form><nav>" * n + "<article>text</article>" + "</div><aside>" * n
        start = time.perf_counter()
        assert text_blocks(page)
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(80_000) < 40 * seconds(8_000)


def test_longest_common_subsequence():
    assert shared_blocks(list("abcbd"), list("xbcdb")) in ({1, 2, 3}, {1, 2, 4})
    assert shared_blocks([], ["a"]) == shared_blocks(["a"], []) == set()


def test_odd_pages(spark):
    got = texts(spark, [(1, None, None), (2, "", ""), (3, "http://a.b", "plain"), (None, "x", "<p>a"), (4, "http://a.b/", "<script>x"), (5, "y", "<nav>open <p>text")])
    assert got == {1: "", 2: "", 3: "plain", None: "a", 4: "", 5: "open\ntext"}
    assert [b.text for b in text_blocks('<p title="a>b">1 < 2 &lt;p&gt;</p><!-- <p>no</p> -->')] == ["1 < 2 <p>"]
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
