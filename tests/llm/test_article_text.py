"""The article extractor on held-out labelled pages and on pages with an article element."""

import html
import re

import pytest
from pyspark.sql import functions as F

from pricelake.llm.article_text import ArticleModel, PageTree, article_text, page_articles
from pricelake.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return ArticleModel(labelled_pages())


def test_held_out_pages(model):
    right = total = 0
    for page in map(PageTree, labelled_pages(100, seed=2)):
        label = [0]
        for i in range(1, len(page.parent)):
            label.append(label[page.parent[i]] if page.mark[i] is None else int(page.mark[i] == "yes"))
        for text, share, expected in zip(page.text, model.marginals(page), label, strict=True):
            if text:
                total += 1
                right += (share >= 0.5) == expected
    assert right / total > 0.95


def test_marginals_equal_the_sum_over_all_labellings():
    model = ArticleModel(labelled_pages(50))
    page = PageTree('<div class="content"><h1>A title</h1><p>Some words.</p></div><nav>Menu</nav>')
    n = len(page.parent)
    totals, whole = [0.0] * n, 0.0
    for bits in range(0, 1 << n, 2):  # the root is 0
        label = [bits >> i & 1 for i in range(n)]
        weight = 1.0
        for i in range(1, n):
            inside = model.inside[page.kind(i)][label[page.parent[i]]]
            weight *= inside if label[i] else 1 - inside
            for sign in page.signs(i):
                weight *= model.odds.get(sign, 1.0) if label[i] else 1
        whole += weight
        totals = [t + weight * bit for t, bit in zip(totals, label, strict=True)]
    for got, t in zip(model.marginals(page), totals, strict=True):
        assert abs(got - t / whole) < 1e-9


def test_article_elements(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet").select("page_id", "html")
    for row in page_articles(spark, small).join(pages, "page_id").collect():
        inside = re.sub("</?b>", "", re.search("<article>(.*?)</article>", row.html, re.S)[1])
        assert row.text == " ".join(html.unescape(re.sub("<[^>]+>", " ", inside)).split())
        assert row.n_chars == len(row.text)


def test_odd_pages(spark):
    long = "word " * 50_000
    rows = [(1, None), (2, ""), (3, "<<<>&&#xZ;</p>"), (4, "<div>" * 5000), (5, f"<article><p>{long}</p></article>")]
    df = spark.createDataFrame(rows, "id int, html string")
    got = {r.id: r.t for r in df.select("id", article_text(F.col("html"), ArticleModel(labelled_pages(50))).alias("t")).collect()}
    assert [got[i] for i in (1, 2, 4)] == ["", "", ""] and got[5] == long.strip()


TEXT = "The harbour was quiet when the boats returned, and nobody had expected so many of them after the storm. "
BODY = f"<h1>Storm over</h1><p>{TEXT * 3}</p>"
# Made-up pages on which names say little: the articles end in "Last words", and "Out" lies outside.
UNUSUAL = {
    "sources": f"<nav><a href=/>Out</a></nav><article>{BODY}<ul><li><a href=a>Harbour office</a></li><li><a href=b>Last words</a></li></ul></article>",
    "own header": f"<header><a href=/>Out</a></header><article><header><h1>Storm over</h1></header><p>{TEXT * 3}</p><p>Last words</p></article>",
    "comments after it": f'<article>{BODY}Last words</article><div id="disqus_thread"><p>Out, I saw this too, and very well written!</p></div>',
    "comments inside": f'<main>{BODY}<p>Last words</p><div id="disqus_thread"><div><p>Out, I saw this too, and very well written!</p></div></div></main>',
    "unknown footer": f'<article>{BODY}Last words</article><div class="colophon"><p>Out of copyright since 2020.</p><a href=x>Out</a></div>',
    "unknown names": f'<div class="zone-a">{BODY}<p>Last words</p></div><div class="zone-q"><p>Out of copyright since 2020.</p></div>',
}


@pytest.mark.parametrize("page", UNUSUAL)
def test_pages_with_unusual_layouts(page, model):
    text = model.article(UNUSUAL[page])
    assert text.startswith("Storm over The harbour") and text.endswith("Last words") and "Out" not in text


def test_unseen_elements_that_are_never_closed():
    def seen(page):
        return ["".join(x).strip() for x in PageTree(page).text if x]

    for tag in ("button", "select", "svg", "object", "noscript"):
        assert seen(f"<nav><{tag}>Menu</nav><article><p>Some words.</p></article>") == ["Some words."]
        assert seen(f"<article><a href='/'><{tag}>Icon</a><p>Some words.</p></article>") == ["Some words."]
        # End tags of elements inside it, or of none, end nothing.
        assert seen(f"<div><{tag}><div>a</div>b</i>c</{tag}>Some words.</div>") == ["Some words."]
