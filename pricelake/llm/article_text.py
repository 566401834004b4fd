"""Main text of web pages by message passing on the page's tree.

Each element and each run of text is either part of the article or not. Its tag, place by the
main heading, class names, length and links speak for one or the other, and what holds for an element mostly
holds for what lies inside it. Both are probabilities counted on labelled pages. Messages
from the leaves to the root and back then give every run of text its exact marginal, in
time proportional to the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricelake.llm.labelled_pages import labelled_pages
from pricelake.sources.tables import Tables

UNSEEN = frozenset("script style template noscript head title select textarea button svg math iframe object canvas".split())
BLOCKS = frozenset(
    "html body div p article section main aside nav header footer ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption form fieldset legend label h1 h2 h3 h4 h5 h6 details summary address dialog".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening tag ends an open element of the kinds named here, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAMES = re.compile("[a-z]+")


class PageTree(HTMLParser):
    """Elements and runs of text in page order, each after its parent."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.names, self.mark = [-1], ["html"], [()], [None]
        self.text: list[list[str] | None] = [None]
        self.linked = [0]
        self.open = [0]
        self.run = -1  # the run of text that goes on, if any
        self.hidden: list[str] = []  # an unseen element and the open elements inside it
        self.inline: Counter[str] = Counter()  # open elements that are neither blocks nor unseen
        self.in_link = False
        self.feed(html)
        self.close()
        self.titled: set[int] = set()  # elements around the main heading
        self.place = self._places()
        self.lists = self._lists()

    def _add(self, tag: str, names: tuple[str, ...], mark: str | None, text: list[str] | None) -> int:
        for column, value in (
            (self.parent, self.open[-1]), (self.tag, tag), (self.names, names), (self.mark, mark), (self.text, text), (self.linked, 0),
        ):
            column.append(value)
        return len(self.parent) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in UNSEEN or self.hidden:
            if tag != "body":
                if tag != "head" or not self.hidden:
                    self.hidden.append(tag)
                return
            self.hidden.clear()  # an unclosed head
        if tag == "a":
            self.in_link = True
        if tag not in BLOCKS:
            self.inline[tag] += 1
        if tag not in BLOCKS or tag in ("html", "body"):
            return
        self.run = -1
        if self.tag[self.open[-1]] == "p":
            self.open.pop()
        ends = ENDS.get(tag, ())
        while self.tag[self.open[-1]] in ends:
            self.open.pop()
        found = dict(attrs)
        names = " ".join(found.get(k) or "" for k in ("class", "id", "role")).lower()
        self.open.append(self._add(tag, tuple(dict.fromkeys(NAMES.findall(names))), found.get("data-article"), None))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            # Unseen elements end with all of their kind inside them, others by themselves.
            last = len(self.hidden) - 1 - self.hidden[::-1].index(tag)
            del self.hidden[self.hidden.index(tag) if tag in UNSEEN else last :]
            return
        if self.hidden:
            if not self.inline[tag] and tag not in (self.tag[i] for i in self.open[1:]):
                return
            self.hidden.clear()  # never closed, but an element around it ends
        if tag == "a":
            self.in_link = False
        if self.inline[tag]:
            self.inline[tag] -= 1
        if tag in BLOCKS:
            self.run = -1
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tag[self.open[depth]] == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.run < 0:
            if not data.strip():
                return
            self.run = self._add("text", (), None, [])
        self.text[self.run].append(data)
        if self.in_link:
            self.linked[self.run] += len(data)

    def _places(self) -> dict[int, str]:
        """Where the page's branches lie: in the element that holds the last main heading, or outside of it.

        Only the first element of a branch is named, as what holds for it holds for all inside.
        """
        heading = max((i for i, tag in enumerate(self.tag) if tag == "h1"), default=0)
        if not heading:
            return {}
        above = [heading]
        while above[-1]:
            above.append(self.parent[above[-1]])
        holder = next(i for i in above[1:] if self.tag[i] != "header")
        self.titled.update(above[1:])
        outer = set(above[above.index(holder) + 1 :])
        places = {holder: "holds heading"} if holder else {}
        for i in range(1, len(self.parent)):
            if self.parent[i] in outer and i != holder and i not in outer:
                places[i] = "before heading" if i < heading else "after heading"
        return places

    def _lists(self) -> dict[int, str]:
        """Whether each list is one of links; its items have "" as they say no more than the list does."""
        inside, sizes = [0] * len(self.parent), {}
        for i in range(1, len(self.parent)):
            inside[i] = inside[self.parent[i]] or (i if self.tag[i] in ("ul", "ol") else 0)
            if inside[i] and self.text[i] is not None:
                size = sizes.setdefault(inside[i], [0, 0])
                size[0] += self.linked[i]
                size[1] += sum(map(len, self.text[i]))
        signs = {i: "list of links" if 2 * linked > length else "list" for i, (linked, length) in sizes.items()}
        return {i: signs.get(i, "") for i in range(len(inside)) if inside[i]}

    def kind(self, i: int) -> str:
        """The tag, and whether the element holds the main heading or else lies directly in the page."""
        if i in self.titled:
            return "titled " + self.tag[i]
        return self.tag[i] if self.parent[i] > 0 else "top " + self.tag[i]

    def signs(self, i: int) -> Iterable[str]:
        """What speaks for or against element ``i``."""
        if i in self.place:
            yield self.place[i]
        if self.lists.get(i):
            yield self.lists[i]
        if self.text[i] is None:
            yield from self.names[i]
        elif i not in self.lists:
            text = "".join(self.text[i])
            yield f"length {min(len(text), 2000).bit_length() // 2}"
            yield "linked" if 2 * self.linked[i] > len(text) else "plain"


class ArticleModel:
    """Counted on labelled pages: signs by label, and labels by kind of element and the parent's label."""

    def __init__(self, pages: Iterable[str]):
        signs, steps, labels = (Counter(), Counter()), Counter(), Counter()
        for html in pages:
            page = PageTree(html)
            label = [0]
            for i in range(1, len(page.parent)):
                mark, above = page.mark[i], label[page.parent[i]]
                label.append(above if mark is None else int(mark == "yes"))
                steps[page.kind(i), above, label[i]] += 1
                steps["", above, label[i]] += 1
                labels[label[i]] += 1
                signs[label[i]].update(page.signs(i))
        self.odds = {
            s: ((signs[1][s] + 0.1) / (labels[1] + 1)) / ((signs[0][s] + 0.1) / (labels[0] + 1)) for s in signs[0] | signs[1]
        }

        def inside(kind: str, above: int) -> float:
            return (steps[kind, above, 1] + 0.1) / (steps[kind, above, 0] + steps[kind, above, 1] + 0.2)

        # By kind ("" for unknown ones): the chance to be in the article if the parent is out or in.
        self.inside = {kind: (inside(kind, 0), inside(kind, 1)) for kind in {k for k, _, _ in steps}}

    def marginals(self, page: PageTree) -> list[float]:
        """Each node's probability of being part of the article."""
        n = len(page.parent)
        inside = [self.inside.get(page.kind(i)) or self.inside[""] for i in range(n)]
        odds = [1.0] * n  # evidence at and below a node, as the odds of its label
        up = [1.0] * n  # message to the parent, as odds
        for i in range(n - 1, 0, -1):
            for sign in page.signs(i):
                odds[i] *= self.odds.get(sign, 1.0)
            odds[i] = min(max(odds[i], 1e-100), 1e100)
            if_out, if_in = inside[i]
            up[i] = (if_in * odds[i] + 1 - if_in) / (if_out * odds[i] + 1 - if_out)
            odds[page.parent[i]] = min(max(odds[page.parent[i]] * up[i], 1e-100), 1e100)
        share = [0.0] * n  # the root lies outside
        for i in range(1, n):
            # The parent's marginal without what this node told it.
            p = share[page.parent[i]]
            rest = p / (p + (1 - p) * up[i]) if p < 1 else 1.0
            if_out, if_in = inside[i]
            prior = rest * if_in + (1 - rest) * if_out
            share[i] = prior * odds[i] / (prior * odds[i] + 1 - prior)
        return share

    def article(self, html: str | None) -> str:
        """The article's text, white space as single spaces; empty for null, empty and article-free pages."""
        page = PageTree(html or "")
        share = self.marginals(page)
        runs = (" ".join("".join(text).split()) for text, p in zip(page.text, share, strict=True) if text and p >= 0.5)
        return " ".join(x for x in runs if x)


def article_text(html: Column, model: ArticleModel) -> Column:
    """The main text of each whole page."""

    @F.pandas_udf(StringType())
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(model.article).astype(object)

    return extract(html)


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page."""
    pages = Tables(spark, base_dir).pages
    model = ArticleModel(labelled_pages())
    found = pages.select("page_id", "url", article_text(F.col("html"), model).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
