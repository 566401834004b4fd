"""Labelled web pages that the article extractor learns from.

They are made up: the words are random and only the layouts matter. ``data-article="yes"``
marks the element that holds the article, ``"no"`` what doesn't belong to it inside.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

# Elements around articles: tag and the class names seen on it.
ASIDES = {
    "nav": ("", "menu", "navbar", "main-nav", "breadcrumbs", "pagination"),
    "header": ("", "site-header", "masthead", "banner", "top-bar"),
    "footer": ("", "site-footer", "copyright", "bottom"),
    "aside": ("", "sidebar", "related", "widget", "promo"),
    "form": ("", "search", "newsletter", "login", "subscribe", "contact-form"),
    "div": (
        "ad", "ads", "advert", "advertisement", "sponsored", "banner", "sidebar", "menu", "nav", "navigation", "footer",
        "header", "cookie-notice", "cookie-banner", "consent", "notice", "alert", "popup", "modal", "newsletter",
        "subscribe", "social", "share", "share-buttons", "related-posts", "recommended", "widget", "promo", "comments",
        "comment-list", "disclaimer", "breadcrumb", "tags", "login", "search", "toolbar", "paywall",
        "disqus_thread", "fb-comments", "comment-thread", "respond",
    ),
    "section": ("comments", "related", "promo", "newsletter", "reader-comments", "discussion", "responses", "sponsored"),
    "ul": ("menu", "nav", "links", "comments", "share", "breadcrumbs", "tags"),
    "ol": ("comments", "comment-list", "breadcrumb"),
}
ARTICLES = (
    ("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "article-body"),
    ("div", "post-content"), ("div", "entry-content"), ("div", "story"), ("section", "article"), ("div", "main"), ("div", "text"),
)


def _words(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(n)]
    for i in range(rng.randint(4, 14), n, 11):
        words[i] += rng.choice(".,.")
    return " ".join(words).capitalize() + rng.choice(("", "."))


def _name(rng: random.Random, name: str) -> str:
    """``name``, or now and then one that is never seen again: many sites have names of their own."""
    return "".join(rng.choices("bcdfghjkmpqvwxz", k=8)) if rng.random() < 0.1 else name


def _aside(rng: random.Random) -> str:
    tag = rng.choice(list(ASIDES))
    name = rng.choice(ASIDES[tag])
    links = [f'<a href="/x">{_words(rng, rng.randint(1, 4))}</a>' for _ in range(rng.randint(2, 8))]
    if tag in ("ul", "ol"):
        inside = "".join(f"<li>{x}</li>" for x in links)
    elif tag == "nav" or rng.random() < 0.3:
        inside = f"<ul>{''.join(f'<li>{x}</li>' for x in links)}</ul>"
    elif tag == "form":
        inside = f"<label>{_words(rng, 3)}</label><p>{_words(rng, 6)}</p><input name=q>"
    elif "comment" in name or name in ("discussion", "responses", "disqus_thread", "respond"):
        frame = rng.choice(("<p>{}</p>", '<div class="comment"><p>{}</p></div>', '<div class="reply">{}</div>'))
        posts = (frame.replace("{}", _words(rng, rng.randint(5, 60))) for _ in range(rng.randint(1, 4)))
        inside = rng.choice(("", f"<h3>{_words(rng, 2)}</h3>")) + "".join(posts)
    else:
        inside = rng.choice(("{}", "<p>{}</p>", "<div>{}</div>", "<h4>{}</h4><p>{}</p>")).replace("{}", _words(rng, rng.randint(2, 30)))
        if rng.random() < 0.4:
            inside += rng.choice((" ", "<p>")) + " | ".join(links)
    return f'<{tag} class="{_name(rng, name)}" data-article="no">{inside}</{tag}>'


def _block(rng: random.Random) -> str:
    kind = rng.choices(("p", "h2", "ul", "links", "blockquote", "div", "table", "pre", "figure"), (30, 4, 2, 3, 2, 2, 1, 1, 1))[0]
    text = _words(rng, rng.choice((2, 6, 20, 60, 150)))
    if kind == "ul":
        return "<ul>" + "".join(f"<li>{_words(rng, rng.randint(2, 15))}</li>" for _ in range(4)) + "</ul>"
    if kind == "links":  # sources, further reading
        tag = rng.choice(("ul", "ol"))
        return f"<{tag}>" + "".join(f'<li><a href="/z">{_words(rng, rng.randint(1, 8))}</a></li>' for _ in range(rng.randint(2, 6))) + f"</{tag}>"
    if kind == "table":
        return "<table>" + "".join(f"<tr><td>{_words(rng, 2)}</td><td>{_words(rng, 3)}</td></tr>" for _ in range(3)) + "</table>"
    if kind == "figure":
        return f"<figure><figcaption>{text}</figcaption></figure>"
    if kind == "p" and rng.random() < 0.3:
        text += f' <a href="/y">{_words(rng, 2)}</a>'
    return f"<{kind}>{text}</{kind}>"


def labelled_pages(n: int = 1500, seed: int = 1) -> Iterator[str]:
    """``n`` pages, the same for the same seed."""
    rng = random.Random(seed)
    for _ in range(n):
        tag, name = rng.choice(ARTICLES)
        level = rng.choices(("h1", "h2", "p"), (8, 1, 1))[0]
        title = f"<{level}>{_words(rng, rng.randint(3, 12))}</{level}>"
        if rng.random() < 0.25:
            title = f"<header>{title}{rng.choice(('', f'<p>{_words(rng, 5)}</p>'))}</header>"
        blocks = [title] + [_block(rng) for _ in range(rng.choice((1, 3, 8, 15)))]
        for _ in range(rng.choice((0, 0, 1, 2))):
            blocks.insert(rng.randint(1, len(blocks)), _aside(rng))
        article = f'<{tag} class="{_name(rng, name)}" data-article="yes">{"".join(blocks)}</{tag}>'
        around = rng.random()
        if around < 0.1:  # an article without an element of its own
            article = "".join(re.sub(r"^<(\w+)>", r'<\1 data-article="yes">', block) for block in blocks)
        elif around < 0.4:
            article = f'<div class="{rng.choice(("wrapper", "container", "page", "row"))}">{_aside(rng)}{article}{_aside(rng)}</div>'
        before, after = ("".join(_aside(rng) for _ in range(rng.randint(0, 4))) for _ in range(2))
        yield f"<html><head><title>{_words(rng, 4)}</title></head><body>{before}{article}{after}</body></html>"
