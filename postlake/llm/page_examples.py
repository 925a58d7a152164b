"""Labelled pages for training the main-text extractor.

Pages are put together from the parts that web pages usually have, under the
tag, class and id names that are common for them. Words are made up and of no
language, so that a model learns from structure and not from vocabulary. Each
page comes with one label per text block: whether it belongs to the main text.
"""

from __future__ import annotations

import random

# Usual names of parts that are not main text: (tags, class and id names).
SIDE_PARTS = {
    "menu": (("nav", "ul", "div"), ("menu", "nav", "navigation", "navbar", "breadcrumb", "breadcrumbs", "toolbar", "tabs", "topbar", "toc", "pagination", "links", "tags")),
    "header": (("header", "div"), ("header", "masthead", "logo", "branding", "site-header", "top", "tagline")),
    "footer": (("footer", "div"), ("footer", "copyright", "legal", "imprint", "site-footer", "bottom", "colophon", "credits")),
    "sidebar": (("aside", "div", "section"), ("sidebar", "widget", "related", "recommended", "popular", "trending", "more", "teaser", "rail", "aside", "promo")),
    "notice": (("div", "section", "aside"), ("notice", "cookie", "consent", "gdpr", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "paywall", "disclaimer", "message", "warning", "cookies", "privacy", "banner", "info")),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promotion", "adsense", "commercial", "promoted")),
    "form": (("form", "div"), ("form", "search", "login", "signup", "contact-form", "register", "feedback")),
    "comments": (("section", "div", "ol", "ul"), ("comments", "comment", "comment-list", "replies", "reply", "discussion", "responses", "respond", "user-comments", "reader-comments", "thread")),
    "share": (("div", "ul"), ("share", "social", "sharing", "follow", "buttons")),
}
MAIN_TAGS = ("article", "main", "div", "section")
MAIN_NAMES = ("content", "article", "post", "entry", "story", "text", "body", "main", "article-body", "post-content", "entry-content", "page")
_SYLLABLES = ("ka", "lo", "mi", "ter", "son", "ve", "ru", "pli", "na", "dor", "es", "qui", "ba", "hen")


def _words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


def _prose(draw: random.Random) -> str:
    """One to a few sentences; also single words, cells of tables and text without an end."""
    sentences = [_words(draw, draw.choice((1, 3, 8, 12, 20))).capitalize() + "." for _ in range(draw.choice((1, 1, 2, 4, 8)))]
    text = " ".join(sentences)
    kind = draw.random()
    if kind < 0.1:
        return text.replace(" ", " | ")
    return text[:-1] if kind < 0.3 else text


def _named(draw: random.Random, tag: str, names: tuple[str, ...], always: bool) -> str:
    if not always and draw.random() < 0.5:
        return f"<{tag}>"
    return f'<{tag} {draw.choice(("class", "class", "id"))}="{draw.choice(names)}">'


def _side_part(draw: random.Random, kind: str) -> tuple[str, int]:
    """Markup of one side part and its number of blocks."""
    tags, names = SIDE_PARTS[kind]
    tag = draw.choice(tags)
    opening = _named(draw, tag, names, always=tag in ("div", "section", "ul", "ol"))
    n = draw.randint(1, 5)
    if kind in ("menu", "share") or (kind in ("sidebar", "footer") and draw.random() < 0.5):
        item = "li" if tag in ("ul", "ol") else draw.choice(("li", "div", "p"))
        inner = "".join(f'<{item}><a href="/{i}">{_words(draw, draw.randint(1, 4))}</a></{item}>' for i in range(n))
    elif kind == "form":
        inner = "".join(f"<p><label>{_words(draw, 2)}</label><input></p>" for _ in range(n))
    elif tag in ("ul", "ol"):
        inner = "".join(f"<li>{_prose(draw)}</li>" for _ in range(n))
    elif draw.random() < 0.3:
        n, inner = 1, _prose(draw)
    else:
        inner = "".join(f"<p>{_prose(draw)}</p>" for _ in range(n))
    return f"{opening}{inner}</{tag}>", n


def labelled_page(draw: random.Random) -> tuple[str, list[bool]]:
    """A page and, for each of its text blocks in order, whether it is main text."""
    parts: list[tuple[str, list[bool]]] = []

    def side(kinds: tuple[str, ...], chance: float) -> None:
        for kind in kinds:
            if draw.random() < chance:
                markup, n = _side_part(draw, kind)
                parts.append((markup, [False] * n))

    side(("notice", "header", "menu", "advert", "form"), 0.4)
    side(("sidebar",), 0.2)
    tag = draw.choice(MAIN_TAGS)
    parts.append((_named(draw, tag, MAIN_NAMES, always=tag in ("div", "section")), []))
    if draw.random() < 0.8:
        parts.append((f"<h1>{_words(draw, draw.randint(1, 10))}</h1>", [True]))
    for _ in range(draw.randint(1, 8)):
        kind = draw.random()
        if kind < 0.75:
            parts.append((f"<p>{_prose(draw)}</p>", [True]))
        elif kind < 0.85:
            parts.append((f"<h2>{_words(draw, draw.randint(1, 5))}</h2>", [True]))
        elif kind < 0.93:
            n = draw.randint(1, 4)
            parts.append(("<ul>" + "".join(f"<li>{_prose(draw)}</li>" for _ in range(n)) + "</ul>", [True] * n))
        else:
            parts.append((f"<blockquote>{_prose(draw)}</blockquote>", [True]))
        side(("advert", "sidebar", "share", "notice", "form"), 0.1)
    side(("share", "comments"), 0.3)
    parts.append((f"</{tag}>", []))
    side(("comments", "sidebar", "advert", "form", "menu", "footer"), 0.4)
    body = "".join(markup for markup, _ in parts)
    return f"<html><head><title>x</title></head><body>{body}</body></html>", [label for _, labels in parts for label in labels]


def labelled_pages(n: int, seed: int = 0) -> list[tuple[str, list[bool]]]:
    draw = random.Random(seed)
    return [labelled_page(draw) for _ in range(n)]
