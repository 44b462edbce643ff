"""Labelled web pages for training the extractor of main texts.

The pages are made up: common page layouts filled with random words. Every
word of a main text begins with ``MARK``, which labels it; the trainer takes
the mark out before it looks at the text.
"""

from __future__ import annotations

import random

MARK = "\ue000"

#: What surrounds a main text: element names, words of its class or id, and what it holds.
SURROUNDINGS = {
    "menu": (("nav", "ul", "div"), ("menu", "nav", "navbar", "navigation", "breadcrumb", "topbar"), "links"),
    "header": (("header", "div"), ("header", "masthead", "branding", "logo", "tagline"), "lines"),
    "footer": (("footer", "div"), ("footer", "copyright", "legal", "bottom", "colophon"), "lines"),
    "sidebar": (("aside", "div"), ("sidebar", "widget", "related", "recommended", "popular", "trending"), "mixed"),
    "notice": (("div", "section", "aside"), ("cookie", "cookies", "consent", "notice", "banner", "alert", "newsletter",
                                             "popup", "modal", "paywall"), "prose"),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo"), "prose"),
    "form": (("form",), ("search", "login", "subscribe", "signup", "contact"), "fields"),
    "comments": (("section", "div", "ol"), ("comments", "comment", "replies", "reply", "discussion", "responses"), "prose"),
    "sharing": (("div", "ul"), ("share", "social", "follow", "tags", "meta", "byline"), "links"),
}
MAIN_NAMES = ("content", "post", "entry", "story", "text", "body", "main", "article", "page")


def _words(rng: random.Random, n: int, mark: str = "") -> str:
    words = ["".join(rng.choice("abcdefghilmnoprstuvz") for _ in range(rng.randint(2, 9))) for _ in range(n)]
    words[0] = words[0].capitalize()
    ends = [rng.choice(("", "", "", "", "", "", ",", ".")) for _ in words]
    return " ".join(mark + word + end for word, end in zip(words, ends, strict=True)) + rng.choice((".", ".", ".", ""))


def _named(rng: random.Random, names: tuple[str, ...]) -> str:
    if rng.random() < 0.1:
        return ""
    value = rng.choice(("", "site-", "js-", "c-")) + rng.choice(names) + rng.choice(("", "-inner", " box", "_1"))
    return f' {rng.choice(("class", "id", "class"))}="{value}"'


def _surrounding(rng: random.Random, kind: str) -> str:
    tags, names, holds = SURROUNDINGS[kind]
    tag = rng.choice(tags)
    # An element whose name says nothing needs one in its attributes.
    attributes = _named(rng, names) if tag in ("nav", "header", "footer", "aside", "form") else f' class="{rng.choice(names)}"'
    if holds == "links":
        inside = "".join(f'<li><a href="/x">{_words(rng, rng.randint(1, 3))}</a></li>' for _ in range(rng.randint(2, 8)))
    elif holds == "fields":
        inside = f"<label>{_words(rng, 2)}</label><input><button>{_words(rng, 1)}</button><p>{_words(rng, rng.randint(3, 12))}</p>"
    elif holds == "lines":
        inside = rng.choice(("&copy; ", "", "")) + _words(rng, rng.randint(2, 14))
    else:
        shape = rng.choice(("<p>%s</p>", "%s", "<div>%s</div>", "<h3>%s</h3>", "<li>%s</li>"))
        inside = "".join(shape % _words(rng, rng.choice((2, 6, 12, 30, 60))) for _ in range(rng.randint(1, 5)))
    return f"<{tag}{attributes}>{inside}</{tag}>"


def _main(rng: random.Random) -> str:
    shapes = ("<p>%s</p>",) * 8 + ("<h2>%s</h2>", "<blockquote>%s</blockquote>", "<ul><li>%s</li></ul>", "<pre>%s</pre>",
                                   "<table><tr><td>%s</td></tr></table>", "<div>%s</div>", "<p>%s<br>")
    parts = [f"<h1>{_words(rng, rng.randint(2, 10), MARK)}</h1>"]
    parts += [rng.choice(shapes) % _words(rng, rng.choice((1, 3, 10, 30, 80)), MARK) for _ in range(rng.randint(1, 14))]
    for kind in ("advert", "sharing", "sidebar", "form", "notice", "comments"):
        if rng.random() < 0.25:
            parts.insert(rng.randint(1, len(parts)), _surrounding(rng, kind))
    tag = rng.choice(("article", "article", "article", "main", "div", "section"))
    attributes = f' class="{rng.choice(MAIN_NAMES)}"' if tag in ("div", "section") else _named(rng, MAIN_NAMES)
    return f"<{tag}{attributes}>{''.join(parts)}</{tag}>"


def labelled_pages(n: int, seed: int = 5) -> list[str]:
    """``n`` pages in layouts drawn at random."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        before = [k for k in ("header", "menu", "notice", "advert", "form", "sidebar") if rng.random() < 0.45]
        after = [k for k in ("sharing", "comments", "sidebar", "advert", "notice", "form", "menu", "footer") if rng.random() < 0.4]
        body = "".join([*(_surrounding(rng, k) for k in before), _main(rng), *(_surrounding(rng, k) for k in after)])
        if rng.random() < 0.3:
            body = f'<div id="{rng.choice(("wrapper", "container", "page", "root"))}">{body}</div>'
        pages.append(f"<html><head><title>{_words(rng, 5)}</title></head><body>{body}</body></html>")
    return pages
