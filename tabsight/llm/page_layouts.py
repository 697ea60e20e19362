"""Invented web pages in many layouts whose main text is marked, to learn from.

Real pages seldom say which of their parts are the article. These do, with an
attribute ``data-main`` on the elements that hold it, and take their words from
real pages.
"""

from __future__ import annotations

from html import escape
from random import Random

# Tags and class names that web designs give to the parts of a page.
WRAPPERS = ["div", "div class='wrapper'", "div id='page'", "div class='container'", "section", "div class='row'", "td", "div class='layout top'"]
ARTICLES = ["article", "main", "div class='post-content'", "div id='content'", "div class='entry'", "section class='story'", "div class='article-body'",
            "div", "td", "div class='text'", "main role='main'", "article class='post single'"]
MENUS = ["nav", "div class='menu'", "ul class='nav'", "div id='navigation'", "div class='breadcrumbs'", "div", "div class='links'", "header"]
PROSE = {
    "header": ["header", "div class='header'", "div id='masthead'", "div class='top-bar'"],
    "footer": ["footer", "div class='footer'", "div id='bottom'", "div class='copyright'"],
    "sidebar": ["aside", "div class='sidebar'", "div id='secondary'", "div class='widget'"],
    "notice": ["div class='cookie-notice'", "div id='consent'", "div class='alert'", "div role='dialog'", "section class='newsletter'"],
    "advert": ["div class='ad'", "div class='advert'", "div id='sponsored'", "aside class='promo'", "div class='banner-ad'"],
    "form": ["form", "form class='search'", "div class='login-form'", "form id='contact'"],
    "comments": ["div id='comments'", "section class='comments'", "ol class='commentlist'", "div class='discussion'", "div class='replies'"],
    "related": ["div class='related'", "section class='more-stories'", "div class='share'", "aside class='recommended'"],
}
INSIDE = ["advert", "related", "form", "notice", "sidebar", "comments"]  # parts that also come within an article's element


def invent_page(words: list[str], seed: int) -> str:
    """A page of random layout with the given words; the same seed gives the same page."""
    chooser = Random(seed)

    def text(least: int, most: int) -> str:
        count = chooser.randint(least, most)
        at = chooser.randrange(len(words))
        return escape(" ".join((words[at:] + words * (1 + count // len(words)))[:count]))

    def element(opening: str, inner: str, mark: str = "") -> str:
        return f"<{opening}{mark}>{inner}</{opening.split()[0]}>"

    def links() -> str:
        found = [f"<a href='/{i}'>{text(1, 5)}</a>" for i in range(chooser.randint(1, 15))]
        return element("ul", "".join(element("li", link) for link in found)) if chooser.random() < 0.7 else " | ".join(found)

    def part(kind: str) -> str:
        inner = "".join(element(chooser.choice(["p", "div", "p", "li", "h3"]), text(1, 60 if kind == "comments" else 30))
                        for _ in range(chooser.randint(1, 12 if kind == "comments" else 4)))
        if kind == "form":
            inner += f"<label>{text(1, 3)}</label><input name='x'>"
        if chooser.random() < 0.3 and kind != "comments":
            inner = text(2, 40) if chooser.random() < 0.5 else links()
        return element(chooser.choice(PROSE[kind]), inner)

    def article() -> str:
        blocks = [element(chooser.choice(["h1", "h2"]), text(2, 12), " data-main")] if chooser.random() < 0.8 else []
        for _ in range(chooser.choice([1, 2, 4, 8, 15])):
            tag = chooser.choices(["p", "h2", "ul", "blockquote", "div", "table"], [14, 1, 1, 1, 2, 0.5])[0]
            if tag == "ul":
                inner = "".join(element("li", text(2, 25)) for _ in range(chooser.randint(2, 6)))
            elif tag == "table":
                inner = element("tr", element("td", text(1, 9)) + element("td", text(1, 9)))
            else:
                inner = text(1, chooser.choice([6, 40, 150])) + (f" <a href='#'>{text(1, 4)}</a> {text(1, 20)}" if chooser.random() < 0.2 else "")
            blocks.append(element(tag, inner, " data-main"))
            if chooser.random() < 0.06:
                blocks.append(part(chooser.choice(INSIDE)))
        if chooser.random() < 0.15:
            blocks.append(part("comments"))
        if chooser.random() < 0.1:
            return "".join(blocks)
        return element(chooser.choice(ARTICLES), "".join(blocks))

    before = [element(chooser.choice(MENUS), links()) for _ in range(chooser.randint(0, 2))]
    before += [part(kind) for kind in ("header", "notice", "advert", "form", "sidebar") if chooser.random() < 0.35]
    after = [part(kind) for kind in ("related", "comments", "advert", "sidebar", "notice", "form") if chooser.random() < 0.35]
    after += [part("footer")] if chooser.random() < 0.8 else [element(chooser.choice(MENUS), links())]
    chooser.shuffle(before)
    body = "".join([*before, article() if chooser.random() < 0.95 else "", *after])
    for _ in range(chooser.randint(0, 3)):
        body = element(chooser.choice(WRAPPERS), body)
    return f"<html><head><title>{text(1, 9)}</title></head><body>{body}</body></html>"
