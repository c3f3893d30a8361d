"""Labelled pages to train the main-text model on.

The text comes from pages of the corpus; the layouts are written here, so each block's label is known. A layout puts
the article into one of the usual wrappers and adds menus, headers, footers, sidebars, notices, adverts, forms and
reader comments, around the article or inside it.
"""

from __future__ import annotations

import random

#: Usual wrappers of the main text: tag, and class or id.
ARTICLE = [("article", ""), ("main", ""), ("div", "content"), ("div", "post body"), ("div", "entry content"),
           ("section", "story text"), ("div", "article"), ("div", "main"), ("td", "text"), ("div", "")]
#: Usual wrappers of everything else.
OTHER = {
    "menu": [("nav", ""), ("div", "menu"), ("ul", "nav navbar"), ("div", "breadcrumbs"), ("div", "navigation"),
             ("div", "toolbar links")],
    "header": [("header", ""), ("div", "header"), ("div", "masthead"), ("div", "top bar logo")],
    "footer": [("footer", ""), ("div", "footer"), ("div", "copyright legal"), ("div", "bottom")],
    "sidebar": [("aside", ""), ("div", "sidebar"), ("div", "related"), ("div", "widget"), ("section", "recommended"),
                ("div", "popular trending")],
    "notice": [("div", "cookie consent"), ("div", "notice"), ("div", "alert"), ("div", "banner gdpr"),
               ("div", "newsletter subscribe"), ("dialog", "modal popup"), ("div", "cookies message")],
    "advert": [("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "sponsored promo"), ("aside", "advertisement")],
    "form": [("form", ""), ("form", "search"), ("div", "login signup"), ("fieldset", "")],
    "comments": [("div", "comments"), ("section", "comments"), ("div", "comment list"), ("ol", "replies"),
                 ("div", "discussion responses"), ("section", "comment thread")],
    "sharing": [("div", "share social"), ("ul", "tags"), ("div", "author bio byline")],
}
#: How often the text of a region is a link; footers also hold plain notices.
LINKED = {"menu": 0.9, "sharing": 0.7, "footer": 0.4}
NOISE = ["", "", "row", "col", "wrapper", "container", "inner", "box", "page", "block", "module", "clearfix"]


def element(tag: str, names: str, inside: str, rng: random.Random) -> str:
    names = " ".join(filter(None, [names, rng.choice(NOISE)]))
    kind = rng.choice(["class", "id"])
    return f"<{tag} {kind}='{names.replace(' ', rng.choice([' ', '-', '_']))}'>{inside}</{tag}>"


def labelled_page(texts: list[str], rng: random.Random) -> tuple[str, list[bool]]:
    """A page made of some of ``texts`` and, for each of its blocks, whether it belongs to the article."""
    def mark(wanted: bool) -> str:
        labels.append(wanted)
        words = rng.choice(texts).split()
        short = rng.random() < (0.15 if wanted else 0.5)
        return " ".join(words[:rng.randint(1, 8)] if short else words).replace("<", "").replace("&", "")

    def region(kind: str) -> str:
        tag, names = rng.choice(OTHER[kind])
        parts = []
        for _ in range(rng.choice([1, 1, 2, 3, 5])):
            text = mark(False)
            if rng.random() < LINKED.get(kind, 0.2):
                text = f"<a href='#'>{text}</a>"
            part = rng.choice(["li", "p", "div", "p"])
            parts.append(f"<article class='comment'><p>{text}</p></article>"
                         if kind == "comments" and rng.random() < 0.3 else f"<{part}>{text}</{part}>")
        return element(tag, names, "".join(parts), rng)

    labels: list[bool] = []
    page = [region(kind) for kind in ["header", "menu", "notice", "advert", "sidebar", "form"] if rng.random() < 0.5]
    inside = [f"<h1>{mark(True)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 10)):
        tag = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "div", "td"])
        inside.append(f"<{tag}>{mark(True)}</{tag}>")
        if rng.random() < 0.2:
            inside.append(region(rng.choice(["advert", "sidebar", "notice", "form", "sharing"])))
    if rng.random() < 0.25:
        inside.append(region("comments"))
    page.append(element(*rng.choice(ARTICLE), "".join(inside), rng))
    page += [region(kind) for kind in ["sharing", "comments", "sidebar", "advert", "footer"] if rng.random() < 0.5]
    body = "".join(page)
    for _ in range(rng.randint(0, 3)):
        body = element("div", "", body, rng)
    return f"<html><body>{body}</body></html>", labels
