"""Labelled web pages that the extraction model is trained on.

The pages are made up for training: each combines a main text, marked
``data-main="yes"``, with the furniture that surrounds main texts on real
sites.  Unmarked parts are furniture; ``data-main="no"`` marks furniture
inside a main text.
"""

from __future__ import annotations

from collections.abc import Iterator

#: Elements that hold a page's main text; in the last kind of page the body itself does.
MAIN = (
    "article", "main", 'article class="post"', 'article id="story"', 'div class="content"', 'div id="main-content"', 'div class="post entry-content"',
    'section class="story"', 'div class="article-body"', 'div class="page-text body"', 'div itemprop="articleBody"',
    'div role="main"', "div", "",
)

#: Names that sites give to furniture, by kind.
FURNITURE = {
    "links": (
        "nav", "menu", "navigation", "navbar", "breadcrumb", "breadcrumbs", "topbar", "pagination", "pager", "tags",
        "related", "recommended", "trending", "popular", "toc", "links", "share", "social", "follow", "sidebar",
    ),
    "prose": (
        "ad", "ads", "advert", "advertisement", "banner", "promo", "sponsored", "sponsor", "cookie", "cookies", "consent",
        "notice", "alert", "gdpr", "popup", "modal", "overlay", "disclaimer", "sidebar", "widget", "rail", "teaser",
        "comments", "comment", "replies", "reply", "respond", "discussion", "footer", "copyright", "legal", "credits",
        "masthead", "header", "logo", "tagline", "author", "bio", "newsletter", "subscribe", "signup", "login", "search",
    ),
}

#: Elements that furniture stands in.
TAGS = ("div", "section", "aside", "div", "ul")
#: Furniture that is now and then an article of its own.
ARTICLES = ("comment", "reply", "teaser")
#: Words of a paragraph, in main texts and furniture alike.
LENGTHS = (1, 60, 14, 120, 3, 35, 8)
_WORDS = "the river rose over its banks after a week of rain and people moved their boats to higher ground".split()


def _prose(start: int, words: int) -> str:
    return " ".join(_WORDS[(start + i) % len(_WORDS)] for i in range(words)).capitalize() + "."


def _links(start: int, count: int) -> str:
    return "<ul>" + "".join(f'<li><a href="/">{_WORDS[(start + i) % len(_WORDS)]}</a></li>' for i in range(count)) + "</ul>"


def _furniture(kind: str, name: str, n: int) -> str:
    inner = _links(n, 3 + n % 6) if kind == "links" else f"<p>{_prose(n, LENGTHS[n % 7])}</p>" if n % 2 else _prose(n, LENGTHS[n % 7])
    tag = "article" if name in ARTICLES and n % 2 else TAGS[n % len(TAGS)]
    return f'<{tag} {("class", "id")[n % 2]}="{name}" data-main="no">{inner}</{tag}>'


def _main_text(n: int) -> str:
    parts = [f"<h1>{_prose(n, 4 + n % 5)}</h1>"]
    for i in range(3 + n % 7):
        parts.append(f"<p>{_prose(n + i, LENGTHS[(n + i) % 7])}</p>")
    parts += [
        f"<h2>{_prose(n, 3)}</h2><ul><li>{_prose(n, 6)}</li><li>{_prose(n + 3, 9)}</li></ul>",
        f"<h3>{_prose(n, 4)}</h3><blockquote>{_prose(n, 20)}</blockquote>",
        f"<table><tr><th>{_prose(n, 1)}</th><td>{_prose(n, 2)}</td></tr></table>",
        f"<p>{_prose(n, 12)} <a href='/'>{_prose(n, 3)}</a> {_prose(n, 9)}</p><pre>{_prose(n, 8)}</pre>",
        f"<h3>{_prose(n, 2)}</h3><h4>{_prose(n, 5)}</h4><figure><figcaption>{_prose(n, 7)}</figcaption></figure>",
        f"{_prose(n, 25)}<br>{_prose(n, 15)}",
    ][n % 6 : n % 6 + 1]
    return "".join(parts)


def labelled_pages() -> Iterator[str]:
    """Every piece of furniture in turn, around and inside every kind of main element."""
    pieces = [(kind, name) for kind, names in FURNITURE.items() for name in names]
    for n in range(4 * len(pieces)):
        before, inside, after = (_furniture(*pieces[(n + k) % len(pieces)], n + k) for k in (0, 17, 31))
        main = MAIN[n % len(MAIN)]
        head = f"<header data-main='no'><a href='/'>{_prose(n, 2)}</a></header>" if n % 3 else ""
        form = f"<form data-main='no'><p>{_prose(n, 5)}</p></form>" if n % 4 == 1 else ""
        aside = f"<aside data-main='no'><h3>{_prose(n, 3)}</h3>{_links(n, 4)}</aside>" if n % 5 == 2 else ""
        text = f'<{main} data-main="yes">{_main_text(n)}{inside if n % 2 == 0 else ""}</{main.split()[0]}>' if main else _main_text(n)
        if n % 4 == 3:
            text = f'<div class="wrapper container">{text}</div>'
        yield (
            f"<html><body data-main='{'no' if main else 'yes'}'>{head}<nav data-main='no'>{_links(n, 5)}</nav>{before}{text}{form}{aside}{after}"
            f"<footer data-main='no'><p>{_prose(n, 4)}</p>{_prose(n, 12)}</footer></body></html>"
        )
