"""Labelled pages to learn page layout from.

Pages are put together from regions as web sites have them: an article and, around and within it,
menus, banners, sidebars, notices, adverts, forms, comments and footers, under the tag and class names
in common use. The text is filler; only its length, links and punctuation matter.
"""

from __future__ import annotations

import numpy as np

MAIN = ["article", "main", "div class=content", "div id=content", "div class=post", "div class=entry-content",
        "div class=article-body", "section class=story", "div class=main-text", "div", "div role=main"]
TEXT = ["p", "p", "p", "p", "p", "h2", "h3", "blockquote", "li", "pre", "td", "figcaption", "div"]
#: What stands around list items and table cells of an article.
WRAPPED = {"li": [("<ul>", "</ul>"), ("<ol>", "</ol>"), ("", "")], "td": [("<table><tr>", "</tr></table>"), ("", "")]}
LINKS = ["nav", "div class=menu", "ul class=navigation", "div class=breadcrumbs", "div id=navbar", "div class=related",
         "div class=tags", "div class=pagination", "div class=share", "div class=social-links"]
SHORT = ["div class=ad", "div class=advert", "div class=banner", "aside", "div class=sidebar", "div id=sidebar",
         "aside class=widget", "div class=promo", "div class=sponsored", "div class=cookie-notice", "div class=notice",
         "div role=alert", "div class=popup", "div class=newsletter", "div class=subscribe", "form", "div class=byline",
         "div class=meta", "div hidden", "button", "div class=consent", "div class=disclaimer", "div class=modal"]
LONG = ["div class=comments", "section id=comments", "ul class=comment-list", "div class=comment", "div id=disqus-thread",
        "div class=replies", "section class=reviews", "div class=responses"]
TOP, BOTTOM = ["header", "div class=header", "div id=masthead"], ["footer", "div class=footer", "div id=footer", "div class=copyright"]

FILLER = """some words stand here so that blocks have a length and nothing else is learned from them than how
many there are and how they end which is why the same few lines serve for every page and every part of it from
the first menu to the last remark below the article where readers say what they think of it and of each other at
times in more words than the article itself had to begin with and with links to pages that say the same again
while adverts in between ask for a moment of attention and notices want to be agreed with before anything else
can be read at all although most people came for the text""".split()

#: Ahead of a piece of text that belongs to the article.
MARK = "†"


def opened(name: str) -> tuple[str, str]:
    tag, _, rest = name.partition(" ")
    key, _, value = rest.partition("=")
    return (f'<{tag} {key}="{value}">' if value else f"<{tag} {key}>" if key else f"<{tag}>"), f"</{tag}>"


def filler(rng, low: int, high: int, stop: bool) -> str:
    at = rng.integers(0, len(FILLER) - high)
    return " ".join(FILLER[at:at + rng.integers(low, high)]).capitalize() + ("." if stop else "")


def region(rng, names: list[str], low: int, high: int, linked: bool) -> str:
    """A region that isn't part of the article."""
    start, end = opened(names[rng.integers(len(names))])
    inner = []
    for _ in range(rng.integers(1, 5)):
        text = filler(rng, low, high, not linked and rng.random() < 0.7)
        tag = rng.choice(["li", "p", "div", "span"])
        inner.append(f"<{tag}><a href='/'>{text}</a></{tag}>" if linked else f"<{tag}>{text}</{tag}>")
    return start + "".join(inner) + end


def page(rng) -> str:
    """A page whose article text is marked."""
    def aside() -> str:
        kind = rng.random()
        return region(rng, LINKS, 1, 4, True) if kind < 0.4 else region(rng, SHORT, 1, 25, False)

    body = [region(rng, TOP, 1, 8, False)] if rng.random() < 0.5 else []
    body += [aside() for _ in range(rng.integers(0, 4))]
    start, end = opened(MAIN[rng.integers(len(MAIN))]) if rng.random() < 0.75 else ("", "")
    inner = [f"<h1>{MARK}{filler(rng, 3, 12, rng.random() < 0.5)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.integers(1, 12)):
        tag = TEXT[rng.integers(len(TEXT))]
        short = tag in ("h2", "h3") or rng.random() < 0.25
        before, after = WRAPPED.get(tag, [("", "")])[rng.integers(len(WRAPPED.get(tag, [0])))]
        items = [f"<{tag}>{MARK}{filler(rng, 1 if short else 15, 12 if short else 90, tag[0] != 'h' and rng.random() < 0.7)}</{tag}>"
                 for _ in range(rng.integers(1, 6) if before else 1)]
        inner.append(before + "".join(items) + after)
        if rng.random() < 0.1:
            inner.append(aside())
    if rng.random() < 0.3:
        inner.append(region(rng, LONG, 3, 50, False))
    body += [start, *inner, end]
    body += [aside() for _ in range(rng.integers(0, 3))]
    if rng.random() < 0.5:
        body.append(region(rng, LONG, 3, 50, False))
    if rng.random() < 0.9:
        body.append(region(rng, BOTTOM, 2, 20, rng.random() < 0.3))
    return f"<html><body>{''.join(body)}</body></html>"


def labelled_pages(n: int, seed: int = 8) -> list[str]:
    rng = np.random.default_rng(seed)
    return [page(rng) for _ in range(n)]
