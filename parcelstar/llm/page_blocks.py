"""The leaf blocks of a web page: runs of text between block-level tags, with what encloses them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

#: Tags that don't end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
#: Tags without content, which never stay open.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that a new one of the same group closes, unless one of SCOPES stands between.
SAME = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select", "div", "article", "section", "body"}
#: Starts of these end an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure",
                  "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol",
                  "pre", "section", "table", "ul"}

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|svg|iframe|object)\b[^>]*(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+|[^>]*)>"
    r"|<[!?][^>]*>", re.S | re.I)
OPEN_COMMENT = re.compile("<!--")
NAMED = re.compile(r"\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(frozen=True)
class Place:
    """Where a block stands: the names (tags and words of their class, id and role) of all elements around it,
    and those of the nearest and of the third from the outside. Elements that add no new name share the set of
    their parent, so that deep nesting costs no more than flat pages."""

    names: frozenset[str] = frozenset()
    nearest: str = ""
    third: str = ""
    depth: int = field(default=0, compare=False)

    def inside(self, name: str) -> Place:
        tag, *words = name.split()
        new = {f"<{tag}>", *words} - self.names
        return Place(self.names | new if new else self.names, name, name if self.depth == 2 else self.third, self.depth + 1)


@dataclass
class Block:
    """Text of a block, its place, and its characters in links."""

    text: str
    place: Place
    linked: int


OUTSIDE = Place()


def described(tag: str, rest: str) -> str:
    """A tag with the words of its class, id and role, in the singular."""
    words = []
    for m in NAMED.finditer(rest) if rest else ():
        value = m[2] or m[3] or m[4] or ""
        name = m[1].lower()
        if name in ("hidden", "aria-hidden", "style"):
            if name == "hidden" or value == "true" or re.search(r"display\s*:\s*none", value):
                words.append("hidden")
        else:
            words += (w.lower().removesuffix("s") for w in WORDS.findall(value))
    return " ".join([tag, *words])


def tokens(html: str):
    """Tags and the text before each, leaving out comments, scripts and the like with their content."""
    # No tag ends after the last bracket. Not looking for any there keeps unfinished tags from being read again and again.
    at, end = 0, html.rfind(">") + 1
    while m := TAG.search(html, at, end):
        yield html[at:m.start()], m if m["tag"] else None
        at = m.end()
        if at == end and unfinished(m):
            return
    if comment := OPEN_COMMENT.search(html, at):
        yield html[at:comment.start()], None
    else:
        yield html[at:], None


def unfinished(m: re.Match) -> bool:
    """Whether a comment or script goes on after the match."""
    if m["raw"]:
        return not re.search(rf"</{m['raw']}\s*>\Z", m[0], re.I)
    return m[0].startswith("<!--") and not m[0].endswith("-->")


def blocks(html: str) -> list[Block]:
    """The page's blocks that have text, in order."""
    found: list[Block] = []
    stack: list[tuple[str, Place]] = []
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    linked = 0

    def place() -> Place:
        return stack[-1][1] if stack else OUTSIDE

    def close():
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append(Block(text, place(), linked))
            parts.clear()
        linked = 0

    def pop(tags, within=frozenset()):
        if not any(open_tags[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                open_tags.subtract(tag for tag, _ in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    for text, m in tokens(html):
        if text:
            parts.append(text)
            if any(tag == "a" for tag, _ in stack[-3:]):
                linked += len(text)
        if m is None:
            continue
        tag = m["tag"].lower()
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            close()
        if m["end"]:
            pop({tag})
            continue
        if tag in SAME:
            pop(SAME[tag], SCOPES)
        elif tag in ENDS_PARAGRAPH:
            pop({"p"}, SCOPES)
        if tag not in VOID and not m["rest"].endswith("/"):
            inner = place() if tag in INLINE else place().inside(described(tag, m["rest"]))
            stack.append((tag, inner))
            open_tags[tag] += 1
    close()
    return found
