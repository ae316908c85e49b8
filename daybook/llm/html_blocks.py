"""Text blocks of an HTML page with what surrounds them, in one pass over its tags.

Malformed pages are read as browsers do: paragraphs, list items and table cells
end where the next begins, stray end tags are skipped, and a page may stop
anywhere, even inside a tag.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from typing import NamedTuple

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"
                  r"((?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)", re.S)
_NAMED = re.compile(r"\b(class|id|role|itemprop|hidden|aria-hidden)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never text of the page.
UNSEEN = frozenset("script style noscript template textarea title svg annotation annotation-xml iframe "
                   "object canvas audio video select datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stay inside a block; every other tag ends the block before it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
                   # formulas
                   "math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle msub msup msubsup "
                   "munder mover munderover mmultiscripts mprescripts mtable mtr mtd mpadded menclose".split())
# Elements without text of their own that may stand in the middle of a sentence.
_WITHIN = INLINE | UNSEEN | frozenset("area embed input link meta param source track".split())
# An opening tag closes these if they are open within the given limits.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
           "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_IN_PARAGRAPH = INLINE | {"p"}


class Element(NamedTuple):
    """An open element: its tag and the score or features gathered down to it."""

    tag: str
    gathered: object


class Block(NamedTuple):
    """One leaf block: its text, how much of it is linked, and its surroundings."""

    text: str
    linked: int
    tag: str
    gathered: object


def names_of(tag: str, attributes: str) -> list[str]:
    """The tag and the single words of its class, id and role."""
    found = [tag]
    if attributes and not attributes.isspace():
        for name, *values in _NAMED.findall(attributes):
            value = "".join(values)
            if name.lower() in ("hidden", "aria-hidden") and value.lower() != "false":
                found.append("=hidden")
            else:
                found += ["." + w.lower() for w in _PARTS.findall(value)]
    return found


def blocks(page: str | None, start: object, gather: Callable[[object, list[str]], object]) -> list[Block]:
    """The non-empty leaf blocks of a page in order.

    ``gather(above, names)`` combines what an element inherits with its own names;
    each block carries the result of its innermost element that is not inline.
    """
    page = page or ""
    stack = [Element("", start)]
    out: list[Block] = []
    pieces: list[str] = []
    linked, anchors, unseen, at = 0, 0, "", 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                around = next(e for e in reversed(stack) if e.tag not in INLINE)
                out.append(Block(text, linked, around.tag, around.gathered))
            pieces.clear()
        linked = 0

    while found := _TAG.search(page, at):
        if not unseen and found.start() > at:
            piece = page[at:found.start()]
            pieces.append(piece)
            linked += len(piece) if anchors else 0
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if unseen:
            if closing and tag == unseen:
                unseen = ""
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag == "a":
            anchors = 0 if closing else 1
        if tag not in _WITHIN:
            end_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth and (tag not in INLINE or all(e.tag in INLINE for e in stack[depth:])):
                del stack[depth:]
            continue
        if tag in UNSEEN:
            if tag == "svg" and attributes.endswith("/"):  # the only one of them that a slash closes
                continue
            unseen = tag
            if tag in ("script", "style", "textarea", "title"):  # their content holds no tags
                end = re.compile(rf"</{tag}\b", re.I).search(page, at)
                at = end.start() if end else len(page)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            while len(stack) > 1 and stack[-1].tag in _IN_PARAGRAPH:
                stack.pop()
            close, limit = _CLOSES.get(tag, ((), ()))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in limit:
                    break
                if stack[i].tag in close:
                    del stack[i:]
                    break
        if not attributes.endswith("/") or tag in INLINE:
            stack.append(Element(tag, stack[-1].gathered if tag in INLINE
                                 else gather(stack[-1].gathered, names_of(tag, attributes))))
    if not unseen and at < len(page):
        pieces.append(page[at:])
    end_block()
    return out
