"""A small, forgiving reader of HTML: tags in, a tree of elements with their text out.

It keeps what text extraction needs: nesting, classes and ids, and text with character
references decoded. Unclosed elements end where browsers end them in ordinary pages.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)(?:>|\Z))""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their end tag.
_RAW = frozenset("script style textarea title noframes xmp iframe".split())
#: Elements that stand apart from the text around them.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section select summary
table tbody td tfoot th thead tr ul""".split())
#: An element of the first kind ends when one of the second kind begins in it.
_ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
             "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"},
             "head": {"body"}}
#: Implied ends don't reach beyond these.
_WALLS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}


class Node(NamedTuple):
    """An element: tag, lower-case class, id and role words, and children (nodes or strings)."""

    tag: str
    names: tuple[str, ...]
    role: str
    children: list


def parse(html: str) -> Node:
    """The tree of a page. Any text gives a tree; stray end tags are ignored."""
    root = Node("", (), "", [])
    stack, done = [root], 0
    while match := _TAG.search(html, done):
        if match.start() > done:
            stack[-1].children.append(unescape(html[done:match.start()]))
        done = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        _end_implied(stack, tag)
        found = {name.lower(): (a or b or c).lower() for name, a, b, c in _ATTRIBUTE.findall(match[3])} if match[3] else {}
        node = Node(tag, tuple(f"{found.get('class', '')} {found.get('id', '')}".split()), found.get("role", ""), [])
        stack[-1].children.append(node)
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(html, done)
            node.children.append(unescape(html[done:end.start() if end else len(html)]))
            done = end.end() if end else len(html)
        elif tag not in _EMPTY:
            stack.append(node)
    if done < len(html):
        stack[-1].children.append(unescape(html[done:]))
    return root


def _end_implied(stack: list[Node], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        opened = stack[depth].tag
        if tag in _ENDED_BY.get(opened, ()):
            del stack[depth:]
            if opened in ("td", "th") and tag not in ("td", "th"):
                _end_implied(stack, tag)
            return
        if opened in _WALLS.get(tag, ()) or (opened in BLOCKS and tag not in _WALLS):
            return
