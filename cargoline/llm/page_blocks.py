"""A web page as nested block elements with the text between them.

Reads any markup: unclosed, wrongly nested and cut-off elements end where their
surroundings do. Takes time and memory in proportion to the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What these hold is never text to read.
UNREAD = frozenset("audio button canvas datalist iframe math noframes noscript object option select svg template video".split())
# An element of the key ends when one of the others starts, unless an element that can hold it lies between.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
ENDS = {tag: (tuple(ended.split()), frozenset(within.split())) for tag, (ended, within) in ENDS.items()}

_NOTHING: frozenset[str] = frozenset()
_CAN_HOLD_P = BLOCKS - {"p"}

# Elements around an article: menus, page headers and footers, sidebars and forms.
FURNITURE = frozenset("aside dialog footer form header menu nav search".split())
FURNITURE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in class names and ids that mark furniture, notices, adverts and reader comments.
FURNITURE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# A comment, a declaration, an element whose text is no markup, or a tag. Each may be cut off by the end of the page.
_ATTRIBUTES = r"""([^>"']*+(?:(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))[^>"']*+)*+)(?:>|\Z)"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(script|style|textarea|title)\b{_ATTRIBUTES}.*?(?:</\1\b[^>]*+(?:>|\Z)|\Z)|<(/?)([a-z][^\s/>]*+){_ATTRIBUTES}",
    re.I | re.S,
)
_TELLING = re.compile(r"\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)


class Page:
    """Elements in page order: node 0 is the page, ``parent`` and ``label`` describe the others.

    A label is the tag with its class names and id, numbers in them replaced by ``#``.
    ``texts`` holds (node, text, characters inside links) of each block.
    """

    def __init__(self, html: str):
        self.parent, self.tag, self.label, self.marked = [-1], ["html"], ["html"], [False]
        self.texts: list[tuple[int, str, int]] = []
        # Open elements: tag, the node they are in, and whether their text is left out.
        self._open: list[tuple[str, int, bool]] = []
        self._count: defaultdict[str, int] = defaultdict(int)
        self._node, self._unread, self._pieces, self._linked = 0, False, [], 0
        at = 0
        for found in _MARKUP.finditer(html):
            if found.start() > at:
                self._text(html[at : found.start()])
            at = found.end()
            name = found[4]
            if name:
                name = name.lower()
                if found[3]:
                    # An inline element can't end the block around it.
                    self._close_through((name,), _NOTHING if name in BLOCKS else BLOCKS)
                else:
                    self._start(name, found[5])
        self._text(html[at:])
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.texts.append((self._node, text, self._linked))
        self._pieces, self._linked = [], 0

    def _close_last(self) -> None:
        tag, node, unread = self._open.pop()
        self._count[tag] -= 1
        if tag in BLOCKS:
            self._end_block()
        self._node, self._unread = node, unread

    def _close_through(self, tags: tuple[str, ...], within: frozenset[str]) -> None:
        """End the innermost element of ``tags`` and all inside it, unless one of ``within`` comes first."""
        for tag in tags:
            if self._count[tag]:
                break
        else:
            return
        for depth in range(len(self._open) - 1, -1, -1):
            tag = self._open[depth][0]
            if tag in tags:
                while len(self._open) > depth:
                    self._close_last()
                return
            if tag in within:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag in BLOCKS:
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
            return
        block = tag in BLOCKS
        if block:
            self._close_through(("p",), _CAN_HOLD_P)
            if tag in ENDS:
                self._close_through(*ENDS[tag])
        names, marked, hidden = [], False, False
        if attributes:
            for key, *values in _TELLING.findall(attributes):
                key, value = key.lower(), "".join(values)
                if key in ("class", "id"):
                    names += value.split()
                elif key == "role":
                    marked |= value.lower() in FURNITURE_ROLES
                elif key == "style":
                    hidden |= bool(_HIDDEN.search(value))
                else:
                    hidden |= key == "hidden" or value == "true"
            marked |= any(w.lower() in FURNITURE_WORDS for n in names for w in _WORD.findall(n))
        self._open.append((tag, self._node, self._unread))
        self._count[tag] += 1
        if block:
            self._end_block()
            self.parent.append(self._node)
            self.tag.append(tag)
            self.label.append(".".join([tag, *sorted({_NUMBER.sub("#", n) for n in names})]) if names else tag)
            self.marked.append(marked)
            self._node = len(self.parent) - 1
        self._unread = self._unread or tag in UNREAD or hidden or (marked and not block)

    def _text(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(unescape(data) if "&" in data else data)
            if self._count["a"]:
                self._linked += len(data)

    def path(self, node: int, depth: int = 8) -> str:
        """Labels of the node and the elements around it, outermost first, at most ``depth``."""
        labels = []
        while node > 0 and len(labels) < depth:
            labels.append(self.label[node])
            node = self.parent[node]
        return "/".join(reversed(labels))

    def furniture(self) -> list[bool]:
        """Whether each node starts a part of the page that isn't its article.

        An element that is only named like furniture isn't, if it holds the page's main heading or main part.
        """
        n = len(self.parent)
        heading, main, inside = [t == "h1" for t in self.tag], [t == "main" for t in self.tag], [t in ("article", "main") for t in self.tag]
        for i in range(n - 1, 0, -1):
            heading[self.parent[i]] |= heading[i]
            main[self.parent[i]] |= main[i]
        out = [False] * n
        for i in range(1, n):
            inside[i] |= inside[self.parent[i]]
            by_tag = self.tag[i] in FURNITURE and not (self.tag[i] == "header" and inside[i] and heading[i])
            named = self.marked[i] and self.tag[i] != "body" and not heading[i] and not main[i]
            out[i] = by_tag or named
        return out
