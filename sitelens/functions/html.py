"""Navigation-link extraction from raw HTML, following browser tree building.

Crawled pages are HTML, not XML: tags come in any case, end tags are missing
or misnested, entities appear in text and attributes, and bodies may be cut
short.  ``nav_links_of`` walks a page once with the standard library's
tokenizer and keeps a stack of open elements with the tree-building rules that
decide which anchors sit inside a container, how deep they are nested and what
text they hold:

* a new ``<li>``, ``<dd>``, ``<td>``, ``<tr>`` ... closes an open one of the
  same list or table, and a new block closes an open paragraph;
* an end tag closes everything opened after its matching start tag; the end
  tag of an inline element never closes a block, and one with nothing to close
  is ignored;
* an ``<a>`` ends at its end tag or at the next ``<a>``.  Where its parent ends
  first, it goes on in the text that follows.  Blocks still open when it ends
  stay open, and each keeps an anchor of its own around its part of the text;
* an attribute's entity without a semicolon is text when a letter, digit or
  ``=`` follows (``?a=1&param=2``);
* ``<title>``, ``<textarea>``, scripts and the like hold text, not tags;
* void elements (``<br>``, ``<img>`` ...) never stay open, and a trailing
  ``/`` counts only inside ``<svg>`` and ``<math>``;
* a tag cut off by the end of the body is dropped, and elements still open at
  the end are closed.

This runs inside Spark tasks (see ``sitelens.operators.links``); it holds one
page at a time.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
# Elements whose end tag also ends what was left open inside them; an inline end tag does not reach past them.
BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p plaintext pre search section summary "
    "table ul xmp".split()
)
CELLS = frozenset("caption td th".split())
ROWS = frozenset(("tr",))
ROW_GROUPS = frozenset("tbody tfoot thead".split())
# Elements that an end tag outside them cannot close into.
SCOPES = frozenset("applet caption marquee object table td template th".split())
SPECIAL = BLOCKS | SCOPES | ROWS | ROW_GROUPS | frozenset("button colgroup iframe noscript script select style textarea title".split())
FORMATTING = frozenset("b big code em font i nobr s small strike strong tt u".split())
LISTS = frozenset(("ol", "ul"))
# Start tag: (open elements that it closes, where the search for them stops).
CLOSES = (
    {"li": (frozenset(("li",)), SPECIAL - {"address", "div", "p"})}
    | dict.fromkeys(("dd", "dt"), (frozenset(("dd", "dt")), SPECIAL - {"address", "div", "p"}))
    | dict.fromkeys(CELLS, (CELLS, frozenset(("table", "template"))))
    | dict.fromkeys(ROWS, (ROWS, frozenset(("table", "template"))))
    | dict.fromkeys(ROW_GROUPS, (ROW_GROUPS, frozenset(("table", "template"))))
)
PARAGRAPH = frozenset(("p",))
DOCUMENT = frozenset("body head html".split())

ATTRIBUTE = re.compile(
    r"""[\s/]*([^\s/>][^\s/>=]*)(?:\s*(=)\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
TAG_NAME = re.compile(r"[^\t\n\r\f />]*")
ENTITY = re.compile(r"&(?:#(?:[0-9]+|[xX][0-9a-fA-F]+);?|([a-zA-Z0-9]+(?:;|(?![=a-zA-Z0-9]))))")


def _attribute_text(value: str) -> str:
    return ENTITY.sub(lambda m: unescape(m[0]) if m[1] is None or m[1] in html5 else m[0], value)


def _attributes(tag_text: str) -> dict[str, str]:
    """Decoded attributes of a start tag; the first of a repeated name counts."""
    found: dict[str, str] = {}
    name_end = re.match(r"<[^\s/>]*", tag_text).end()
    for name, _equals, double, single, bare in ATTRIBUTE.findall(tag_text, name_end):
        found.setdefault(name.lower(), _attribute_text(double or single or bare))
    return found


class _LinkParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp")

    def __init__(self, container: str) -> None:
        super().__init__(convert_charrefs=True)
        self.container = container
        self.stack: list[str] = []
        self.starts: list[int] = []  # text parts of the current link when each element opened
        self.links: list[tuple] = []  # (inside the container, depth, href, target, text parts)
        self.link: tuple | None = None  # the link that text belongs to
        self.tag_text = ""
        self.link_open = False  # False: its parent ended first, so it opens again with the next text

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not used

    def parse_starttag(self, i: int) -> int:
        """Read a start tag without its attributes, which only links need."""
        end = self.check_for_whole_start_tag(i)
        if end < 0 or self.rawdata.startswith("/>", end - 2):
            self.tag_text = ""
            return super().parse_starttag(i)
        self.tag_text = self.rawdata[i:end]
        tag = TAG_NAME.match(self.tag_text, 1)[0].lower()
        self.handle_starttag(tag, ())
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)
        return end

    def get_starttag_text(self) -> str:
        return self.tag_text or super().get_starttag_text()

    def _find(self, tags, stop) -> int:
        """Index of the innermost open element among ``tags``, or -1 if one of ``stop`` comes first."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] in tags:
                return i
            if self.stack[i] in stop:
                return -1
        return -1

    def _push(self, tag: str) -> None:
        self.stack.append(tag)
        self.starts.append(len(self.link[4]) if self.link_open else 0)

    def _pop_to(self, index: int) -> None:
        if index < 0:
            return
        for tag in reversed(self.stack[index:]):
            if tag == "a":
                self.link_open = False
            elif tag in SCOPES and not self.link_open:
                self.link = None
        del self.stack[index:], self.starts[index:]

    def _add_link(self, above: list[str], href: str | None, target: str | None, parts: list[str]) -> tuple:
        link = (self.container in above, max(0, above.count("li") - 1), href, target, parts)
        self.links.append(link)
        return link

    def _open_link(self, href: str | None, target: str | None) -> None:
        self.link = self._add_link(self.stack, href, target, [])
        self.link_open = True
        self._push("a")

    def _reopen_link(self) -> None:
        if self.link is not None and not self.link_open:
            self._open_link(self.link[2], self.link[3])

    def _end_link(self) -> None:
        if self.link_open:
            at = len(self.stack) - 1 - self.stack[::-1].index("a")
            blocks = [i for i in range(at + 1, len(self.stack)) if self.stack[i] in SPECIAL]
            if blocks:
                _inside, _depth, href, target, parts = self.link
                cuts = [self.starts[i] for i in blocks] + [len(parts)]
                for i, start, end in zip(blocks, cuts, cuts[1:]):
                    self._add_link(self.stack[: i + 1], href, target, parts[start:end])
                del parts[cuts[0] :], self.stack[at], self.starts[at]
            else:
                self._pop_to(at)
        self.link, self.link_open = None, False

    def handle_starttag(self, tag, attrs):
        if tag in DOCUMENT:
            return
        if tag in CLOSES:
            self._pop_to(self._find(*CLOSES[tag]))
        if tag in BLOCKS:
            self._pop_to(self._find(PARAGRAPH, SCOPES | {"button"}))
        elif tag == "a":
            self._end_link()
            found = _attributes(self.get_starttag_text())
            self._open_link(found.get("href"), found.get("target"))
            return
        elif tag not in SPECIAL and tag not in ("base", "link", "meta", "param", "source", "track"):
            self._reopen_link()
        if tag not in VOID:
            self._push(tag)

    def handle_startendtag(self, tag, attrs):
        foreign = "svg" in self.stack or "math" in self.stack or tag in ("svg", "math")
        self.handle_starttag(tag, attrs)
        if foreign:
            self.handle_endtag(tag)
        elif tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self._end_link()
        elif tag in FORMATTING:
            i = self._find((tag,), SCOPES)
            if i >= 0 and not SPECIAL.isdisjoint(self.stack[i:]):
                del self.stack[i], self.starts[i]  # blocks opened inside stay open
            else:
                self._pop_to(i)
        elif tag == "li":
            self._pop_to(self._find((tag,), SCOPES | LISTS))
        elif tag in ROWS or tag in ROW_GROUPS:
            self._pop_to(self._find((tag,), ("table", "template")))
        elif tag in SPECIAL:
            self._pop_to(self._find((tag,), SCOPES))
        else:
            self._pop_to(self._find((tag,), SPECIAL))

    def handle_data(self, data):
        if self.cdata_elem in ("textarea", "title"):
            data = unescape(data)
        elif self.cdata_elem is None:
            self._reopen_link()
        if self.link_open:
            self.link[4].append(data)


def nav_links_of(html: str | None, container: str = "nav") -> list[tuple[int, str | None, str | None, str]]:
    """Anchors inside ``container`` elements, in document order.

    Returns ``(depth, href, target, text)`` per anchor, where depth is the
    number of enclosing ``<li>`` elements minus one (at least 0), attributes
    are decoded (``None`` when absent) and text is the anchor's decoded text,
    untrimmed.
    """
    if not html:
        return []
    text = html.replace("\r\n", "\n").replace("\r", "\n")
    if container.lower() not in text.lower():
        return []
    parser = _LinkParser(container.lower())
    parser.feed(text)
    rest = parser.rawdata[parser.rawdata.find("<") :] if "<" in parser.rawdata else ""
    if rest.startswith("<"):
        # A tag cut off by the end of the body is dropped, as a browser does.
        parser.rawdata = parser.rawdata[: len(parser.rawdata) - len(rest)]
    parser.close()
    return [(depth, href, target, "".join(parts)) for inside, depth, href, target, parts in parser.links if inside]
