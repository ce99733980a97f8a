"""Links and text of page HTML, read row by row inside Arrow-batched pandas UDFs.

Both extractors find what lies inside a container element (by default
``<div id="bodyContent">``), in document order:

* :func:`read_page` reads broken HTML the way a browser does, and gives the links
  with their text and all text of the container; :func:`lenient_hrefs` gives the
  ``href`` values alone. It keeps the stack of open elements, but builds no tree: a
  table cell closes what was left open in it and hides what is open around it, and
  an ``<a>`` that was never closed is opened again in the blocks that follow.
* :func:`strict_hrefs` accepts only well-formed XML (after the common
  ``" & "`` repair); anything else is rejected. It never loads a DTD or an
  external entity.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from html.entities import html5
from typing import NamedTuple
from xml.parsers import expat

# HTML elements that never have content; "<br/>" and "<br>" are the same.
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text only, so markup inside them makes no elements.
TEXT_ONLY_ELEMENTS = frozenset("iframe noembed noframes plaintext script style textarea title xmp".split())
# Among these, the ones whose text has character references, and the ones whose content is not text for readers.
WITH_REFERENCES = frozenset(["textarea", "title"])
WITHOUT_TEXT = frozenset(["script", "style"])
# Drawings and formulas have elements of their own; HTML starts again inside some of them.
FOREIGN = frozenset(["svg", "math"])
HTML_INSIDE = frozenset("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
# HTML elements that end a drawing or formula when they start in it.
ENDS_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu"
    " meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
# Formatting elements; their end tags may come in any order.
FORMATTING = frozenset("b big code em font i nobr s small strike strong tt u".split())
# Other elements that may stand in running text; all further elements are blocks.
PHRASING = frozenset(
    "a abbr acronym bdi bdo cite data del dfn ins kbd label map mark meter output picture progress q rp rt ruby"
    " samp span sub sup time var audio video canvas svg math".split()
)
INLINE = FORMATTING | PHRASING
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Starting one of these ends an open paragraph.
CLOSES_PARAGRAPH = HEADINGS | frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form"
    " header hgroup hr li dd dt listing main menu nav ol p pre search section summary table ul xmp".split()
)
# Elements that hide the ones around them from end tags, and from an <a> left open.
CELLS = frozenset("td th caption applet marquee object template".split())
SCOPE = CELLS | {"table"}
TABLE_ENDS = frozenset("table tbody thead tfoot tr td th caption".split())
# A part of a table closes everything up to the nearest of its possible parents.
TABLE_PARENTS = {
    "td": frozenset("tr tbody thead tfoot table".split()),
    "th": frozenset("tr tbody thead tfoot table".split()),
    "tr": frozenset("tbody thead tfoot table".split()),
    "tbody": frozenset(["table"]),
    "thead": frozenset(["table"]),
    "tfoot": frozenset(["table"]),
    "caption": frozenset(["table"]),
    "colgroup": frozenset(["table"]),
}

_SPACE = " \t\n\f\r"
_ATTRIBUTE = (
    rf"[{_SPACE}/]*+([^{_SPACE}/>][^{_SPACE}/>=]*+)"
    rf"(?:[{_SPACE}]*+=[{_SPACE}]*+(?:\"([^\"]*+)\"|'([^']*+)'|((?![\"'])[^{_SPACE}>]*+))|(?![{_SPACE}]*+=))"
)
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_TAG = re.compile(
    rf"<(/?)([A-Za-z][^{_SPACE}/>]*+)((?:{re.sub(r'[(](?![?])', '(?:', _ATTRIBUTE)})*+)[{_SPACE}/]*+>"
)
_TAG_START = re.compile(r"</?[A-Za-z]")
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
# In an attribute, a name without ";" before "=" or a letter is plain text, as in "?a=1&copy=2".
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|[A-Za-z][A-Za-z0-9]*+(?:;|(?!=)))")

_ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def ascii_lower(s: str) -> str:
    return s.translate(_ASCII_LOWER)


def _attributes(text: str) -> dict[str, str]:
    """Attributes of a start tag, the first of each name, with character references resolved."""

    def resolved(match) -> str:
        ref = match[0]
        return unescape(ref) if ref[1] == "#" else html5.get(ref[1:], ref)

    found: dict[str, str] = {}
    for name, double, single, bare in _ATTRIBUTES.findall(text):
        found.setdefault(ascii_lower(name), _REFERENCE.sub(resolved, double or single or bare))
    return found


class Link(NamedTuple):
    href: str
    text: list[str]  # the stretches of text inside it


class Page(NamedTuple):
    links: list[Link]
    text: list[str]  # stretches of text between tags and comments


class _Element(NamedTuple):
    tag: str
    is_container: bool
    position: int  # how many links had been found when it was opened
    text_from: int  # how many stretches of text the open <a> around it had
    link: Link | None = None


class _OpenElements:
    """The stack of open elements, and the links and text found inside containers so far."""

    def __init__(self, tag: str, element_id: str | None, with_text: bool = False):
        self.tag = ascii_lower(tag)
        self.element_id = None if element_id is None else ascii_lower(element_id)
        self.stack: list[_Element] = []
        self.count: Counter[str] = Counter()  # open elements by name, to look only for those that exist
        self.unclosed: list[str | None] = [None]  # href of the <a> not closed yet, per cell
        self.with_text = with_text
        self.open_links: list[Link] = []
        self.containers = 0  # how many are open
        self.page = Page([], [])

    def push(self, tag: str, is_container: bool = False, link: Link | None = None) -> None:
        text_from = len(self.open_links[-1].text) if self.open_links else 0
        self.stack.append(_Element(tag, is_container, len(self.page.links), text_from, link))
        if link:
            self.open_links.append(link)
        self.count[tag] += 1
        self.containers += is_container
        if tag in CELLS:
            self.unclosed.append(None)

    def pop_to(self, length: int) -> None:
        while len(self.stack) > length:
            tag, is_container, _, _, link = self.stack.pop()
            self.count[tag] -= 1
            self.containers -= is_container
            if link:
                self.open_links.pop()
            if tag in CELLS:
                self.unclosed.pop()

    def find(self, tags, limits) -> int | None:
        """Position of the innermost open element named in ``tags``, unless one in ``limits`` hides it."""
        if not any(self.count[t] for t in tags):
            return None
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag in tags:
                return i
            if self.stack[i].tag in limits:
                return None
        return None

    def close(self, tags, limits=SCOPE) -> None:
        at = self.find(tags, limits)
        if at is not None:
            self.pop_to(at)

    def add_anchor(self, href: str | None) -> None:
        link = None if href is None else Link(href, [])
        if link and self.containers:
            self.page.links.append(link)
        self.push("a", link=link)

    def reopen_anchor(self) -> None:
        """Running text goes on with the <a> that an earlier block left open."""
        if self.unclosed[-1] is not None and self.find(("a",), CELLS) is None:
            self.add_anchor(self.unclosed[-1])

    def close_formatting(self, tag: str) -> int | None:
        """Ends an element that blocks inside it may outlive; gives its old position."""
        at = self.find((tag,), SCOPE)
        if at is not None:
            blocks = [i for i in range(at + 1, len(self.stack)) if self.stack[i].tag not in INLINE]
            self.pop_to(blocks[-1] + 1 if blocks else at)
            if blocks:
                link = self.stack.pop(at).link
                self.open_links = [x for x in self.open_links if x is not link]
                self.count[tag] -= 1
        return at

    def close_anchor(self) -> None:
        """Ends the open <a>; the blocks opened inside it, eight at most, get an <a> of their own."""
        before = self.find(("a",), SCOPE)
        link = None if before is None else self.stack[before].link
        href, at = self.unclosed[-1], self.close_formatting("a")
        self.unclosed[-1] = None
        if at is None or href is None:
            return
        blocks = [i for i in range(at, len(self.stack)) if self.stack[i].tag not in INLINE]
        for i in reversed(blocks[:8]):
            if any(e.is_container for e in self.stack[: i + 1]):
                inside = self.stack[i].text_from
                self.page.links.insert(self.stack[i].position, Link(href, link.text[inside:] if link else []))
                if link:
                    del link.text[inside:]

    def text(self, text: str) -> None:
        in_cell = not self.stack or self.stack[-1].tag not in TABLE_ENDS or self.stack[-1].tag in CELLS
        if in_cell or text.strip(_SPACE):
            self.reopen_anchor()
        self.add_text(text)

    def add_text(self, text: str, has_references: bool = True) -> None:
        if self.with_text and (self.containers or self.open_links):
            text = unescape(text) if has_references else text
            if self.containers:
                self.page.text.append(text)
            for link in self.open_links:
                link.text.append(text)

    def foreign_root(self) -> int | None:
        """Position of the drawing or formula that the innermost elements belong to."""
        if not (self.count["svg"] or self.count["math"]):
            return None
        return self.find(FOREIGN, HTML_INSIDE)

    def start(self, tag: str, attributes: str, closes_itself: bool = False) -> None:
        foreign = self.foreign_root()
        if foreign is not None:
            if tag in ENDS_FOREIGN:
                self.pop_to(foreign)
            elif tag != "a":
                if not closes_itself:
                    self.push(tag)
                return
        if tag in ("html", "head", "body") or tag == "form" and self.count["form"]:
            return
        if tag in FOREIGN and closes_itself:
            return self.reopen_anchor()
        if tag in TABLE_PARENTS:
            if self.find(("table",), CELLS - {"td", "th", "caption"}) is None:
                return
            self.pop_to(self.find(TABLE_PARENTS[tag], ()) + 1)
        elif tag == "table" and self.stack and self.stack[-1].tag in TABLE_ENDS - CELLS:
            self.close(("table",), CELLS)
        if tag in ("li", "dd", "dt"):
            siblings = ("li",) if tag == "li" else ("dd", "dt")
            at = self.find(siblings, SCOPE | {"ul", "ol", "dl", "menu"})
            if at is not None and all(e.tag in INLINE | {"address", "div", "p"} for e in self.stack[at + 1 :]):
                self.pop_to(at)
        if tag in CLOSES_PARAGRAPH:
            self.close(("p",), SCOPE | {"button"})
        if tag in HEADINGS and self.stack and self.stack[-1].tag in HEADINGS:
            self.pop_to(len(self.stack) - 1)
        if tag == "a":
            if self.unclosed[-1] is not None:
                self.close_anchor()
            href = _attributes(attributes).get("href")
            self.add_anchor(href)
            self.unclosed[-1] = href
            return
        if tag in INLINE or tag in ("br", "img", "input", "embed", "area", "wbr", "button", "object"):
            self.reopen_anchor()
        if tag not in VOID_ELEMENTS and tag not in TEXT_ONLY_ELEMENTS:
            self.push(tag, tag == self.tag and self.is_container(attributes))

    def is_container(self, attributes: str) -> bool:
        if self.element_id is None:
            return True
        return ascii_lower(_attributes(attributes).get("id", "").strip(_SPACE)) == self.element_id

    def end(self, tag: str) -> None:
        foreign = self.foreign_root()
        if foreign is not None and tag != "a":
            at = next((i for i in range(len(self.stack) - 1, foreign - 1, -1) if self.stack[i].tag == tag), None)
            if at is not None:
                return self.pop_to(at)
        if tag == "a":
            self.close_anchor()
        elif tag == "form":
            # Only the form ends; what was opened inside it stays open.
            at = self.find(("form",), SCOPE)
            if at is not None:
                del self.stack[at]
                self.count["form"] -= 1
        elif tag in FOREIGN:
            self.close((tag,))
        elif tag in FORMATTING:
            self.close_formatting(tag)
        elif tag in TABLE_ENDS:
            self.close((tag,), {"table"})
        elif tag == "p":
            self.close(("p",), SCOPE | {"button"})
        elif tag == "li":
            self.close(("li",), SCOPE | {"ul", "ol"})
        elif tag in HEADINGS:
            self.close(HEADINGS)
        elif tag in INLINE:
            at = self.find((tag,), SCOPE)
            if at is not None and all(e.tag in INLINE for e in self.stack[at:]):
                self.pop_to(at)
        else:
            self.close((tag,), SCOPE - {tag})


def lenient_hrefs(html: str | None, tag: str = "div", element_id: str | None = "bodyContent") -> list[str] | None:
    """Hrefs of anchors inside every ``tag`` element whose id (trimmed, ASCII case
    ignored) is ``element_id``; ``element_id=None`` matches on the tag alone.
    Returns None for a None page."""
    return None if html is None else [link.href for link in _read(html, _OpenElements(tag, element_id)).links]


def read_page(html: str, tag: str = "div", element_id: str | None = "bodyContent") -> Page:
    """Links with their text, and all text, inside the containers that :func:`lenient_hrefs` looks in.

    Scripts, styles and comments give no text, and nested containers give theirs once.
    """
    return _read(html, _OpenElements(tag, element_id, with_text=True))


def _read(html: str, elements: _OpenElements) -> Page:
    at, text_from = 0, 0
    while (at := html.find("<", at)) >= 0:
        if match := _TAG.match(html, at):
            name = ascii_lower(match[2])
        elif _TAG_START.match(html, at):
            break  # the page ends within this tag
        elif not (match := _COMMENT.match(html, at)):
            at += 1  # a plain "<"
            continue
        else:
            name = None
        if text_from < at:
            elements.text(html[text_from:at])
        at = text_from = match.end()
        if name is None:
            continue
        if match[1]:
            elements.end(name)
            continue
        text_only = name in TEXT_ONLY_ELEMENTS and elements.foreign_root() is None
        elements.start(name, match[3], closes_itself=html[at - 2] == "/" and match.end(3) < at - 1)
        if text_only:
            end = re.compile(rf"</{name}(?=[{_SPACE}/>])", re.IGNORECASE | re.ASCII).search(html, at) if name != "plaintext" else None
            at = end.start() if end else len(html)
            if text_from < at and name not in WITHOUT_TEXT:
                elements.add_text(html[text_from:at], name in WITH_REFERENCES)
            text_from = at
    if rest := html[text_from:] if at < 0 else html[text_from:at]:
        elements.text(rest)
    return elements.page


def repair_ampersands(html: str) -> str:
    """The one repair applied before strict parsing: a bare ``" & "`` becomes ``&amp;``."""
    return html.replace(" & ", "&amp;")


def strict_hrefs(html: str | None, tag: str = "div", element_id: str | None = "bodyContent") -> list[str] | None:
    """Hrefs of ``a`` elements inside containers of a well-formed XML page, or
    None when the page (after :func:`repair_ampersands`) is not well-formed.
    Element names and the id value compare ignoring ASCII case."""
    if html is None:
        return None
    want_tag = ascii_lower(tag)
    want_id = None if element_id is None else ascii_lower(element_id)
    hrefs: list[str] = []
    depth = 0  # elements open inside the outermost container, itself included

    def start(name, attrs):
        nonlocal depth
        if depth:
            depth += 1
            if ascii_lower(name) == "a" and "href" in attrs:
                hrefs.append(attrs["href"])
        elif ascii_lower(name) == want_tag and (want_id is None or ascii_lower(attrs.get("id") or "") == want_id):
            if want_id is None or "id" in attrs:
                depth = 1

    def end(name):
        nonlocal depth
        if depth:
            depth -= 1

    parser = expat.ParserCreate(encoding="UTF-8")
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    try:
        parser.Parse(repair_ampersands(html).encode("utf-8", "surrogatepass"), True)
    except (expat.ExpatError, ValueError, UnicodeError):
        return None
    return hrefs
