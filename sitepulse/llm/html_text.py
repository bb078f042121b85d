"""Visible text of web pages, laid out as a browser without graphics would.

A tree builder adds the end tags that HTML lets authors leave out and keeps the
open elements on a stack. Text that the page's own styles hide on a wide screen
is left out. Blocks start on new lines, paragraphs and headings stand between
blank lines, list items are marked and indented, and table cells are padded so
that columns line up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript noframes iframe object title datalist audio video canvas "
                   "annotation annotation-xml".split())
DRAWINGS = frozenset(("svg", "math"))
# Parts of a drawing that are not drawn where they stand.
UNDRAWN = frozenset("defs desc metadata symbol clippath mask marker pattern".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
BLOCKS = SPACED | frozenset("html body div section article aside header footer nav main address form fieldset li dt dd "
                            "tr caption figcaption details summary hr legend center hgroup menu search dialog".split())
# These start on new lines as well, but may stand in a paragraph.
LINES = BLOCKS | frozenset("option optgroup textarea text foreignobject".split())
CELLS = frozenset(("td", "th"))
# An opening tag ends these open elements, up to the nearest of the limits.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"td", "th", "tr"}, {"table"}),
    "tbody": ({"td", "th", "tr", "tbody", "thead", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"td", "th", "tr", "tbody", "thead", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
}
_BLANKS = str.maketrans("\t\n\r\f", "    ")
_WHITE = re.compile("  +")
# Width in pixels of the screen that pages are laid out for.
SCREEN = 1280
UNSEEN = frozenset(("none", "hidden", "collapse"))
_UNREAD = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_STYLE_PART = re.compile(r"""((?:[^{};"']++|"[^"]*+"|'[^']*+'|["'])*+)([{};]|\Z)""")
_DECLARATION = re.compile(r"\s*(display|visibility)\s*:\s*([a-z-]+)[^!]*(!\s*important)?", re.IGNORECASE)
_WIDTH = re.compile(r"\(\s*(?:(min|max)-width\s*:|width\s*([<>])=?)\s*([\d.]+)(px|r?em)\s*\)")
_NAME = re.compile(r"[.#]?(?:[\w-]|\\.)+")
_COMPOUND = re.compile(r"\*?(?:[.#]?(?:[\w-]|\\.)+)*+")
# A comment, a tag with quoted attributes, or what else browsers skip as one.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>"""
                  r"""|<[!?/][^>]*+>""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
# Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noframes iframe".split())


def on_screen(media: str) -> bool:
    """Whether a media query holds on a wide screen. Conditions on anything but the width do not."""
    for query in media.lower().split(","):
        kind, *conditions = (x.strip() for x in re.split(r"\band\b", query.replace("only ", "")))
        if kind.startswith("("):
            kind, conditions = "all", [kind, *conditions]
        widths = [_WIDTH.fullmatch(x) for x in conditions]
        if kind in ("", "all", "screen", "not print") and all(widths):
            limits = [(w[1] == "min" or w[2] == ">", float(w[3]) * (1 if w[4] == "px" else 16)) for w in widths]
            if all(n <= SCREEN if least else n >= SCREEN for least, n in limits):
                return True
    return False


def attributes_of(rest: str) -> dict[str, str]:
    """The attributes that follow a tag's name."""
    return {a.lower(): unescape(v.strip("\"'")) for a, v in _ATTRIBUTE.findall(rest)} if rest.strip(" /") else {}


class Styles:
    """The rules of a page that show or hide elements."""

    def __init__(self) -> None:
        self.rules: dict[str, list[tuple]] = {}  # by a name that the element must have
        self.count = 0

    def read(self, sheet: str) -> None:
        """Add the rules of a style sheet that apply to a wide screen."""
        blocks = [(True, "")]  # of open blocks: whether they apply, and to which selectors
        for text, mark in _STYLE_PART.findall(_UNREAD.sub(" ", sheet)):
            (applies, selectors), text = blocks[-1], text.strip()
            if mark != "{":
                if applies and selectors and (found := _DECLARATION.match(text)):
                    self.add(selectors, found[1].lower(), found[2].lower(), bool(found[3]))
                if mark == "}" and len(blocks) > 1:
                    blocks.pop()
            elif text.lower().startswith("@media"):
                blocks.append((applies and on_screen(text[6:]), selectors))
            elif text.startswith("@"):
                blocks.append((applies and text.lower().startswith(("@supports", "@layer")), selectors))
            else:
                blocks.append((applies and not selectors, text))

    def add(self, selectors: str, kind: str, value: str, important: bool) -> None:
        for selector in selectors.split(","):
            parts = selector.replace(">", " > ").split()
            steps = [p for p in parts if p != ">"]
            # Scripts change the classes of outer elements, so only its own names hide an element.
            if not steps or not all(map(_COMPOUND.fullmatch, steps)) or (len(steps) > 1 and value in UNSEEN):
                continue
            names = [frozenset(n.replace("\\", "") if n[0] in ".#" else n.lower() for n in _NAME.findall(p)) for p in steps]
            direct = [b == ">" for a, b in zip(parts, [*parts[1:], ""], strict=True) if a != ">"]
            every = [n[0] for step in names for n in step]
            ids, classes = every.count("#"), every.count(".")
            self.count += 1
            self.rules.setdefault(max(names[-1], default="*"), []).append(
                ((important, False, ids, classes, len(every) - ids - classes, self.count),
                 names[-1], list(zip(names, direct, strict=True))[-2::-1], kind, value))

    def of(self, names: set[str], outer: list[tuple], attributes: dict[str, str]) -> dict[str, str]:
        """The display and visibility that are set for an element; the strongest rule wins."""
        found = [((False, False, -1), "display", "none")] if "hidden" in attributes else []
        for name in self.rules.keys() & names:
            found += [(rank, kind, value) for rank, own, around, kind, value in self.rules[name]
                      if own <= names and (not around or self.inside(around, outer))]
        for part in attributes.get("style", "").split(";"):
            if declaration := _DECLARATION.match(part):
                found.append(((bool(declaration[3]), True), declaration[1].lower(), declaration[2].lower()))
        return {kind: value for _, kind, value in sorted(found, key=itemgetter(0))}

    @staticmethod
    def inside(around: list[tuple[frozenset[str], bool]], outer: list[tuple]) -> bool:
        """Whether the open elements have the names that a selector asks of them, innermost first."""
        at = len(outer)
        for names, direct in around:
            at -= 1
            while at >= 0 and not names <= outer[at][2]:
                at = -1 if direct else at - 1
            if at < 0:
                return False
        return True


class Flow:
    """Lines of text that grow downwards."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = self.gap = False

    def words(self, text: str, lead: str) -> None:
        """Add running text, in which any white space is one space."""
        parts = text.translate(_BLANKS) if "\n" in text or "\t" in text or "\r" in text or "\f" in text else text
        if "  " in parts:
            parts = _WHITE.sub(" ", parts)
        self.space |= parts.startswith(" ")
        if parts := parts.strip(" "):
            self.begin(lead)
            if self.space and self.line[-1]:
                self.line.append(" ")
            self.line.append(parts)
            self.space = text[-1] in " \t\n\r\f"

    def begin(self, lead: str) -> None:
        if not self.line:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap, self.space, self.line = False, False, [lead, ""]

    def end(self, gap: bool = False) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip())
            self.line = []
        self.gap |= gap
        self.space = False


class Page:
    """Lays out one page; feed it the source, then read ``text()``."""

    def __init__(self, styles: Styles | None = None) -> None:
        # Tag, whether it takes its content away, its names, and whether text around it is invisible.
        self.open: list[tuple[str, bool, set[str], bool]] = []
        self.hidden = self.pre = self.drawings = 0
        self.invisible = False
        self.flows = [Flow()]
        self.lists: list[list] = []  # of open lists: next number or None, mark still to be written
        self.tables: list[list[list[str]]] = []
        self.reads, self.styles = styles is None, styles or Styles()
        self.begun = self.late = False  # whether there are elements, and rules that follow them

    def feed(self, source: str) -> None:
        """Read a whole page, and end what it leaves open."""
        at = 0
        while tag := _TAG.search(source, at):
            if tag.start() > at:
                self.text_run(source[at:tag.start()])
            at = tag.end()
            name = (tag[2] or tag[5] or "").lower()
            if name and (tag[1] or tag[4]):
                self.end_tag(name)
            elif name:
                rest = tag[3] or tag[6] or ""
                self.start_tag(name, rest)
                if name in RAW and not (self.drawings and rest.endswith("/")):
                    end = re.compile(f"</{name}", re.IGNORECASE).search(source, at)
                    stop = end.start() if end else len(source)
                    if name == "style" and self.reads:
                        self.style_rules(source[at:stop], attributes_of(rest).get("media", ""))
                    elif name == "textarea":
                        self.pre += 1
                        self.text_run(source[at:stop].removeprefix("\n"))
                        self.pre -= 1
                    at = stop
        if at < len(source):
            self.text_run(source[at:])
        while self.open:
            self.leave(*self.open.pop())
        self.flows[0].end()

    def style_rules(self, sheet: str, media: str) -> None:
        if on_screen(media) and not any(e[0] in ("noscript", "template") for e in self.open):
            before = self.styles.count
            self.styles.read(sheet)
            self.late |= self.begun and self.styles.count > before

    def start_tag(self, tag: str, rest: str) -> None:
        attributes = attributes_of(rest)
        if self.drawings and tag in BLOCKS:  # a drawing holds no blocks but in some of its parts
            self.end_elements(DRAWINGS, {"foreignobject", "desc", "mtext", "annotation-xml"})
        if tag in BLOCKS:  # a paragraph holds no blocks
            self.end_elements({"p"}, {"td", "th", "table", "button", "div", "li"} if tag != "p" else {"td", "th", "table", "button"})
        if tag in BLOCKS and tag not in ("html", "head", "body") and self.open and self.open[-1][0] == "head":
            self.end_elements({"head"}, set())
        if tag in IMPLIED:
            self.end_elements(*IMPLIED[tag])
        if tag in VOID:
            if not self.hidden and tag in ("br", "hr"):
                if tag == "br" and not self.flows[-1].line:
                    self.flows[-1].begin("")
                self.flows[-1].end()
            return
        if rest.endswith("/") and (self.drawings or tag in DRAWINGS):
            return
        names = {"*", tag}
        if attributes:
            names |= {f"#{attributes.get('id')}", *(f".{c}" for c in attributes.get("class", "").split())}
        style = self.styles.of(names, self.open, attributes) if attributes or self.styles.rules else {}
        hides = tag in HIDDEN or bool(self.drawings and tag in UNDRAWN) or style.get("display") == "none"
        self.begun |= tag not in HIDDEN and tag != "html"
        self.open.append((tag, hides, names, self.invisible))
        self.hidden += hides
        self.drawings += tag in DRAWINGS
        if (visibility := style.get("visibility", "inherit")) not in ("inherit", "unset"):
            self.invisible = visibility in UNSEEN
        if self.hidden:
            return
        if tag in LINES:
            self.flows[-1].end(tag in SPACED and not (tag in ("ul", "ol") and self.lists))
        if tag in ("ul", "ol", "menu"):
            start = attributes.get("start", "")
            self.lists.append([int(start) if start.isdecimal() else 1, False] if tag == "ol" else [None, False])
        elif tag == "li" and self.lists:
            self.lists[-1][1] = True
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in CELLS and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(Flow())
        self.pre += tag == "pre"

    def end_tag(self, tag: str) -> None:
        if tag == "p" and not any(e[0] == "p" for e in self.open):
            if not self.hidden:
                self.flows[-1].end(True)
            return
        self.end_elements({tag}, set() if tag in ("table", "body", "html") else {"table"})

    def end_elements(self, tags: set[str], limits: set[str]) -> None:
        """End the outermost of ``tags`` that is open above ``limits``, and all in it."""
        at = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                at = i
                if len(tags) == 1:
                    break
            elif self.open[i][0] in limits:
                break
        while at is not None and len(self.open) > at:
            self.leave(*self.open.pop())

    def leave(self, tag: str, hides: bool, _names: set[str], invisible: bool) -> None:
        self.invisible = invisible
        self.drawings -= tag in DRAWINGS
        if self.hidden:
            self.hidden -= hides
            return
        flow = self.flows[-1]
        if tag in CELLS and self.tables and len(self.flows) > 1:
            flow.end()
            self.flows.pop()
            self.tables[-1][-1].append("\n".join(flow.lines))
            return
        if tag in LINES:
            flow.end(tag in SPACED and not (tag in ("ul", "ol") and len(self.lists) > 1))
        if tag in ("ul", "ol", "menu") and self.lists:
            self.lists.pop()
        elif tag == "table" and self.tables:
            flow.gap = True
            for line in aligned(self.tables.pop()):
                flow.begin(self.lead())
                flow.line.append(line)
                flow.end()
            flow.gap = True
        self.pre -= tag == "pre"

    def lead(self) -> str:
        """Indentation and list mark of the line that begins now."""
        if not self.lists:
            return ""
        number, marked = self.lists[-1]
        if not marked:
            return "  " * len(self.lists)
        self.lists[-1][1] = False
        if number is not None:
            self.lists[-1][0] += 1
        return "  " * (len(self.lists) - 1) + ("- " if number is None else f"{number}. ")

    def text_run(self, data: str) -> None:
        if self.hidden or self.invisible:
            return
        flow, data = self.flows[-1], unescape(data) if "&" in data else data
        if self.pre:
            for i, line in enumerate(data.split("\n")):
                if i:
                    flow.begin("")
                    flow.end()
                if line:
                    flow.begin("")
                    flow.line.append(line)
        elif flow.line or not data.isspace():
            lead = "" if flow.line else self.lead()
            flow.words(data, lead)

    def text(self) -> str:
        return "\n".join(self.flows[0].lines).strip("\n")


def aligned(rows: list[list[str]]) -> Iterator[str]:
    """Lines of a table whose columns line up; a cell may have several lines."""
    rows = [[cell.split("\n") for cell in row] for row in rows if any(row)]
    widths = [max(len(line) for row in rows if i < len(row) for line in row[i])
              for i in range(max(map(len, rows), default=0))]
    for row in rows:
        for k in range(max(map(len, row))):
            yield "  ".join((cell[k] if k < len(cell) else "").ljust(width)
                            for cell, width in zip(row, widths, strict=False)).rstrip()


def page_text(html: str | None) -> str:
    """The visible text of one page; empty for null."""
    page = Page()
    page.feed(html or "")
    if page.late:  # rules also apply to the elements before them
        page = Page(page.styles)
        page.feed(html or "")
    return page.text()


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [page_text(x.as_py()) for x in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Visible text of every page.

    pages: ``page_id``, ``url``, ``html``; other columns are ignored. Returns a row
    per row: ``page_id``, ``url``, ``text``. Null and empty pages, and pages that
    show nothing, have empty text. Broken markup never fails: unknown end tags
    are ignored and open elements end with the page."""
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        _rendered, "page_id bigint, url string, text string")
