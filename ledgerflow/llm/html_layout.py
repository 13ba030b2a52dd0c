"""Visible text of web pages, laid out roughly as a browser shows it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import escape, unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("audio canvas datalist head iframe noembed noframes object script style template title video".split())
UNSEEN_IN = {"desc": "svg", "metadata": "svg", "annotation": "math", "annotation-xml": "math"}
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
SPACED = frozenset("blockquote dl fieldset figure form h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
BLOCKS = SPACED | frozenset("address article aside body center dd details dialog dir div dt figcaption footer header "
                            "hgroup hr html legend li main menu nav option section summary tr caption".split())
# An opening tag closes the open elements on its left-hand list, up to the nearest one on the right-hand list.
IMPLIED_END = {
    "li": ("li", "ul ol menu dir"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tr": ("tr caption colgroup", "table"),
    "tbody": ("tbody thead tfoot caption colgroup", "table"), "thead": ("tbody thead tfoot caption colgroup", "table"),
    "tfoot": ("tbody thead tfoot caption colgroup", "table"), "option": ("option", "select datalist optgroup"),
    "optgroup": ("optgroup option", "select"), "body": ("head", "html"),
}
IMPLIED_END = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in IMPLIED_END.items()}
TABLE_PARTS = frozenset("caption col colgroup tbody td tfoot th thead tr".split())
CLOSES_P = BLOCKS - frozenset("body html tr caption option legend summary".split())
SCOPES = frozenset("table td th caption button object template html".split())
WIDEST = 60

MARKUP = r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)(%s)>|[^<]+|<"
TOKEN = re.compile(MARKUP % r"""(?:[^>"']|"[^"]*"|'[^']*')*+""", re.S)
# For pages with a tag that doesn't end, or only within quotes: every tag ends at the next ">".
PLAIN_TOKEN = re.compile(MARKUP % "[^>]*+", re.S)
TAG = re.compile("</?[a-zA-Z]")
ATTRIBUTE = re.compile(r"([^\s/=][^\s/=]*+)(?:\s*+=\s*+(\"[^\"]*\"|'[^']*'|\S*))?")
HIDING_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))(?![\w-])", re.I)


def parsed(attributes: str) -> dict[str, str]:
    """Values by lower-case name, without quotes; the first counts if a name is repeated."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), unescape(value[1:-1] if value[:1] in ("'", '"') and value[-1] == value[0] else value))
    return found


def hides(attributes: dict[str, str]) -> bool:
    return attributes.get("hidden", "until-found").lower() != "until-found" or bool(HIDING_STYLE.search(attributes.get("style", "")))


class Flow:
    """Text of one page or table cell: lines, with pending space, blank line and list marker."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = self.blank = False
        self.indent = self.marker = ""

    def write(self, text: str, keep: bool) -> None:
        if keep:
            for i, part in enumerate(text.split("\n")):
                if i:
                    self.lines.append("".join(self.line))
                    self.line = []
                if part:
                    self._begin()
                    self.line.append(part)
            return
        words = text.split()
        if words:
            if not self.line:
                self._begin()
            elif self.space or text[0].isspace():
                self.line.append(" ")
            self.line.append(" ".join(words))
            self.space = text[-1].isspace()
        elif text:
            self.space = True

    def _begin(self) -> None:
        if self.line:
            return
        if self.blank and self.lines:
            self.lines.append("")
        self.line = [self.indent + self.marker] if self.indent or self.marker else []
        self.blank, self.marker = False, ""

    def end_line(self, blank: bool = False) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip())
            self.line = []
        self.space = False
        self.blank |= blank

    def result(self) -> list[str]:
        self.end_line()
        return self.lines


class Element:
    __slots__ = ("tag", "hidden", "flow", "rows", "number", "span")

    def __init__(self, tag: str, hidden: bool):
        self.tag, self.hidden = tag, hidden
        self.flow: Flow | None = None  # of the text around a table cell
        self.rows: list[list[list[str]]] = []
        self.number = 0
        self.span = 1


def _aligned(rows: list[list[list[str]]]) -> Iterator[str]:
    """Table rows as lines; columns start below each other unless a cell is wider than WIDEST."""
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row[:-1]):
            widths[i] = max(widths.get(i, 0), min(WIDEST, max(map(len, cell), default=0)))
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            yield "  ".join((cell[k] if k < len(cell) else "").ljust(widths.get(i, 0) if i < len(row) - 1 else 0)
                            for i, cell in enumerate(row)).rstrip()


class Page:
    """Tree builder: holds the open elements and writes text as elements open and close."""

    def __init__(self):
        self.open: list[Element] = [Element("html", False)]
        self.flow = Flow()
        self.count: Counter[str] = Counter()  # open elements by tag

    def _close_top(self) -> None:
        e = self.open.pop()
        self.count[e.tag] -= 1
        if e.flow is not None:  # a table cell
            cell, self.flow = self.flow.result(), e.flow
            table = next((t for t in reversed(self.open) if t.tag == "table"), None)
            if table and not e.hidden:
                if not table.rows:
                    table.rows.append([])
                table.rows[-1] += [cell, *[[]] * (e.span - 1)]
        elif e.hidden:
            return
        elif e.tag == "table":
            self.flow.end_line(True)
            for line in _aligned(e.rows):
                self.flow.write(line, True)
                self.flow.end_line()
            self.flow.blank = True
        elif e.tag in BLOCKS or e.tag == "text" and self.count["svg"]:
            self.flow.end_line(e.tag in SPACED)
            if e.tag in ("ul", "ol"):
                self.flow.indent = self.flow.indent[2:]

    def _close_until(self, tags: frozenset[str], stop: frozenset[str]) -> None:
        """Close the outermost open element with one of ``tags`` above the nearest one of ``stop``."""
        if not any(self.count[t] for t in tags):
            return
        found = 0
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in stop:
                break
            if self.open[i].tag in tags:
                found = i
        while found and len(self.open) > found:
            self._close_top()

    def foreign(self) -> bool:
        """Whether an svg or math element is open, in which ``<x/>`` has no content."""
        return self.count["svg"] + self.count["math"] > 0

    def _stray(self, tag: str) -> bool:
        """Browsers pass over the tags of table parts outside a table and show what is in them; here it gets its own line."""
        if tag not in TABLE_PARTS or self.count["table"]:
            return False
        if not self.open[-1].hidden:
            self.flow.end_line()
        return True

    def start(self, tag: str, source: str) -> None:
        if self._stray(tag):
            return
        if tag in IMPLIED_END:
            self._close_until(*IMPLIED_END[tag])
        if tag in CLOSES_P:
            self._close_until(frozenset(("p",)), SCOPES)
        attributes = parsed(source) if source else {}
        hidden = self.open[-1].hidden or tag in UNSEEN or hides(attributes) or tag in UNSEEN_IN and self.count[UNSEEN_IN[tag]] > 0
        if not hidden:
            if tag == "br":
                self.flow.end_line() if self.flow.line else self.flow.lines.append("")
            elif tag in BLOCKS or tag == "text" and self.count["svg"]:
                self.flow.end_line(tag in SPACED)
        if tag in VOID or source.endswith("/") and (tag in ("svg", "math") or self.foreign()):
            return
        e = Element(tag, hidden)
        if tag == "li" and not hidden:
            parent = next((p for p in reversed(self.open) if p.tag in ("ul", "ol")), None)
            if parent:
                parent.number += 1
            self.flow.marker = f"{parent.number}. " if parent and parent.tag == "ol" else "- "
        elif tag in ("ul", "ol") and not hidden:
            e.number = 0
            self.flow.indent += "  " if self.count["li"] else ""
        elif tag == "tr" and not hidden:
            table = next((t for t in reversed(self.open) if t.tag == "table"), None)
            if table:
                table.rows.append([])
        elif tag in ("td", "th"):
            e.flow, self.flow = self.flow, Flow()
            span = re.match(r"\s*(\d{1,3})", attributes.get("colspan", ""))
            e.span = max(1, int(span[1])) if span else 1
        self.count[tag] += 1
        self.open.append(e)

    def end(self, tag: str) -> None:
        if self._stray(tag) or not self.count[tag]:
            return
        stop = frozenset() if tag in SCOPES else SCOPES - {"html"}
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                while len(self.open) > i:
                    self._close_top()
                return
            if self.open[i].tag in stop:
                return

    def text(self, text: str) -> None:
        if not self.open[-1].hidden:
            self.flow.write(unescape(text) if "&" in text else text, self.count["pre"] + self.count["textarea"] > 0)

    def finish(self) -> str:
        while len(self.open) > 1:
            self._close_top()
        return "\n".join(self.flow.result()).strip("\n")


def visible_text(html: str | None) -> str | None:
    """All text of a page that a browser would show. Never fails; broken markup is read as browsers do, in outline.

    From the first tag without an end on, quotes no longer hide a ">"; after the last ">" all is text.
    """
    if html is None:
        return None
    page, at, size = Page(), 0, len(html)
    lower, kind, last_end = None, TOKEN, html.rfind(">")
    while at < size:
        if at > last_end and TAG.match(html, at):
            page.text(html[at:])
            break
        token = kind.match(html, at)
        if kind is TOKEN and token[0] == "<" and TAG.match(html, at):
            kind = PLAIN_TOKEN
            continue
        at = token.end()
        tag = token[2]
        if tag is None:
            if token[0].startswith("<![CDATA[") and page.foreign():
                close = html.find("]]>", token.start())
                close = size if close < 0 else close
                page.text(escape(html[token.start() + 9:close]))
                at = close + 3
            elif not token[0].startswith(("<!", "<?")):
                page.text(token[0])
            continue
        tag = tag.lower()
        if token[1]:
            page.end(tag)
            continue
        page.start(tag, token[3])
        if tag in RAW and not (token[3].endswith("/") and page.foreign()):  # its content holds no markup
            lower = lower or html.translate(ASCII_LOWER)
            close = lower.find("</" + tag, at)
            close = size if close < 0 else close
            page.text(html[at:close])
            at = close
    return page.finish()


ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = pa.array([visible_text(x.as_py()) for x in part.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), texts], ["id", "text"])


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``id`` and ``text`` of every page.

    Blocks are on lines of their own, with a blank line around paragraphs,
    headings, lists and tables.  List items have a dash or their number.  Table
    cells stand in columns.  Formulas give their characters in order, drawings
    their texts line by line.  Scripts, styles, comments, the head, and elements
    hidden by attribute or inline style are left out; nothing else is.

    Null html gives null text, an empty page an empty text.  Repeated rows and
    null keys are kept; other columns are not read.
    """
    kind = dict(pages.dtypes)[key]
    return pages.select(F.col(key).alias("id"), F.col(html).alias("html")).mapInArrow(_extract, f"id {kind}, text string")
