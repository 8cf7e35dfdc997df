"""Renders web pages as plain text the way a reader sees them.

A small tree builder supplies the end tags that HTML lets authors leave out and
drops what is not shown. Rendering then keeps the layout: blocks stand apart,
list items are marked and indented, and table cells are aligned in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate
from unicodedata import east_asian_width

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.tables import prepare, read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript iframe object audio video canvas datalist title".split())
#: Not shown inside formulas and drawings.
HIDDEN_INSIDE = {"math": {"annotation", "annotation-xml"}, "svg": set("defs desc metadata symbol clippath mask marker pattern".split())}
BLOCKS = set("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form header hgroup html legend li main menu nav ol section summary table ul caption tr td th thead tbody tfoot".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 pre".split())  # a blank line before and after
APART = {"text", "select", "textarea"}  # a space before and after
LISTS = {"ul", "ol", "menu", "dir"}
#: Open elements that a start tag ends, and the elements that keep it from reaching further out.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = (BLOCKS | SPACED | {"hr"}) - {"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}
IN_HEAD = {"head", "title", "meta", "link", "base", "script", "style", "noscript", "template"}
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
NESTED_TABLES = 100  # tables nested deeper are laid out as blocks
MOST_COLUMNS, MOST_ROWS = 1000, 65534  # that a cell can span


class Node:
    """An element. What is not shown takes no space; the text of an invisible one is left out, but parts of it can be visible again."""

    __slots__ = ("tag", "shown", "visible", "start", "children", "given")

    def __init__(self, tag: str, shown: bool = True, visible: bool = True, start: int = 1) -> None:
        self.tag, self.shown, self.visible, self.start, self.children, self.given = tag, shown, visible, start, [], {}


class TreeBuilder(HTMLParser):
    """Builds the tree of visible elements; unclosed and misnested tags never raise."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.counts = Counter()  # open elements by tag, to look only for those there are

    def _close(self, i: int) -> None:
        """End the open elements from the i-th on."""
        self.counts.subtract(node.tag for node in self.open[i:])
        del self.open[i:]

    def _end(self, tags: set[str], barriers: set[str]) -> None:
        if not any(self.counts[tag] for tag in tags):
            return None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self._close(i)
                # One start tag can end a cell and its row.
                return self._end(tags, barriers)
            if self.open[i].tag in barriers:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD and len(self.open) > 1 and self.open[1].tag == "head":
            self._close(1)  # content ends an unclosed head
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, {"td", "th", "table", "caption", "button", "object"})
        given = dict(attrs)
        inside = any(tag in parts and self.counts[outer] for outer, parts in HIDDEN_INSIDE.items())
        style = given.get("style") or ""
        shown = tag not in HIDDEN and not inside and "hidden" not in given and not _NOT_DISPLAYED.search(style)
        visibility = _VISIBILITY.findall(style)
        visible = visibility[-1].lower() == "visible" if visibility else self.open[-1].visible
        start = given.get("start") or "1"
        node = Node(tag, shown, visible, int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1)
        if tag in ("select", "option", "td", "th"):
            node.given = given
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        barriers = {"table"} if tag not in ("table", "body", "html") else set()
        for i in range(len(self.open) - 1, 0, -1) if self.counts[tag] else ():
            if self.open[i].tag == tag:
                self._close(i)
                return
            if self.open[i].tag in barriers:
                return

    def handle_data(self, data: str) -> None:
        if len(self.open) > 1 and self.open[-1].tag == "head" and data.strip():
            self._close(1)
        if self.open[-1].visible:
            self.open[-1].children.append(data)


class _Page:
    """Text under construction: lines, and how much space the next text needs before it."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.bullet = 0, False, 0, ""

    def gap(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def write(self, text: str) -> None:
        if self.breaks or not self.parts:
            if self.parts:
                self.parts.append("\n" * self.breaks)
            self.parts.append(" " * self.indent if not self.bullet else " " * (self.indent - len(self.bullet)) + self.bullet)
            self.breaks, self.bullet = 0, ""
        elif self.space:
            self.parts.append(" ")
        self.space = False
        self.parts.append(text)


def _choose(select: Node) -> None:
    """Leave only the options shown: all of a list box, else the last one selected or the first that can be."""
    options, stack = [], list(reversed(select.children))
    while stack:
        item = stack.pop()
        if isinstance(item, Node):
            if item.tag == "option":
                options.append(item)
            else:
                stack += reversed(item.children)
    size = select.given.get("size") or ""
    if "multiple" not in select.given and not (size.isdecimal() and int(size[:9]) > 1):
        chosen = [o for o in options if "selected" in o.given][-1:] or [o for o in options if "disabled" not in o.given][:1]
        options = chosen
    select.children = [part for o in options for part in (o, " ")]


def render(root: Node, depth: int = 0) -> str:
    """Text of a tree, walked without recursion except into table cells."""
    page, lists, pre = _Page(), [], 0
    stack: list[tuple[str, object]] = [("open", root)]
    while stack:
        step, item = stack.pop()
        if step == "close":
            tag = item.tag
            page.gap(2 if tag in SPACED else 1 if tag in BLOCKS else 0)
            pre -= tag == "pre"
            if tag in LISTS:
                lists.pop()
                page.gap(1 if lists else 2)
            if tag == "li" or tag in ("dd", "blockquote"):
                page.indent, page.bullet = page.indent - (4 if tag != "li" else lists[-1][2] if lists else 2), ""
            continue
        if isinstance(item, str):
            if pre:
                for n, line in enumerate(item.expandtabs(8).split("\n")):
                    if n:
                        page.breaks += 1
                    if line:
                        page.write(line)
                continue
            words = item.split()  # every run of white space is one space
            page.space = page.space or (item[:1].isspace() and not page.breaks)
            if words:
                page.write(" ".join(words))
                page.space = item[-1].isspace()
            continue
        tag = item.tag
        if not item.shown:
            continue
        if tag == "select":
            _choose(item)
        if tag == "br":
            page.breaks, page.space = page.breaks + 1, False
            continue
        if tag == "table" and depth < NESTED_TABLES:
            page.gap(2)
            for line in _table(item, depth):
                page.write(line)
                page.gap(1)
            page.gap(2)
            continue
        if tag in SPACED or tag in BLOCKS or tag == "hr":
            page.gap(2 if tag in SPACED and not page.bullet else 1)
        if tag in LISTS:
            page.gap(1 if lists else 2)
            lists.append([tag, item.start, 2])
        elif tag == "li":
            mark = f"{lists[-1][1]}. " if lists and lists[-1][0] == "ol" else "- "
            if lists:
                lists[-1][1] += 1
                lists[-1][2] = len(mark)
            page.indent, page.bullet = page.indent + len(mark), mark
        elif tag in ("dd", "blockquote"):
            page.indent += 4
        pre += tag == "pre"
        if tag in SPACED or tag in BLOCKS:
            stack.append(("close", item))
        if tag in APART and not pre:
            page.space = not page.breaks
            stack.append(("open", " "))
        if tag == "mfrac":
            parts = [c for c in item.children if isinstance(c, Node)]
            item.children = [x for n, c in enumerate(parts) for x in ["/"] * (n > 0) + (["(", c, ")"] if c.tag == "mrow" else [c])]
        stack += [("open", child) for child in reversed(item.children)]
    return "".join(page.parts)


def _width(text: str) -> int:
    return len(text) if text.isascii() else sum(2 if east_asian_width(c) in "WF" else 1 for c in text)


def _span(cell: Node, name: str, most: int) -> int:
    """Columns or rows that a cell covers; 0 rows mean all that follow in its part of the table."""
    given = (cell.given.get(name) or "").strip()
    number = int(given[:9]) if given.isdecimal() and given.isascii() else 1
    return min(number, most) or (most if name == "rowspan" else 1)


def _table(table: Node, depth: int) -> list[str]:
    """Lines of a table with its cells in columns two spaces apart; captions and stray text come first.

    A cell that covers several columns or rows keeps them free for the cells around it.
    """
    rows: list[list[tuple[int, int, list[str]]]] = []  # column, columns covered and lines of each cell
    first, taken, stack = [], {}, list(reversed(table.children))
    while stack:
        item = stack.pop()
        if item is None:  # cells don't reach beyond their part of the table
            taken = {}
        elif isinstance(item, str):
            first += [" ".join(item.split())] * bool(item.strip())
        elif item.shown and item.tag in ("thead", "tbody", "tfoot"):
            stack += [None, *reversed(item.children), None]
        elif item.shown and item.tag == "tr":
            cells = [c for c in item.children if isinstance(c, Node) and c.shown and c.tag in ("td", "th")]
            known = set(map(id, cells))
            other = [c for c in item.children if id(c) not in known and (not isinstance(c, str) or c.strip())]
            row, column, below = [], 0, {c: n - 1 for c, n in taken.items() if n > 1}
            for cell in [*cells, *([_wrapped(other)] if other else [])]:
                while column in taken:
                    column += 1
                width, height = _span(cell, "colspan", MOST_COLUMNS), _span(cell, "rowspan", MOST_ROWS)
                row.append((column, width, render(cell, depth + 1).split("\n")))
                if height > 1:
                    below |= dict.fromkeys(range(column, column + width), height - 1)
                column += width
            rows.append(row)
            taken = below
        elif item.shown:
            first += render(_wrapped([item]), depth + 1).split("\n")
    widths = [0] * max((column + width for row in rows for column, width, _ in row), default=0)
    for column, width, lines in sorted((cell for row in rows for cell in row), key=lambda cell: cell[1]):
        # What a wide cell needs beyond the columns it covers goes to the last of them.
        short = max(map(_width, lines)) - sum(widths[column : column + width]) - 2 * (width - 1)
        widths[column + width - 1] += max(0, short)
    starts = [0, *accumulate(width + 2 for width in widths)]
    for row in rows:
        for n in range(max((len(lines) for _, _, lines in row), default=0)):
            text, end = "", 0
            for column, _, lines in row:
                if n < len(lines) and lines[n]:
                    text += " " * (starts[column] - end) + lines[n]
                    end = starts[column] + _width(lines[n])
            first.append(text.rstrip())
    return [line for line in first if line]


def _wrapped(children: list) -> Node:
    node = Node("div")
    node.children = children
    return node


def page_text(html: str) -> str:
    """Visible text of a page; also of fragments and broken markup."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root)


def visible_text(html: Column) -> Column:
    """Visible text of each page; null and empty pages have empty text."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([page_text(h) for h in batch], dtype=object)

    return F.pandas_udf(texts, "string")(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's visible text."""
    prepare(spark)
    return read_table(spark, folder, "pages").select("page_id", "url", visible_text(F.col("html")).alias("text"))
