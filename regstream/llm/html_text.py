"""Visible text of web pages, laid out as a reader sees it.

A small tree builder opens and closes the tags that authors leave out and applies
the visibility rules; each element is laid out when it closes, from what its
children became: blocks on lines of their own, list items with their marks, table
cells in aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

from regstream.llm.common import carried, with_doc

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "form",
                   "fieldset", "address", "details", "summary", "figcaption", "li", "dt", "dd", "tr", "td", "th",
                   "thead", "tbody", "tfoot", "caption", "hr", "option", "select"}
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "datalist", "iframe", "object", "svg"}
IN_HEAD = {"title", "meta", "link", "script", "style", "base", "template", "noscript"}
#: Open elements that a start tag ends, and those behind which it does not look for them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"},
        "th": {"td", "th"}, "tr": {"tr"}} | dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot", "tr"})
SCOPES = {"ul", "ol", "dl", "table", "select"}
#: Elements whose content belongs to them and not to a row or table around them.
HOLDERS = SCOPES - {"table"} | {"td", "th", "caption"}
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
#: Stand-ins that keep the blanks and line ends of preformatted text from being joined.
BLANK, BREAK = "\x01", "\x02"
#: Columns are padded to at most this many characters, so one long cell widens no other row.
WIDEST = 40


#: Lines of a table cell, and how many columns and rows it spans.
Cell = tuple[list[str], int, int]


def spanned(value: str | None, most: int) -> int:
    """Columns or rows that an attribute asks for; one where it is no number."""
    digits = re.match(r"\s*([0-9]{1,6})", value or "")
    return min(max(int(digits[1]), 1), most) if digits else 1


class Element:
    __slots__ = ("tag", "hidden", "literal", "within", "inline", "lines", "gap", "cells", "rows", "items", "span")

    def __init__(self, tag: str, parent: Element | None, attrs: dict):
        self.tag = tag
        self.hidden = (tag in HIDDEN or "hidden" in attrs or bool(UNSEEN.search(attrs.get("style") or ""))
                       or parent is not None and parent.hidden)
        self.literal = tag in ("pre", "textarea") or parent is not None and parent.literal
        # The row or table that cells and rows in this element belong to.
        self.within = tag if tag in ("tr", "table") else "" if tag in HOLDERS or parent is None else parent.within
        self.inline: list[str] = []
        self.lines: list[str] = []
        self.gap = False  # whether the last block wants a blank line behind it
        self.cells: list[Cell] = []
        self.rows: list[list[Cell]] = []
        self.items = 0
        self.span = (1, 1)
        if attrs and tag in ("td", "th"):
            self.span = (spanned(attrs.get("colspan"), 1000), spanned(attrs.get("rowspan"), 65534))

    def flush(self) -> None:
        """End the running line of text."""
        text = SPACE.sub(" ", "".join(self.inline))
        self.inline = []
        if text.strip(" "):
            lines = [x.strip(" ").replace(BLANK, " ").rstrip() for x in text.split(BREAK)]
            while lines and not lines[0]:
                del lines[0]
            while lines and not lines[-1]:
                del lines[-1]
            self.add(lines, False)

    def add(self, lines: list[str], spaced: bool) -> None:
        if lines:
            if self.lines and (spaced or self.gap):
                self.lines.append("")
            self.lines += lines
            self.gap = spaced


class Layout(HTMLParser):
    """Builds and lays out one page; ``text()`` ends it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [Element("", None, {})]
        self.opened: Counter[str] = Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Declarations in square brackets are comments, as in browsers."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end("head", ())
        if tag in BLOCKS:
            self.end("p", SCOPES | {"td", "th", "li"})
        for ended in ENDS.get(tag, ()):
            self.end(ended, SCOPES)
        if tag in ("td", "th") and self.stack[-1].within != "tr":
            self.open("tr", {})
        top = self.stack[-1]
        if tag == "br":
            top.inline.append(BREAK)
        elif tag == "hr":
            top.flush()
        elif tag not in VOID:
            if tag in BLOCKS:
                top.flush()
            self.open(tag, dict(attrs))

    def open(self, tag: str, attrs: dict) -> None:
        self.stack.append(Element(tag, self.stack[-1], attrs))
        self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.end(tag, () if tag in SCOPES else SCOPES - {tag})

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and data.strip():
            self.end("head", ())
        top = self.stack[-1]
        if not top.hidden:
            data = data.replace(BLANK, "").replace(BREAK, "")
            top.inline.append(data.replace(" ", BLANK).replace("\n", BREAK) if top.literal else data)

    def end(self, tag: str, scopes) -> None:
        """End the innermost open ``tag`` and all inside it, unless a scope hides it."""
        if not self.opened[tag]:
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                while len(self.stack) > depth:
                    self.end_element()
                return
            if self.stack[depth].tag in scopes:
                return

    def end_element(self) -> None:
        element, parent = self.stack.pop(), self.stack[-1]
        tag = element.tag
        self.opened[tag] -= 1
        if element.hidden:
            return
        if tag in ("td", "th"):
            element.flush()
            parent.cells.append((element.lines, *element.span))
            return
        if tag == "tr":
            if element.cells:
                parent.rows.append(element.cells)
        elif tag in ("thead", "tbody", "tfoot") or element.within and tag != "table":
            parent.cells += element.cells
            parent.rows += element.rows
            element.rows = []
        if tag not in BLOCKS and not element.lines and not element.rows:
            parent.inline += element.inline
            return
        element.flush()
        # Text of a row or table outside its cells stands before the table.
        lines = element.lines + aligned(element.rows)
        if tag == "li" and lines:
            parent.items += 1
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            lines = [mark + lines[0], *(" " * len(mark) + x if x else x for x in lines[1:])]
        parent.flush()
        # A list inside an item follows its text directly.
        parent.add(lines, tag in SPACED and not (tag in ("ul", "ol") and parent.tag == "li"))

    def text(self) -> str:
        """Lay out what is still open and return the page."""
        self.close()  # the parser's own, for text that it still holds
        while len(self.stack) > 1:
            self.end_element()
        root = self.stack[0]
        root.flush()
        return "\n".join(root.lines + aligned(root.rows))


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """Each row's cells as (first column, column behind, lines), past the cells that reach down into it."""
    grid, until = [], {}  # until: first row in which a column is free again
    for at, row in enumerate(rows):
        column, cells = 0, []
        for lines, columns, down in row:
            while until.get(column, 0) > at:
                column += 1
            cells.append((column, column + columns, lines))
            if down > 1:
                until.update(dict.fromkeys(range(column, column + columns), at + down))
            column += columns
        grid.append(cells)
    return grid


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Table rows as lines, every column as wide as its widest cell up to a limit."""
    if all(columns == down == 1 for row in rows for _, columns, down in row):
        widths = [max((len(x) for lines, *_ in column for x in lines if len(x) <= WIDEST), default=0)
                  for column in zip_longest(*rows, fillvalue=([],))]
        return ["  ".join(x.ljust(w) for x, w in zip(line, widths)).rstrip()
                for row in rows for line in zip_longest(*(lines for lines, *_ in row), fillvalue="")]
    grid = placed(rows)
    # Columns in which no cell begins take no room.
    widths = {column: 0 for column in sorted({first for cells in grid for first, _, _ in cells})}
    numbers = list(widths)
    sizes = {(bisect_left(numbers, first), bisect_left(numbers, behind)): 0 for cells in grid for first, behind, _ in cells}
    for cells in grid:
        for first, behind, lines in cells:
            span = bisect_left(numbers, first), bisect_left(numbers, behind)
            sizes[span] = max(sizes[span], *(len(x) for x in lines if len(x) <= WIDEST), 0) if lines else sizes[span]
    # Narrow cells set the widths; one over several columns widens the last of them if it must.
    for (first, behind), size in sorted(sizes.items(), key=lambda s: (s[0][1] - s[0][0], s[0])):
        inside = numbers[first:behind]
        widths[inside[-1]] += max(0, size - sum(widths[c] for c in inside) - 2 * (len(inside) - 1))
    starts = dict(zip(numbers, accumulate((widths[c] + 2 for c in numbers), initial=0)))
    found = []
    for cells in grid:
        for line in range(max((len(lines) for _, _, lines in cells), default=0)):
            text = ""
            for first, _, lines in cells:
                if line < len(lines) and lines[line]:
                    text = (text + "  " if text else "").ljust(starts[first]) + lines[line]
            found.append(text.rstrip())
    return found


def visible_text(html: str) -> str:
    page = Layout()
    page.feed(html)
    return page.text()


def extract_text(pages: DataFrame, carry: list[str], html_col: str = "html") -> DataFrame:
    """Lay out every page; one row per input row: ``doc`` (the carried columns) and ``text``.

    A null page has null text, an empty one or one without visible text an empty
    string; broken markup is read as far as a browser would; repeated rows are laid
    out each; an empty table gives no rows.
    """
    rows = pages.select(carried(pages, carry), pages[html_col].cast("string").alias("html"))
    schema = with_doc(rows, "text string")

    def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if h is None else visible_text(h) for h in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(texts, pa.string())], schema.names)

    return rows.mapInArrow(laid_out, schema)
