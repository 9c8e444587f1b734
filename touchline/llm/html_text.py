"""Extract visible text from web pages, preserving paragraphs, lists and table alignment."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from touchline.llm.frames import column, limit_arrow_batches
from touchline.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)

# Default browser rendering: hidden, surrounded by blank lines, on separate lines, or with whitespace preserved.
_HIDDEN_TAGS = frozenset(
    "script style title template noscript noembed noframes iframe object audio video canvas datalist rp "
    "defs desc metadata annotation".split()
)
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"p", "pre", "xmp", "blockquote", "dl", "figure", "table", "hr"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"tr", "caption", "option", "textarea"}
_PREFORMATTED_TAGS = frozenset({"pre", "xmp", "textarea"})

_INDENT = "  "
_CELL_GAP = 2
# A wider cell overflows its column. Otherwise one long cell would pad every row of its table.
_MAX_COLUMN_WIDTH = 80
_MAX_COLUMN_SPAN = 100

_WHITE_SPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_CSS_DECLARATION = re.compile(r"(?:^|;)\s*+([a-z-]++)\s*+:\s*+([a-z-]++)")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's visible text as ``output_col``, replacing any existing column of that name.

    Each page is rendered independently and in full, without a shuffle, so duplicate rows are preserved. A null page
    yields null, and a page with no visible text yields an empty string. Inline styles apply; stylesheets do not.
    """

    @arrow_udf("string")
    def render_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (render_html(page.as_py()) if page.is_valid else None for page in batch),
            pa.string(),
        )

    limit_arrow_batches(pages.sparkSession)
    return pages.withColumn(output_col, render_batch(column(html_col)))


def render_html(html: str) -> str:
    return "\n".join(_render_lines(parse_html(html), _Style()))


class _Style(NamedTuple):
    """Style properties inherited by an element's children."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    alignment: str


class _Flow:
    """Line buffer for one layout box. Adjacent margins collapse to the larger one and are dropped at the edges."""

    def __init__(self) -> None:
        self._lines: list[list[str]] = []
        self._breaks = 0
        self._space = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for index, line in enumerate(text.replace("\r\n", "\n").split("\n")):
                self._breaks += index > 0
                self._put(line)
            return
        collapsed = _WHITE_SPACE.sub(" ", text)
        self._space |= collapsed.startswith(" ")
        self._put(collapsed.strip(" "))
        self._space |= collapsed.endswith(" ")

    def line_break(self) -> None:
        self._breaks += 1

    def margin(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def box(self, lines: list[str], marker: str = "") -> None:
        """Append rendered lines, prefixing the first with ``marker`` and indenting the rest to match."""
        for index, line in enumerate(lines):
            self._breaks += index > 0
            self._put(line and (" " * len(marker) if index else marker) + line)

    def lines(self) -> list[str]:
        joined = "\n".join(
            "".join(parts).replace("\xa0", " ").rstrip() for parts in self._lines
        ).strip("\n")
        return joined.split("\n") if joined else []

    def _put(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._lines:
            self._lines += [[] for _ in range(self._breaks if self._lines else 1)]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space = 0, False


def _render_lines(element: Element, style: _Style) -> list[str]:
    flow = _Flow()
    _render_children(element, style, flow)
    return flow.lines()


def _render_children(parent: Element, parent_style: _Style, flow: _Flow) -> None:
    item_number = _get_int_attribute(parent, "start", 1) if parent.tag == "ol" else None
    for child, style in _visible_children(parent, parent_style):
        marker = "- "
        if item_number is not None and isinstance(child, Element) and child.tag == "li":
            item_number = _get_int_attribute(child, "value", item_number)
            marker = f"{item_number}. "
            item_number = item_number + 1
        _render(child, style, flow, marker)


def _render(
    node: Element | str, style: _Style, flow: _Flow, marker: str = "- "
) -> None:
    if isinstance(node, str):
        flow.write(node if style.visible else " ", style.preformatted)
        return
    margin = _margin(node, style)
    flow.margin(margin)
    if node.tag == "br":
        flow.line_break()
    elif node.tag == "li" and margin:
        flow.box(_render_lines(node, style._replace(in_list=True)), marker)
    elif node.tag in ("blockquote", "dd"):
        flow.box(_render_lines(node, style), _INDENT)
    elif node.tag == "table":
        rows = list(_place_cells(_table_rows(node, style, flow)))
        flow.margin(1)
        flow.box(_render_aligned_rows(rows))
    else:
        _render_children(node, style, flow)
    flow.margin(margin)


def _visible_children(
    parent: Element, parent_style: _Style
) -> Iterator[tuple[Element | str, _Style]]:
    """Yield each child that participates in the layout, with its computed style."""
    children = parent.children
    if parent.tag == "details" and "open" not in parent.attributes:
        children = [
            child
            for child in children
            if isinstance(child, Element) and child.tag == "summary"
        ]
    for index, child in enumerate(children):
        if isinstance(child, str):
            yield (
                child.removeprefix("\n")
                if index == 0 and parent.tag in _PREFORMATTED_TAGS
                else child
            ), parent_style
            continue
        css = _parse_inline_style(child)
        style = parent_style
        is_closed = child.tag == "dialog" and "open" not in child.attributes
        if (
            child.tag in _HIDDEN_TAGS
            or "hidden" in child.attributes
            or is_closed
            or css.get("display") == "none"
        ):
            continue
        if css.get("visibility") in ("visible", "hidden", "collapse"):
            style = style._replace(visible=css["visibility"] == "visible")
        if child.tag in _PREFORMATTED_TAGS or "white-space" in css:
            style = style._replace(
                preformatted=css.get("white-space", "pre").startswith("pre")
            )
        yield child, style


def _margin(element: Element, style: _Style) -> int:
    """Return the number of line breaks around an element: 0 if inline, 1 for a block, 2 to add a blank line."""
    display = _parse_inline_style(element).get("display", "")
    if display.startswith("inline"):
        return 0
    if element.tag in _BLANK_LINE_TAGS:
        return 1 if style.in_list and element.tag in LIST_TAGS else 2
    return int(
        element.tag in _LINE_BREAK_TAGS
        or display in ("block", "flex", "grid", "list-item", "table")
    )


def _table_rows(
    parent: Element, parent_style: _Style, outer_flow: _Flow
) -> Iterator[list[tuple[Element, _Style]]]:
    """Yield each row's cells. Captions and other content outside cells go to ``outer_flow``, above the table."""
    cells = []
    for child, style in _visible_children(parent, parent_style):
        tag = child.tag if isinstance(child, Element) else ""
        if tag in CELL_TAGS:
            cells.append((child, style))
        elif tag in ROW_GROUP_TAGS or tag in ("tr", "form"):
            yield from _table_rows(child, style, outer_flow)
        else:
            _render(child, style, outer_flow)
    if cells:
        yield cells


def _place_cells(rows: Iterator[list[tuple[Element, _Style]]]) -> Iterator[list[_Cell]]:
    """Assign each cell a column index, skipping columns occupied by a rowspan from an earlier row."""
    rowspan_ends: dict[int, int] = {}
    for row_idx, row in enumerate(rows):
        placed_cells, col = [], 0
        for cell, style in row:
            while rowspan_ends.get(col, 0) > row_idx:
                col += 1
            span = min(max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN)
            rowspan_ends.update(
                dict.fromkeys(
                    range(col, col + span),
                    row_idx + _get_int_attribute(cell, "rowspan", 1),
                )
            )
            alignment = _parse_inline_style(cell).get(
                "text-align", cell.attributes.get("align", "").lower()
            )
            placed_cells.append(_Cell(col, span, _render_lines(cell, style), alignment))
            col += span
        yield placed_cells


def _render_aligned_rows(rows: list[list[_Cell]]) -> list[str]:
    """Render a table as lines of text, sizing each column to its widest cell."""
    widths: dict[int, int] = defaultdict(int)
    for cell in sorted(
        (cell for row in rows for cell in row if cell.lines), key=lambda cell: cell.span
    ):
        spanned_cols = range(cell.column, cell.column + cell.span)
        required_width = (
            min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH) + _CELL_GAP
        )
        widths[spanned_cols[-1]] += max(
            0, required_width - sum(widths[col] for col in spanned_cols)
        )
    offsets = [0, *accumulate(widths[col] for col in range(max(widths, default=0) + 1))]
    return [line for row in rows for line in _render_row(row, offsets)]


def _render_row(row: list[_Cell], offsets: list[int]) -> list[str]:
    height = max(len(cell.lines) for cell in row)
    line_parts = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in row:
        for index, line in enumerate(cell.lines):
            slack = max(
                0,
                offsets[cell.column + cell.span]
                - offsets[cell.column]
                - _CELL_GAP
                - _display_width(line),
            )
            start = offsets[cell.column] + {"right": slack, "center": slack // 2}.get(
                cell.alignment, 0
            )
            padding = max(
                start - line_widths[index], _CELL_GAP if line_widths[index] else 0
            )
            line_parts[index].append(" " * padding + line)
            line_widths[index] += padding + _display_width(line)
    return ["".join(line) for line in line_parts]


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        2 if east_asian_width(char) in "WF" else 1
        for char in line
        if not combining(char)
    )


def _parse_inline_style(element: Element) -> dict[str, str]:
    return (
        dict(_CSS_DECLARATION.findall(element.attributes["style"].lower()))
        if "style" in element.attributes
        else {}
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
