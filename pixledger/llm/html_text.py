"""Extract the visible text from HTML pages, approximating browser layout.

No boilerplate removal is applied. Block spacing, list markers and indentation, and table column alignment are
preserved. Text hidden by ``style`` attributes or embedded style sheets is omitted.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pixledger.llm.batches import sliced_udf, sanitize_text
from pixledger.llm.html_styles import HIDING_VALUES, StyleSheets
from pixledger.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_SECTION_TAGS,
    Element,
    build_tree,
)

# Default element rendering in a browser with scripting enabled.
_NON_RENDERED_TAGS = frozenset(
    """annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template
    title video""".split()
)
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option", "td", "textarea", "th"}
_INDENTED_TAGS = frozenset("blockquote dd".split())
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_SECTION_ORDER = {"thead": 0, "tbody": 1, "tfoot": 2}

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*:\s*([a-z-]+)"
)
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

# Padding limits that keep the output size proportional to the input. Text is never truncated.
_MAX_INDENT = 40
_MAX_PADDED_WIDTH = 80
_MAX_ALIGNED_COLUMNS = 64
_COLUMN_GAP = 2

# Roman numerals and their values.
_ROMAN = dict(
    zip(
        "m cm d cd c xc l xl x ix v iv i".split(),
        (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1),
    )
)


def _format_list_number(number: int, list_type: str) -> str:
    """Format an item number as letters, Roman numerals or digits, according to the list's ``type``."""
    label = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter = divmod(number - 1, 26)
            label = chr(ord("a") + letter) + label
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in _ROMAN.items():
            repeats, number = divmod(number, value)
            label += symbol * repeats
    return (label.upper() if list_type.isupper() else label) or str(number)


@dataclass
class _ListState:
    """Numbering state of the list being rendered. ``number`` is None for unordered lists."""

    number: int | None = None
    step: int = 1
    kind: str = "1"

    def marker(self, item: Element) -> str:
        if self.number is None:
            return "- "
        item_number = _parse_int_attribute(item, "value", self.number)
        self.number = item_number + self.step
        return f"{_format_list_number(item_number, self.kind)}. "


class _Style(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    rules: StyleSheets
    visible: bool = True
    preformatted: bool = False
    in_list: _ListState | None = None


@dataclass
class _TextWriter:
    """Line buffer that defers line breaks, blank lines and list markers until text follows them."""

    lines: list[str] = field(default_factory=list)
    indent: int = 0
    marker: str = ""
    _line: list[str] = field(default_factory=list)
    _spaced: bool = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for line_index, line in enumerate(text.split("\n")):
                if line_index:
                    self.end_line(even_if_empty=True)
                self._line += [line] * bool(line)
            return
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        if not self._line or self._line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def end_line(self, *, even_if_empty: bool = False, spaced: bool = False) -> None:
        text = "".join(self._line).rstrip()
        self._line.clear()
        if text:
            if self._spaced and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines.append(self.marker.rjust(min(self.indent, _MAX_INDENT)) + text)
            self.marker, self._spaced = "", False
        elif even_if_empty and self.lines:
            self.lines.append("")
        self._spaced |= spaced

    def finish(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def _display_width(text: str) -> int:
    """Return the width of the text in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
        if not unicodedata.combining(c)
    )


def _assign_cell_columns(rows: list[list[_Cell]]) -> Iterator[list[tuple[int, _Cell]]]:
    """Yield each row as (start column, cell) pairs, skipping columns occupied by rowspans from earlier rows."""
    occupied_until = [0] * _MAX_ALIGNED_COLUMNS
    for row_index, cells in enumerate(rows):
        positioned_cells, column = [], 0
        for cell in cells:
            while column < len(occupied_until) and occupied_until[column] > row_index:
                column += 1
            positioned_cells.append((column, cell))
            for spanned_column in range(
                column, min(column + cell.columns, len(occupied_until))
            ):
                occupied_until[spanned_column] = row_index + cell.rows
            column += cell.columns
        yield positioned_cells


def _format_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield a table as column-aligned lines. An overflowing cell shifts only the rest of that line to the right."""
    grid = [
        [(column, cell) for column, cell in row if cell.lines]
        for row in _assign_cell_columns(rows)
    ]
    spans_by_end: list[list[tuple[int, int]]] = [
        [] for _ in range(_MAX_ALIGNED_COLUMNS + 1)
    ]
    for column, cell in (entry for row in grid for entry in row):
        if column + cell.columns < len(spans_by_end):
            width = min(max(map(_display_width, cell.lines)), _MAX_PADDED_WIDTH)
            spans_by_end[column + cell.columns].append((column, width + _COLUMN_GAP))
    offsets = [0]
    for spans in spans_by_end[1:]:
        offsets.append(
            max([offsets[-1], *(offsets[column] + width for column, width in spans)])
        )

    for row in grid:
        lines: dict[int, list[tuple[int, str]]] = {}
        for column, cell in row:
            for line_index, text in enumerate(cell.lines):
                lines.setdefault(line_index, []).append(
                    (offsets[min(column, _MAX_ALIGNED_COLUMNS)], text)
                )
        for line in lines.values():
            parts, line_width = [], 0
            for offset, text in line:
                gap = max(offset - line_width, _COLUMN_GAP if parts else 0)
                parts.append(" " * gap + text)
                line_width += gap + _display_width(text)
            yield "".join(parts)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _compute_style(element: Element, parent_style: _Style) -> tuple[str, _Style]:
    """Return the element's ``display`` (``none``, ``block`` or ``inline``) and the style its children inherit."""
    tag = element.tag
    attributes = element.attributes
    style = parent_style
    if (
        tag in _NON_RENDERED_TAGS
        or "hidden" in attributes
        or tag == "dialog"
        and "open" not in attributes
    ):
        return "none", style
    display = "block" if tag in _LINE_BREAK_TAGS else "inline"
    if tag in _PREFORMATTED_TAGS:
        style = style._replace(preformatted=True)
    inline_declarations = (
        _DECLARATION.findall(attributes["style"].lower())
        if "style" in attributes
        else []
    )
    for name, value in style.rules.declarations(element) + inline_declarations:
        if value in ("inherit", "initial", "unset"):
            continue
        if name == "display":
            display = (
                value
                if value == "none"
                else "inline" if value.startswith(("inline", "contents")) else "block"
            )
        elif name == "visibility":
            style = style._replace(visible=value not in HIDING_VALUES)
        else:
            style = style._replace(preformatted=value.startswith("pre"))
    return display, style


def _visible_children(
    element: Element, style: _Style
) -> Iterator[tuple[Element, _Style]]:
    for child in element.children:
        display, child_style = _compute_style(child, style)
        if display != "none":
            yield child, child_style


def _make_list_state(element: Element, style: _Style) -> _ListState:
    """Create the initial numbering state for a list. Reversed lists count down, ending at 1 by default."""
    if element.tag != "ol":
        return _ListState()
    start, step = 1, 1
    if "reversed" in element.attributes:
        items = (
            child
            for child in element.children
            if isinstance(child, Element) and child.tag == "li"
        )
        start = sum(_compute_style(item, style)[0] == "block" for item in items)
        step = -1
    return _ListState(
        _parse_int_attribute(element, "start", start),
        step,
        element.attributes.get("type", "1"),
    )


def _render_table(table: Element, style: _Style, writer: _TextWriter) -> Iterator:
    """Render a table. If it contains a nested table, treat it as a layout table and render its cells as blocks."""
    rows = []
    for child, child_style in sorted(
        _visible_children(table, style), key=lambda x: _SECTION_ORDER.get(x[0].tag, -1)
    ):
        if child.tag not in TABLE_SECTION_TAGS or table.holds_table:
            yield _render_element(child, style, writer)
            continue
        for row, row_style in _visible_children(child, child_style):
            rows.append([])
            for cell, _ in _visible_children(row, row_style):
                cell_writer = _TextWriter()
                yield _render_element(
                    cell, row_style._replace(in_list=None), cell_writer
                )
                spans = (
                    max(_parse_int_attribute(cell, name, 1), 1)
                    for name in ("colspan", "rowspan")
                )
                rows[-1].append(_Cell(cell_writer.finish(), *spans))
    writer.write("\n".join(_format_table_rows(rows)), preformatted=True)


def _render_element(
    element: Element, parent_style: _Style, writer: _TextWriter
) -> Iterator:
    """Render one element, yielding a generator per child element for the caller to run. This avoids recursion."""
    display, style = _compute_style(element, parent_style)
    if display == "none":
        return
    tag, indent, marker = element.tag, 0, ""
    has_margin = tag in _MARGIN_TAGS and not (tag in LIST_TAGS and style.in_list)
    if display == "block" or tag == "table":
        writer.end_line(spaced=has_margin and not writer.marker)
        if tag == "li":
            marker = (style.in_list or _ListState()).marker(element)
            writer.marker = (writer.marker + marker)[-_MAX_INDENT:]
        indent = 2 if tag in _INDENTED_TAGS else len(marker)
    if tag in LIST_TAGS:
        style = style._replace(in_list=_make_list_state(element, style))

    writer.indent += indent
    if tag == "table":
        yield _render_table(element, style, writer)
    elif tag == "br":
        writer.end_line(even_if_empty=True)
    else:
        for child in element.children:
            if not isinstance(child, str):
                yield _render_element(child, style, writer)
            else:
                writer.write(child if style.visible else " ", style.preformatted)
    if display == "block" or tag == "table":
        writer.end_line(spaced=has_margin)
    writer.indent -= indent
    writer.marker = writer.marker.removesuffix(marker)


def render(page: str) -> str:
    """Return the visible text of an HTML page."""
    writer, (body, styles) = _TextWriter(), build_tree(page)
    stack = [_render_element(body, _Style(StyleSheets(styles)), writer)]
    while stack:
        if child := next(stack[-1], None):
            stack.append(child)
        else:
            stack.pop()
    return "\n".join(writer.finish())


def extract_text(
    pages: DataFrame, *, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add a column with the full visible text of each page. Does not shuffle.

    Pages that are null, empty or have no visible content produce an empty string. Malformed HTML never raises:
    truncated, misnested or arbitrarily deep pages return whatever text they contain. Rows are rendered independently,
    so duplicates are preserved and empty input produces empty output.
    """

    def render_pages(html_pages: pa.Array) -> pa.Array:
        return pa.array(map(render, html_pages.to_pylist()), pa.string())

    return pages.withColumn(
        text_col, sliced_udf(render_pages, "STRING")(sanitize_text(html_col))
    )
