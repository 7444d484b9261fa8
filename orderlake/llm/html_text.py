"""Extract the visible text of web pages, with a layout like that of a text-mode browser.

Paragraphs are separated by blank lines, list items get markers and indentation, table cells are
aligned in columns, and preformatted text keeps its whitespace. Boilerplate is not removed.
Visibility is determined by elements, attributes and embedded or inline styles; external style
sheets and scripts are not evaluated.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Generator
from typing import NamedTuple, TypeVar
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from orderlake.llm.batches import Columns, map_batches
from orderlake.llm.html_styles import INVISIBLE, StyleSheets
from orderlake.llm.html_tree import BLOCKS, HEADINGS, LISTS, Element, parse_html, tags

CELL_GAP = 2
# Padding limits keep a table's output size proportional to its source. Text is never truncated:
# an overlong line shifts later cells to the right, where they are separated by just the gap.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 320
MAX_COLSPAN = 64

_NON_RENDERED_TAGS = tags(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
_PREFORMATTED = tags("listing plaintext pre textarea xmp")
_MARGIN_TAGS = HEADINGS | LISTS | tags("blockquote dl figure hr p pre table")
_BLOCK_LEVEL_TAGS = BLOCKS | _PREFORMATTED | tags("caption option")
_BLOCK_DISPLAYS = tags("block flex grid list-item table table-row")
_SECTION_ORDER = {"thead": 0, "tbody": 1, "tfoot": 2}
_COLLAPSIBLE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_NUMBER = re.compile(r"\s*(-?\d{1,9})")

_Result = TypeVar("_Result")
# A generator that renders one element. It yields a task per child and resumes when that finishes.
# Running tasks on an explicit stack avoids the recursion limit on deeply nested pages.
_RenderTask = Generator[Generator, None, _Result]


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` and the visible ``text`` extracted from each page's ``html``.

    Null or empty pages produce empty text, truncated pages produce the text up to that point, and
    long pages are rendered in full. There is no shuffle, and each input row produces one output
    row, even with a null or duplicate id. Other columns are not read; empty input returns no rows.
    """

    def render_batch(batch: pa.RecordBatch) -> Columns:
        sources = (data.decode(errors="replace") for data in batch["html"].to_pylist())
        return batch["page_id"], list(map(visible_text, sources))

    html = coalesce(col("html").cast("binary"), lit(b"")).alias("html")
    sources = pages.select(col("page_id").cast("long"), html)
    return map_batches(sources, render_batch, "page_id long, text string")


def visible_text(html: str) -> str:
    root, flow = parse_html(html), _Flow()
    stack = [_render_content(root, _Style(StyleSheets(root)), flow)]
    while stack:
        if child_task := next(stack[-1], None):
            stack.append(child_task)
        else:
            stack.pop()
    return "\n".join(_flatten_lines(flow.finish()))


class _Style(NamedTuple):
    """An element's computed style: the state its children inherit, plus its own ``display``."""

    sheets: StyleSheets
    visible: bool = True
    preformatted: bool = False
    markers: _Markers | None = None
    display: str = ""


class _Markers:
    """Generates the bullets or numbers for one list."""

    def __init__(self, element: Element):
        self._numbered = element.name == "ol"
        self._step = -1 if "reversed" in element.attributes else 1
        n_items = sum(getattr(child, "name", "") == "li" for child in element.children)
        self._next = _int_attribute(element, "start", n_items if self._step < 0 else 1)

    def mark(self, item: Element) -> str:
        number = _int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{number}. " if self._numbered else "- "


class _Indented(NamedTuple):
    """A block of lines indented under a marker. The first and last lines are never blank.

    Indentation is applied lazily to avoid copying the lines at every nesting level.
    """

    marker: str
    lines: _Lines


_Lines = list[str | _Indented]


class _Flow:
    """A line buffer that collapses adjacent margins and drops leading and trailing ones."""

    def __init__(self):
        self.lines: _Lines = []
        self._pieces: list[str] = []
        self._owes_blank_line = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.break_line()
        else:
            text = _COLLAPSIBLE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._pieces.append(text)

    def break_line(self) -> None:
        line, self._pieces = "".join(self._pieces), []
        self.add([line.replace("\xa0", " ").rstrip(" ")])

    def end_block(self, has_margin: bool = False) -> None:
        if self._pieces:
            self.break_line()
        self._owes_blank_line |= has_margin

    def add(self, lines: _Lines) -> None:
        if not lines or not (self.lines or any(lines)):
            return
        if self._owes_blank_line and self.lines and self.lines[-1]:
            self.lines.append("")
        self._owes_blank_line = False
        self.lines += lines

    def finish(self) -> _Lines:
        self.end_block()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _compute_style(element: Element, inherited: _Style) -> _Style | None:
    """Return an element's computed style, or None if its entire subtree is hidden."""
    name = element.name
    attributes = element.attributes
    props = inherited.sheets.properties(element)
    is_hidden = "hidden" in attributes or name == "dialog" and "open" not in attributes
    if name in _NON_RENDERED_TAGS or is_hidden or props.get("display") == "none":
        return None
    visibility = props.get("visibility")
    spacing = props.get("white-space")
    return _Style(
        inherited.sheets,
        visibility == "visible" or inherited.visible and visibility not in INVISIBLE,
        (
            spacing.startswith("pre")
            if spacing
            else inherited.preformatted or name in _PREFORMATTED
        ),
        _Markers(element) if name in LISTS else inherited.markers,
        props.get("display", ""),
    )


def _displayed_children(parent: Element, style: _Style) -> list[tuple[Element, _Style]]:
    """Return the displayed children of a table, section or row. These never contain text nodes."""
    return [
        (child, computed)
        for child in parent.children
        if (computed := _compute_style(child, style))
    ]


def _content_lines(element: Element, style: _Style) -> _RenderTask[_Lines]:
    flow = _Flow()
    yield from _render_content(element, style, flow)
    return flow.finish()


def _render_content(element: Element, style: _Style, flow: _Flow) -> _RenderTask[None]:
    children = element.children
    if element.name == "details" and "open" not in element.attributes:
        children = [
            child for child in children if getattr(child, "name", "") == "summary"
        ][:1]
    elif element.name in _PREFORMATTED and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]
    for child in children:
        if isinstance(child, Element):
            yield _render(child, style, flow)
        elif style.visible:
            flow.write(child, style.preformatted)


def _render(element: Element, inherited: _Style, flow: _Flow) -> _RenderTask[None]:
    if not (style := _compute_style(element, inherited)):
        return
    name = element.name
    is_block = (
        style.display in _BLOCK_DISPLAYS if style.display else name in _BLOCK_LEVEL_TAGS
    )
    if name == "br":
        flow.break_line()
    elif is_block or name == "table":
        has_margin = name in _MARGIN_TAGS and not (name in LISTS and inherited.markers)
        flow.end_block(has_margin)
        yield from _render_block(element, style, flow)
        flow.end_block(has_margin)
    else:
        yield from _render_content(element, style, flow)


def _render_block(element: Element, style: _Style, flow: _Flow) -> _RenderTask[None]:
    if element.name == "table":
        flow.add((yield from _table_lines(element, style)))
    elif element.name == "li":
        marker = style.markers.mark(element) if style.markers else "- "
        flow.add(_indented((yield from _content_lines(element, style)), marker))
    elif element.name in ("blockquote", "dd"):
        flow.add(_indented((yield from _content_lines(element, style)), "  "))
    else:
        yield from _render_content(element, style, flow)


def _indented(lines: _Lines, marker: str) -> _Lines:
    return [_Indented(marker, lines)] if lines else []


def _flatten_lines(lines: _Lines) -> list[str]:
    """Flatten nested blocks into indented lines, with each block's marker on its first line."""
    flattened = []
    markers = ""
    stack = [(iter(lines), 0)]
    while stack:
        line_iter, indent = stack[-1]
        for line in line_iter:
            if isinstance(line, _Indented):
                markers += line.marker
                stack.append((iter(line.lines), indent + len(line.marker)))
                break
            flattened.append(line and markers.rjust(indent) + line)
            markers = ""
        else:
            stack.pop()
    return flattened


class _Cell(NamedTuple):
    column: int
    end_column: int
    lines: _Lines


def _table_lines(table: Element, style: _Style) -> _RenderTask[_Lines]:
    lines, rows = [], []
    children = _displayed_children(table, style)
    for child, child_style in sorted(
        children, key=lambda x: _SECTION_ORDER.get(x[0].name, 0)
    ):
        if child.name == "caption":
            lines += yield from _content_lines(child, child_style)
        else:
            rows += yield from _layout_cells(child, child_style)

    starts = _column_starts([cell for row in rows for cell in row])
    for row in rows:
        if len(row) == 1:
            lines += _indented(row[0].lines, " " * starts[row[0].column])
            continue
        fragments, widths = defaultdict(list), defaultdict(int)
        for cell in row:
            for i, line in enumerate(_flatten_lines(cell.lines)):
                padding = max(
                    starts[cell.column] - widths[i], CELL_GAP if widths[i] else 0
                )
                fragments[i].append(" " * padding + line)
                widths[i] += padding + _width(line)
        lines += ["".join(line).rstrip(" ") for line in fragments.values()]
    return lines


def _layout_cells(section: Element, style: _Style) -> _RenderTask[list[list[_Cell]]]:
    """Return each row's non-empty cells, skipping columns occupied by an earlier ``rowspan``."""
    rows, rowspan_ends = [], {}
    for row_index, (row, row_style) in enumerate(_displayed_children(section, style)):
        cells, column = [], 0
        for cell, cell_style in _displayed_children(row, row_style):
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            end_column = column + min(
                max(_int_attribute(cell, "colspan", 1), 1), MAX_COLSPAN
            )
            end_row = row_index + (
                _int_attribute(cell, "rowspan", 1) or len(section.children)
            )
            rowspan_ends |= dict.fromkeys(
                range(column, min(end_column, MAX_COLSPAN)), end_row
            )
            if lines := (yield from _content_lines(cell, cell_style)):
                cells.append(_Cell(column, end_column, lines))
            column = end_column
        rows.append(cells)
    return rows


def _column_starts(cells: list[_Cell]) -> dict[int, int]:
    """Return each column's smallest offset that avoids overlapping the cells ending before it."""
    spans_by_end = defaultdict(list)
    last_column = max((cell.column for cell in cells), default=0)
    for cell in cells:
        if cell.end_column <= last_column:
            width = min(max(map(_width, _flatten_lines(cell.lines))), MAX_COLUMN_WIDTH)
            spans_by_end[cell.end_column].append((cell.column, width + CELL_GAP))
    starts, offset = {}, 0
    for column in sorted({cell.column for cell in cells} | spans_by_end.keys()):
        offset = max(
            [offset, *(starts[first] + width for first, width in spans_by_end[column])]
        )
        starts[column] = min(offset, MAX_TABLE_WIDTH)
    return starts


def _width(line: str) -> int:
    """Return the display width of a line in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        2 if east_asian_width(char) in "WF" else not combining(char) for char in line
    )
