"""Lay out a page's visible content as plain text: blocks, lists, blockquotes and aligned tables.

List items and cells become sized boxes positioned within their parent's box. Text is rendered once,
at the end, to avoid copying it for every enclosing box. Both passes use an explicit stack, so they
handle any nesting depth.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from daybook.llm.html_conditions import Viewport
from daybook.llm.html_lists import format_list_marker
from daybook.llm.html_styles import Cascade, Style
from daybook.llm.html_tree import CELLS, HEADINGS, LISTS, ROW_GROUPS, Element, Page

# Block elements that have vertical margins in the user-agent style sheet.
MARGIN_TAGS = (
    HEADINGS | LISTS | {*"blockquote dl figure hr listing p pre table xmp".split()}
)
INDENTS = {"blockquote": "  ", "dd": "  "}
COLUMN_GAP = 2
# `display` values that make any element part of a table. Row groups are in rendering order.
GROUP_DISPLAYS = ("table-header-group", "table-row-group", "table-footer-group")
TABLE_DISPLAYS = {*GROUP_DISPLAYS, "table-row", "table-cell"}

_SPACES = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_INTEGER = re.compile(r"\s*+(-?[0-9]{1,18})")

# A trampolined generator: each subtask it yields runs to completion before it resumes.
Task = Iterator["Task"]
Children = list[tuple[Element | str, Style]]


@dataclass(slots=True)
class Box:
    """Text runs and nested boxes in reading order, each with a line and column offset."""

    items: list[tuple[int, int, "Box | str"]] = field(default_factory=list)
    height: int = 0
    width: int = 0

    def place(self, item: "Box | str", line: int, column: int = 0) -> None:
        height, width = (
            (1, _width(item)) if isinstance(item, str) else (item.height, item.width)
        )
        if height:
            self.items.append((line, column, item))
            self.height = max(self.height, line + height)
            self.width = max(self.width, column + width)


class Cell(NamedTuple):
    """A table cell with its colspan and rowspan. `rows=0` spans to the end of the row group."""

    box: Box
    columns: int
    rows: int


@dataclass(slots=True)
class Numbering:
    """Counter for a list's visible items, including those nested in other elements."""

    following: int = 1
    stride: int = 1

    @classmethod
    def of(cls, list_element: Element, children: Children) -> "Numbering":
        if "reversed" not in list_element.attributes:
            return cls(_get_int_attribute(list_element, "start", 1))
        n_items = sum(isinstance(child, Element) for child, _ in children)
        return cls(_get_int_attribute(list_element, "start", n_items), stride=-1)

    def take(self, item: Element) -> int:
        number = _get_int_attribute(item, "value", self.following)
        self.following = number + self.stride
        return number


class FlowBuilder:
    """Builds a box from top to bottom. Blank lines are deferred so that margins collapse."""

    def __init__(self):
        self._box = Box()
        self._line: list[str] = []
        self._empty_lines = self._margin = 0

    def write(self, text: str, white_space: str) -> None:
        lines = [text] if white_space in ("normal", "nowrap") else text.split("\n")
        for index, line in enumerate(lines):
            if index:
                self.end_line()
            if white_space in ("normal", "nowrap", "pre-line"):
                line = _SPACES.sub(" ", line)
                if not self._line or self._line[-1].endswith(" "):
                    line = line.lstrip(" ")
            if line:
                self._line.append(line)

    def end_line(self) -> None:
        if text := "".join(self._line).rstrip(" "):
            self._box.place(text, self._next_line())
        else:
            self._empty_lines += 1
        self._line = []

    def end_block(self, has_margin: bool = False) -> None:
        if self._line:
            self.end_line()
        self._margin |= has_margin

    def add(self, box: Box, marker: str = "") -> None:
        """Append a box with `marker` on its first line and a hanging indent. Skip empty boxes."""
        if box.height:
            line = self._next_line()
            if marker.strip():
                self._box.place(marker, line)
            self._box.place(box, line, len(marker))

    def finish(self) -> Box:
        self.end_block()
        return self._box

    def _next_line(self) -> int:
        gap = max(self._empty_lines, self._margin) if self._box.height else 0
        self._empty_lines = self._margin = 0
        return self._box.height + gap


class Layout:
    """Renders one page."""

    def __init__(self, page: Page, viewport: Viewport):
        self._document = Element("", children=[page.root])
        self._shown = Cascade(page.sheets, viewport).shown
        self._numberings = [Numbering()]

    def text(self, max_padding: int) -> str:
        """Render the page as text, narrowing gaps if alignment needs over `max_padding` spaces."""
        flow = FlowBuilder()
        tasks = [self._fill(flow, self._document, Style())]
        while tasks:
            if (subtask := next(tasks[-1], None)) is None:
                tasks.pop()
            else:
                tasks.append(subtask)
        return _render_box(flow.finish(), max_padding)

    def _fill(self, flow: FlowBuilder, parent: Element, parent_style: Style) -> Task:
        layout_fn = self._list if parent.tag in LISTS else self._place
        return layout_fn(flow, parent, list(self._shown(parent, parent_style)))

    def _list(
        self, flow: FlowBuilder, list_element: Element, children: Children
    ) -> Task:
        self._numberings.append(Numbering.of(list_element, children))
        yield self._place(flow, list_element, children)
        self._numberings.pop()

    def _place(self, flow: FlowBuilder, parent: Element, children: Children) -> Task:
        table_parts: Children = []
        for child, style in children:
            is_text = isinstance(child, str)
            if not is_text and style.display in TABLE_DISPLAYS and child.tag != "table":
                table_parts.append((child, style))
                continue
            if table_parts and not _is_blank(child):
                yield self._styled_table(flow, parent, table_parts)
                table_parts = []
            if not is_text:
                yield self._element(flow, child, style, parent)
            elif not table_parts:
                flow.write(child, style.white_space)
        if table_parts:
            yield self._styled_table(flow, parent, table_parts)

    def _element(
        self, flow: FlowBuilder, element: Element, style: Style, parent: Element
    ) -> Task:
        tag = element.tag
        marker = INDENTS.get(element.tag)
        if tag == "li" or style.display == "list-item":
            marker = format_list_marker(
                style.list_style, self._numberings[-1].take(element)
            )
        if tag == "br":
            flow.end_line()
        elif tag != "table" and style.display.startswith(("inline", "contents")):
            yield self._fill(flow, element, style)
        else:
            has_margin = tag in MARGIN_TAGS and not (
                tag in LISTS and parent.tag == "li"
            )
            flow.end_block(has_margin)
            if tag == "table":
                yield self._table(flow, element, style)
            elif marker:
                inner_flow = FlowBuilder()
                yield self._fill(inner_flow, element, style)
                flow.add(inner_flow.finish(), marker)
            else:
                yield self._fill(flow, element, style)
            flow.end_block(has_margin)

    def _table(self, flow: FlowBuilder, table: Element, style: Style) -> Task:
        """Lay out non-cell content, such as the caption, then the header, bodies and footer."""
        row_groups: list[tuple[str, list[list[Cell]]]] = []
        yield self._gather(flow, table, style, row_groups)
        row_groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group[0]))
        flow.end_block()
        flow.add(
            _align_columns(
                [row for _, rows in row_groups for row in _assign_columns(rows)]
            )
        )

    def _styled_table(
        self, flow: FlowBuilder, parent: Element, table_parts: Children
    ) -> Task:
        """Lay out adjacent siblings styled as rows, row groups or cells as one anonymous table."""
        rows: dict[str, list[list[tuple[int, Cell]]]] = {
            display: [] for display in GROUP_DISPLAYS
        }
        for display, group, group_children in self._parts(
            parent, table_parts, GROUP_DISPLAYS
        ):
            for _, row, row_children in self._parts(
                group, group_children, ["table-row"]
            ):
                cells = []
                for _, cell, cell_children in self._parts(
                    row, row_children, ["table-cell"]
                ):
                    cell_flow = FlowBuilder()
                    yield self._place(cell_flow, cell, cell_children)
                    cells.append(Cell(cell_flow.finish(), columns=1, rows=1))
                rows[display or "table-row-group"].append(list(enumerate(cells)))
        flow.end_block()
        flow.add(_align_columns([row for group in rows.values() for row in group]))

    def _parts(
        self, parent: Element, children: Children, displays: Collection[str]
    ) -> Iterator[tuple[str | None, Element, Children]]:
        """Yield (display, element, children) per child matching `displays` and per run of others."""

        def is_table_part(styled_child: tuple[Element | str, Style]) -> bool:
            child, style = styled_child
            return (
                style.display in displays
                and not isinstance(child, str)
                and child.tag != "table"
            )

        for are_table_parts, run in groupby(children, is_table_part):
            run = list(run)
            if are_table_parts:
                for child, style in run:
                    yield style.display, child, list(self._shown(child, style))
            elif not all(_is_blank(child) for child, _ in run):
                yield None, parent, run

    def _gather(
        self,
        outer_flow: FlowBuilder,
        parent: Element,
        parent_style: Style,
        row_groups: list,
    ) -> Task:
        for child, style in self._shown(parent, parent_style):
            if isinstance(child, str):
                outer_flow.write(child, "normal")
            elif child.tag in CELLS:
                cell_flow = FlowBuilder()
                yield self._fill(cell_flow, child, style)
                colspan = _get_int_attribute(child, "colspan", 1)
                rowspan = _get_int_attribute(child, "rowspan", 1)
                row_groups[-1][1][-1].append(
                    Cell(cell_flow.finish(), max(colspan, 1), rowspan)
                )
            elif child.tag in ROW_GROUPS:
                row_groups.append((child.tag, []))
                yield self._gather(outer_flow, child, style, row_groups)
            elif child.tag == "tr":
                row_groups[-1][1].append([])
                yield self._gather(outer_flow, child, style, row_groups)
            else:
                yield self._element(outer_flow, child, style, parent)


def _is_blank(child: Element | str) -> bool:
    return isinstance(child, str) and not child.strip(" \t\n\f\r")


def _assign_columns(rows: list[list[Cell]]) -> Iterator[list[tuple[int, Cell]]]:
    """Yield a group's rows, assigning each cell the next column not occupied by a rowspan."""
    # Maps a span's start column to its (end row, end column), both exclusive.
    spans: dict[int, tuple[int, int]] = {}
    # The same mapping for whole runs of occupied columns, so later rows don't rescan them.
    skip_cache: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        placed_cells, start = [], 0
        for cell in row:
            end_row, column = skip_cache.get(start, (0, start))
            if end_row <= row_index:
                end_row, column = len(rows), start
            while column in spans and spans[column][0] > row_index:
                end_row = min(end_row, spans[column][0])
                column = spans[column][1]
            skip_cache[start], start = (end_row, column), column + cell.columns
            spans[column] = row_index + (cell.rows or len(rows)), start
            placed_cells.append((column, cell))
        yield placed_cells


def _align_columns(rows: list[list[tuple[int, Cell]]]) -> Box:
    """Build a table box with each column at the smallest offset that fits all preceding cells."""
    spans_by_end = defaultdict(list)
    for column, (box, colspan, _) in (
        placed_cell for row in rows for placed_cell in row
    ):
        spans_by_end[column + colspan].append(
            (column, box.width + COLUMN_GAP if box.height else 0)
        )
    offsets, offset = {0: 0}, 0
    for column in sorted(spans_by_end):
        offset = max(
            offset, *(offsets[start] + width for start, width in spans_by_end[column])
        )
        offsets[column] = offset

    table = Box()
    for row in rows:
        line = table.height
        for column, cell in row:
            table.place(cell.box, line, offsets[column])
    return table


def _render_box(page: Box, max_padding: int) -> str:
    """Render a box as a string, padding each text run with spaces to reach its column."""
    lines: list[list[tuple[int, str]]] = [[] for _ in range(page.height)]
    line_ends = [0] * page.height
    stack = page.items[::-1]
    while stack:
        line, column, item = stack.pop()
        if isinstance(item, str):
            lines[line].append((column - line_ends[line], item))
            line_ends[line] = column + _width(item)
        else:
            stack += [
                (line + dy, column + dx, child) for dy, dx, child in item.items[::-1]
            ]
    padding = sum(gap for runs in lines for gap, _ in runs)
    max_gap = padding if padding <= max_padding else COLUMN_GAP
    return "\n".join(
        "".join(" " * min(gap, max_gap) + text for gap, text in runs) for runs in lines
    )


def _width(text: str) -> int:
    """Return the display width of `text` in monospace columns."""
    if text.isascii() or max(text) < "\u0300":
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
