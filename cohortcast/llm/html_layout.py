"""Render the visible content of an HTML element tree as plain text, preserving paragraphs, lists and tables."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator

from cohortcast.llm.html_tree import (
    BLOCK_TAGS,
    CELLS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUPS,
    TABLE_PART_TAGS,
    Element,
)

# Elements that browsers hide, render as preformatted text, or surround with a margin.
HIDDEN_TAGS = set(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template".split()
)
HIDDEN_TAGS |= {"title", "video"}
PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
INDENTS = {"blockquote": "  ", "dd": "  "}
ROW_GROUP_ORDER = ["thead", "tbody", "tfoot"]

# Limits for cell padding. Wider cells and additional columns are rendered in full but not aligned.
WIDEST_COLUMN, MOST_COLUMNS = 60, 64
CELL_SEPARATOR = " | "

SPACES = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
DECLARATION = re.compile(r"(?<![\w-])(display|visibility|white-space)\s*:\s*([\w-]+)")
NUMBER = re.compile(r"\s*(-?\d{1,9})")

Style = dict[str, str]


def render(root: Element) -> str:
    """Return all visible text, applying inline styles and unconditional CSS rules with tag, class or id selectors."""
    return "\n".join(
        _LayoutBox(_parse_style_rules(root), {}, False).lay_out(root.children)
    )


def _parse_style_rules(root: Element) -> dict[str, Style]:
    rules = defaultdict(dict)
    for sheet in root.descendants("style"):
        if sheet.attributes.get("media", "all") in ("all", "screen", ""):
            parts = re.split("([{}])", STYLE_COMMENT.sub("", "".join(sheet.children)))
            depth = 0
            for before, brace, after in zip(parts[::2], parts[1::2], parts[2::2]):
                if (
                    brace == "{"
                    and depth == 0
                    and (declarations := dict(DECLARATION.findall(after.lower())))
                ):
                    for selector in before.rpartition(";")[2].split(","):
                        rules[selector.strip()].update(declarations)
                depth = depth + 1 if brace == "{" else max(depth - 1, 0)
    return rules


class _LayoutBox:
    """Accumulates the rendered lines of a page, list item, blockquote or table cell."""

    def __init__(self, rules: dict[str, Style], style: Style, in_list: bool):
        self.rules = rules
        self.style = style
        self.in_list = in_list
        self.written: list[str] = []
        # Defer line breaks and spaces until the next write, so they collapse and are never leading or trailing.
        self.owed_breaks, self.owed_space = 0, False
        # Number of the next ordered list item, or None for bullets.
        self.number: int | None = None

    def lay_out(self, nodes: Iterable[Element | str]) -> list[str]:
        for node in nodes:
            self._add(node)
        return "".join(self.written).split("\n") if self.written else []

    def _box(
        self, nodes: Iterable[Element | str], style: Style, in_list: bool = False
    ) -> list[str]:
        return _LayoutBox(self.rules, style, in_list).lay_out(nodes)

    def _style_of(self, element: Element, inherited: Style) -> Style:
        tag, attributes = element.tag, element.attributes
        style = inherited | {
            "display": (
                "block" if tag in BLOCK_TAGS or tag in TABLE_PART_TAGS else "inline"
            )
        }
        if tag in PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        if self.rules:
            classes = [f".{name}" for name in attributes.get("class", "").split()]
            for suffix in ("", *classes, "#" + attributes.get("id", "")):
                style |= self.rules.get(suffix, {}) | self.rules.get(tag + suffix, {})
        if "style" in attributes:
            style.update(DECLARATION.findall(attributes["style"].lower()))
        if (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or tag == "dialog"
            and "open" not in attributes
        ):
            style["display"] = "none"
        return style

    def _add(self, node: Element | str) -> None:
        if isinstance(node, str):
            self._add_text(node)
            return
        parent_style = self.style
        style = self._style_of(node, self.style)
        if style["display"] == "none":
            return
        needs_blank_line = node.tag in BLANK_LINE_TAGS and not (
            node.tag in LIST_TAGS and self.in_list
        )
        margin = (
            0
            if style["display"].startswith(("inline", "contents"))
            else 1 + needs_blank_line
        )
        self.style, self.owed_breaks = style, max(self.owed_breaks, margin)
        self._add_content(node)
        self.style, self.owed_breaks = parent_style, max(self.owed_breaks, margin)

    def _add_content(self, element: Element) -> None:
        if element.tag == "br":
            self.owed_breaks += 1
        elif element.tag == "li":
            self._add_item(element)
        elif element.tag == "table":
            self._add_table(element)
        elif element.tag in INDENTS:
            self._add_lines(
                line and INDENTS[element.tag] + line
                for line in self._box(element.children, self.style)
            )
        elif element.tag in LIST_TAGS:
            parent_number, self.number = self.number, (
                _parse_int_attribute(element, "start", 1)
                if element.tag == "ol"
                else None
            )
            for child in element.children:
                self._add(child)
            self.number = parent_number
        else:
            for child in _visible_children(element):
                self._add(child)

    def _add_text(self, text: str) -> None:
        if self.style.get("visibility") in ("hidden", "collapse"):
            self.owed_space = True
        elif self.style.get("white-space", "").startswith("pre"):
            for line_index, line in enumerate(text.split("\n")):
                # A newline directly after a margin, such as the one following <pre>, collapses into the margin.
                self.owed_breaks += (
                    line_index > 1 or line_index == 1 and self.owed_breaks < 2
                )
                self._write(line)
        else:
            text = SPACES.sub(" ", text)
            self.owed_space |= text.startswith(" ")
            self._write(text.strip(" "))
            self.owed_space |= text.endswith(" ")

    def _write(self, text: str) -> None:
        if text:
            if self.written:
                self.written.append("\n" * self.owed_breaks or " " * self.owed_space)
            self.written.append(
                text.replace("\N{NO-BREAK SPACE}", " ").replace("\N{SOFT HYPHEN}", "")
            )
            self.owed_breaks, self.owed_space = 0, False

    def _add_lines(self, lines: Iterable[str]) -> None:
        self.owed_breaks = max(self.owed_breaks, 1)
        self._write("\n".join(lines))
        self.owed_breaks = max(self.owed_breaks, 1)

    def _add_item(self, item: Element) -> None:
        marker = "- "
        if self.number is not None:
            number = _parse_int_attribute(item, "value", self.number)
            marker, self.number = f"{number}. ", number + 1
        lines = self._box(item.children, self.style, in_list=True)
        self._add_lines(
            line and (" " * len(marker) if line_index else marker) + line
            for line_index, line in enumerate(lines)
        )

    def _add_table(self, table: Element) -> None:
        style, rows = self.style, []
        for group in sorted(
            self._parts(table, style, ROW_GROUPS),
            key=lambda part: ROW_GROUP_ORDER.index(part[0].tag),
        ):
            for row in self._parts(*group, {"tr"}):
                rows.append(
                    [
                        (cell, self._box(cell.children, cell_style))
                        for cell, cell_style in self._parts(*row, CELLS)
                    ]
                )
        self._add_lines(_render_table_rows(rows))

    def _parts(
        self, parent: Element, style: Style, tags: set[str]
    ) -> Iterator[tuple[Element, Style]]:
        """Yield visible table parts with their styles. Captions and misplaced content are rendered before the table."""
        for child in parent.children:
            if isinstance(child, str) or child.tag not in tags:
                self._add(child)
            elif (child_style := self._style_of(child, style))["display"] != "none":
                yield child, child_style


def _visible_children(element: Element) -> list[Element | str]:
    """Return the nodes to render, e.g. a closed details' summary, a select's chosen option or an input's value."""
    attributes = element.attributes
    if element.tag == "details" and "open" not in attributes:
        return [
            child
            for child in element.children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    if element.tag == "select":
        options = list(element.descendants("option"))
        if "multiple" not in attributes:
            options = [option for option in options if "selected" in option.attributes][
                -1:
            ] or options[:1]
        return [part for option in options for part in (" ", option, " ")]
    if element.tag == "input" and attributes.get("type", "text").lower() in (
        "button",
        "reset",
        "submit",
        "text",
    ):
        return [f" {attributes.get('value', '')} "]
    return (
        [" ", *element.children, " "] if element.tag == "button" else element.children
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the display width, counting wide East Asian characters as two columns and combining marks as zero."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in line
    )


def _render_table_rows(rows: list[list[tuple[Element, list[str]]]]) -> Iterator[str]:
    """Render table rows as lines of text with aligned columns."""
    grid = _place_cells(rows)
    widths = defaultdict(int)

    def span_width(column: int, colspan: int) -> int:
        return sum(widths[i] for i in range(column, column + colspan)) + len(
            CELL_SEPARATOR
        ) * (colspan - 1)

    for column, colspan, lines in sorted(
        (cell for row in grid for cell in row), key=lambda cell: cell[1]
    ):
        required_width = min(max(map(_display_width, lines), default=0), WIDEST_COLUMN)
        widths[column + colspan - 1] += max(
            required_width - span_width(column, colspan), 0
        )
    for row in grid:
        if len(row) > MOST_COLUMNS:
            yield CELL_SEPARATOR.join(" ".join(lines) for _, _, lines in row)
            continue
        for line_index in range(max((len(lines) for _, _, lines in row), default=0)):
            texts = [
                lines[line_index] if line_index < len(lines) else ""
                for _, _, lines in row
            ]
            while texts and not texts[-1]:
                texts.pop()
            padded = (
                text + " " * (span_width(column, colspan) - _display_width(text))
                for text, (column, colspan, _) in zip(texts, row)
            )
            yield CELL_SEPARATOR.join(padded).rstrip(" ")


def _place_cells(
    rows: list[list[tuple[Element, list[str]]]],
) -> list[list[tuple[int, int, list[str]]]]:
    """Return each cell as (start column, colspan, lines), with empty placeholders for slots covered by a rowspan."""
    grid, occupied_until = [], {}
    for row_index, row in enumerate(rows):
        grid_row, column = [], 0
        for cell, lines in row:
            while column < MOST_COLUMNS and occupied_until.get(column, 0) > row_index:
                grid_row.append((column, 1, []))
                column += 1
            colspan = min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), MOST_COLUMNS
            )
            rowspan = _parse_int_attribute(cell, "rowspan", 1) or len(rows)
            grid_row.append((column, colspan, lines))
            occupied_until |= dict.fromkeys(
                range(column, column + colspan), row_index + rowspan
            )
            column += colspan
        grid.append(grid_row)
    return grid
