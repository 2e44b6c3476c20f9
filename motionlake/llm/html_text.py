"""Text of HTML pages, laid out as a reader sees it.

A tree is built from the tags, with end tags that HTML lets authors leave out
put in. Rendering walks the tree: hidden parts are left out, blocks stand
apart, list items get their marks, and table cells are aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style template noembed noframes noscript iframe object audio video canvas datalist title".split())
# Parts of drawings and formulas that are not shown.
UNSEEN = frozenset("annotation annotation-xml defs desc metadata".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tr ul caption".split()
)
# Blocks with an empty line around them.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
# A start tag ends these open elements, looked for up to the elements behind the bar.
_CELLS, _ROWS = ("td", "th"), ("td", "th", "tr")
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu", "dir")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("option", "optgroup"), ("select",)),
    "td": (_CELLS, ("tr", "table")),
    "th": (_CELLS, ("tr", "table")),
    "tr": (_ROWS, ("table",)),
    **{name: ((*_ROWS, "thead", "tbody", "tfoot", "caption", "colgroup"), ("table",)) for name in ("thead", "tbody", "tfoot")},
}
# Where in a table its parts belong; what else is open there ends.
TABLE_PLACES = {
    **{name: ("tr", "thead", "tbody", "tfoot", "table") for name in ("td", "th")},
    "tr": ("thead", "tbody", "tfoot", "table"),
    **{name: ("table",) for name in ("thead", "tbody", "tfoot", "caption", "colgroup")},
}
# Parts that hold only other parts: further text in them is shown before the table.
FRAMES = frozenset("table thead tbody tfoot tr colgroup".split())
# Inputs that show their value as a label.
BUTTONS = frozenset("submit button reset".split())
# Columns are as wide as their widest cell of at most WIDEST characters, and begin within SCREEN characters.
WIDEST, SCREEN = 60, 200
# Elements that an open paragraph ends at.
ENDS_PARAGRAPH = BLOCK - {"body", "html", "tr", "option", "caption", "legend", "summary"}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)", re.S)
_TAG_REST = re.compile(r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\f\r]+")


class Element:
    __slots__ = ("name", "attributes", "children")

    def __init__(self, name: str, attributes: dict[str, str]):
        self.name, self.attributes, self.children = name, attributes, []


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(text)} if "=" in text or text.strip(" /\n\t") else {}


def parse(page: str) -> Element:
    """The tree of a page. Unclosed and stray tags never fail."""
    root = Element("html", {})
    open_ = [root]
    counts: dict[str, int] = {}

    def close(names: tuple[str, ...], fence: tuple[str, ...]) -> None:
        """End the outermost open element of ``names`` inside the nearest of ``fence``."""
        if not any(counts.get(name) for name in names):
            return
        found = 0
        for at in range(len(open_) - 1, 0, -1):
            if open_[at].name in names:
                found = at
            elif open_[at].name in fence:
                break
        if found:
            for element in open_[found:]:
                counts[element.name] -= 1
            del open_[found:]

    def cut(at: int) -> None:
        for element in open_[at:]:
            counts[element.name] -= 1
        del open_[at:]

    # The part that the last text or element moved out of a table stood in.
    moved_from = None

    def add(node: str | Element) -> None:
        """Put a node into the open element, or before the table if it is no part of one."""
        nonlocal moved_from
        inside = open_[-1]
        if inside.name in FRAMES and counts.get("table") and not (isinstance(node, Element) and (node.name in TABLE_PLACES or node.name == "col")):
            if isinstance(node, Element) or node.strip() or inside is moved_from:
                table = next(i for i in range(len(open_) - 1, 0, -1) if open_[i].name == "table")
                open_[table - 1].children[-1:-1] = [node] if inside is moved_from else [" ", node]
                moved_from = inside
                return
        inside.children.append(node)

    at = 0
    # After a quote that never ends, quotes say nothing about where tags end.
    quotes = True
    while match := _MARKUP.search(page, at):
        if match.start() > at:
            add(html.unescape(page[at : match.start()]))
        at = match.end()
        if not match[2]:
            continue
        rest = _TAG_REST.match(page, at) if quotes else None
        end = rest.end() if rest else page.find(">", at) + 1
        if not end:
            # No tag ends any more: what follows is text.
            at = match.start()
            break
        quotes, inside_tag, at = rest is not None, page[at : end - 1], end
        name = match[2].lower()
        if match[1]:
            if counts.get(name):
                fence = ("table",) if name not in ("table", "body", "html") else ()
                last = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].name == name or open_[i].name in fence), 0)
                if last and open_[last].name == name:
                    for element in open_[last:]:
                        counts[element.name] -= 1
                    del open_[last:]
            elif name in ("p", "br"):
                add(Element(name, {}))
            continue
        if name in ("html", "body"):
            if name == "body" and counts.get("head"):
                close(("head",), ())
            root.attributes.update(_attributes(inside_tag))
            continue
        if counts.get("head") and name not in ("base", "link", "meta", "noscript", "script", "style", "template", "title"):
            close(("head",), ())
        if name in ENDS_PARAGRAPH:
            close(("p",), ("td", "th", "table", "button", "object"))
        if name in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[name])
        if counts.get("table"):
            if name in TABLE_PLACES:
                cut(next(i for i in range(len(open_) - 1, 0, -1) if open_[i].name in TABLE_PLACES[name]) + 1)
                if name in ("td", "th") and open_[-1].name != "tr":
                    row = Element("tr", {})
                    open_[-1].children.append(row)
                    open_.append(row)
                    counts["tr"] = counts.get("tr", 0) + 1
            elif open_[-1].name in FRAMES:
                if name == "form":
                    continue
                if name == "table":
                    cut(next(i for i in range(len(open_) - 1, 0, -1) if open_[i].name == "table"))
        element = Element(name, _attributes(inside_tag) if inside_tag else {})
        add(element)
        if name in ("svg", "math") or counts.get("svg") or counts.get("math"):
            if name in UNSEEN:
                element.attributes["hidden"] = ""
            if inside_tag.endswith("/"):
                continue
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            text = page[at : end.start() if end else len(page)]
            element.children.append(html.unescape(text) if name in ("textarea", "title") else text)
            at = end.end() if end else len(page)
        elif name not in VOID:
            open_.append(element)
            counts[name] = counts.get(name, 0) + 1
    if at < len(page):
        add(html.unescape(page[at:]))
    return root


def visible(element: Element) -> bool:
    if element.name in HIDDEN or "hidden" in element.attributes:
        return False
    if "style" in element.attributes and _HIDING_STYLE.search(element.attributes["style"]):
        return False
    return True


class Lines:
    """Text under layout: white space collapses, and blocks ask for line ends before the next text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.indent = ""
        self.mark = ""

    def text(self, text: str, keep_space: bool = False) -> None:
        if keep_space:
            for i, line in enumerate(text.split("\n")):
                if i:
                    self.line_end()
                if line:
                    self._add(line)
            return
        words = _SPACE.sub(" ", text)
        if words[:1] == " ":
            self.space = True
        if core := words.strip(" "):
            self._add(core)
            self.space = words[-1] == " "

    def _add(self, text: str) -> None:
        if self.breaks or not self.parts:
            if self.parts:
                self.parts.append("\n" * self.breaks)
            self.parts.append(self.indent[: len(self.indent) - len(self.mark)] + self.mark)
            self.mark = ""
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def block(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def line_end(self) -> None:
        self.breaks, self.space = self.breaks + 1, False

    def result(self) -> str:
        return "".join(self.parts)


def _rows(table: Element) -> Iterator[list[Element]]:
    """Cells of a table's own rows."""
    for part in table.children:
        if isinstance(part, Element) and visible(part):
            if part.name == "tr":
                yield [x for x in part.children if isinstance(x, Element) and x.name in ("td", "th") and visible(x)]
            elif part.name in ("thead", "tbody", "tfoot"):
                yield from _rows(part)


def _span(cell: Element, name: str, most: int) -> int:
    """How many columns or rows a cell takes up."""
    text = cell.attributes.get(name, "").strip()
    return min(max(int(text), 1), most) if re.fullmatch(r"[0-9]{1,9}", text) else 1


def columns(rows: list[list[Element]]) -> list[list[tuple[int, int]]]:
    """First column and width in columns of every cell, below and beside cells that span several."""
    taken: dict[int, int] = {}
    places = []
    for r, row in enumerate(rows):
        column, places_of_row = 0, []
        for cell in row:
            while taken.get(column, 0) > r:
                column += 1
            wide, high = _span(cell, "colspan", 100), _span(cell, "rowspan", 65_534)
            places_of_row.append((column, wide))
            if high > 1:
                taken.update(dict.fromkeys(range(column, column + wide), r + high))
            column += wide
        places.append(places_of_row)
    return places


def aligned(rows: list[list[str]], places: list[list[tuple[int, int]]]) -> str:
    """Rows of cells in columns; a cell's further lines stand below its first.

    What follows a cell too long for its column is moved to the right, in its line only.
    """
    widths: dict[int, int] = {}
    split = [[cell.split("\n") for cell in row] for row in rows]
    for row, at in zip(split, places):
        for cell, (column, wide) in zip(row, at):
            fitting = (len(line) for line in cell if wide == 1 and len(line) <= WIDEST)
            widths[column] = max(widths.get(column, 0), max(fitting, default=0))
    begins, begin = {}, 0
    for column in sorted(widths):
        begins[column] = min(begin, SCREEN)
        begin += widths[column] + 2
    lines = []
    for row, at in zip(split, places):
        below: dict[int, list[tuple[int, str]]] = {}
        for cell, (column, _) in zip(row, at):
            for k, text in enumerate(cell):
                if text.strip():
                    below.setdefault(k, []).append((begins[column], text))
        for k in sorted(below):
            line, length = [], 0
            for begin, text in below[k]:
                gap = max(begin - length, 2 if length else 0)
                line += [" " * gap, text]
                length += gap + len(text)
            lines.append("".join(line).rstrip())
    return "\n".join(lines)


def render(root: Element) -> str:
    """Lay out a tree's visible text. Depth is bounded by memory, not by the call stack."""
    out = Lines()
    # Steps still to do, last first: nodes, or functions to call.
    todo: list = [(root, False, ())]
    while todo:
        step = todo.pop()
        if callable(step):
            step()
            continue
        node, keep_space, lists = step
        if isinstance(node, str):
            out.text(node, keep_space)
            continue
        if not visible(node):
            continue
        name = node.name
        if name == "br":
            out.line_end()
            continue
        if name == "img":
            out.text(node.attributes.get("alt", ""))
            continue
        if name == "input":
            if node.attributes.get("type", "").lower() in BUTTONS:
                out.space = True
                out.text(node.attributes.get("value", ""))
                out.space = True
            continue
        if name == "table" and (rows := list(_rows(node))):
            _table(out, node, rows, todo)
            continue
        gap = 0 if name not in BLOCK else 2 if name in SPACED and not (lists and name in ("ul", "ol")) else 1
        inner = out
        if gap:
            out.block(gap)
            todo.append(lambda gap=gap, out=inner: out.block(gap))
        if name in ("ul", "ol", "menu", "dir"):
            start = node.attributes.get("start", "1")
            lists = (*lists[-50:], [int(start) if name == "ol" and re.fullmatch(r"-?\d{1,9}", start) else 1 if name == "ol" else None])
        elif name == "li":
            number = lists[-1][0] if lists else None
            mark = "- " if number is None else f"{number}. "
            if number is not None:
                lists[-1][0] += 1
            indent = out.indent
            out.indent, out.mark = indent + " " * len(mark), mark
            todo.append(lambda indent=indent: (setattr(out, "indent", indent), setattr(out, "mark", "")))
        elif name in ("dd", "blockquote"):
            indent = out.indent
            out.indent = indent + "  "
            todo.append(lambda indent=indent: setattr(out, "indent", indent))
        elif name in ("td", "th"):
            out.space = True
        elif name == "text" or name == "tspan" and "x" in node.attributes:
            # Labels of a drawing stand apart.
            out.space = True
            todo.append(lambda: setattr(out, "space", True))
        keep_space = keep_space or name in ("pre", "textarea", "xmp")
        todo.extend((child, keep_space, lists) for child in reversed(node.children))
    return out.result()


def _table(out: Lines, table: Element, rows: list[list[Element]], todo: list) -> None:
    """Text of a table whose cells hold no further table is aligned; others are laid out cell by cell."""
    out.block(2)
    todo.append(lambda: out.block(2))
    captions = [x for x in table.children if not (isinstance(x, Element) and x.name in ("tr", "thead", "tbody", "tfoot", "colgroup"))]
    if _holds_table(rows):
        for row in reversed(rows):
            todo.append(lambda: out.block(1))
            todo.extend((part, False, ()) for cell in reversed(row) for part in (" ", *reversed(cell.children)))
    else:
        def lay_out() -> None:
            cells = [[render(_group(cell)) for cell in row] for row in rows]
            for line in aligned(cells, columns(rows)).split("\n"):
                if line.strip():
                    out.block(1)
                    out.text(line, keep_space=True)

        todo.append(lay_out)
    todo.append(lambda: out.block(1))
    todo.extend((child, False, ()) for child in reversed(captions))


def _group(cell: Element) -> Element:
    group = Element("span", {})
    group.children = cell.children
    return group


def _holds_table(rows: list[list[Element]]) -> bool:
    todo = [child for row in rows for cell in row for child in cell.children]
    while todo:
        node = todo.pop()
        if isinstance(node, Element):
            if node.name == "table":
                return True
            todo.extend(node.children)
    return False


def page_text(page: str) -> str:
    """All visible text of an HTML page."""
    return render(parse(page))


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of every page: page_id, text and n_chars.

    ``pages`` needs ``page_id`` and ``html``; other columns are ignored. Null
    and empty pages give an empty text. Broken markup is read as far as it can
    be, and never fails.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(page.as_py() or "") for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "text", "n_chars"]
            )

    return pages.select("page_id", "html").mapInArrow(extract, "page_id long, text string, n_chars long")
