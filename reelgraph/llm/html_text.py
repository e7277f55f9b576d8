"""Visible text of web pages, laid out as a reader sees it.

Pages are parsed into a tree, with the end tags that HTML lets authors leave out.
Hidden parts are skipped. Paragraphs and headings stand apart, list items get
markers and indents, and the cells of a table line up in columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
# For the rest of a page once a quote is left open.
PLAIN_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S)
# Deeper elements lie beside each other, as in browsers.
MAX_DEPTH = 512
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
DECLARATION = re.compile(r"""(?:[^;"'(]|"[^"]*"|'[^']*'|\([^)]*\))++""")
# Attributes that can hide an element; without them the others aren't read.
HIDING = re.compile("hidden|style|display|visibility", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title textarea xmp iframe noembed noframes".split())
UNSEEN = set("head script style title template noscript iframe noembed noframes datalist object video audio canvas".split())
# Parts of drawings and formulas that aren't shown, and those that hold text or HTML.
UNSEEN_IN = {
    "svg": set("desc metadata defs symbol clippath mask pattern marker".split()),
    "math": {"annotation", "annotation-xml", "mphantom"},
}
HTML_INSIDE = set("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
SVG_TEXT = {"text", "tspan", "textpath", "a"}
# Start tags that end an open drawing or formula.
ENDS_DRAWING = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre "
    "ruby s small span strong strike sub sup table tt u ul var".split()
)
CHOICES = {"select", "optgroup", "option"}
# What can stand in a head. Anything else ends it, since its end tag and the body's start tag may be left out.
IN_HEAD = set("head base basefont bgsound link meta title style script noscript noframes template".split())
# Elements with a line of their own, and those of them with a blank line around.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | set("html body address article aside center dd details dialog div dt fieldset figcaption footer form header hr legend li main menu nav search section summary caption".split())
# The open elements that a start tag ends, and those beyond which it doesn't look.
LISTS, CELLS = {"ul", "ol", "menu"}, {"td", "th", "caption"}
ENDS = {
    "li": ({"li"}, LISTS | CELLS),
    "dt": ({"dt", "dd"}, {"dl"} | CELLS),
    "dd": ({"dt", "dd"}, {"dl"} | CELLS),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"select", "datalist"}),
} | dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption"}, {"table"}))
ENDS |= dict.fromkeys(BLOCKS - set(ENDS), ({"p"}, CELLS | {"table"}))


def attributes_of(text: str) -> dict[str, str]:
    """The attributes of a start tag by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(text):
        value = value[1:-1] if value[:1] in ("'", '"') and value[-1:] == value[:1] else value
        found.setdefault(name.lower(), html.unescape(value))
    return found


def style_of(text: str) -> dict[str, str]:
    """The declarations of a style attribute by property; the last of a property counts."""
    parts = (part.partition(":") for part in DECLARATION.findall(re.sub(r"/\*.*?\*/", "", text, flags=re.S)))
    return {name.strip().lower(): value.lower().replace("!important", "").strip() for name, _, value in parts}


class Node:
    """An element: its tag, how it is shown, and its children, which are nodes and strings.

    A hidden element takes all below it along. Of an invisible one (visible is
    False), elements below can be visible again. space is svg or math where the
    children are parts of a drawing or formula.
    """

    __slots__ = ("attributes", "children", "hidden", "space", "tag", "visible")

    def __init__(self, tag: str, attributes: str = "", space: str = "") -> None:
        self.tag = tag
        self.space = tag if tag in UNSEEN_IN else "" if tag in HTML_INSIDE else space
        self.attributes = attributes_of(attributes) if tag in CHOICES or HIDING.search(attributes) else {}
        self.children: list[Node | str] = []
        shown = self.attributes if space == "svg" else {}
        if self.attributes:
            shown = shown | style_of(self.attributes.get("style", ""))
        self.hidden = tag in UNSEEN or tag in UNSEEN_IN.get(space, ())
        self.hidden |= shown["display"] == "none" if "display" in shown else "hidden" in self.attributes
        self.visible = {"hidden": False, "collapse": False, "visible": True}.get(shown.get("visibility", ""))


def shown_choices(select: Node) -> list[Node | str]:
    """What a select shows: every option if it is a list, otherwise the chosen one."""
    lines: list[Node | str] = []
    options: list[Node] = []
    below = select.children[::-1]
    while below:
        node = below.pop()
        if isinstance(node, str):
            continue
        if node.tag == "option":
            if node.attributes.get("label"):
                node.children = [node.attributes["label"]]
            options.append(node)
            lines.append(node)
            continue
        if node.tag == "optgroup" and not node.hidden:
            lines.append(node.attributes.get("label", ""))
        for child in node.children:
            if isinstance(child, Node) and "disabled" in node.attributes:
                child.attributes.setdefault("disabled", "")
        below += node.children[::-1]
    size = select.attributes.get("size", "").strip()
    if "multiple" in select.attributes or (size.isdecimal() and int(size[:9]) > 1):
        return [part for line in lines for part in (line, Node("br"))]
    chosen = [o for o in options if "selected" in o.attributes][-1:] or [o for o in options if "disabled" not in o.attributes][:1]
    for option in chosen:
        option.hidden = False
    return [*chosen]


def parse(page: str) -> Node:
    """The tree of a page; tags that don't fit are ignored, as browsers do."""
    root = Node("html")
    open_ = [root]
    selects = []
    at, last = 0, page.rfind(">") + 1
    pattern = TAG

    def next_tag() -> re.Match | None:
        nonlocal pattern
        found = pattern.search(page, at, last)
        plain = PLAIN_TAG.search(page, at, last) if pattern is TAG else found
        if plain and (not found or plain.start() < found.start()):
            pattern, found = PLAIN_TAG, plain
        return found

    def close(tags: set[str], barrier: set[str]) -> None:
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in tags:
                del open_[i:]
                return
            if open_[i].tag in barrier:
                return

    def add_text(text: str) -> None:
        if open_[-1].tag == "head" and text.strip(" \t\n\r\f"):
            open_.pop()
        # Between the shapes of a drawing nothing is written.
        if open_[-1].space != "svg" or open_[-1].tag in SVG_TEXT:
            open_[-1].children.append(text)

    while match := next_tag():
        if match.start() > at:
            add_text(html.unescape(page[at : match.start()]))
        at = match.end()
        slash, name, attributes = match.groups()
        if not name:
            continue
        tag = name.lower()
        if slash:
            close({tag}, {"table"} if tag not in ("table", "body", "html") else set())
            continue
        if tag in ENDS_DRAWING:
            while open_[-1].space:
                open_.pop()
        if tag == "optgroup":
            close({"optgroup"}, {"select"})
        if tag in ENDS:
            close(*ENDS[tag])
        if tag == "html":
            continue
        if open_[-1].tag == "head" and tag not in IN_HEAD:
            open_.pop()
        space = open_[-1].space
        node = Node(tag, attributes, space)
        open_[-1].children.append(node)
        if tag == "select":
            selects.append(node)
        if (space or tag in UNSEEN_IN) and attributes.endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            stop = end.start() if end else len(page)
            node.children.append(html.unescape(page[at:stop]) if tag == "textarea" else page[at:stop])
            at = stop
        if tag not in VOID and len(open_) < MAX_DEPTH:
            open_.append(node)
    # What follows the last whole tag is text, up to a comment that never ends.
    add_text(html.unescape(page[at:].split("<!--")[0]))
    for select in selects:
        select.children = shown_choices(select)
    return root


class Lines:
    """Text being laid out: finished lines, the open line, and a blank line that may be due."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.now = ""
        self.gap = False
        self.indent, self.marker = 0, ""

    def text(self, text: str) -> None:
        words = SPACES.sub(" ", text)
        if not self.now or self.now.endswith(" "):
            words = words.removeprefix(" ")
        self.now += words

    def end_line(self, gap: bool = False) -> None:
        line = self.now.rstrip(" ")
        if line:
            if self.gap and self.done:
                self.done.append("")
            self.gap = False
            lead = " " * (self.indent - len(self.marker)) + self.marker
            self.done.append(lead + line)
            self.marker = ""
        self.now = ""
        self.gap |= gap

    def finish(self) -> list[str]:
        self.end_line()
        return self.done


def walk(root: Node) -> Iterator[tuple[Node | str, bool]]:
    """Visible nodes in order, each with True when it begins and False when it ends."""
    stack: list[tuple[Node | str, bool, bool]] = [(root, True, True)]
    while stack:
        node, begins, visible = stack.pop()
        if isinstance(node, str):
            if visible:
                yield node, begins
        elif not node.hidden:
            yield node, begins
            if begins:
                visible = visible if node.visible is None else node.visible
                stack.append((node, False, visible))
                stack += [(child, True, visible) for child in reversed(node.children)]


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """Lines of a table whose cells, each a list of lines, start in the same columns."""
    widths = [max((len(line) for row in rows if i < len(row) for line in row[i]), default=0) for i in range(max(map(len, rows), default=0))]
    found = []
    for row in rows:
        for i in range(max(map(len, row), default=0)):
            cells = (cell[i] if i < len(cell) else "" for cell in row)
            found.append("  ".join(cell.ljust(width) for cell, width in zip(cells, widths, strict=False)).rstrip())
    return found


def render(page: str) -> str:
    """The visible text of a page."""
    out, outer = Lines(), []
    tables: list[list[list[list[str]]]] = []
    lists: list[int | None] = []
    pre = 0
    for node, begins in walk(parse(page)):
        if isinstance(node, str):
            if pre:
                first, *rest = node.split("\n")
                out.now += first
                for line in rest:
                    out.end_line()
                    out.now = line
            else:
                out.text(node)
            continue
        tag = node.tag
        if tag in BLOCKS or (tag == "text" and node.space == "svg"):
            out.end_line(gap=tag in SPACED and not (tag in LISTS and len(lists) > (0 if begins else 1)))
        elif tag == "br" and begins:
            out.end_line()
        if tag == "pre":
            pre += 1 if begins else -1
        elif tag in LISTS:
            lists.append(1 if tag == "ol" else None) if begins else lists.pop()
            step = 4 if tag == "ol" else 2
            out.indent += step if begins else -step
        elif tag == "li" and begins:
            number = lists[-1] if lists else None
            out.marker = f"{number}. " if number else "- "
            if number:
                lists[-1] = number + 1
        elif tag == "li":
            out.marker = ""
        elif tag == "table" and begins:
            tables.append([])
        elif tag == "tr" and begins and tables:
            tables[-1].append([])
        elif tag in ("td", "th") and begins and tables:
            outer.append(out)
            out = Lines()
        elif tag in ("td", "th") and tables:
            cell, out = out.finish(), outer.pop()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append(cell)
        elif tag == "table":
            for line in aligned(tables.pop()):
                out.now = line
                out.end_line()
            out.gap = True
    return "\n".join(out.finish())


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id and the visible text of each page.

    Null pages give null, empty ones and those without visible text an empty
    string. Repeated rows stay repeated; other columns are ignored.
    """

    @F.pandas_udf("string")
    def text(batch: pd.Series) -> pd.Series:
        return batch.map(render, na_action="ignore").astype(object)

    return pages.select("page_id", text("html").alias("text"))
