"""Screener pages: extract the main results table of each landed HTML page.

The parse runs in Python workers through `mapInArrow` (the JVM has no HTML
parser that tolerates unclosed tags); everything after it is built-in Spark.
The tree follows the forgiving rules of a plain `html.parser` tree builder:
an end tag closes the nearest open tag of that name and stray end tags are
ignored; nothing is closed implicitly.

Most of a page is data rows whose cells hold only text and closed inline tags. Such a row means the same wherever
it stands, so one expression finds whole runs of them and the tree keeps each row as a single node that splits its
cells itself. Cells that no reader asks for are never cleaned and never leave the worker.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.functions.numbers import arrow_br_number
from fundlake.functions.text import python_fold

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr basefont bgsound frame spacer".split()
)
# Text inside these tags is not page text.
HIDDEN_TEXT_TAGS = frozenset(("script", "style", "template"))

_ATTRIBUTES = r'(?:[ \t\r\n\f]++[a-zA-Z-]++="[^"<>]*+")*+'


def _inline(content: str) -> str:
    """Text and closed inline tags around `content`."""
    tags = "|".join(f"<{t}{_ATTRIBUTES}>{content}</{t}>" for t in ("a", "b", "em", "font", "i", "small", "span", "strong"))
    return f"[^<]*+(?:(?:{tags})[^<]*+)*+"


_PLAIN_ROW = rf"<tr{_ATTRIBUTES}>\s*+(?:<td{_ATTRIBUTES}>{_inline(_inline('[^<]*+'))}</td>\s*+)++</tr>"
#: Data rows, one after another, that hold nothing but closed cells of text and inline tags, at most two deep.
PLAIN_ROWS = re.compile(rf"{_PLAIN_ROW}(?:\s*+{_PLAIN_ROW})*+")
#: A plain row's cell with a single piece of text, whatever tags stand around it.
PLAIN_CELL = re.compile(r"<td[^>]*+>(?:<(?!/)[^>]*+>)*+([^<]*+)(?:</(?!td)[^>]*+>)*+</td>")
_QUOTED = r"""[^<>"']*+(?:(?:"[^"<>]*+"|'[^'<>]*')[^<>"']*+)*+"""
#: Text, comments, scripts and tags with closed quotes: nothing that could reach into a row after it.
CLOSED_MARKUP = re.compile("(?:" + "|".join((
    "[^<]++", "<(?![a-zA-Z!/?])", "<!--(?!-?>)(?:(?!--!?>).)*+-->",
    *(rf"<{tag}(?![a-zA-Z]){_QUOTED}>.*?</{tag}>" for tag in sorted(HIDDEN_TEXT_TAGS - {"template"})),
    f"<[a-zA-Z!/?]{_QUOTED}>")) + ")*+", re.DOTALL)
#: Tags that no plain row has inside.
TABLE_TAGS = frozenset(("table", "thead", "tbody", "tr", "th"))
#: The attribute that numbers the runs of plain rows taken out of a page.
RUN_NUMBER = "plain-rows"

PARSED_COLUMNS = "row_pos int, cells map<string,string>, error string"
#: Pages parsed before their rows leave the worker, so a task holds few pages' rows.
PAGES_AT_ONCE = 16


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []

    def iter(self, tag):
        """Descendants with this tag name, in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                if node.tag == tag:
                    yield node
                if not (tag in TABLE_TAGS and isinstance(node, _PlainRow)):
                    stack.extend(reversed(node.children))

    def find(self, tag):
        return next(self.iter(tag), None)

    def text(self):
        """Text fragments, each stripped, joined with nothing."""
        parts = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                if node.tag not in HIDDEN_TEXT_TAGS:
                    stack.extend(reversed(node.children))
            else:
                piece = node.strip()
                if piece:
                    parts.append(piece)
        return "".join(parts)

    def cell_texts(self, size, places):
        """The texts of the data cells at `places`; None unless the row has `size` cells."""
        cells = list(self.iter("td"))
        return [cells[k].text() for k in places] if len(cells) == size else None


class _PlainRow(_Node):
    """One of PLAIN_ROWS; its nodes are built only if something looks for them."""

    __slots__ = ("source", "_nodes")

    def __init__(self, source):
        self.tag = "tr"
        self.attrs = {}
        self.source = source
        self._nodes = None

    @property
    def children(self):
        if self._nodes is None:
            self._nodes = _build(self.source, []).root.find("tr").children
        return self._nodes

    def cell_texts(self, size, places):
        if self.source.count("</td>") != size:
            return None
        if not places:
            return []
        cells = PLAIN_CELL.findall(self.source)
        if len(cells) != size:
            row = self.source[self.source.index(">") + 1:]
            cells = [cell[cell.index(">") + 1:] for cell in row.split("</td>")[:-1]]
        return [_plain_text(cells[k]) for k in places]


def _plain_text(content):
    """`_Node.text` of a plain row's cell."""
    if "<" in content:
        return "".join([unescape(piece).strip() for piece in re.split("<[^>]*>", content)])
    return (unescape(content) if "&" in content else content).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self, plain_rows):
        super().__init__(convert_charrefs=True)
        self.root = _Node("[document]", {})
        self.stack = [self.root]
        self.plain_rows = plain_rows
        self.numbers = []

    def handle_starttag(self, tag, attrs):
        if self.plain_rows and attrs and attrs[0][0] == RUN_NUMBER:
            self.numbers.append(attrs[0][1])
            run = self.plain_rows[min(len(self.numbers), len(self.plain_rows)) - 1]
            rows = [_PlainRow(row) for row in run.split("</tr>")[:-1]]
            self.stack[-1].children.extend(rows)
            node = rows[-1]
        else:
            node = _Node(tag, dict(attrs))
            self._append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._append(_Node(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
        self._break()

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] = children[-1] + data
        else:
            children.append(data)

    def handle_comment(self, data):
        self._break()

    def parse_marked_section(self, i, report=1):
        """A declaration such as `<![x]>` counts as a comment, whatever it says."""
        end = self.rawdata.find(">", i)
        if end < 0:
            return -1
        self._break()
        return end + 1

    def _break(self):
        """Text after this point is a fragment of its own."""
        self._append(_Node("", {}))

    def _append(self, node):
        self.stack[-1].children.append(node)


def _build(html, plain_rows):
    builder = _TreeBuilder(plain_rows)
    builder.feed(html)
    builder.close()
    return builder


def _tree(html):
    """The root of a page's tree."""
    runs = []

    def take_out(run):
        runs.append(run[0])
        return f"<tr {RUN_NUMBER}={len(runs) - 1}></tr>"

    rest = PLAIN_ROWS.sub(take_out, html)
    if runs and CLOSED_MARKUP.fullmatch(rest):
        builder = _build(rest, runs)
        # Otherwise some of them were no rows, but part of a comment or a script.
        if builder.numbers == [str(k) for k in range(len(runs))]:
            return builder.root
    return _build(html, []).root


def _main_table(html: str | None):
    """(table, folded headers, error) of a page's main table.

    error is 'no_html', 'no_table' or 'no_header' when the page yields no table.
    """
    if html is None:
        return None, [], "no_html"
    root = _tree(html)
    table = next((t for t in root.iter("table") if t.attrs.get("id") == "resultado"), None)
    if table is None:
        table = root.find("table")
    if table is None:
        return None, [], "no_table"
    head = table.find("thead")
    if head is not None:
        header_cells = list(head.iter("th"))
    else:
        first_tr = table.find("tr")
        header_cells = list(first_tr.iter("th")) if first_tr is not None else []
    headers = [python_fold(cell.text()) for cell in header_cells]
    return table, headers, None if headers else "no_header"


def _page_rows(html: str | None, keep: Collection[str] | None):
    """(headers, rows, error) of a page's main table: the headers in `keep` (all if None), and their cells in each data row."""
    table, headers, error = _main_table(html)
    if error:
        return [], [], error
    # A repeated header keeps its first place and its last cell.
    place = {header: k for k, header in enumerate(headers) if keep is None or header in keep}
    places = list(place.values())
    rows = [tr.cell_texts(len(headers), places) for tr in (table.find("tbody") or table).iter("tr")]
    return list(place), [row for row in rows if row is not None], None


def parse_page(html: str | None):
    """Return (rows, error): rows is a list of header->text dicts; `error` as in `_main_table`."""
    headers, rows, error = _page_rows(html, None)
    return [dict(zip(headers, row)) for row in rows], error


def _parse_part(pages, seen, keep, typed):
    """Rows of the pages whose id is not in `seen`, each beside its page's other columns."""
    source, n_rows, names, errors = [], [], [], []
    keys, texts, widths = [], [], []
    for i, page_id in enumerate(pages.column("page_id").to_pylist()):
        if page_id in seen:
            continue
        seen.add(page_id)
        headers, rows, error = _page_rows(pages.column("html")[i].as_py(), keep)
        source.append(i)
        n_rows.append(len(rows))
        errors.append(error)
        widths.append(len(headers))
        keys.append(np.tile(np.arange(len(names), len(names) + len(headers)), len(rows)))
        names.extend(headers)
        for row in rows:
            texts.extend(row)
    n_rows = np.array(n_rows, int)
    # A page without data rows still gives one row, with neither place nor cells.
    taken = np.repeat(np.arange(len(source)), np.maximum(n_rows, 1))
    bare = n_rows[taken] == 0
    first = np.cumsum(np.maximum(n_rows, 1)) - np.maximum(n_rows, 1)
    ends = np.cumsum(np.where(bare, 0, np.array(widths, int)[taken]))
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32(), mask=np.append(bare, False))
    headers = pa.array(names, pa.string()).take(pa.array(np.concatenate([[], *keys]), pa.int32()))
    texts = pa.array(texts, pa.string())
    numbers = [pa.MapArray.from_arrays(offsets, headers, arrow_br_number(texts))] if typed else []
    attributes = pages.select([c for c in pages.schema.names if c != "html"]).take(pa.array(np.array(source, int)[taken], pa.int32()))
    return pa.RecordBatch.from_arrays(
        [*attributes.columns, pa.array(np.arange(len(taken)) - first[taken], pa.int32(), mask=bare), pa.MapArray.from_arrays(offsets, headers, texts),
         pa.array(errors, pa.string()).take(pa.array(taken, pa.int32())), *numbers],
        names=[*attributes.schema.names, "row_pos", "cells", "error", *(["numbers"] if typed else [])],
    )


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id; landed copies of a page are identical rows.

    The aggregation combines copies map-side, so a page landed many times
    costs one row per partition in the shuffle.
    """
    return pages.groupBy("page_id").agg(
        *[F.first(c).alias(c) for c in pages.columns if c != "page_id"]
    )


def parse_pages(pages: DataFrame, keep: Collection[str] | None = None, typed: bool = False, placed: bool = False) -> DataFrame:
    """The columns of `pages` except html, with row_pos, cells and error: one row per kept data row.

    `cells` holds the texts below the headers in `keep`, or below all of them. The rows are the same either way.
    With `typed` there is also `numbers`, the cells that hold numbers in Brazilian notation; the others are null there.

    A page without data rows gives one row with null row_pos and cells, and the reason as `error` when it
    is unreadable. The HTML moves once, into partitions that follow its size; a task parses a page's
    copies once, but copies that large partitions spread over tasks give their rows again. With `placed`, the
    pages are parsed in the partitions they are in.
    """
    schema = StructType([f for f in pages.schema.fields if f.name != "html"]
                        + StructType.fromDDL(PARSED_COLUMNS + (", numbers map<string,double>" if typed else "")).fields)

    def parse(batches):
        seen = set()
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                yield _parse_part(batch.slice(start, PAGES_AT_ONCE), seen, keep, typed)

    return (pages if placed else pages.hint("rebalance", F.col("page_id"))).mapInArrow(parse, schema)


def table_rows(pages: DataFrame, keep: Collection[str] | None = None, typed: bool = False, placed: bool = False) -> DataFrame:
    """Data rows of the readable pages; see `parse_pages` on copies, `keep`, `typed` and `placed`."""
    return parse_pages(pages, keep, typed, placed).where(F.col("row_pos").isNotNull()).drop("error")


def without_copies(table: DataFrame) -> DataFrame:
    """Each page's rows once, given the parsed rows or, which moves less, the pages that `table_rows` is to parse as `placed`.

    Pages need no comparison: all copies of a page go to one task, and the parse reads the first that a task sees.
    """
    if "html" in table.columns:
        return table.repartition("page_id")
    return table.dropDuplicates(["page_id", "row_pos"])


def screener_table_rows(pages: DataFrame) -> DataFrame:
    """Header-keyed cell text for every data row of every distinct page."""
    return table_rows(without_copies(pages.select("page_id", "html")), placed=True)


def page_headers(pages: DataFrame) -> DataFrame:
    """The columns of `pages` except html, with `headers`: the folded headers of each readable page's main table.

    Pages without data rows have headers too; unreadable pages are left out.
    """
    def parse(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                headers = [_main_table(html.as_py())[1] or None for html in part.column("html")]
                attributes = part.select([c for c in part.schema.names if c != "html"])
                yield pa.RecordBatch.from_arrays([*attributes.columns, pa.array(headers, pa.list_(pa.string()))],
                                                 names=[*attributes.schema.names, "headers"])

    schema = StructType([f for f in pages.schema.fields if f.name != "html"] + StructType.fromDDL("headers array<string>").fields)
    return pages.hint("rebalance").mapInArrow(parse, schema).where(F.col("headers").isNotNull())
