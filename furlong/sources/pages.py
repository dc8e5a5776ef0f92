"""Race cards scraped from stored web pages.

A page's runner table is read by cell position: the first ``table`` of the
document, its rows after the first, cells 1-4 as draw, name, form and
age/sex, the second-to-last cell as weight and the last as odds. Pages are
parsed where they lie with the standard-library HTML parser, one page per
call inside ``mapInPandas``; one pass emits the runner rows and one status
line per page.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.session import ship_package

MIN_CELLS = 4
VOID_TAGS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"])

PAGE_FIELDS = ["draw", "name", "form", "age_sex", "weight", "odds"]

EXTRACTED_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in PAGE_FIELDS],
    T.StructField("status", T.StringType()),
    T.StructField("n_runners", T.IntegerType()),
])


class _Node:
    __slots__ = ("tag", "children")

    def __init__(self, tag: str):
        self.tag = tag
        self.children: list = []


class _TreeBuilder(HTMLParser):
    """Builds a light element tree; end tags close the nearest open match."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document")
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag)
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # The parser splits text at a stray "<"; such pieces are one fragment.
        siblings = self.stack[-1].children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(_Node("#comment"))

    def parse_marked_section(self, i, report=1):
        """Skip sections such as ``<![if ...]>`` of a kind the parser doesn't know."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else -1


def _descendants(node: _Node, tags: frozenset) -> Iterator[_Node]:
    """Elements with one of ``tags`` below ``node``, in document order."""
    todo = list(reversed(node.children))
    while todo:
        item = todo.pop()
        if isinstance(item, _Node):
            if item.tag in tags:
                yield item
            todo.extend(reversed(item.children))


def _text(node: _Node) -> str:
    """Every text fragment stripped, empty ones dropped, joined without separator."""
    parts = []
    todo = list(reversed(node.children))
    while todo:
        item = todo.pop()
        if isinstance(item, _Node):
            todo.extend(reversed(item.children))
        else:
            s = item.strip()
            if s:
                parts.append(s)
    return "".join(parts)


def extract_runner_rows(html: str | None) -> tuple[str, list[dict]]:
    """Status (``ok``, ``no_table``, ``no_rows``) and runner rows of one page."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    table = next(_descendants(builder.root, frozenset(["table"])), None)
    if table is None:
        return "no_table", []
    rows = []
    for tr in list(_descendants(table, frozenset(["tr"])))[1:]:
        cells = [_text(c) for c in _descendants(tr, frozenset(["td", "th"]))]
        if len(cells) < MIN_CELLS:
            continue
        rows.append({"draw": cells[0], "name": cells[1], "form": cells[2], "age_sex": cells[3],
                     "weight": cells[-2], "odds": cells[-1], "row_no": len(rows) + 1})
    return ("ok" if rows else "no_rows"), rows


# A page may hold thousands of runner rows, which take far more memory as Python objects than as columns.
PAGES_AT_ONCE = 50


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in EXTRACTED_SCHEMA.fields]
    blank = dict.fromkeys(columns)      # absent values stay None, not NaN
    for batch in (b.iloc[i:i + PAGES_AT_ONCE] for b in batches for i in range(0, len(b), PAGES_AT_ONCE)):
        out = []
        for page_id, status_code, html in zip(batch["page_id"], batch["http_status"], batch["html"]):
            page_id = int(page_id)
            if pd.notna(status_code) and int(status_code) != 200:
                status, rows = "http_error", []
            else:
                try:
                    status, rows = extract_runner_rows(html)
                except Exception:  # a page the parser cannot read has no rows
                    status, rows = "no_table", []
            out.append({**blank, "page_id": page_id, "status": status, "n_runners": len(rows)})
            out.extend({**blank, "page_id": page_id, "status": "row", **r} for r in rows)
        frame = pd.DataFrame(out, columns=columns, dtype=object)
        yield frame.astype({"page_id": "Int64", "row_no": "Int32", "n_runners": "Int32"})


def extract_pages(pages: DataFrame) -> DataFrame:
    """Runner rows (``status = 'row'``) and one status line per page."""
    if "http_status" not in pages.columns:
        pages = pages.withColumn("http_status", F.lit(None).cast("int"))
    ship_package(pages.sparkSession)
    return pages.select("page_id", "http_status", "html").mapInPandas(_extract_batches,
                                                                      EXTRACTED_SCHEMA)


def page_cards(extracted: DataFrame) -> DataFrame:
    return extracted.filter(F.col("status") == "row").select("page_id", "row_no", *PAGE_FIELDS)


def page_status(extracted: DataFrame) -> DataFrame:
    return extracted.filter(F.col("status") != "row").select("page_id", "status", "n_runners")
