"""One extraction job for any page layout: a table of pages in, a table of records out.

Python only locates elements and reads their raw text. A field is null if its element is absent and
empty if the element is, so fallbacks and cleaning can follow as native expressions.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import ArrayType, StructType

from formulary.functions.markup import Element, Page
from formulary.schemas import INT, TEXT, make_schema


class Text:
    """The text of the element at the end of a path; see `Page.text` for the separator."""

    def __init__(self, *path: Element, separator: str | None = ""):
        self.path = path
        self.separator = separator

    def read(self, page: Page, parent: int) -> str | None:
        node = page.find(parent, *self.path)
        return None if node is None else page.text(node, self.separator)


class Attribute:
    """An attribute of the element at the end of a path, or without a path of the record's own."""

    def __init__(self, name: str, *path: Element):
        self.name = name
        self.path = path

    def read(self, page: Page, parent: int) -> str | None:
        node = page.find(parent, *self.path)
        return None if node is None else page.attribute(node, self.name)


class AttributeList:
    """One attribute of every element of a kind, as an array."""

    def __init__(self, name: str, element: Element):
        self.name = name
        self.element = element

    def read(self, page: Page, parent: int) -> list[str]:
        return [
            page.attribute(node, self.name)
            for node in page.find_all(parent, self.element)
        ]


@dataclass(frozen=True)
class Layout:
    """Where a page keeps its records.

    Attributes:
        fields: what to read within each record.
        holder: the element that holds one record. Without it the page is one record.
        section: the element, first of its kind, outside which holders do not count.
    """

    fields: Mapping[str, Text | Attribute | AttributeList]
    holder: Element | None = None
    section: Element | None = None

    def records(self, page: Page) -> Iterable[int]:
        """The elements of a page that are records."""
        if self.holder is None:
            return [0]
        section = page.find(0, self.section) if self.section else 0
        return [] if section is None else page.find_all(section, self.holder)


def extract_records(pages: DataFrame, layout: Layout) -> DataFrame:
    """Replace the ``html`` column by ``record_no`` and the layout's fields, without a shuffle.

    No page can fail: null html is an empty page, and broken bytes are replaced. Works on streams too.
    """
    kinds = {
        name: ArrayType(TEXT) if isinstance(field, AttributeList) else TEXT
        for name, field in layout.fields.items()
    }
    schema = StructType(
        [*pages.drop("html").schema, *make_schema(record_no=INT, **kinds)]
    )
    readable = pages.withColumn("html", make_valid_utf8("html"))
    return readable.mapInArrow(partial(_parse_page_batches, layout=layout), schema)


def _parse_page_batches(
    batches: Iterator[pa.RecordBatch], layout: Layout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        page_rows = []
        numbers = []
        values = {name: [] for name in layout.fields}
        for row, html in enumerate(batch["html"]):
            page = Page(html.as_py() or "")
            for number, node in enumerate(layout.records(page), 1):
                page_rows.append(row)
                numbers.append(number)
                for name, field in layout.fields.items():
                    values[name].append(field.read(page, node))
        records = batch.drop_columns("html").take(pa.array(page_rows, pa.int64()))
        records = records.append_column("record_no", pa.array(numbers, pa.int32()))
        text = batch["html"].type
        for name, field in layout.fields.items():
            kind = pa.list_(text) if isinstance(field, AttributeList) else text
            records = records.append_column(name, pa.array(values[name], kind))
        yield records
