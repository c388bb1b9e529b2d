"""Synthetic test documents: random-syllable text and edge cases found in real corpora."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from formulary.schemas import LONG, TEXT, make_schema
from tests.support import create_dataframe

DOCUMENTS = make_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT)
CLASHING_NAMES = (
    "row_key",
    "row",
    "size",
    "kept",
    "owner",
    "serial",
    "count",
    "weight",
    "score",
    "host",
    "a.b",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: object, n_words: int, syllables: str = "ka lo mi ra ten su vor el an shi"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def edge_case_documents() -> list[dict]:
    """Return documents covering nulls in each column, blank and long texts, and duplicate rows and IDs."""
    duplicate_row = {
        "doc_id": -7,
        "text": generate_text("repeated", 60),
        "lang": "xx",
        "source": "b",
    }
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "12 + 3",
        "one",
        "ONE",
        "Ä b",
        "ä b",
        "a\x00",
        "a",
        "a\xa0b",
        "😀 語",
    ]
    texts += [generate_text("long", 12_000), "x" * 3000]
    return [
        *({"doc_id": -100 - i, "text": text} for i, text in enumerate(texts)),
        duplicate_row,
        duplicate_row,
        duplicate_row | {"text": generate_text("same id", 50)},
        duplicate_row | {"doc_id": None},
        {"doc_id": None, "text": generate_text("no id", 70), "source": "a"},
        {"doc_id": None, "text": None},
    ]


def make_document_rows(texts: Iterable[str], **fields: str) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **fields} for doc_id, text in enumerate(texts)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def make_documents_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return with_clashing_columns(create_dataframe(spark, DOCUMENTS, rows))


def expected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
