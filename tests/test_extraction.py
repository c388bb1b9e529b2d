"""Tests for extracting bronze records and files from stored HTML pages."""

import csv
import os
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from formulary import schemas
from formulary.functions.markup import Element, Page
from formulary.operators import extraction
from formulary.plans import crawl
from formulary.sources.tables import table_path
from tests import page_model
from tests.support import (
    assert_same_rows,
    create_dataframe,
    records,
    read_records,
    write_data_dir,
)

EXTRACTORS = {
    "premium_listings": extraction.extract_listing_cards,
    "premium_details": extraction.extract_ingredient_pages,
    "budget_listings": extraction.extract_listing_tiles,
    "budget_details": extraction.extract_product_pages,
}
# Synthetic HTML fragments that are concatenated into deliberately malformed pages.
HTML_FRAGMENTS = [
    *(
        f'<div data-dmid="{marker}">'
        for marker in ("product-tile", "product-brand", "product-description", "buybox")
    ),
    *(
        f"<P data-dmid={marker} >"
        for marker in ("price-localized", "product-image-container", "product-rating")
    ),
    *(
        f"<span data-qa-block='product_{marker}'>"
        for marker in ("brand", "series", "price", "name")
    ),
    '<div data-dmid="product-tile" data-gtin=" 040 " data-dan="">',
    '<div data-dmid="product-tile-rating" aria-label="3,9 von 5 bei 7 Bewertungen">',
    '<div data-dmid="Inhaltsstoffe-content">',
    '<div class="x whitespace-pre-line">',
    '<h1 data-dmid="detail-page-headline-product-title">',
    '<div data-qa-block="product-section">',
    '<a data-nc="card" href="/p?a=1&amp;b=>">',
    '<A DATA-NC="card">',
    '<a data-qa-block="product_brand_name" href="/cart">',
    '<H1 data-nc="typography-next">',
    '<div id="764163da-b008-4e51-ae78-632f8fd81dbf">',
    '<span class="a pdp-product-info-details">',
    '<img src="" data-src="lazy.png">',
    '<img src="eager.png"/>',
    *[
        "</div>",
        "</div>",
        "</span>",
        "</a>",
        "</H1>",
        "</p>",
        "<br>",
        "<span/>",
        "<!-- <h1>no</h1> -->",
    ],
    '<script>"<div data-dmid="product-tile" data-gtin="1">"</script>',
    *["Lux", " Day\nCream ", "&nbsp;", "(12)", "3,00&nbsp;&euro;"],
    *["4,6 von 5", "bei 480 Bewertungen", "S&#252;&szlig;"],
]


def page(page_id: int, source: str, kind: str, html: str | None) -> dict:
    fetched_at = datetime(2025, 3, 3, tzinfo=UTC)
    return dict(
        zip(
            schemas.SHOP_PAGES.names,
            (page_id, source, kind, f"u{page_id}", "Day", fetched_at, html),
        )
    )


def read_csv_records(directory: Path, separator: str = ",") -> list[dict]:
    rows = []
    for part_file in directory.glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file, delimiter=separator)
    return rows


@pytest.fixture(scope="module")
def pages(data_dir) -> list[dict]:
    return read_records(data_dir, "shop_pages")


@pytest.mark.parametrize("table", EXTRACTORS)
def test_extractors_match_reference_on_malformed_pages(spark, table):
    rng = random.Random(0)
    source, kind = table.removesuffix("s").split("_")
    documents = [
        None,
        "",
        *("".join(rng.choices(HTML_FRAGMENTS, k=60)) for _ in range(500)),
    ]
    malformed_pages = [
        page(page_id, source, kind, html) for page_id, html in enumerate(documents)
    ]
    expected = getattr(page_model, table)(malformed_pages)
    assert len(expected) > 100
    result_df = EXTRACTORS[table](
        create_dataframe(
            spark, schemas.SHOP_PAGES, malformed_pages + malformed_pages[:50]
        )
    )
    assert_same_rows(
        extraction.deduplicate_page_records(result_df).drop("fetched_at"), expected
    )


@pytest.mark.parametrize(
    "ending", ["<!-- <b>no", "<script><b>no", '<b title="no>no', "<b", "</b", "<![x"]
)
def test_truncated_markup_is_not_parsed_as_text(ending):
    truncated_page = Page(f"<p>a < b{ending}")
    assert truncated_page.text(truncated_page.find(0, Element("p")), "") == "a < b"
    assert truncated_page.find(0, Element("b")) is None


def test_invalid_utf8_does_not_fail_extraction(spark):
    pages_df = create_dataframe(
        spark,
        schemas.SHOP_PAGES,
        [page(1, "budget", "detail", '<p data-dmid="product-brand">S')],
    )
    # Corrupt the page so that it ends after the first byte of a two-byte UTF-8 character.
    corrupted_df = pages_df.withColumn(
        "html", concat("html", lit(bytes([0xC3])).cast("string"))
    )
    assert (
        extraction.extract_product_pages(corrupted_df).first().brand
        == "S\N{REPLACEMENT CHARACTER}"
    )


def test_deep_nesting_and_unmatched_end_tags_parse_in_linear_time():
    nested_page = Page("<div>" * 100_000 + "</span>" * 100_000 + "text")
    assert nested_page.text(nested_page.find(0, Element("div")), "") == "text"


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-='\"& \n#;", "div", "a", "script", "&#xD800;", "&#" + "9" * 5000]
        )
        | st.text()
    )
)
def test_parser_handles_arbitrary_text(fragments):
    fuzzed_page = Page("<a b='" + "".join(fragments) + "'>" + "".join(fragments))
    for node in fuzzed_page.find_all(0, Element()):
        (fuzzed_page.text(node, " ") + fuzzed_page.attribute(node, "b")).encode()


def test_listing_extraction_overwrites_files_and_reports_counts(
    spark, data_dir, pages, tmp_path
):
    pages_path = table_path(data_dir, "shop_pages")
    crawl.extract_premium_listings(spark, pages_path, str(tmp_path))
    columns = schemas.PREMIUM_LISTING.names
    cards = [
        [card[name] or "" for name in columns]
        for card in page_model.premium_listings(pages)
    ]
    assert_same_rows(read_csv_records(tmp_path, ";"), cards)

    report = crawl.extract_budget_listings(spark, pages_path, str(tmp_path))
    counts = Counter(tile["subcategory"] for tile in page_model.budget_listings(pages))
    assert_same_rows(report.by_subcategory, counts.items())
    assert [[*row] for row in read_csv_records(tmp_path)] == [
        schemas.BUDGET_LISTING.names
    ] * report.n_records


@pytest.mark.parametrize("is_folder", [True, False])
def test_new_crawl_overwrites_previous_records(spark, tmp_path, is_folder):
    pages_path = table_path(str(tmp_path), "shop_pages")
    for page_ids in [1, 2, 3], [4, 5, 6, 7, 8]:
        fetched_pages = [
            page(page_id, "premium", "detail", "<h1>Cream") for page_id in page_ids
        ]
        if is_folder:
            create_dataframe(spark, schemas.SHOP_PAGES, fetched_pages).write.mode(
                "overwrite"
            ).parquet(pages_path)
        else:
            write_data_dir(tmp_path, shop_pages=fetched_pages)
        report = crawl.extract_premium_details(
            spark, pages_path, str(tmp_path / "bronze"), str(tmp_path / "state")
        )
        assert sorted(row["page_id"] for row in records(report.records)) == page_ids
