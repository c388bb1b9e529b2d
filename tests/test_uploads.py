"""Tests for validating, landing and reading uploaded CSV files."""

import csv
import io
from datetime import UTC, datetime

import pytest
from formulary.queries import crawl
from formulary.schemas import UPLOAD_FILES
from formulary.sources.bronze import UPLOADED_FORMATS
from tests.support import assert_same_rows, read_records, write_data_dir

FORMATS = {csv_format.file_name: csv_format for csv_format in UPLOADED_FORMATS}
BOM = "\N{BYTE ORDER MARK}"
# Synthetic upload files, most of them deliberately malformed.
FILE_BODIES = {
    (1, "premium_listing.csv"): (
        f'{BOM}url;extra;series;brand\r\nu1;x;"a;""b""\r\n\r\nc";back\\\r\n\r\nu2\r\nu3;;; ;more;more'
    ),
    (
        1,
        "premium_detail.csv",
    ): f'{BOM}\n\n"url",ingredients\nu1,"Aqua, Urea,\nMica"\n""\n,\n',
    (1, "budget_merged.csv"): (
        "product_url,url,ingredients,brand\n"
        + "".join(f"b{n},no,Urea|Wax{n},B\n" for n in range(100))
    ),
    (1, "notes.txt"): 'a stray " quote',
    (2, "premium_listing.csv"): "",
    (2, "premium_detail.csv"): "url,brand",
    (2, "budget_merged.csv"): 'product_url,brand\nb,"'
    + 'long, ""text"" ' * 20_000
    + '"\n',
    (3, "premium_listing.csv"): "URL;product_name\nu;no\n",
    (3, "premium_detail.csv"): BOM,
    (3, "budget_merged.csv"): "url,,brand\nu,,x\n",
    (4, "premium_detail.csv"): 'url,product_name\nu,Tube 5" long\n' + "v,Jar\n" * 148,
    (5, "Premium_Listing.csv"): "url\nu\n",
}
EDGE_CASE_FILES = [
    {
        "upload_id": upload_id,
        "file_name": name,
        "uploaded_at": datetime(2025, 3, 3, tzinfo=UTC),
        "body": body,
    }
    for (upload_id, name), body in FILE_BODIES.items()
]


@pytest.fixture(params=["sample", "odd"])
def upload_dir(request, data_dir, tmp_path) -> str:
    return (
        data_dir
        if request.param == "sample"
        else write_data_dir(tmp_path, upload_files=EDGE_CASE_FILES)
    )


def parse_upload(file: dict) -> tuple[list[str], list[list[str]]]:
    csv.field_size_limit(10**9)
    buffer = io.StringIO(file["body"].removeprefix(BOM).replace("\r\n", "\n"))
    rows = [
        row
        for row in csv.reader(buffer, delimiter=FORMATS[file["file_name"]].separator)
        if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def get_expected_validation_result(file: dict | None) -> tuple[int, int, str]:
    if file is None:
        return 0, 0, "missing"
    header, rows = parse_upload(file)
    checks = {
        "empty": not file["body"],
        "no_url_column": FORMATS[file["file_name"]].url_column not in header,
        "few_rows": len(rows) < 100,
    }
    return (
        len(file["body"].encode()),
        len(rows),
        next((status for status, failed in checks.items() if failed), "ok"),
    )


def test_upload_validation_report_matches_reference(spark, upload_dir):
    files = {
        (file["upload_id"], file["file_name"]): file
        for file in read_records(upload_dir, "upload_files")
    }
    expected = []
    for upload_id in {upload_id for upload_id, _ in files}:
        results = {
            name: get_expected_validation_result(files.get((upload_id, name)))
            for name in FORMATS
        }
        is_landed = not any(
            status in ("missing", "no_url_column") for _, _, status in results.values()
        )
        expected += [
            (upload_id, name, *result, is_landed) for name, result in results.items()
        ]
    assert_same_rows(crawl.validate_and_land_uploads(spark, upload_dir), expected)
