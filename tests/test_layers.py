"""Tests for the storage layers and the jobs that load them: outputs, reports and input validation."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from formulary import schemas
from formulary.errors import MissingInputError
from formulary.operators.catalog import build_silver, conform_catalog
from formulary.operators.crawl_reports import url_worklist
from formulary.plans.current_catalog import upsert_offers, read_current_catalog
from formulary.plans.quarantine import quarantine_silver_products
from formulary.queries import cleaning
from formulary.queries.inputs import bronze_tables
from formulary.session import overridden
from formulary.sources import bronze
from formulary.sources.tables import read_table
from formulary.sources.versions import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    records,
    rows,
    read_records,
)


@pytest.mark.parametrize(
    "kind",
    [bronze.PREMIUM_LISTING, bronze.PREMIUM_DETAIL],
    ids=lambda kind: kind.file_name,
)
def test_csv_round_trip_preserves_values(spark, tmp_path, kind):
    # Generate random values from characters that CSV dialects treat specially.
    fragments = [*'"";,\\\n\r\t #\'\xa0\x00a€', "\r\n", "null", "\N{BYTE ORDER MARK}"]
    rng = random.Random(0)

    def generate_value() -> str | None:
        return (
            None
            if rng.random() < 0.3
            else "".join(rng.choices(fragments, k=rng.randint(0, 4)))
        )

    input_rows = [
        {name: generate_value() for name in kind.schema.names} for _ in range(3000)
    ]
    bronze.write_bronze_csv(
        create_dataframe(spark, kind.schema, input_rows), str(tmp_path), kind
    )
    assert_same_rows(bronze.read_bronze_csv(spark, str(tmp_path), kind), input_rows)


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    csv_path = tmp_path / "details.csv"
    csv_path.write_bytes(
        'ingredients,extra,url\r\n"Aqua,\nUrea",x,u1\r\n'.encode("utf-8-sig")
    )
    assert rows(
        bronze.read_bronze_csv(spark, str(csv_path), bronze.PREMIUM_DETAIL)
    ) == [("u1", None, None, "Aqua,\nUrea")]


def test_url_worklist_raises_on_missing_url_column(spark, awkward_dir):
    tables = bronze_tables(spark, awkward_dir)
    with pytest.raises(
        MissingInputError, match="budget listing has no column 'product_url'"
    ):
        url_worklist(
            replace(tables, budget_listings=tables.budget_listings.drop("product_url"))
        )


def test_bronze_to_silver_matches_sql_on_sample_data(spark, data_dir):
    assert_matches_sql(
        cleaning.bronze_to_silver(spark, data_dir).drop("product_id"),
        data_dir,
        "silver_without_ids",
    )


def test_product_ids_do_not_depend_on_partitioning(spark, awkward_dir):
    catalog_df = conform_catalog(bronze_tables(spark, awkward_dir))
    assert_same_rows(
        build_silver(catalog_df.repartition(5)), build_silver(catalog_df.coalesce(1))
    )


@pytest.mark.parametrize(
    "ingredients, is_split", [('"Aqua, Urea"', True), ('"Aqua,\nUrea"', False)]
)
def test_large_bronze_file_is_split_unless_records_are_multiline(
    spark, tmp_path, monkeypatch, ingredients, is_split
):
    monkeypatch.setattr(bronze, "SPLIT_BYTES", 1000)
    (tmp_path / "details.csv").write_text(
        "url,ingredients\n" + f"u,{ingredients}\n" * 500
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        details_df = bronze.read_bronze_csv(
            spark, str(tmp_path / "details.csv"), bronze.PREMIUM_DETAIL
        )
        assert (details_df.rdd.getNumPartitions() > 1) == is_split
        assert (
            rows(details_df.select("ingredients")) == [(ingredients.strip('"'),)] * 500
        )


def test_versioned_table_ignores_uncommitted_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), spark.range(0).schema)
    assert rows(table.read()) == []
    table.write(spark.range(1))
    table.write(spark.range(2))
    (tmp_path / "version-00000001" / "_SUCCESS").unlink()
    assert rows(table.read()) == [(0,)]
    table.write(spark.range(5, 6))
    assert (rows(table.read()), rows(table.read_all())) == ([(5,)], [(0,), (5,)])


def test_catalog_upsert_handles_out_of_order_replayed_and_failed_batches(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path)
    drops = read_records(awkward_dir, "catalog_drops")
    newest_first = sorted(drops, key=lambda drop: drop["drop_date"], reverse=True)
    newer_df, older_df = (
        create_dataframe(spark, schemas.CATALOG_DROPS, batch)
        for batch in (newest_first[:150], newest_first[150:])
    )
    upsert_offers(newer_df, path)
    rows_before_failure = rows(read_current_catalog(spark, path))
    with pytest.raises(PySparkException, match="stopped"):
        upsert_offers(
            older_df.withColumn("price", raise_error("stopped").cast("string")), path
        )
    assert rows(read_current_catalog(spark, path)) == rows_before_failure
    upsert_offers(older_df, path)
    upsert_offers(newer_df, path)
    assert_matches_sql(read_current_catalog(spark, path), awkward_dir, "catalog_upsert")
