"""End-to-end CLI tests, from extracting stored pages to running a search."""

from formulary.cli import main
from formulary.sources.tables import table_path
from tests.support import assert_matches_sql


def test_extract_rebuild_and_browse(spark, data_root, tmp_path, capsys):
    warehouse = str(tmp_path)
    assert (
        main(
            ["extract", table_path(str(data_root / "sf0.001"), "shop_pages"), warehouse]
        )
        == 0
    )
    assert main(["rebuild", warehouse]) == 0
    assert main(["rebuild", warehouse, "--only", "serving"]) == 0
    assert main(["browse", warehouse, "--text", "E", "--rows", "1"]) == 0
    stdout = capsys.readouterr().out
    assert (
        "ServingReport" in stdout
        and "similarity_label" in stdout
        and "only showing top 1 row" in stdout
    )


def test_query_writes_result_to_parquet(spark, data_dir, tmp_path):
    output = str(tmp_path / "result")
    assert main(["query", "subcategory_counts", data_dir, "--output", output]) == 0
    assert_matches_sql(spark.read.parquet(output), data_dir, "subcategory_counts")


def test_failed_job_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert main(["rebuild", str(tmp_path)]) == 1
    assert "stage 'check' failed" in caplog.text
