"""Helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formulary.matching import cells, panels, tiles
from formulary.operators import ingredient_sets
from formulary.queries import sql
from formulary.scaling import components, skew, staging
from formulary.sources.tables import TABLE_SCHEMAS, table_path


def create_arrow_table(schema: StructType, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from the records, filling missing fields with null."""
    return pa.Table.from_pylist([*records], to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to a data directory as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the result rows as tuples, sorted so that floating-point error does not affect the order."""
    raw_rows = records(result) if isinstance(result, DataFrame | pa.Table) else result
    tuples = [
        tuple(row.values() if isinstance(row, Mapping) else row) for row in raw_rows
    ]

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value:.8e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(tuples, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the results are equal as multisets of rows, comparing floats to about ten significant digits."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12) or repr(
                left
            ) == repr(right)
        return left == right

    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's SQL statements against a data directory using DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{table_path(data_dir, table)}')"
            )
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, query_name: str) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, query_name)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(actual, expected)


@contextmanager
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Lower every size threshold so that small inputs exercise the code paths for large tables."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with (
        patch.object(staging, "MAX_BROADCAST_BYTES", 0),
        patch.object(skew, "ROWS_PER_LANE", 3),
        patch.object(tiles, "BLOCK_LOAD", 300),
        patch.object(panels, "HELD_LOAD", 2000),
        patch.object(panels, "STREAMED_LOAD", 4000),
        patch.object(cells, "MAX_CARRIED_TERMS", 6),
        patch.object(ingredient_sets, "STARTS_PER_BASKET", 2),
        patch.object(components, "EDGES_PER_CHUNK", 20),
    ):
        try:
            for name, value in conf_overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name in conf_overrides:
                spark.conf.unset(name)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(plan: str) -> None:
    """Assert that the plan has no cross joins, row-at-a-time Python UDFs or unpartitioned windows."""
    # Saved searches match substrings of names, so theirs is the only join allowed without a join key.
    assert not re.search(
        "(CartesianProduct|BroadcastNestedLoopJoin)(?!.*search_text)|BatchEvalPython",
        plan,
    ), plan
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
    ), plan
