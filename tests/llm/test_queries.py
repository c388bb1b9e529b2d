"""Test the corpus queries against their reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from formulary.llm import queries, sql
from formulary.sources.tables import table_path
from tests.support import assert_same_rows

QUERIES = [
    corpus_pipeline.run,
    queries.perplexity_filter,
    queries.jaccard_components,
    queries.embedding_components,
    queries.document_languages,
    queries.page_texts,
    queries.exact_copy_groups,
    queries.url_verdicts,
    queries.source_mix,
    queries.piece_round_trip,
    queries.repeated_passages,
]


@pytest.mark.parametrize(
    "query", [queries.exact_copy_groups, queries.jaccard_components]
)
def test_results_match_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{table_path(data_dir, 'documents')}')"
        )
        expected = connection.sql(sql.get_statement(query.__name__)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def counts_on_empty_tables(spark, data_dir, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("empty corpus"))
    for name in "documents", "labels", "pages", "embeddings":
        pq.write_table(
            pq.read_schema(table_path(data_dir, name)).empty_table(),
            table_path(empty_dir, name),
        )
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, empty_dir).count(), query
            )
            for query in QUERIES
        }


@pytest.mark.parametrize("query", QUERIES)
def test_returns_no_rows_for_empty_tables(counts_on_empty_tables, query):
    assert counts_on_empty_tables[query].result() == 0
