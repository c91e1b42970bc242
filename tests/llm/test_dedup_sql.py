"""Check the hash-based dedup queries against reference DuckDB SQL that compares the text directly."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest

from series_lake.llm import queries
from tests.llm.support import document, prose
from tests.support import make_arrow_table, assert_same_rows

parametrize_queries = pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
    ],
    ids=["lines", "substrings"],
)


def assert_query_matches_sql(spark, data_dir, query, statement):
    actual = query(spark, str(data_dir))
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).to_view(
            "documents"
        )
        expected = connection.sql(statement)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


@parametrize_queries
def test_matches_sql_on_sample_documents(spark, data_root, query, statement):
    assert_query_matches_sql(spark, data_root / "sf0.01", query, statement)


@parametrize_queries
def test_matches_sql_on_heavily_duplicated_texts(spark, tmp_path, query, statement):
    rng = random.Random(0)
    passages = [*(prose(seed, 5 * seed) for seed in range(9)), " \r", "\x0b", "é😀 x"]
    texts = [
        None,
        "",
        "\n",
        *("\n".join(rng.choices(passages, k=rng.randint(1, 7))) for _ in range(80)),
    ]
    rows = [document(doc_id, text) for doc_id, text in enumerate(texts)]
    pq.write_table(
        make_arrow_table(rows, queries.DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert_query_matches_sql(spark, tmp_path, query, statement)
