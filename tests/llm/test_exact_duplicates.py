from __future__ import annotations

import hashlib
import uuid

import pytest
from conftest import as_bag, duckdb_rows, rows_of

from tessera.llm import exact_duplicates
from tessera.llm.exact_duplicates import add_documents, create_index

COLUMNS = "doc_id long, text string, digest string, keep_id string, group_size string"


@pytest.fixture
def index(spark):
    table = f"digests_{uuid.uuid4().hex}"
    create_index(spark, table, buckets=4)
    yield table
    spark.sql(f"DROP TABLE {table}")


def delivery(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], COLUMNS)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_largest_id_of_equal_texts_stays(spark, index):
    rows = [(1, "a"), (2, None), (3, "a"), (4, ""), (5, "A"), (6, "a "), (3, "a"), (7, "é" * 100_000)]
    got = as_bag(rows_of(add_documents(delivery(spark, rows), index)))
    assert got == as_bag([
        (1, 3, 2, False, sha("a")),
        (2, 4, 2, False, sha("")),
        (3, 3, 2, True, sha("a")),
        (4, 4, 2, True, sha("")),
        (5, 5, 1, True, sha("A")),
        (6, 6, 1, True, sha("a ")),
        (7, 7, 1, True, sha("é" * 100_000)),
    ])


def test_later_deliveries_keep_the_indexed_document(spark, index):
    first = delivery(spark, [(1, "a"), (2, "b")])
    add_documents(first, index)
    later = {r.doc_id: r for r in add_documents(delivery(spark, [(8, "a"), (9, "a"), (3, "c"), (4, "c")]), index).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in later.items()} == {8: (1, 2, False), 9: (1, 2, False), 3: (4, 2, False), 4: (4, 2, True)}
    assert all(r.kept for r in add_documents(first, index).collect())
    assert as_bag(rows_of(spark.table(index))) == as_bag([(sha("a"), 1), (sha("b"), 2), (sha("c"), 4)])


def test_documents_without_id_and_empty_deliveries(spark, index):
    assert add_documents(delivery(spark, []), index).count() == 0
    got = as_bag(rows_of(add_documents(delivery(spark, [(None, "a"), (1, "a"), (None, "b"), (None, "b")]), index)))
    assert got == as_bag([(None, 1, 2, False, sha("a")), (1, 1, 2, True, sha("a")), (None, None, 1, True, sha("b"))])


def test_frequent_and_rare_texts_together(spark, index):
    rows = [(k, "often" if k % 3 else f"text {k}") for k in range(6000)]
    got = add_documents(delivery(spark, rows), index)
    assert got.count() == 6000
    assert [r.doc_id for r in got.where("kept AND group_size > 1").collect()] == [5999]


def test_index_is_joined_without_moving_it(spark, index):
    add_documents(delivery(spark, [(1, "a")]), index)
    new = delivery(spark, [(2, "b")]).select("doc_id", "text").withColumnRenamed("text", "digest")
    plan = new.join(spark.table(index).hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_whole_table_against_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = exact_duplicates.run_exact_duplicates(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert as_bag(rows_of(got)) == as_bag(duckdb_rows(folder, exact_duplicates.EXACT_DUPLICATES_SQL))
