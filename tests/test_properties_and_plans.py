"""Properties that hold on any input, and the shape of the physical plans.

The small frames built here are made up for these tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.operators import matrix, ordering, weblog
from strata.plans import ledger as ledger_jobs
from strata.plans import weblog as weblog_jobs
from strata.plans import words as word_jobs
from strata.sources.tables import read_table
from strata.sources.text import read_delimited
from tests.conftest import data_dir, rows_of_spark


def test_dense_and_sparse_products_agree(spark):
    tables = data_dir("sf0.01")
    rows = read_table(spark, tables, "matrix_rows")
    a = rows.where("matrix = 'A'").select("i", "cells")
    b = rows.where("matrix = 'B'").select("i", "cells")
    dense = matrix.dense_matmul(a, b)
    sparse = matrix.sparse_matmul(matrix.dense_to_coo(a), matrix.dense_to_coo(b))
    assert rows_of_spark(dense) == rows_of_spark(sparse)


def test_agent_counts_sum_to_valid_records(spark, out_dir):
    tables = data_dir("odd")
    agents = weblog_jobs.user_agent_views(spark, tables, out_dir=out_dir)
    valid = weblog_jobs.valid_requests(spark, tables).count()
    assert agents.agg(F.sum("pv")).collect()[0][0] == valid


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_results_do_not_depend_on_partition_count(spark, partitions):
    tables = data_dir("sf0.01")
    base = {
        "words": rows_of_spark(word_jobs.sorted_word_count(spark, tables)),
        "profit": rows_of_spark(ledger_jobs.profit_for_month(spark, tables)),
        "hours": rows_of_spark(weblog_jobs.invalid_line_report(spark, tables)),
    }
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert rows_of_spark(word_jobs.sorted_word_count(spark, tables)) == base["words"]
        assert rows_of_spark(ledger_jobs.profit_for_month(spark, tables)) == base["profit"]
        assert rows_of_spark(weblog_jobs.invalid_line_report(spark, tables)) == base["hours"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_scan_reads_only_needed_columns(spark):
    df = weblog_jobs.parse_access_log(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<log_file:string,line_no:bigint,line:string>" in plan
    assert "received_at" not in plan


def test_matrix_filter_reaches_the_scan(spark):
    a = read_table(spark, data_dir("sf0.001"), "matrix_entries").where("matrix = 'A'")
    assert "PushedFilters: [IsNotNull(matrix), EqualTo(matrix,A)]" in plan_text(a)


def test_sort_by_key_text_and_numeric(spark):
    df = spark.createDataFrame([(10,), (2,), (1,)], "k bigint")
    assert [r["k"] for r in ordering.sort_by_key(df, "k").collect()] == [1, 2, 10]
    assert [r["k"] for r in ordering.sort_by_key(df, "k", as_text=True).collect()] == [1, 10, 2]


def test_union_tagged_keeps_origin(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    got = sorted(tuple(r) for r in ordering.union_tagged({"a": a, "b": b}).collect())
    assert got == [(1, "a"), (2, "b"), (3, "b")]


def test_short_delimited_row_fails_or_drops(spark, out_dir):
    src = os.path.join(out_dir, "short.csv")
    with open(src, "w") as fh:
        fh.write("1,2\n3,4,x\n5,6,7\n")
    schema = StructType([StructField(c, LongType()) for c in ("a", "b", "c")])
    assert [tuple(r) for r in read_delimited(spark, src, schema, on_error="drop").collect()] == [(5, 6, 7)]
    with pytest.raises(Exception):
        read_delimited(spark, src, schema).collect()


def test_kv_text_lines(spark, out_dir):
    from strata.sources.sinks import read_text_lines, write_kv_text

    df = spark.createDataFrame([(1, "a", 2), (2, "b", 3)], "k bigint, x string, y int")
    path = os.path.join(out_dir, "kv")
    write_kv_text(df, path, F.concat_ws(",", "x", "y"), F.col("k"))
    assert sorted(r["line"] for r in read_text_lines(spark, path).collect()) == ["1\ta,2", "2\tb,3"]
    write_kv_text(df, path, F.col("x"))
    assert sorted(r["line"] for r in read_text_lines(spark, path).collect()) == ["a", "b"]


def test_reruns_add_versions_and_never_delete(spark, out_dir):
    from strata.plans.common import persist_table
    from strata.sources.versions import complete_versions, read_current

    path = os.path.join(out_dir, "table")
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,)], "x int")
    persist_table(spark, first, path)
    persist_table(spark, second, path)
    versions = complete_versions(spark, path)
    assert len(versions) == 2
    assert [r["x"] for r in read_current(spark, path).collect()] == [2]
    # A version folder without a completed write is never read.
    os.makedirs(os.path.join(path, ".version=99999999999999999999-unfinished"))
    assert [r["x"] for r in read_current(spark, path).collect()] == [2]
    assert [r["x"] for r in spark.read.parquet(versions[0]).collect()] == [1]
