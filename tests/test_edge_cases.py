"""Small hand-built inputs for the rules that the sample tables rarely exercise.

All log lines, ledger lines, ratings and graphs below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata import streaming
from strata.functions.weblog import log_timestamp, referer_domain
from strata.operators import ledger, matrix, weblog, words
from strata.sources.sinks import check_not_input
from strata.sources.text import read_dense_matrix_text

# Made-up combined-format lines: valid, status 399, https referer with port,
# query string, bad time, status 400, space inside the path, truncated.
LOG_LINES = [
    '192.0.2.1 - amy [05/Mar/2024:10:00:01 +0000] "GET /a HTTP/1.1" 200 10 "http://x.example/p" "Mozilla/5.0 (X11; Linux)"',
    '192.0.2.1 - - [05/Mar/2024:10:59:59 +0800] "POST /a HTTP/1.1" 399 - "-" "curl/8.0"',
    '192.0.2.2 - - [05/Mar/2024:11:00:00 +0000] "GET /b HTTP/1.1" 200 10 "https://x.example:8443" "curl/8.0"',
    '192.0.2.3 - - [05/Mar/2024:11:00:01 +0000] "GET /a?q=1 HTTP/1.1" 200 10 "/local/path" "curl/8.0"',
    '192.0.2.4 - - [not-a-time +0000] "GET /b HTTP/1.1" 200 10 "-" "curl/8.0"',
    '192.0.2.5 - - [05/Mar/2024:11:00:02 +0000] "GET /a HTTP/1.1" 400 10 "-" "curl/8.0"',
    '192.0.2.6 - - [05/Mar/2024:11:00:03 +0000] "GET /a b HTTP/1.1" 200 10 "-" "curl/8.0"',
    "truncated line",
]


@pytest.fixture
def log(spark):
    rows = [("f1", i + 1, line) for i, line in enumerate(LOG_LINES)]
    rows += rows[:3]  # repeated deliveries of the first three records
    return weblog.parse_access_log(spark.createDataFrame(rows, "log_file string, line_no bigint, line string"))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_log_reports(log):
    pages = ["/a", "/b"]
    assert as_dict(weblog.page_views(log, pages), "request", "pv") == {"/a": 2, "/b": 2}
    assert as_dict(weblog.page_unique_ips(log, pages), "request", "ips") == {"/a": 1, "/b": 2}
    assert as_dict(weblog.hourly_views(log), "hour", "pv") == {"2024030510": 2, "2024030511": 2}
    assert as_dict(weblog.user_agent_views(log), "user_agent", "pv") == {
        '"Mozilla/5.0 (X11;': 1,
        '"curl/8.0"': 4,
    }
    assert as_dict(weblog.referer_domain_views(log), "domain", "pv") == {
        "x.example": 1,
        "x.example:8443": 1,
        "/local/path": 1,
        '"-"': 2,
    }
    assert as_dict(weblog.invalid_line_report(log), "reason", "records") == {
        "ok": 4,
        "bad_time": 1,
        "error_status": 1,
        "bad_status": 1,
        "short_line": 1,
    }


def test_log_fields(log):
    first = log.where("line_no = 1").collect()[0]
    assert first["remote_user"] == "-"
    assert first["time_local"] == "05/Mar/2024:10:00:01"
    assert first["status"] == 200 and first["valid"]
    second = log.where("line_no = 2").collect()[0]
    assert second["body_bytes_sent"] is None and second["valid"]
    short = log.where("line_no = 8").collect()[0]
    assert short["remote_addr"] is None and short["valid"] is False


def test_log_time_is_strict(spark):
    cases = {
        "06/Apr/2024:09:09:14": dt.datetime(2024, 4, 6, 9, 9, 14),
        "32/Sep/2024:10:00:00": None,
        "31/Apr/2024:10:00:00": None,
        "5/Mar/2024:10:00:00": None,
        "05/mar/2024:10:00:00": None,
        "05/Mar/2024:24:00:00": None,
        "05/Mar/2024:10:00:60": None,
        "05/Mar/2024:10:00:00x": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", log_timestamp(F.col("t")).alias("ts"))
    assert {r["t"]: r["ts"] for r in df.collect()} == cases
    assert dict(df.dtypes)["ts"] == "timestamp_ntz"


def test_referer_domain_examples(spark):
    cases = {
        '"-"': '"-"',
        '"https://lookup.test:8443/r"': "lookup.test:8443",
        '"/local/path"': "/local/path",
        '"android-app://com.reader.example"': "android-app:",
        '"http://Shore.Example/x/y"': "Shore.Example",
    }
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    got = {r["r"]: r["d"] for r in df.select("r", referer_domain(F.col("r")).alias("d")).collect()}
    assert got == cases


def test_tokens_keep_vertical_tab_and_case(spark):
    lines = spark.createDataFrame([("a  A\ta,\na\x0bb a",), ("",), ("   ",)], "line string")
    assert as_dict(words.word_count(lines), "word", "n") == {"a": 2, "A": 1, "a,": 1, "a\x0bb": 1}
    positions = [(r["pos"], r["word"]) for r in words.tokens(lines).orderBy("pos").collect()]
    assert positions == [(1, "a"), (2, "A"), (3, "a,"), (4, "a\x0bb"), (5, "a")]


def test_sorted_positions_follow_byte_order(spark):
    counts = spark.createDataFrame(
        [(w, 1) for w in ["b", "a", "Z", "10", "2", "é", "z", "日"]], "word string, n bigint"
    ).repartition(5)
    got = [r["word"] for r in words.sorted_word_count(counts).orderBy("position").collect()]
    assert got == sorted(got, key=lambda w: w.encode("utf-8"))
    positions = [r["position"] for r in words.sorted_word_count(counts).collect()]
    assert sorted(positions) == list(range(1, 9))


@pytest.fixture
def leaky(spark):
    # 1 -> 2 twice, 1 -> 3, 2 -> 1: node 3 keeps what it receives.
    return spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 1)], "src bigint, dst bigint")


def test_dense_products_any_shape(spark):
    a = spark.createDataFrame([(1, [1]), (2, [2]), (3, [3])], "i bigint, cells array<bigint>")
    b = spark.createDataFrame([(1, [4, 5])], "i bigint, cells array<bigint>")
    want = {(1, 1): 4, (1, 2): 5, (2, 1): 8, (2, 2): 10, (3, 1): 12, (3, 2): 15}
    assert {(r["i"], r["j"]): r["v"] for r in matrix.dense_matmul(a, b).collect()} == want
    bad_b = spark.createDataFrame([(1, [4, 5]), (3, [1, 1])], "i bigint, cells array<bigint>")
    with pytest.raises(ValueError):
        matrix.dense_matmul(a, bad_b)
    wide_a = spark.createDataFrame([(1, [1, 2])], "i bigint, cells array<bigint>")
    with pytest.raises(Exception):
        matrix.dense_matmul(wide_a, b).collect()


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_dense_product_of_null_cells_does_not_depend_on_the_join(spark, broadcast_bytes):
    schema = "i bigint, cells array<bigint>"
    a = spark.createDataFrame([(1, [None, 2]), (2, [None, None])], schema)
    b = spark.createDataFrame([(1, [7]), (2, [2])], schema)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        got = {(r["i"], r["j"]): r["v"] for r in matrix.dense_matmul(a, b).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {(1, 1): 4, (2, 1): None}


def test_dense_product_refuses_rows_without_cells(spark):
    schema = "i bigint, cells array<bigint>"
    a, b = spark.createDataFrame([(1, [1])], schema), spark.createDataFrame([(1, [])], schema)
    with pytest.raises(ValueError):
        matrix.dense_matmul(a, b)


def test_sparse_zero_cells(spark):
    schema = "i bigint, j bigint, v bigint"
    a = spark.createDataFrame([(1, 1, 2)], schema)
    b = spark.createDataFrame([(1, 1, 3)], schema)
    assert [tuple(r) for r in matrix.sparse_matmul(a, b).collect()] == [(1, 1, 6)]
    a2 = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (2, 2, 0), (2, 2, 0)], schema)
    b2 = spark.createDataFrame([(1, 1, 1), (2, 1, -1), (1, 2, 5)], schema)
    got = {(r["i"], r["j"]): r["v"] for r in matrix.sparse_matmul(a2, b2).collect()}
    assert got == {(1, 1): 0, (1, 2): 5, (2, 1): 0}
    cells = {(r["i"], r["j"]): r["v"] for r in matrix.sparse_matmul_all_cells(a2, b2).collect()}
    assert cells == {(1, 1): 0, (1, 2): 5, (2, 1): 0, (2, 2): 0}


def test_dense_text_rows_numbered_across_blocks(spark, out_dir):
    path = os.path.join(out_dir, "m.txt")
    with open(path, "w") as fh:
        for r in range(1, 3001):
            fh.write(f"{r},{-r},0\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_dense_matrix_text(spark, path)
        blocks = rows.select(F.spark_partition_id()).distinct().count()
        got = {r["i"]: list(r["cells"]) for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert blocks > 1
    assert got == {r: [r, -r, 0] for r in range(1, 3001)}


# Made-up ledger lines covering each rule of the line format.
LEDGER_LINES = [
    ("ledger/sell/2021/03/a.csv", 1, "id,quantity,unit_price,date"),
    ("ledger/sell/2021/03/a.csv", 2, "1,100000,100000,2021-03-04"),
    ("ledger/sell/2021/03/a.csv", 3, "2\t3,4,2021-03-05\r"),
    ("ledger/sell/2021/03/a.csv", 4, "3,N/A,4,2021-03-05"),
    ("ledger/sell/2021/03/a.csv", 5, "4,1,1,2021/03/05"),
    ("ledger/sell/2021/03/a.csv", 6, "5,1,1,2021-02-30"),
    ("ledger/sell/2021/03/a.csv", 7, "6,2,5,2021-02-27,extra"),
    ("ledger/sell/2021/04/b.csv", 1, "1,9,9,2021-03-04"),
    ("ledger/sell/2021/03/a.csv", 8, "7,1"),
    ("ledger/other/2021/03/c.csv", 1, "2021-03-02,40"),
    ("ledger/other/2021/03/c.csv", 2, "2021-03-02,40"),
    ("ledger/other/2021/03/c.csv", 3, ""),
    ("ledger/purchase/2021/02/d.csv", 1, "1,1,100,2021-02-01"),
]


def test_ledger_rules(spark):
    files = spark.createDataFrame(LEDGER_LINES, "path string, line_no bigint, line string")
    parsed = ledger.parse_ledger_lines(files)
    valid = {(r["path"], r["line_no"]) for r in parsed.where("valid").collect()}
    assert valid == {
        ("ledger/sell/2021/03/a.csv", 2),
        ("ledger/sell/2021/03/a.csv", 3),
        ("ledger/sell/2021/03/a.csv", 7),
        ("ledger/sell/2021/04/b.csv", 1),
        ("ledger/other/2021/03/c.csv", 1),
        ("ledger/other/2021/03/c.csv", 2),
        ("ledger/purchase/2021/02/d.csv", 1),
    }
    entries = ledger.counted_entries(parsed)
    trades = {(r["ledger"], r["id"]): r["amount"] for r in entries.where("id IS NOT NULL").collect()}
    assert trades == {("sell", 1): 10_000_000_000, ("sell", 2): 12, ("sell", 6): 10, ("purchase", 1): 100}
    profit = {r["month"]: tuple(r)[1:] for r in ledger.monthly_profit(entries).collect()}
    assert profit == {"2021-03": (10_000_000_012, 0, 80, 9_999_999_932), "2021-02": (10, 100, 0, -90)}
    assert ledger.monthly_profit(entries, complete_only=True).count() == 0
    one = ledger.profit_for_month(entries, "2020-01").collect()
    assert [tuple(r) for r in one] == [("2020-01", 0, 0, 0, 0)]


def test_watermark_rule(spark):
    # Made-up arrivals: one on time, one copy late but an earlier copy on time, one late.
    rows = [
        ("f", 1, LOG_LINES[0], dt.datetime(2024, 3, 5, 14, 0, 0)),
        ("f", 2, LOG_LINES[1], dt.datetime(2024, 3, 5, 20, 0, 0)),
        ("f", 2, LOG_LINES[1], dt.datetime(2024, 3, 5, 13, 30, 0)),
        ("f", 3, LOG_LINES[2], dt.datetime(2024, 3, 5, 15, 0, 1)),
    ]
    df = spark.createDataFrame(rows, "log_file string, line_no bigint, line string, received_at timestamp")
    got = as_dict(streaming.closed_hourly_views(weblog.parse_access_log(df)), "hour", "pv")
    assert got == {"2024030510": 2}


def test_outputs_never_overlap_inputs():
    with pytest.raises(ValueError):
        check_not_input("/data/t/access_log.parquet/out", ["/data/t/access_log.parquet"])
    with pytest.raises(ValueError):
        check_not_input("/data/t", ["/data/t/access_log.parquet"])
    check_not_input("/work/out", ["/data/t/access_log.parquet"])
