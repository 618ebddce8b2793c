"""What jobs leave behind: repeated loads, replaced outputs and rank runs, on small inputs made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from strata.operators import ledger as ledger_ops
from strata.plans import matrix, weblog
from strata.sources.sinks import write_version
from strata.sources.tables import read_table
from strata.sources.versions import read_current
from tests.conftest import data_dir, rows_of_spark


def test_a_plain_read_never_gives_rows_twice(spark, out_dir):
    for n in (3, 4):
        write_version(spark.range(n), f"{out_dir}/table")
    assert read_current(spark, f"{out_dir}/table").count() == 4
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{out_dir}/table")


def test_the_same_delivery_twice_adds_nothing(spark, out_dir):
    tables = data_dir("odd")
    requests = rows_of_spark(weblog.log_ingest_incremental(spark, tables, out_dir=out_dir))
    path = f"{out_dir}/log_ingest_incremental"
    quarantine = rows_of_spark(weblog.read_quarantine(spark, path))
    day = weblog.DELIVERY_DAY.isoformat()
    again = weblog.ingest_delivery(spark, read_table(spark, tables, "access_log"), path, day)
    assert rows_of_spark(again) == requests and any(r[-1] for r in requests)
    assert rows_of_spark(weblog.read_quarantine(spark, path)) == quarantine
    weblog.access_log_ingest(spark, tables, out_dir=f"{out_dir}/whole")
    whole = f"{out_dir}/whole/access_log_ingest"
    assert rows_of_spark(weblog.read_quarantine(spark, whole)) == quarantine
    assert rows_of_spark(weblog.read_request_table(spark, whole)) == rows_of_spark(weblog.read_request_table(spark, path))


def test_late_entries_raise_and_lower_a_profit(spark):
    rows = [
        ("ledger/sell/2024/01/a.csv", 1, "1,1,100,2024-01-05"),
        ("ledger/sell/2024/02/a.csv", 1, "2,1,30,2024-01-31"),
        ("ledger/sell/2024/03/a.csv", 1, "1,1,100,2024-01-05"),  # a copy filed later doesn't count
        ("ledger/purchase/2023/12/a.csv", 1, "1,1,10,2024-02-01"),  # filed early
        ("ledger/other/2024/03/a.csv", 1, "2024-02-05,7"),
        ("ledger/other/2025/01/a.csv", 1, "2024-12-31,5"),
    ]
    parsed = ledger_ops.parse_ledger_lines(spark.createDataFrame(rows, "path string, line_no long, line string"))
    got = ledger_ops.late_entry_adjustments(ledger_ops.counted_entries(parsed, "path")).collect()
    assert sorted(map(tuple, got)) == [("2024-01", 100, 130, 30, 1), ("2024-02", -10, -17, -7, 1), ("2024-12", 0, -5, -5, 1)]


def _matrix_folders(root: str, lines: dict[str, list[str]]) -> list[str]:
    for name, text in lines.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w") as file:
            file.write("\n".join(text))
    return sorted({os.path.dirname(f"{root}/{name}") for name in lines})


def test_matrices_from_several_files(spark, out_dir):
    lines = {"m/A/1.csv": ["1,2\t-3", "1,2\t-3"], "m/A/2.csv": ["9\t9\t0\tmore"], "m/B/1.csv": ["4,5,6"]}
    got = matrix.load_matrix_files(spark, _matrix_folders(out_dir, lines), out_dir=f"{out_dir}/out")
    assert sorted(map(tuple, got.collect())) == [("A", 1, 2, -3), ("A", 1, 2, -3), ("A", 9, 9, 0), ("B", 4, 5, 6)]


@pytest.mark.parametrize("line", ["1,2", "1,x,3", "1,2,3.5", "", "1,2,99999999999999999999"])
def test_a_bad_line_fails_the_load(spark, out_dir, line):
    folders = _matrix_folders(out_dir, {"m/A/1.csv": ["1,2,3", line, "4,5,6"]})
    with pytest.raises(Exception, match="no integer for"):
        matrix.load_matrix_files(spark, folders, out_dir=f"{out_dir}/out").collect()
