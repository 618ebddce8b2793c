"""Streams over small arrivals made up for the tests: stops, restarts, copies and a replayed micro-batch."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from strata import streaming
from strata.operators import ledger
from strata.streaming import kpi, ledgers

PAGES = ["/", "/about"]


def _line(hour: int, page: str = "/", status: int = 200, client: str = "192.0.2.1", day: int = 4) -> str:
    time = f"[{day:02d}/Mar/2024:{hour:02d}:30:00 +0000]"
    return f'{client} - - {time} "GET {page} HTTP/1.1" {status} 10 "http://example.com/x" "Agent/1.0 (test)"'


def _land(spark, landing: str, rows: list, schema) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _run(start, *args) -> None:
    query = start(*args)
    query.awaitTermination()
    assert query.exception() is None


def _forget_last_commit(out: str) -> None:
    """Leave the last micro-batch written but not committed, as a stop in between does."""
    last = max(glob.glob(f"{out}/_checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for file in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        if os.path.exists(file):
            os.remove(file)


def _at(hour: int, minute: int = 0, day: int = 4) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def test_all_reports_from_one_stream(spark, out_dir):
    landing, out = f"{out_dir}/landing", f"{out_dir}/out"
    first = [("f", 1, _line(9), _at(10)), ("f", 2, _line(9, client="192.0.2.2"), _at(10)), ("f", 3, "cut off", _at(10))]
    again = [("f", 1, _line(9), _at(12)), ("f", 3, "cut off", _at(12)), ("f", 4, _line(11, "/about"), _at(12)), ("f", 5, _line(11), _at(12))]
    for rows in (first, again):
        _land(spark, landing, rows, streaming.ACCESS_LOG_SCHEMA)
        _run(kpi.start_log_kpi_report, spark, landing, out, PAGES)
    expected = {
        ("page_views", "/", 3), ("page_views", "/about", 1), ("page_unique_ips", "/", 2), ("page_unique_ips", "/about", 1),
        ("hourly_views", "2024030409", 2), ("hourly_views", "2024030411", 2),
        ("user_agent_views", '"Agent/1.0 (test)"', 4), ("referer_domain_views", "example.com", 4),
    }
    for _ in range(2):
        assert {tuple(r) for r in kpi.read_log_kpi_report(spark, out).collect()} == expected
        assert [tuple(r) for r in kpi.read_kpi_quarantine(spark, out).collect()] == [("f", 3, "cut off")]
        _forget_last_commit(out)
        _run(kpi.start_log_kpi_report, spark, landing, out, PAGES)


def test_hours_appear_once_closed_and_late_copies_dont_count(spark, out_dir):
    landing, out = f"{out_dir}/landing", f"{out_dir}/out"
    future = ("f", 2, _line(9, day=20), _at(10))  # written with a time that is still to come
    rounds = [
        ([("f", 1, _line(9), _at(10)), future], {}),
        ([("f", 3, _line(13), _at(13, 30)), ("f", 4, _line(9), _at(13, 1))], {"2024030409": 1}),
        ([("f", 2, _line(9, day=20), _at(10, day=14)), ("f", 5, _line(10, day=20), _at(14, day=20))], {"2024030409": 1, "2024030413": 1, "2024032009": 1}),
    ]
    for rows, closed in rounds:
        _land(spark, landing, rows, streaming.ACCESS_LOG_SCHEMA)
        _run(streaming.start_hourly_views_watermarked, spark, landing, out)
        assert {r["hour"]: r["pv"] for r in streaming.read_closed_hourly_views(spark, out).collect()} == closed


@pytest.mark.parametrize("complete_only", [False, True])
def test_profit_from_a_stream(spark, out_dir, complete_only):
    landing, out = f"{out_dir}/landing", f"{out_dir}/out"
    lines = [
        [("ledger/sell/2024/01/b.csv", 1, "1,2,50,2024-01-05"), ("ledger/other/2024/01/a.csv", 1, "2024-01-09,7"), ("ledger/other/2024/01/a.csv", 2, "?")],
        [("ledger/sell/2024/01/a.csv", 1, "1,2,40,2024-01-05"), ("ledger/purchase/2024/02/a.csv", 1, "1,1,30,2024-01-31")],
        [("ledger/sell/2024/03/c.csv", 1, "1,9,99,2024-03-05"), ("ledger/purchase/2024/02/a.csv", 2, "2,1,5,2024-02-01")],
    ]
    profits = [{"2024-01": 93}, {"2024-01": 43}, {"2024-01": 43, "2024-02": -5}]
    complete = [{}, {"2024-01": 43}, {"2024-01": 43}]
    for rows, expected in zip(lines, complete if complete_only else profits):
        _land(spark, landing, rows, streaming.LEDGER_FILES_SCHEMA)
        _run(ledgers.start_monthly_profit, spark, landing, out)
        got = ledgers.read_monthly_profit(spark, out, complete_only)
        assert {r["month"]: r["profit"] for r in got.collect()} == expected
    _forget_last_commit(out)
    _run(ledgers.start_monthly_profit, spark, landing, out)
    assert {r["month"]: r["profit"] for r in ledgers.read_monthly_profit(spark, out, complete_only).collect()} == expected
    everything = spark.createDataFrame([r for rows in lines for r in rows], streaming.LEDGER_FILES_SCHEMA)
    batch = ledger.monthly_profit(ledger.counted_entries(ledger.parse_ledger_lines(everything)), complete_only)
    assert {r["month"]: r["profit"] for r in batch.collect()} == expected
    assert [r["line"] for r in ledgers.read_ledger_quarantine(spark, out).collect()] == ["?"]
