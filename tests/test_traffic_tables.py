"""Visitor reports: the sample tables against DuckDB statements, and records made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from strata.operators import traffic as ops
from strata.plans import traffic
from tests.conftest import assert_same_rows, data_dir, duck

JOBS = {
    "site_visits": traffic.site_visits,
    "page_flow": traffic.page_flow,
    "daily_visitors": traffic.daily_visitors,
    "visitor_retention": traffic.visitor_retention,
    "client_peak_rates": traffic.client_peak_rates,
    "broken_links": traffic.broken_links,
}
START = dt.datetime(2024, 3, 9, 23, 40)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", traffic.EXPECTED_SQL_QUERIES)
def test_matches_expected_sql(spark, folder, name):
    tables = data_dir(folder)
    assert_same_rows(JOBS[name](spark, tables), duck(tables), traffic.expected_sql(name), places=9)


def _requests(spark, rows):
    """Records of ``(client, seconds after START, page)``."""
    made = [("f", i, client, START + dt.timedelta(seconds=at), page) for i, (client, at, page) in enumerate(rows)]
    return spark.createDataFrame(made, "log_file string, line_no long, remote_addr string, ts timestamp_ntz, request string")


def test_visits_at_the_cuts(spark):
    rows = [("a", 0, "/1"), ("a", 1800, "/2"), ("a", 3599, "/3"), ("a", 5400, "/4"), ("a", 5400, "/5"), ("b", 1201, "/x")]
    got = {(r[0], (r[1] - START).seconds, (r[2] - START).seconds, *r[3:]) for r in ops.site_visits(_requests(spark, rows)).collect()}
    # A pause of exactly 30 minutes goes on with the visit, one more second ends it.
    assert got == {("a", 0, 3599, 3, "/1", "/3"), ("a", 5400, 5400, 2, "/4", "/5"), ("b", 1201, 1201, 1, "/x", "/x")}


def test_busy_client_equals_brute_force(spark):
    draw = random.Random(1)
    at, rows = 0, []
    for _ in range(3000):
        at += draw.choice([0, 0, 1, 1, 20, 59, 60, 61, 1799, 1800, 1801])
        rows.append(("robot", at, f"/{draw.randrange(3)}"))
    requests = _requests(spark, draw.sample(rows, len(rows))).cache()
    ordered = [(r["ts"], r["line_no"], r["request"]) for r in requests.collect()]
    ordered.sort()
    seconds = [(t - START).total_seconds() for t, *_ in ordered]
    breaks = [i for i in range(1, len(seconds)) if seconds[i] - seconds[i - 1] > 1800]
    visits = [ordered[i:j] for i, j in zip([0, *breaks], [*breaks, len(ordered)])]
    got = {tuple(r)[1:] for r in ops.site_visits(requests).collect()}
    assert got == {(v[0][0], v[-1][0], len(v), v[0][2], v[-1][2]) for v in visits}
    moves = {}
    for v in visits:
        for a, b in zip(v, v[1:]):
            moves[a[2], b[2]] = moves.get((a[2], b[2]), 0) + 1
    assert {(r[0], r[1]): r[2] for r in ops.page_flow(requests).collect()} == moves
    rates = [sum(s <= other < s + 60 for other in seconds) for s in seconds]
    peak = ops.client_peak_rates(requests).first()
    assert tuple(peak) == ("robot", len(rows), max(rates), ordered[rates.index(max(rates))][0])


def test_new_visitors_sum_to_all_visitors(spark):
    days = traffic.daily_visitors(spark, data_dir("sf0.01")).collect()
    everyone = traffic.timed_requests(spark, data_dir("sf0.01")).select("remote_addr").distinct().count()
    assert sum(r["new_visitors"] for r in days) == everyone
    first = min(days)
    assert first["new_visitors"] == first["visitors"]
