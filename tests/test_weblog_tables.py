"""Web-log jobs over the sample tables, checked against DuckDB statements."""

from __future__ import annotations

import pytest

from strata.plans import weblog
from tests.conftest import assert_same_rows, data_dir, duck

JOBS = {
    "parse_access_log": weblog.parse_access_log,
    "valid_requests": weblog.valid_requests,
    "filter_pages": weblog.filter_pages,
    "page_views": weblog.page_views,
    "page_unique_ips": weblog.page_unique_ips,
    "hourly_views": weblog.hourly_views,
    "hourly_page_views": weblog.hourly_page_views,
    "user_agent_views": weblog.user_agent_views,
    "referer_domain_views": weblog.referer_domain_views,
    "log_timestamp": weblog.log_timestamp,
    "hour_key": weblog.hour_key,
    "referer_domain": weblog.referer_domain,
    "user_agent_key": weblog.user_agent_key,
    "invalid_line_report": weblog.invalid_line_report,
    "access_log_ingest": weblog.access_log_ingest,
    "log_ingest_incremental": weblog.log_ingest_incremental,
    "log_kpi_report": weblog.log_kpi_report,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_sql(spark, folder, name):
    tables = data_dir(folder)
    df = JOBS[name](spark, tables)
    assert_same_rows(df, duck(tables), weblog.expected_sql(name))


def test_every_expected_statement_has_a_job():
    assert set(weblog.EXPECTED_SQL_QUERIES) == set(JOBS)


def test_quarantine_and_requests_partition_the_records(spark):
    tables = data_dir("odd")
    requests = weblog.access_log_ingest(spark, tables)
    con = duck(tables)
    distinct = con.sql(
        "SELECT count(*) FROM (SELECT DISTINCT log_file, line_no FROM access_log)"
    ).fetchall()[0][0]
    from strata.config import work_dir

    quarantine = weblog.read_quarantine(spark, work_dir(spark, "access_log_ingest"))
    assert requests.count() + quarantine.count() == distinct
    assert requests.join(quarantine, ["log_file", "line_no"]).count() == 0


def test_approximate_reports_are_close(spark):
    tables = data_dir("sf0.01")
    exact = {r["request"]: r["ips"] for r in weblog.page_unique_ips(spark, tables).collect()}
    approx = {
        r["request"]: r["ips_estimate"]
        for r in weblog.approx_page_unique_ips(spark, tables).collect()
    }
    assert set(exact) == set(approx)
    for page, n in exact.items():
        assert approx[page] >= 1 and abs(approx[page] - n) <= 0.05 * n

    hourly = duck(tables).sql(
        weblog.load_sql(weblog.__name__, "parsed_access_log")
        + " SELECT hour, count(DISTINCT remote_addr) FROM log WHERE valid AND hour IS NOT NULL GROUP BY hour"
    ).fetchall()
    est = {r["hour"]: r["ips_estimate"] for r in weblog.approx_hourly_unique_ips(spark, tables).collect()}
    assert set(est) == {h for h, _ in hourly}
    for hour, n in hourly:
        assert est[hour] >= 1 and abs(est[hour] - n) <= 0.05 * n


def test_heavy_pages_bounds(spark):
    tables = data_dir("sf0.01")
    con = duck(tables)
    counts = dict(
        con.sql(
            weblog.load_sql(weblog.__name__, "parsed_access_log")
            + " SELECT request, count(*) FROM log WHERE valid GROUP BY request"
        ).fetchall()
    )
    total = sum(counts.values())
    got = {r["request"]: r["pv_estimate"] for r in weblog.approx_heavy_pages(spark, tables).collect()}
    for page, n in counts.items():
        if n >= 0.01 * total:
            assert page in got
        if n < 0.005 * total:
            assert page not in got
    for page, est in got.items():
        assert abs(est - counts[page]) <= 0.001 * total
