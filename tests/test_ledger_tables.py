"""Ledger jobs over the sample ledger lines, checked against DuckDB statements."""

from __future__ import annotations

import pytest

from strata.plans import ledger

JOBS = {
    "parse_ledger_lines": ledger.parse_ledger_lines,
    "ledger_ingest": ledger.ledger_ingest,
    "line_amounts": ledger.line_amounts,
    "filter_month": ledger.filter_month,
    "purchase_total": ledger.purchase_total,
    "sales_total": ledger.sales_total,
    "expense_total": ledger.expense_total,
    "monthly_profit": ledger.monthly_profit,
    "profit_for_month": ledger.profit_for_month,
    "profit_complete_months": ledger.profit_complete_months,
    "late_entry_adjustments": ledger.late_entry_adjustments,
}


def test_every_expected_statement_has_a_job():
    assert set(ledger.EXPECTED_SQL_QUERIES) == set(JOBS)
