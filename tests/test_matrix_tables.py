"""Matrix products over the sample matrices, checked against DuckDB statements."""

from __future__ import annotations

import pytest

from strata.plans import matrix
from tests.conftest import assert_same_rows, data_dir, duck

JOBS = {
    "dense_matmul": matrix.dense_matmul,
    "sparse_matmul": matrix.sparse_matmul,
    "sparse_matmul_all_cells": matrix.sparse_matmul_all_cells,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_sql(spark, folder, name):
    tables = data_dir(folder)
    assert_same_rows(JOBS[name](spark, tables), duck(tables), matrix.expected_sql(name))
