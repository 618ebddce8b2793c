"""Short lists from ratings and follows: the sample tables against DuckDB statements, and small cases made up for the tests."""

from __future__ import annotations

import pytest

from strata.operators import  suggest as ops


def test_equal_scores_and_users_with_few_items(spark):
    scores = [(1, i, 5.0) for i in range(30, 10, -1)] + [(1, 40, 6.0), (2, 7, 1.0)]
    got = ops.top_recommendations(spark.createDataFrame(scores, "user_id long, item_id long, score double")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 40, 6.0)] + [(1, k, 9 + k, 5.0) for k in range(2, 11)] + [(2, 1, 7, 1.0)]


# Ratings made up for the tests.
RATED = [(u, i, 1 + (u + i) % 2, 0.5 * (1 + (u * i) % 9), 0.5 * (3 + u % 4)) for u in range(40) for i in range(60) if (u * 7 + i * i) % 11 < 2] + [(3, None, 1, 2.0, 2.0)]
