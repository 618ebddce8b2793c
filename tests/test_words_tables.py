"""Word-count jobs over the sample corpus, checked against DuckDB statements."""

from __future__ import annotations

import pytest

from strata.plans import words
from tests.conftest import assert_same_rows, data_dir, duck

JOBS = {
    "tokenize": words.tokenize,
    "word_count": words.word_count,
    "sorted_word_count": words.sorted_word_count,
    "top_words": words.top_words,
    "word_count_text_export": words.word_count_text_export,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_sql(spark, folder, name):
    tables = data_dir(folder)
    assert_same_rows(JOBS[name](spark, tables), duck(tables), words.expected_sql(name))


def test_distinct_estimate_within_three_percent(spark):
    tables = data_dir("sf0.01")
    exact = duck(tables).sql(words.expected_sql("word_count")).fetchall()
    est = words.approx_distinct_words(spark, tables).collect()[0]["distinct_estimate"]
    assert abs(est - len(exact)) <= 0.03 * len(exact)
