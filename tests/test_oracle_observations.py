"""Observation jobs compared with their SQL statements."""

import os

import pytest

from caresight.plans import observations as o
from oracle import assert_same

CASES = [
    (o.latest_attributes, o.LATEST_ATTRIBUTES_SQL),
    (o.scale_score, o.SCALE_SCORE_SQL),
    (o.pivot_attributes, o.PIVOT_ATTRIBUTES_SQL),
    (o.null_profile, o.NULL_PROFILE_SQL),
    (o.sort_rows, o.SORT_ROWS_SQL),
    (o.normalize_nulls, o.NORMALIZE_NULLS_SQL),
    (o.parse_dates, o.PARSE_DATES_SQL),
    (o.first_last_change, o.FIRST_LAST_CHANGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_statement(spark, fn, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(fn(spark, root), root, sql)


def test_sort_rows_come_back_in_order(spark, data_root):
    rows = o.sort_rows(spark, data_root).collect()
    assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
