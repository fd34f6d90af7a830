"""Appointment, fee and workforce jobs compared with their SQL statements."""

import os

import pytest

from caresight.plans import appointments as a
from caresight.plans import fees as f
from caresight.plans import workforce as w
from oracle import assert_same

CASES = [
    (a.appointment_listing, a.APPOINTMENT_LISTING_SQL),
    (a.activity_control, a.ACTIVITY_CONTROL_SQL),
    (a.top_n, a.TOP_N_SQL),
    (a.flag_in_interval, a.FLAG_IN_INTERVAL_SQL),
    (f.clinician_fees, f.CLINICIAN_FEES_SQL),
    (f.price_lists, f.PRICE_LISTS_SQL),
    (w.workforce, w.WORKFORCE_SQL),
    (w.freshness_audit, w.FRESHNESS_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_statement(spark, fn, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(fn(spark, root), root, sql)
