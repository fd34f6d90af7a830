"""Readmissions, the admissions report, fee statements and rheumatic registries; hand-written rows are made up."""

import datetime as dt
import os

import pytest

from caresight.plans import admissions, appointments, fees, registries
from caresight.sources import sinks
from caresight.sources.reports import report_text, run_sql
from oracle import assert_same

JOBS = [(admissions.readmissions, admissions.READMISSIONS_SQL), (admissions.monthly_admissions, admissions.MONTHLY_ADMISSIONS_SQL),
        (fees.fee_statement, fees.FEE_STATEMENT_SQL), (registries.rheumatic_registries, registries.RHEUMATIC_REGISTRIES_SQL),
        (admissions.daily_occupancy, admissions.DAILY_OCCUPANCY_SQL), (appointments.appointment_versions, appointments.APPOINTMENT_VERSIONS_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql_statement(spark, tables, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same(job(spark, root), root, sql)


def _encounters(spark, rows):
    time = lambda text: text and dt.datetime.fromisoformat(text)
    return spark.createDataFrame([(n, p, time(a), time(b)) for n, p, a, b in rows], "encounter_id long, patient_id long, date_start timestamp_ntz, date_discharge timestamp_ntz")


def test_overlapping_and_instant_stays(spark):
    found = admissions.previous_discharges(_encounters(spark, [
        (1, 1, "2024-01-01", "2024-01-10"),
        (2, 1, "2024-01-05", "2024-03-01"),
        (3, 1, "2024-02-01", "2024-02-01"),  # ends as it starts, and no other one ends then
        (4, 1, "2024-02-01", None),
        (5, 1, "2024-05-01", "2024-04-01"),  # ends before it starts
        (6, 1, "2024-06-01", "2024-06-01"),
        (7, 1, "2024-06-01", "2024-06-01"),
        (8, 2, "2024-06-02", "2024-06-03")]))
    days = {r["encounter_id"]: r["previous_discharge_at"] and f"{r['previous_discharge_at']:%m-%d}" for r in found.collect()}
    assert days == {1: None, 2: None, 3: "01-10", 4: "02-01", 5: "03-01", 6: "06-01", 7: "06-01", 8: None}


def test_parameters_are_data(spark, tmp_path):
    rows = spark.createDataFrame([(c, p, dt.datetime(2024, 1, 31, 23, 59)) for c, p in [(1, 1), (1, 1), (2, 1), (3, 2)]], "contract_id int, patient_id long, date_start timestamp_ntz")
    rows.write.parquet(f"{tmp_path}/encounters.parquet")
    text = report_text("monthly_admissions")
    run = lambda contracts, **more: sorted(tuple(r)[::2] for r in run_sql(spark, str(tmp_path), text, {"date_from": dt.date(2024, 1, 1), "date_to": dt.date(2024, 1, 31), "contracts": contracts} | more).collect())
    assert run(" 1,2 ,1") == [(1, 2), (2, 1)]
    assert run("3.0,x,,1') OR ('1'='1, -- 2") == run("") == run("1; DROP VIEW encounters /*") == []
    assert run("1", date_to=dt.date(2024, 1, 30)) == []
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        run_sql(spark, str(tmp_path), text, {"date_from": dt.date(2024, 1, 1), "contracts": "1"})
    assert [r[0] for r in run_sql(spark, str(tmp_path), "SELECT count(*) FROM encounters WHERE array_contains(:ids, contract_id)", {"ids": [2, 3]}).collect()] == [2]
    assert not spark.catalog.tableExists("encounters")


def test_late_extracts_split_stored_versions(spark, tmp_path):
    hour = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    extracts = [(1, hour(0), "A"), (1, hour(2), "A"), (1, hour(4), "B"), (1, hour(1), "B"), (2, hour(3), None), (1, hour(3), "A"), (2, hour(40), None), (1, hour(50), "A")]
    table = lambda rows: spark.createDataFrame([(n, at, state, None, hour(9), 7) for n, at, state in rows],
                                               "appointment_id long, extracted_at timestamp_ntz, state string, cancel_reason string, appointment_at timestamp_ntz, professional_id long")
    want = sorted(map(tuple, appointments.versions_of(table(extracts)).collect()))
    assert [(r[0], r[1], r[2]) for r in want] == [(1, 1, "A"), (1, 2, "B"), (1, 3, "A"), (1, 4, "B"), (1, 5, "A"), (2, 1, None)]
    for load in (extracts[:3], extracts[3:5], extracts[5:], extracts[2:6]):
        appointments.load_appointment_versions(table(load), str(tmp_path))
    assert sorted(map(tuple, sinks.read_current(spark, f"{tmp_path}/versions").collect())) == want


def test_no_stays(spark, tmp_path):
    spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "encounters.parquet")).limit(0).write.parquet(f"{tmp_path}/encounters.parquet")
    assert admissions.daily_occupancy(spark, str(tmp_path)).collect() == []
