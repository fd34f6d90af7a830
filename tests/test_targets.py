"""Steps that change stored targets; all rows are made up for the tests."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from caresight.plans import clinical
from caresight.plans.appointments import reload_listing
from caresight.sources import sinks


def _values(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _appointments(spark, root, days):
    rows = [(n, 1, 1, 1, "Asistida", "CONSULTA", dt.datetime.combine(d, dt.time(8)), 20, 1, False, dt.datetime(2025, 1, 1))
            for n, d in days.items()]
    spark.createDataFrame(rows, "appointment_id long, patient_id long, professional_id long, office_id long, state string, exam_name string, "
                          "appointment_at timestamp_ntz, slot_minutes int, slot_count int, is_telemedicine boolean, extracted_at timestamp_ntz"
                          ).write.parquet(f"{root}/appointments.parquet")
    spark.createDataFrame([(1, "ANA  RUIZ")], "professional_id long, full_name string").write.parquet(f"{root}/professionals.parquet")
    return str(root)


def test_reload_of_some_days_keeps_the_rest_of_the_exported_month(spark, tmp_path):
    before = _appointments(spark, tmp_path / "before", {1: dt.date(2024, 3, 5), 2: dt.date(2024, 3, 12), 3: dt.date(2024, 4, 2)})
    after = _appointments(spark, tmp_path / "after", {1: dt.date(2024, 3, 5), 4: dt.date(2024, 3, 13)})
    target, extract = f"{tmp_path}/target", f"{tmp_path}/extract"
    reload_listing(spark, before, target, dt.date(2024, 3, 1), dt.date(2024, 4, 30), extract)
    reload_listing(spark, after, target, dt.date(2024, 3, 10), dt.date(2024, 3, 16), extract)
    assert _values(spark.read.parquet(extract), "appointment_id") == [(1,), (3,), (4,)]
    reload_listing(spark, after, target, dt.date(2024, 4, 1), dt.date(2024, 4, 30), extract)
    assert _values(spark.read.parquet(extract), "appointment_id") == [(1,), (4,)]
    assert _values(sinks.read_current(spark, target), "appointment_id") == [(1,), (4,)]


def _files(target):
    return {str(f.relative_to(target)) for f in pathlib.Path(target).rglob("*.parquet")}


def test_append_writes_only_new_rows_and_fills_missing_columns(spark, tmp_path):
    target = f"{tmp_path}/audit"
    sinks.write_append(spark.createDataFrame([(1, "a")], "k long, v string"), target)
    first = _files(target)
    sinks.write_append(spark.createDataFrame([(2,)], "k int"), target)
    assert sorted(sinks.read_current(spark, target).collect()) == [(1, "a"), (2, None)]
    sinks.write_append(spark.createDataFrame([(3, "c", 1)], "k long, v string, w int"), target)
    assert _values(sinks.read_current(spark, target).na.fill(0), "k", "w") == [(1, 0), (2, 0), (3, 1)]
    rows = sum(spark.read.parquet(f"{target}/{f}").count() for f in _files(target) - first)
    assert rows == 2


def _visits(spark, *rows):
    return spark.createDataFrame([(k, dt.datetime.fromisoformat(at) if at else None, v) for k, at, v in rows], "k long, at timestamp_ntz, v string")


def test_reload_of_a_week_writes_its_months_only(spark, tmp_path):
    target = f"{tmp_path}/visits"
    assert sinks.replace_window(target, _visits(spark, (1, "2024-01-05", "a"), (2, "2024-02-27", "a"), (3, "2024-03-02 23:59:59", "a"), (4, "2024-03-20", "a"), (5, None, "a")),
                                "at", dt.date(2024, 1, 1)) == ["-", "2024-01", "2024-02", "2024-03"]
    january = [f for f in _files(target) if "2024-01" in f]
    written = sinks.replace_window(target, _visits(spark, (2, "2024-02-28", "b"), (6, "2024-03-01", "b")), "at", dt.date(2024, 2, 26), dt.date(2024, 3, 3))
    assert written == ["2024-02", "2024-03"]
    assert _values(sinks.read_current(spark, target), "k", "v") == [(1, "a"), (2, "b"), (4, "a"), (5, "a"), (6, "b")]
    assert [f for f in _files(target) if "2024-01" in f] == january
    assert sinks.replace_window(target, _visits(spark), "at", dt.date(2024, 1, 5), dt.date(2024, 1, 6)) == []
    assert _values(sinks.read_current(spark, target), "k") == [(2,), (4,), (5,), (6,)]
    # a row outside the window is added to its month
    sinks.replace_window(target, _visits(spark, (7, "2024-02-01", "c")), "at", dt.date(2024, 5, 1))
    assert _values(sinks.read_window(spark, target, "at", dt.date(2024, 2, 1), dt.date(2024, 3, 1)), "k") == [(2,), (7,)]


def test_an_interrupted_or_overtaken_load_changes_nothing(spark, tmp_path):
    target = f"{tmp_path}/visits"
    sinks.replace_window(target, _visits(spark, (1, "2024-01-05", "a"), (2, "2024-02-05", "a")), "at", dt.date(2024, 1, 1))
    fails = F.when(F.col("k") == 9, F.raise_error(F.lit("made-up fault"))).otherwise(F.lit("b"))
    with pytest.raises(Exception, match="made-up fault"):
        sinks.replace_window(target, _visits(spark, (8, "2024-01-06", "b"), (9, "2024-02-06", "b")).withColumn("v", fails), "at", dt.date(2024, 1, 1))
    assert _values(sinks.read_current(spark, target), "k", "v") == [(1, "a"), (2, "a")]
    before = sinks.manifest(spark, target)
    sinks.write_append(_visits(spark, (3, "2024-01-07", "c")), target)
    with pytest.raises(Exception, match="exist"):
        sinks._replace(_visits(spark, (4, "2024-01-07", "d")), target, before, [])
    assert _values(sinks.read_current(spark, target), "k") == [(1,), (2,), (3,)]


def test_upsert_finds_rows_that_moved_to_another_month(spark, tmp_path):
    target = f"{tmp_path}/visits"
    sinks.upsert(target, _visits(spark, (1, "2024-01-05", "a"), (2, "2024-02-05", "a"), (3, "2024-03-05", "a")), ["k"], split_by=["at"])
    untouched = [f for f in _files(target) if "2024-03" in f]
    assert sinks.upsert(target, _visits(spark, (1, "2024-02-09", "b"), (4, "2024-04-01", "b")), ["k"]) == ["2024-02", "2024-04"]
    assert _values(sinks.read_current(spark, target), "k", "v") == [(1, "b"), (2, "a"), (3, "a"), (4, "b")]
    assert [f for f in _files(target) if "2024-03" in f] == untouched
    changes = _visits(spark, (3, "2024-01-01", "x"), (9, "2024-01-01", "x")).select("k", "v")
    assert sinks.update_by_key(target, changes, ["k"], ["v"]) == ["2024-03"]
    assert _values(sinks.read_current(spark, target), "k", "v") == [(1, "b"), (2, "a"), (3, "x"), (4, "b")]


def test_parts_by_value(spark, tmp_path):
    rows = [("A/B [1]", 1), ("", 2), (None, 3), ("ñ %", 4)]
    sinks.replace_groups(f"{tmp_path}/units", spark.createDataFrame(rows, "unit string, v int"), spark.createDataFrame([], "unit string"), ["unit"])
    new = spark.createDataFrame([("A/B [1]", 5), ("ñ %", 6)], "unit string, v int")
    assert sinks.replace_groups(f"{tmp_path}/units", new, new.select("unit")) == ["A/B [1]", "ñ %"]
    assert _values(sinks.read_current(spark, f"{tmp_path}/units"), "v") == [(2,), (3,), (5,), (6,)]


def test_recent_encounters_and_events_are_promoted(spark, data_root, tmp_path):
    facts, events = f"{tmp_path}/facts", f"{tmp_path}/events"
    for day in (dt.date(2024, 3, 8), dt.date(2024, 3, 8), dt.date(2024, 3, 12)):
        clinical.promote_clinical_facts(spark, data_root, facts, day, events)
    recent = spark.read.parquet(f"{data_root}/clinical_events.parquet").filter("recorded_at >= '2024-03-01' and recorded_at < '2024-03-12'")
    assert _values(sinks.read_current(spark, events), "event_id") == _values(recent, "event_id") != []
    want = clinical.clinical_facts(spark, data_root).join(recent.select("encounter_id").distinct(), "encounter_id", "left_semi")
    assert sorted(map(str, sinks.read_current(spark, facts).select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_update_takes_one_change_per_key_and_may_begin_a_target(spark, tmp_path):
    target = f"{tmp_path}/panel"
    changes = spark.createDataFrame([(1, 5), (1, 7), (2, 1)], "k long, v int")
    sinks.update_by_key(target, changes, ["k"], ["v"])
    assert _values(sinks.read_current(spark, target), "k", "v") == [(1, 7), (2, 1)]
    sinks.update_by_key(target, spark.createDataFrame([(2, 9), (2, 4), (3, 3)], "k long, v int"), ["k"], ["v"])
    assert _values(sinks.read_current(spark, target), "k", "v") == [(1, 7), (2, 9)]
