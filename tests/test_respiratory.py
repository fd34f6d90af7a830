"""Respiratory jobs: SQL statements where they can state them, plain-Python rules for note extraction."""

import os

import pytest
from pyspark.sql import functions as F

import notes_rules as ref
from caresight.functions import notes
from caresight.plans import respiratory as r
from oracle import assert_same

CASES = [
    (r.monthly_activity, r.MONTHLY_ACTIVITY_SQL),
    (r.monthly_diagnoses, r.MONTHLY_DIAGNOSES_SQL),
    (r.comorbidity_index, r.COMORBIDITY_INDEX_SQL),
]
FOLDERS = ["sf0.001", "odd"]


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_statement(spark, fn, sql, folder):
    assert_same(fn(spark, _root(folder)), _root(folder), sql)


def _events(spark, folder):
    return {row.event_id: row for row in spark.read.parquet(
        os.path.join(_root(folder), "clinical_events.parquet")).collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_note_extraction_matches_plain_rules(spark, folder):
    events = _events(spark, folder)
    hours = {r_.event_id: r_.oxygen_hours for r_ in r.extract_oxygen_hours(spark, _root(folder)).collect()}
    dev = {r_.event_id: (r_.device, r_.support) for r_ in r.extract_device(spark, _root(folder)).collect()}
    grades = {r_.event_id: (r_.gold, r_.mmrc) for r_ in r.extract_grades(spark, _root(folder)).collect()}
    flags = {r_.event_id: tuple(r_)[1:] for r_ in r.flag_mentions(spark, _root(folder)).collect()}
    assert len(hours) == len(events)
    for eid, e in events.items():
        text = ref.joined([e.current_illness, e.analysis, e.treatment_plan, e.recommendations])
        assert hours[eid] == ref.oxygen_hours(e.recommendations), eid
        assert dev[eid] == ref.device(e.treatment_plan, e.recommendations), eid
        assert grades[eid] == (ref.gold(text), ref.mmrc(text)), eid
        assert flags[eid] == (ref.oxygen_stopped(text), ref.exacerbation(text), ref.asthma_controlled(text)), eid


def _eval(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [row[0] for row in df.select(fn(F.col("t"))).collect()]


def test_oxygen_hour_wordings(spark):
    assert _eval(spark, notes.oxygen_hours, ["o2 por canula 16 horas", "oxigeno nocturno", None,
                                            "sin datos"]) == ["16 horas", "12 horas", None, None]


def test_mentions_and_negations(spark):
    got = _eval(spark, notes.asthma_controlled, ["asma bien controlada", "asma no controlada"])
    assert got == [True, False]
    got = _eval(spark, notes.exacerbation, ["sin exacerbación", "presenta exacerbación",
                                            "no presenta exacerbación", "exacerbacion leve"])
    assert got == [False, True, False, True]


def test_grade_examples(spark):
    assert _eval(spark, notes.gold_grade, ["gold B", "gold grado 3 D", "GOLD  c"]) == ["B", None, "C"]
    assert _eval(spark, notes.mmrc_score, ["escala mmrc de 3/4", "mmrc de 2", "mmrc 2"]) == ["3/4", "2", None]


def test_visit_activates_three_months(spark, tmp_path):
    rows = [(1, 10, 5, 101, "2024-01-31 15:00:00"), (2, 10, 6, 202, "2024-05-02 10:00:00")]
    df = spark.createDataFrame(rows, "event_id long, encounter_id long, patient_id long, action_id int, "
                                     "recorded_at string").withColumn("recorded_at", F.to_timestamp_ntz("recorded_at"))
    df = df.withColumn("patient_id", F.lit(5).cast("long"))
    df.write.parquet(str(tmp_path / "clinical_events.parquet"))
    out = {row.month.isoformat(): row.active for row in r.monthly_activity(spark, str(tmp_path)).collect()}
    assert out == {"2024-01-01": 1, "2024-02-01": 1, "2024-03-01": 1, "2024-04-01": 0, "2024-05-01": 0}


def test_carriage_returns_follow_plain_rules(spark):
    texts = ["o2 por canula\r 16 horas", "ox 2 litros\r\npor 18 hrs", "2 l\rhasta 10h"]
    assert _eval(spark, notes.oxygen_hours, texts) == [ref.oxygen_hours(t) for t in texts]


def test_long_notes_and_word_gaps(spark):
    words = "una palabra " * 25_000
    cases = {f"asma {words}controlada": True, f"asma {words}": False, "asma controlada": True, "asma  controlada": False, "asma bien  controlada": True,
             "asma bien\ncontrolada": False, "asma no controlada": False, "asma, controlada": False, "asma\n muy bien controlado": True,
             f"asma {words}no controlada": False}
    got = spark.createDataFrame(list(cases.items()), "note string, want boolean").select("want", notes.asthma_controlled("note").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]
