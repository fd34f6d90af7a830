"""Wide reports: one row per driving encounter, defaults applied, totals consistent with their parts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caresight.plans import reports as rp
from caresight.plans import services


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_one_row_per_open_home_care_plan(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    snap = rp.patient_snapshot(spark, root)
    enc = spark.read.parquet(os.path.join(root, "encounters.parquet"))
    expected = enc.filter("encounter_class = 1 AND date_discharge IS NULL").select("encounter_id").distinct().count()
    assert snap.count() == snap.select("encounter_id").distinct().count() == expected
    assert snap.filter(F.col("weight").isNull() | F.col("diagnoses").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_grid_rows_and_measures(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    grid = rp.homecare_grid(spark, root)
    assert grid.count() == grid.select("encounter_id").distinct().count()
    month = (F.col("recorded_at") >= F.lit("2024-06-01")) & (F.col("recorded_at") < F.lit("2024-06-21"))
    mm = services.service_totals(spark, root, month)
    joined = grid.join(mm.withColumnRenamed("ordered_tf", "mm_tf"), "encounter_id")
    assert joined.filter(F.col("ordered_tf") != F.col("mm_tf")).count() == 0
    assert grid.filter(F.col("visits_after_order") > F.col("visits_month")).count() == 0


def test_newest_readings(spark):
    day = lambda text: dt.datetime.fromisoformat(text)
    rows = [(1, 7, 10, 1, day("2024-01-01"), 1, "70"), (2, 7, 10, 1, day("2024-01-03"), 1, " 71,5 "), (3, 7, 10, 1, day("2024-01-03"), 0, "99"),
            (4, 7, 30, 34, day("2024-01-02"), 1, "1,1"), (5, 7, 30, 34, day("2024-01-05"), 1, "nan"), (6, 7, 51, 1, day("2024-01-05"), 1, "3"),
            (7, 7, 50, 1, day("2024-01-05"), 1, "10"), (8, 8, 30, 34, day("2024-02-05 10:00:00"), 1, "0.9"), (9, 9, 99, 1, day("2024-01-01"), 1, "x")]
    obs = spark.createDataFrame(rows, "observation_id long, encounter_id long, form_id int, attribute_id int, recorded_at timestamp_ntz, seq int, value_text string")
    found = {r["encounter_id"]: r for r in rp.latest_readings(obs, "encounter_id", rp.SNAPSHOT_READINGS).collect()}
    pick = lambda r: (r["weight"], r["creatinine"], str(r["creatinine_on"]), r["barthel_feeding"], r["braden_perception"])
    assert {k: pick(r) for k, r in found.items()} == {7: ("71,5", None, "2024-01-05", "10", "3"), 8: (None, "0.9", "2024-02-05", None, None)}


def test_snapshot_by_hand(spark, data_root):
    """One open plan recomputed from the raw rows with plain Python."""
    read = lambda name: spark.read.parquet(os.path.join(data_root, f"{name}.parquet"))
    snap = {r["encounter_id"]: r for r in rp.patient_snapshot(spark, data_root).collect()}
    events = {r["event_id"]: r for r in read("clinical_events").collect() if r["encounter_id"] in snap}
    readings = {}
    for r in read("observations").collect():
        if r["event_id"] in events:
            key = events[r["event_id"]]["encounter_id"], r["form_id"], r["attribute_id"]
            readings[key] = max(readings.get(key, ()), (r["recorded_at"], r["seq"], r["observation_id"], r["value_text"] or ""))
    for encounter, row in snap.items():
        for form, attribute, name, dated in rp.SNAPSHOT_READINGS:
            newest = readings.get((encounter, form, attribute))
            text = newest[3].strip() if newest else ""
            assert row[name] == ("SIN DATO" if text.lower() in ("", "nan", "none", "-") else text)
            assert not dated or row[f"{name}_on"] == (newest and newest[0].date())
    since = {}
    for r in read("event_diagnoses").collect():
        if r["event_id"] in events and "I10" <= r["diagnosis_code"].strip().upper()[:3] <= "I15":
            encounter = events[r["event_id"]]["encounter_id"]
            since[encounter] = min(since.get(encounter, dt.date.max), r["recorded_at"].date())
    assert {e: r["hypertension_since"] for e, r in snap.items() if r["hypertension"]} == since


def test_grid_counts_services_of_the_month_to_date(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "service_lines.parquet")).filter("recorded_at >= '2024-06-01' and recorded_at < '2024-06-21'")
    groups = {r["product_code"]: r["service_group"] for r in spark.read.parquet(os.path.join(data_root, "products.parquet")).collect()}
    ordered = {}
    for r in lines.filter("line_kind = 'ORDENADO'").collect():
        if groups.get(r["product_code"]) == "ENFERMERIA":
            ordered[r["encounter_id"]] = ordered.get(r["encounter_id"], 0) + (r["quantity"] or 0)
    grid = rp.homecare_grid(spark, data_root).collect()
    assert all(r["ordered_nursing"] == ordered.get(r["encounter_id"], 0) for r in grid)
