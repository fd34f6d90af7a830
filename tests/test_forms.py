"""Service quality, sales and programme jobs over hand-written rows, all made up."""

import datetime as dt
import os

import pytest

from caresight.plans import programmes, quality, sales
from caresight.sources import sinks

FORMS = ("form_id long, form_kind string, site string, unit string, month string, visits string, channel string, received_on string, answered_on string, "
         "document_number string, age_text string, insurer_code string, category string, on_time string, attributable string, description string, "
         "started_at timestamp_ntz, finished_at timestamp_ntz, care_rating string, recommends string")


def _forms(spark, folder, *forms):
    names = [c.split()[0] for c in FORMS.split(", ")]
    spark.createDataFrame([tuple(f.get(n) for n in names) for f in forms], FORMS).write.parquet(f"{folder}/care_forms.parquet")
    return str(folder)


def _complaint(number, **other):
    return {"form_id": number, "form_kind": "QUEJA", "unit": " Primaria ", "channel": "WEB", "received_on": " 2024-03-01 ", "answered_on": "2024-03-11", "document_number": "12.0",
            "age_text": "45 años", "insurer_code": "asg1", "category": "Petición", "on_time": "si ", "attributable": "No", "description": "Tarde\nhoy"} | other


@pytest.fixture
def root(spark, tmp_path):
    start = dt.datetime(2024, 5, 2, 8)
    survey = {"form_kind": "ENCUESTA", "site": "sur ", "unit": "PRIMARIA", "started_at": start, "finished_at": start + dt.timedelta(minutes=4, seconds=30), "care_rating": "excelente", "recommends": "Sí"}
    visits = {"form_kind": "VISITAS", "site": "SUR", "unit": "PRIMARIA", "month": "2024-05-01"}
    return _forms(spark, tmp_path,
                  _complaint(1), _complaint(2), _complaint(3, channel=" "), _complaint(4, on_time="EN TRAMITE"), _complaint(5, attributable="POR DEFINIR"),
                  _complaint(6, age_text="8 MESES", on_time="No oportuna", received_on="2024-02-30", answered_on="N/A"), _complaint(7, channel=None),
                  {**survey, "form_id": 8}, {**survey, "form_id": 9}, {**survey, "form_id": 10, "recommends": "Tal vez", "finished_at": None},
                  {**visits, "form_id": 11, "visits": "100"}, {**visits, "form_id": 12, "visits": " 120 "}, {**visits, "form_id": 13, "visits": None})


def test_clean_forms(spark, root):
    rows = {r["form_id"]: r for r in quality.service_quality(spark, root).collect()}
    assert sorted(rows) == [1, 6, 8, 10, 12]
    pick = lambda number, *names: tuple(rows[number][n] for n in names)
    assert pick(1, "unit", "day", "document_number", "age", "insurer_code", "category", "answer_days", "on_time", "attributable", "description") == \
        ("PRIMARIA", dt.date(2024, 3, 1), "12", 45, "ASG1", "PETICION", 10, True, False, "Tarde\nhoy")
    assert pick(6, "day", "age", "answer_days", "on_time") == (None, 0, None, False)
    assert pick(8, "site", "day", "minutes", "care_rating", "recommends") == ("SUR", dt.date(2024, 5, 2), 4.5, "EXCELENTE", True)
    assert pick(10, "minutes", "recommends") == (None, None)
    assert pick(12, "day", "visits") == (dt.date(2024, 5, 1), 120)


def test_each_load_adds_one_audit_row(spark, root, tmp_path):
    for as_of in (dt.date(2024, 5, 3), dt.date(2024, 6, 1)):
        quality.load_service_quality(spark, root, f"{tmp_path}/quality", f"{tmp_path}/audit", as_of)
    audit = sorted(sinks.read_current(spark, f"{tmp_path}/audit").collect(), key=lambda r: r["checked_on"])
    assert [(r["data_date"].date(), r["event"]) for r in audit] == [(dt.date(2024, 5, 2), "Actualizado"), (dt.date(2024, 5, 2), "Desactualizado")]
    assert sinks.read_current(spark, f"{tmp_path}/quality").count() == 5


def test_opportunities_and_their_phases(spark, tmp_path):
    days = ["3", "4.0", None, "N/A", "10", None, "1"]
    rows = [(1, "800000074 - 4", "Hospital  Sur", "Oxígeno en  casa", "78000000", "6.0", "Caso de negocio", "abierta", None, " 2024-01-30 ", "N/A", *days),
            (2, "900", "X", None, "N/A", "12", "Y", None, None, None, None, *days)]
    schema = "opportunity_id long, tax_id string, company string, opportunity_name string, monthly_value string, months string, phase string, status string, owner string, date_start string, date_closed string"
    spark.createDataFrame(rows, schema + "".join(f", days_{k} string" for k in range(1, 8))).write.parquet(f"{tmp_path}/opportunities.parquet")
    first, second = sorted(sales.sales_opportunities(spark, str(tmp_path)).collect())
    assert (first["tax_id"], first["company"], first["months"], float(first["total_value"]), first["date_closed"]) == ("800000074", "HOSPITAL SUR", 6, 468e6, None)
    assert [f"{first[f'real_end_{k}']:%m-%d}" for k in range(1, 8)] == ["02-02", "02-06", "02-06", "02-06", "02-16", "02-16", "02-17"]
    assert [first[f"planned_end_{k}"] - dt.date(2024, 1, 30) for k in (1, 7)] == [dt.timedelta(7), dt.timedelta(80)]
    assert (second["monthly_value"], second["total_value"], second["real_end_3"]) == (None, None, None)
    timeline = {(r["opportunity_id"], r["phase"]): r["real_end"] for r in sales.phase_timeline(spark, str(tmp_path)).collect()}
    assert len(timeline) == 14 and all(timeline[1, k] == first[f"real_end_{k}"] for k in range(1, 8))


def test_programme_sheets_of_both_layouts(spark, tmp_path):
    sheets = {("a.xlsx", "Enfermeria"): [["SEDE", "FECHA", "DETALLE", "CANTIDAD "], ["Norte", "2024-01-05", "Curación", "3"], ["SUR", "2024-01-06", "Curación", None]],
              ("b.xlsx", "Nivel de servicio"): [["MES", "Llamadas", "Abandono"], ["2024-02-01", "1200", "3,5%"]],
              ("c.xlsx", "Ordenes"): [["SEDE", "FECHA", "TERAPIA FISICA"], ["SUR", "2024-03-01", "7"]]}
    cells = [(*sheet, row, col, value) for sheet, rows in sheets.items() for row, values in enumerate(rows) for col, value in enumerate(values) if value is not None]
    spark.createDataFrame(cells, "file_name string, sheet_name string, row_idx int, col_idx int, value string").write.parquet(f"{tmp_path}/programme_cells.parquet")
    rows = programmes.programme_activity(spark, str(tmp_path)).collect()
    assert sorted((r["kind"], f"{r['date']:%m-%d}", r["concept"], r["detail"], str(r["site"]), round(r["quantity"], 6)) for r in rows) == [
        ("ACTIVITY", "01-05", "ENFERMERIA", "CURACION", "NORTE", 3.0), ("ACTIVITY", "02-01", "NIVEL DE SERVICIO", "ABANDONO", "None", 0.035),
        ("ACTIVITY", "02-01", "NIVEL DE SERVICIO", "LLAMADAS", "None", 1200.0), ("THERAPY ORDERS", "03-01", "ORDENES", "TERAPIA FISICA", "SUR", 7.0)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_given_tables_keep_their_quantities(spark, tables):
    root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = programmes.programme_activity(spark, root)
    assert rows.count() > 0 and rows.filter("date is null or quantity is null").count() <= rows.count() * 0.05
    units = {r["form_id"]: r["unit"] for r in quality.service_quality(spark, root).collect()}
    written = {r["form_id"]: r["unit"] for r in spark.read.parquet(f"{root}/care_forms.parquet").collect()}
    assert units and all(unit == (written[form] and written[form].strip().upper()) for form, unit in units.items())
    assert sales.phase_timeline(spark, root).count() == 7 * spark.read.parquet(f"{root}/opportunities.parquet").count()
