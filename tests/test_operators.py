"""Generic operators and file sources on small rows built here (names and pages are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from caresight.operators import cleaning, reshape
from caresight.sources import files


def test_tally_names(spark):
    df = spark.createDataFrame([("ANA-LUIS-ANA",), ("--",), (None,), ("LUIS - - ANA",)], "v string")
    got = [r[0] for r in df.select(reshape.tally_names("v")).collect()]
    # A run of two or more dashes is deleted outright, joining its neighbours.
    assert got == ["ANA (2) - LUIS (1)", None, None, "LUIS (1) - ANA (1)"]


def test_rewrite_each_rule_sees_previous(spark):
    df = spark.createDataFrame([("CONTROL DE TERAPIA",), ("NUTRICION",), (None,)], "s string")
    out = cleaning.rewrite(df, "s", [("regex", "(?i)CONTROL DE TERAPIA", "TERAPIA"),
                                     ("contains", "TERAPIA", "TERAPIA FISICA")], out="t")
    assert sorted((r.s or "", r.t or "") for r in out.collect()) == [
        ("", ""), ("CONTROL DE TERAPIA", "TERAPIA FISICA"), ("NUTRICION", "NUTRICION")]


def test_normalize_headers_and_conform(spark):
    df = spark.createDataFrame([("1", "x", "2024-01-05")], ["Año/Mes", "año mes", "Fecha"])
    assert cleaning.normalize_headers(df).columns == ["anio_mes", "anio_mes_2", "fecha"]
    conf = cleaning.conform(cleaning.normalize_headers(df), {"anio_mes": "int", "fecha": "date", "sede": "string"},
                            defaults={"sede": "NA"})
    row = conf.first()
    assert (row.anio_mes, row.fecha, row.sede) == (1, dt.date(2024, 1, 5), "NA")


def test_normalize_nulls_whole_values(spark):
    df = spark.createDataFrame([("300",), ("1300",), ("nan",), (" None ",), ("nano",)], "v string")
    got = [r.v for r in cleaning.normalize_nulls(df, ["v"], cleaning.NULL_SPELLINGS + ["300"]).collect()]
    assert got == [None, "1300", None, None, "nano"]


def test_phase_timeline(spark):
    df = spark.createDataFrame([(1, "2024-01-01", 5, 5, None, 1, 1, 1, 1)],
                               "id int, start string, d1 int, d2 int, d3 int, d4 int, d5 int, d6 int, d7 int")
    rows = reshape.phase_timeline(df, "start", [f"d{i}" for i in range(1, 8)], "id").orderBy("phase").collect()
    assert [r.real_end for r in rows][:3] == [dt.date(2024, 1, 6), dt.date(2024, 1, 11), dt.date(2024, 1, 11)]
    assert rows[-1].planned_end == dt.date(2024, 3, 21)


def test_combine_first_aligns_on_keys(spark):
    a = spark.createDataFrame([(1, None), (2, "a2")], "k int, v string")
    b = spark.createDataFrame([(1, "b1"), (3, "b3")], "k int, v string")
    assert sorted(tuple(r) for r in reshape.combine_first(a, b, ["k"]).collect()) == [(1, "b1"), (2, "a2"), (3, "b3")]


def test_headerless_claims(spark, tmp_path):
    # Made-up claim line for the test.
    (tmp_path / "AC001.txt").write_text("F1,110010000101,CC,123,01/02/2024,,890201,10,13,J449,,,,1,35000,0,35000\n")
    df = files.read_headerless(spark, str(tmp_path), pattern="AC*.txt")
    row = df.first()
    assert (row.invoice_no, row.cups, row.net_value) == ("F1", "890201", "35000")


def test_html_first_table(spark):
    # Made-up export page for the test.
    page = ("<html><table><tr><th>Codigo</th><th>Nombre</th></tr><tr><td>1</td><td> IPS  Uno </td></tr>"
            "</table><table><tr><td>ignored</td></tr></table></html>")
    pages = spark.createDataFrame([(7, page)], "page_id long, html string")
    rows = [tuple(r) for r in files.read_html_table(pages).collect()]
    assert rows == [(7, 1, 0, "Codigo", "1"), (7, 1, 1, "Nombre", "IPS Uno")]


def test_file_token(spark):
    df = spark.createDataFrame([("PyG_Dom_2023_2024.xlsx",)], "source_file string")
    assert files.with_file_token(df, "_", 2).first().file_token == "Dom"
    assert df.select(F.lit(1)).count() == 1


def test_claims_provider_code_repair(spark):
    from caresight.plans.claims import claims_from
    from caresight.sources.files import CLAIM_FIELDS

    # Made-up claim fields for the test.
    base = dict.fromkeys(CLAIM_FIELDS, "x")
    rows = [dict(base, habilitation_code="110010000101", appointment_date="5/1/2024"),
            dict(base, habilitation_code="1,10010000101E+11", appointment_date="5/1/2024"),
            dict(base, habilitation_code="110010000101", appointment_date="5/1/2024"),
            dict(base, habilitation_code="2.50010000101E+12", appointment_date="2024-01-05"), dict(base, habilitation_code="0500100", appointment_date="x"),
            dict(base, habilitation_code="AB-1201", appointment_date=None)]
    df = spark.createDataFrame([tuple(r[c] for c in CLAIM_FIELDS) for r in rows],
                               ", ".join(f"{c} string" for c in CLAIM_FIELDS))
    out = sorted((r.habilitation_code, r.expanded_code, str(r.appointment_date)) for r in claims_from(df).collect())
    assert out == [("05001", False, "None"), ("1100100001", False, "2024-01-05"), ("1100100001", True, "2024-01-05"), ("25001000010", True, "2024-01-05"), ("AB-12", False, "None")]


def test_month_labels_round_trip(spark):
    from caresight.functions.dates import month_label_of, spanish_month_label

    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2024, 12, 1),)], "d date")
    rows = df.select(month_label_of("d").alias("l")).select("l", spanish_month_label("l").alias("d")).collect()
    assert [(r.l, r.d) for r in rows] == [("Ene-23", dt.date(2023, 1, 1)), ("Dic-24", dt.date(2024, 12, 1))]


def test_combine_first_keeps_columns_of_both(spark):
    from caresight.operators.reshape import combine_first

    a = spark.createDataFrame([(1, None, 5), (2, "a", None)], "k int, v string, w int")
    b = spark.createDataFrame([(1, "b", "x"), (3, "c", "y")], "k int, v string, z string")
    assert sorted(tuple(r) for r in combine_first(a, b, ["k"]).select("k", "v", "w", "z").collect()) == [(1, "b", 5, "x"), (2, "a", None, None), (3, "c", None, "y")]
