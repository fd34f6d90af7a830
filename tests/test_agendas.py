"""Agenda jobs: SQL statements where they state them, and hand-made cells for the parsing rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caresight.functions.dates import flexible_timestamp
from caresight.functions.text import clean_identifier, snake_name
from caresight.plans.fees import primary_care_fees
from oracle import assert_same


def _eval(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_agenda_dates(spark):
    got = _eval(spark, flexible_timestamp, ["5 DE ENERO DE 20222", "2023-03-15 10:30:00", "5/1/2023",
                                            "45000.5", "x", None])
    assert got == [dt.datetime(2022, 1, 5), dt.datetime(2023, 3, 15, 10, 30), dt.datetime(2023, 1, 5),
                   dt.datetime(2023, 3, 15), None, None]


def test_identifiers_and_headers(spark):
    assert _eval(spark, clean_identifier, ["100.0", "900123-4", " 52 123 "]) == ["100", "900123", "52123"]
    assert _eval(spark, snake_name, ["Año/Mes", "NÚMERO DOCUMENTO", "Fecha: Cita"]) == \
        ["anio_mes", "numero_documento", "fecha_cita"]


def _agenda(spark, folder, bookings):
    """Agenda cells and products made up for the test; a booking is id, service, professional, type and code."""
    cells = [("agenda_sede_norte_001.xlsx", "Citas", row, col, value) for row, booking in enumerate([("ID", "Servicio", "Profesional", "Tipo", "CUPS"), *bookings])
             for col, value in zip((0, 1, 2, 3, 6), booking) if value is not None]
    spark.createDataFrame(cells, "file_name string, sheet_name string, row_idx int, col_idx int, value string").write.parquet(f"{folder}/sheet_cells.parquet")
    products = [("P1", "CONSULTA DE PRIMERA VEZ POR MEDICINA FISICA", "CONSULTA"), ("P2", "CONSULTA DE CONTROL POR MEDICINA FÍSICA", "CONSULTA"),
                ("P0", "MEDICINA FÍSICA PRIMERA VEZ", "TERAPIA"), ("P3", "Consulta de control por Nutrición", "CONSULTA"), ("890201", "OTRA", "INSUMO")]
    spark.createDataFrame(products, "product_code string, product_name string, service_group string").write.parquet(f"{folder}/products.parquet")
    people = [(7, "A7", "ANA MARIA RUIZ SOTO"), (3, "A3", "ana lucia ruiz"), (5, "A5", "LUIS PEÑA ")]
    spark.createDataFrame(people, "professional_id long, document_number string, full_name string").write.parquet(f"{folder}/professionals.parquet")
    return str(folder)


def test_fees_of_bookings_by_hand(spark, tmp_path):
    """Made-up bookings: one paid by the tariff in force at its start, one before any tariff, one by an unknown name."""
    rows = [("ID", "Servicio", "Profesional", "Tipo", "CUPS", "Sede", "Inicio"),
            ("1", "Medicina Física", "Ana Soto", "CONTROL", "P9 - x", "sur", "2024-03-15 10:30:00"), ("2", "X", "ANA SOTO", None, None, "Norte", "5 DE ENERO DE 2023"),
            ("3", "X", "Nadie Sabe", None, None, "otra", "2024-03-15 10:30:00")]
    cells = [("agenda_sede_sur_001.xlsx", "Citas", row, col, value) for row, booking in enumerate(rows) for col, value in zip((0, 1, 2, 3, 6, 8, 10), booking) if value]
    table = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    day = lambda text: dt.datetime.fromisoformat(text)
    table("sheet_cells", cells, "file_name string, sheet_name string, row_idx int, col_idx int, value string")
    table("products", [("P9", "Y", "INSUMO", True)], "product_code string, product_name string, service_group string, is_active boolean")
    table("professionals", [(4, "D4", "ANA LUISA SOTO", "NOMINA", dt.date(2024, 1, 1), None)],
          "professional_id long, document_number string, full_name string, contract_kind string, hire_date date, exit_date date")
    table("tariffs", [(1, 4, day("2024-01-01"), day("2024-12-31"), day("2024-01-01"), "V", 50), (2, 4, day("2024-03-01"), day("2024-03-31"), day("2024-03-01"), "T", 2)],
          "tariff_id long, professional_id long, date_begin timestamp_ntz, date_end timestamp_ntz, date_record timestamp_ntz, calculate_form string, value int")
    fees = {r["booking_id"]: tuple(r[c] for c in ("professional_id", "office_id", "product_code", "payroll", "tariff_id", "payment_kind")) for r in primary_care_fees(spark, str(tmp_path)).collect()}
    assert fees == {1: (4, 3, "P9", "SI", 2, "Minutos"), 2: (4, 1, None, "NO", None, None), 3: (None, None, None, None, None, None)}
