"""Registry files whose layout changes between exports; the files are made up for the test."""

import datetime as dt

from caresight.plans.market import market_segments


def test_reordered_and_respelled_columns_bind_by_name(spark, tmp_path):
    folder = tmp_path / "exports" / "period=2024-06"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("Departamento;Codigo Municipio;EPS;Afiliados\nMETA;50001;SUR;10\n")
    (folder / "b 2.csv").write_text("EPS;Afiliados;departamento;codigo_municipio;Nota\nSUR;5;META;50001;x\nNORTE;7;HUILA;41001;\n")
    found = market_segments(spark, str(tmp_path / "exports"), month=dt.date(2024, 6, 1))
    assert sorted((r.department, r.municipality, r.insurer, r.affiliates) for r in found.collect()) == [
        ("HUILA", "41001", "NORTE", 7), ("META", "50001", "SUR", 15)]
