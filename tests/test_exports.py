"""Exports with drifting layouts; all files are made up for the tests."""

import gzip

from caresight.sources.exports import find_layout, number, read_delimited

COLUMNS = {"id": "long", "descripcion": "string", "valor": "double", "fecha": "timestamp_ntz"}


def _write(folder, files):
    for name, text in files.items():
        data = text.encode()
        (folder / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)


def _read(spark, folder, pattern="*"):
    rows, malformed = read_delimited(spark, str(folder), COLUMNS, pattern)
    return (sorted((r["id"], r["descripcion"], r["valor"], r["source_file"]) for r in rows.collect()),
            sorted((r["source_file"], r["text"]) for r in malformed.collect()))


def test_layouts_bind_by_name(spark, tmp_path):
    _write(tmp_path, {
        "a [1].csv": 'Informe de valores\nGenerado;hoy;x;y\n;;;\nID ;Descripción;VALOR;Fecha\n1;" dos\r\nlíneas; ""y"" más ";1,5;2024-01-02 03:04:05\n2;b;;\n3;b;9;;5\n4;b\n',
        "b+c 100%.csv": "﻿fecha,Valor,id,Otra,descripcion\n2024-01-02,-2.25,5,x,c\n,\"1,234.5\",6,x,\"\"\n",
        "c.csv.gz": "descripcion|id\nz|7\n",
        "notes.csv": "nothing to see here\n",
        "empty.csv": "",
    })
    rows, malformed = _read(spark, tmp_path)
    assert rows == [(1, ' dos\r\nlíneas; "y" más ', 1.5, "a [1].csv"), (2, "b", None, "a [1].csv"), (5, "c", -2.25, "b+c 100%.csv"),
                    (6, "", 1234.5, "b+c 100%.csv"), (7, "z", None, "c.csv.gz")]
    assert malformed == [("a [1].csv", "3;b;9;;5"), ("a [1].csv", "4;b"), ("notes.csv", "nothing to see here")]


def test_pattern_and_no_files(spark, tmp_path):
    _write(tmp_path, {"x.csv": "id;valor\n1;2\n", "y.txt": "id;valor\n2;2\n"})
    assert [r[0] for r in _read(spark, tmp_path, "*.txt")[0]] == [2]
    assert _read(spark, tmp_path, "z*") == ([], [])


def test_header_is_the_line_with_most_names():
    layout, above = find_layout("valor total\nid;VALOR ;descripción\n1;2;3\n", {"id", "valor", "descripcion"})
    assert layout.separator == ";" and layout.header == ("id", "VALOR ", "descripción") and above == ["valor total"]
    assert find_layout("a;b\n1;2\n", {"id"}) is None


def test_decimal_signs(spark):
    written = {"1,5": 1.5, "1.5": 1.5, "1.234,5": 1234.5, "1,234.5": 1234.5, " 7 ": 7.0, "-0,25": -0.25, "1.0E10": 1e10, "": None, "x": None}
    df = spark.createDataFrame(list(written.items()), "text string, want double")
    assert all(r["got"] == r["want"] for r in df.select("want", number(df["text"], "double").alias("got")).collect())
