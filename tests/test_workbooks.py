"""Workbook decoding of a small hand-built xlsx (made up for the test)."""

import io
import tracemalloc
import zipfile

from caresight.sources.workbooks import column_index, decode_workbook, read_workbooks

WB = ('<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
      'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
      '<sheet name="Citas" sheetId="1" r:id="rId1"/><sheet name="Otra" sheetId="2" r:id="rId2"/></sheets></workbook>')
RELS = ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/>'
        '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml" Type="x"/></Relationships>')
SST = ('<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
       '<si><t>Servicio</t></si><si><r><t>Año</t></r><r><t>/Mes</t></r></si></sst>')
S1 = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
      '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="s"><v>1</v></c></row>'
      '<row r="3"><c r="B3"><v>45000.5</v></c><c r="C3" t="inlineStr"><is><t>x</t></is></c><c r="D3"/></row>'
      '</sheetData></worksheet>')
S2 = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
      '<row r="1"><c r="A1" t="str"><v>otro</v></c></row></sheetData></worksheet>')


def _xlsx(first_sheet: str = S1) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", WB)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SST)
        z.writestr("xl/worksheets/sheet1.xml", first_sheet)
        z.writestr("xl/worksheets/sheet2.xml", S2)
    return buf.getvalue()


def test_column_letters():
    assert [column_index(x) for x in ["A", "Z", "AA", "AB"]] == [0, 25, 26, 27]


def test_decode_cells():
    cells = list(decode_workbook("b.xlsx", _xlsx()))
    assert cells == [("b.xlsx", "Citas", 0, 0, "Servicio"), ("b.xlsx", "Citas", 0, 27, "Año/Mes"),
                     ("b.xlsx", "Citas", 2, 1, "45000.5"), ("b.xlsx", "Citas", 2, 2, "x"),
                     ("b.xlsx", "Otra", 0, 0, "otro")]


def test_decoding_holds_no_whole_sheet():
    def peak(rows: int) -> int:
        book = _xlsx(S1[:S1.index("<row")] + "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(1, rows + 1)) + "</sheetData></worksheet>")
        tracemalloc.start()
        try:
            assert sum(1 for _ in decode_workbook("b.xlsx", book)) == rows + 1
            return tracemalloc.get_traced_memory()[1] - len(book)
        finally:
            tracemalloc.stop()

    peak(10)
    assert peak(40_000) < 1.5 * peak(4_000)


def test_read_folder_with_sheet_choice(spark, tmp_path):
    (tmp_path / "b.xlsx").write_bytes(_xlsx())
    (tmp_path / "notes.txt").write_text("ignored")
    rows = read_workbooks(spark, str(tmp_path), sheets=["Otra"]).collect()
    assert [tuple(r) for r in rows] == [("b.xlsx", "Otra", 0, 0, "otro")]
