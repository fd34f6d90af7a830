"""File sources: headerless claims files, file names and HTML exports."""

from __future__ import annotations

from collections.abc import Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The seventeen fields of a headerless claims consultation file, in file order.
CLAIM_FIELDS = ["invoice_no", "habilitation_code", "document_type", "document_number", "appointment_date",
                "authorization_no", "cups", "appointment_purpose", "external_cause", "diagnostic_code",
                "related_dx_1", "related_dx_2", "related_dx_3", "dx_type", "consultation_value",
                "copay_value", "net_value"]


def read_headerless(spark: SparkSession, path: str, names: Sequence[str] = CLAIM_FIELDS, sep: str = ",",
                    pattern: str | None = None) -> DataFrame:
    """Headerless delimited text with names assigned by position; every field is text."""
    ddl = ", ".join(f"{n} string" for n in names)
    reader = spark.read.schema(ddl).option("sep", sep).option("header", False)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.csv(path)


def with_file_token(df: DataFrame, sep: str = "_", pos: int = 1, col: str = "source_file",
                    out: str = "file_token") -> DataFrame:
    """A token of the source file name (1-based position after splitting on ``sep``, extension removed)."""
    stem = F.regexp_replace(F.col(col), r"\.[^.]*$", "")
    return df.withColumn(out, F.split_part(stem, F.lit(sep), F.lit(pos)))


class _FirstTable(HTMLParser):
    """Collects the cells of the first <table> of a page."""

    def __init__(self):
        super().__init__()
        self.depth = 0
        self.done = False
        self.rows: list[list[str]] = []
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth == 1 and tag == "tr":
            self.rows.append([])
        elif self.depth == 1 and tag in ("td", "th") and self.rows:
            self.cell = []

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self.done = True
        elif tag in ("td", "th") and self.cell is not None:
            self.rows[-1].append(" ".join("".join(self.cell).split()))
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def html_cells(page_id, html: str):
    """(page, row, col, header, value) for the first table of one page; the first row is the header."""
    p = _FirstTable()
    p.feed(html or "")
    if not p.rows:
        return []
    header, out = p.rows[0], []
    for r, row in enumerate(p.rows[1:], start=1):
        for c, v in enumerate(row):
            out.append((page_id, r, c, header[c] if c < len(header) else None, v))
    return out


def read_html_table(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """First table of each exported HTML page as a cell frame, parsed inside the tasks."""
    schema = f"{key} long, row_idx int, col_idx int, header string, value string"

    def parse(batches):
        for pdf in batches:
            rows = [cell for k, h in zip(pdf[key], pdf[html]) for cell in html_cells(int(k), h)]
            yield pd.DataFrame(rows, columns=[key, "row_idx", "col_idx", "header", "value"])

    return pages.select(key, html).mapInPandas(parse, schema)
