"""Clinical code helpers: ICD-10 normalisation, categories and chapters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caresight.functions.text import _col

# The 22 chapters of ICD-10 (WHO): numeral, first and last three-character category.
ICD10_CHAPTERS = [
    ("I", "A00", "B99"), ("II", "C00", "D48"), ("III", "D50", "D89"), ("IV", "E00", "E90"),
    ("V", "F00", "F99"), ("VI", "G00", "G99"), ("VII", "H00", "H59"), ("VIII", "H60", "H95"),
    ("IX", "I00", "I99"), ("X", "J00", "J99"), ("XI", "K00", "K93"), ("XII", "L00", "L99"),
    ("XIII", "M00", "M99"), ("XIV", "N00", "N99"), ("XV", "O00", "O99"), ("XVI", "P00", "P96"),
    ("XVII", "Q00", "Q99"), ("XVIII", "R00", "R99"), ("XIX", "S00", "T98"), ("XX", "V01", "Y98"),
    ("XXI", "Z00", "Z99"), ("XXII", "U00", "U85"),
]


def dx_code(c) -> Column:
    """Diagnosis code trimmed, upper-cased and without dots ('j44.9 ' -> 'J449')."""
    return F.replace(F.upper(F.trim(_col(c))), F.lit("."), F.lit(""))


def dx_category(c) -> Column:
    """First three characters of the normalised code."""
    return F.substring(dx_code(c), 1, 3)


def icd10_chapter(category) -> Column:
    """Roman numeral of the chapter containing a three-character category; null if none."""
    cat = _col(category)
    expr = None
    for numeral, lo, hi in ICD10_CHAPTERS:
        cond = cat.between(lo, hi)
        expr = F.when(cond, numeral) if expr is None else expr.when(cond, numeral)
    return expr


def icd10_chapter_sql(category_sql: str) -> str:
    """The same lookup as a SQL CASE expression."""
    parts = [f"WHEN {category_sql} BETWEEN '{lo}' AND '{hi}' THEN '{n}'" for n, lo, hi in ICD10_CHAPTERS]
    return "CASE " + " ".join(parts) + " END"
