"""Generic cleaning operators: projection, header names, conformance, filters, recoding and rewrites."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresight.functions.text import fold_accents, try_cast


def project(df: DataFrame, mapping: dict[str, str] | None = None, constants: dict | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """Select and rename (``source -> target``), drop columns and add constant columns."""
    out = df.select(*[F.col(f"`{s}`").alias(t) for s, t in mapping.items()]) if mapping else df
    out = out.drop(*drop)
    for name, value in (constants or {}).items():
        out = out.withColumn(name, F.lit(value))
    return out


def header_name(name: str, style: str = "snake") -> str:
    """Warehouse-safe column name: ñ -> ni, accents stripped, ``$@&/.:-`` to spaces, snake or camel case."""
    s = name.replace("ñ", "ni").replace("Ñ", "NI")
    s = s.translate(str.maketrans("ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÇáàâäãéèêëíìîïóòôöõúùûüç",
                                  "AAAAAEEEEIIIIOOOOOUUUUCaaaaaeeeeiiiiooooouuuuc"))
    s = re.sub(r"[$@&/.:\-]", " ", s).strip().lower()
    s = re.sub(r"\s+", "_", s)
    if style == "camel":
        head, *rest = s.split("_")
        s = head + "".join(p[:1].upper() + p[1:] for p in rest)
    return s


def normalize_headers(df: DataFrame, style: str = "snake") -> DataFrame:
    """Rename every column to its warehouse-safe form; repeated names get _2, _3 in column order."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        n = header_name(c, style)
        seen[n] = seen.get(n, 0) + 1
        names.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
    return df.toDF(*names)


def select_columns(df: DataFrame, regex: str | None = None, dtype: str | None = None,
                   positions: slice | None = None, exclude: bool = False) -> DataFrame:
    """Pick (or drop with ``exclude``) columns by name pattern, type name or position slice."""
    cols = list(df.columns)
    if positions is not None:
        chosen = set(cols[positions])
    else:
        chosen = {c for c, t in df.dtypes
                  if (regex is None or re.search(regex, c)) and (dtype is None or t == dtype)}
    keep = [c for c in cols if (c in chosen) != exclude]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def lenient_cast(c: Column, dtype: str) -> Column:
    """Cast that gives null for bad values; whole numbers may be written with decimals, as in '12.0'."""
    return try_cast(try_cast(c, "decimal(38,6)"), dtype) if dtype in ("tinyint", "smallint", "int", "bigint", "long") else try_cast(c, dtype)


def conform(df: DataFrame, schema: dict[str, str], aliases: dict[str, Sequence[str]] | None = None,
            defaults: dict | None = None) -> DataFrame:
    """Bind a drifting input to a fixed schema by name.

    Each target column takes the first present of its own name and its
    aliases, cast leniently; absent columns become typed nulls or defaults.
    """
    aliases = aliases or {}
    defaults = defaults or {}
    present = set(df.columns)
    out = []
    for name, dtype in schema.items():
        sources = [c for c in [name, *aliases.get(name, [])] if c in present]
        col = F.coalesce(*[lenient_cast(F.col(f"`{c}`"), dtype) for c in sources]) if sources else F.lit(None)
        if name in defaults:
            col = F.coalesce(col, F.lit(defaults[name]))
        out.append(col.cast(dtype).alias(name))
    return df.select(*out)


def filter_pattern(df: DataFrame, col: str, patterns: Sequence[str], kind: str = "like",
                   negate: bool = False, ignore_case: bool = True) -> DataFrame:
    """Keep rows matching any pattern (``like`` wildcards or ``regex``); ``negate`` drops them instead."""
    c = F.col(col)
    hit = F.lit(False)
    for p in patterns:
        if kind == "like":
            hit = hit | (c.ilike(p) if ignore_case else c.like(p))
        else:
            hit = hit | c.rlike(("(?i)" if ignore_case else "") + p)
    return df.filter(~F.coalesce(hit, F.lit(False)) if negate else F.coalesce(hit, F.lit(False)))


def filter_period(df: DataFrame, ts: str, as_of: dt.date, period: str, days: int = 7) -> DataFrame:
    """Rows of a trailing window (``days`` before as_of), the month to date, or the previous month.

    Bounds are half-open on whole days, so timestamps on the last day are kept.
    """
    first = dt.date(as_of.year, as_of.month, 1)
    if period == "trailing":
        lo, hi = as_of - dt.timedelta(days=days), as_of + dt.timedelta(days=1)
    elif period == "month_to_date":
        lo, hi = first, as_of + dt.timedelta(days=1)
    elif period == "previous_month":
        lo, hi = (first - dt.timedelta(days=1)).replace(day=1), first
    else:
        raise ValueError(period)
    c = F.col(ts)
    return df.filter((c >= F.lit(dt.datetime.combine(lo, dt.time())).cast("timestamp_ntz"))
                     & (c < F.lit(dt.datetime.combine(hi, dt.time())).cast("timestamp_ntz")))


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(required))


# Spellings of a missing value left by spreadsheets and dataframe exports.
NULL_SPELLINGS = ["nan", "NaN", "NAN", "None", "NaT", ""]


def normalize_nulls(df: DataFrame, cols: Sequence[str], sentinels: Sequence[str] = NULL_SPELLINGS) -> DataFrame:
    """Whole-value sentinels (after trimming) become null; '1300' is not '300'."""
    for c in cols:
        df = df.withColumn(c, F.when(~F.trim(F.col(c)).isin(list(sentinels)), F.col(c)))
    return df


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Fill nulls per column with a literal or with another column (given as a Column)."""
    for c, v in defaults.items():
        df = df.withColumn(c, F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v)))
    return df


def coerce(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Lenient casts: bad values become null instead of failing the job."""
    for c, t in types.items():
        df = df.withColumn(c, lenient_cast(F.trim(F.col(c)) if t not in ("string",) else F.col(c), t))
    return df


def recode(df: DataFrame, col: str, mapping: dict, otherwise: str = "keep", out: str | None = None,
           default=None) -> DataFrame:
    """Exact lookup through a literal map; unmatched values are kept, nulled or defaulted."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    hit = F.try_element_at(m, F.col(col))
    if otherwise == "keep":
        value = F.coalesce(hit, F.col(col))
    elif otherwise == "null":
        value = hit
    else:
        value = F.coalesce(hit, F.lit(default))
    return df.withColumn(out or col, value)


def classify(df: DataFrame, rules: Sequence[tuple[Column, str]], default=None, out: str = "label") -> DataFrame:
    """The first matching condition sets the label (a CASE chain)."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
    return df.withColumn(out, expr)


def rewrite(df: DataFrame, col: str, rules: Sequence[tuple[str, str, str]], out: str | None = None) -> DataFrame:
    """Ordered rewrites; each rule sees the previous result.

    A rule is ``(kind, pattern, replacement)``: ``regex`` replaces every match,
    ``contains`` replaces the whole value when it contains ``pattern``.
    Applied on the distinct values only, then joined back, so long rule lists
    cost per distinct spelling rather than per row.
    """
    distinct = df.select(F.col(col).alias("_raw")).distinct()
    v = F.col("_raw")
    for kind, pattern, repl in rules:
        if kind == "regex":
            v = F.regexp_replace(v, pattern, repl)
        elif kind == "contains":
            v = F.when(F.contains(v, F.lit(pattern)), F.lit(repl)).otherwise(v)
        else:
            raise ValueError(kind)
    mapped = distinct.select("_raw", v.alias("_new"))
    joined = df.join(mapped, F.col(col).eqNullSafe(F.col("_raw")), "left")
    return joined.withColumn(out or col, F.col("_new")).drop("_raw", "_new")


def correct(df: DataFrame, rules: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """Change one column based on others: ``(target, condition, value)``, applied in order."""
    for target, cond, value in rules:
        df = df.withColumn(target, F.when(cond, value).otherwise(F.col(target)))
    return df


def strip_accents(df: DataFrame, cols: Sequence[str], enye: str = "keep") -> DataFrame:
    for c in cols:
        df = df.withColumn(c, fold_accents(F.col(c), enye))
    return df
