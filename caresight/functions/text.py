"""String helpers as native Column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters and their plain forms, position by position (Spanish and
# the other Latin accents seen in source data); Ñ/ñ are handled separately.
ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÇáàâäãéèêëíìîïóòôöõúùûüç"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCaaaaaeeeeiiiiooooouuuuc"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c, to: str) -> Column:
    """Cast that yields null instead of failing on bad input."""
    return _col(c).try_cast(to)


def squish(c) -> Column:
    """Trim spaces and reduce runs of spaces to one."""
    return F.trim(F.regexp_replace(_col(c), " +", " "))


def normalize_category(c, case: str = "upper") -> Column:
    """Trim and set upper, lower or sentence case."""
    c = F.trim(_col(c))
    if case == "upper":
        return F.upper(c)
    if case == "lower":
        return F.lower(c)
    if case == "sentence":
        return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
    raise ValueError(f"unknown case {case!r}")


def fold_accents(c, enye: str = "keep") -> Column:
    """Strip accents; ``enye`` is 'keep' (Ñ stays), 'plain' (Ñ -> N) or 'ni' (Ñ -> NI)."""
    c = F.translate(_col(c), ACCENTED, PLAIN)
    if enye == "plain":
        return F.translate(c, "Ññ", "Nn")
    if enye == "ni":
        return F.replace(F.replace(c, F.lit("ñ"), F.lit("ni")), F.lit("Ñ"), F.lit("NI"))
    return c


def clean_label(c, enye: str = "keep") -> Column:
    """Trimmed, upper case, accents removed, runs of spaces reduced to one."""
    return squish(fold_accents(F.upper(_col(c)), enye))


def null_if_empty(c) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def join_text(parts, mode: str = "skip_nulls", sep: str = " ") -> Column:
    """Concatenate text columns.

    ``strict``: any null part makes the result null (T-SQL ``+``);
    ``skip_nulls``: a null part drops together with its separator (``CONCAT_WS``);
    ``empty``: a null part reads as empty text (``CONCAT``).
    """
    cols = [_col(p) for p in parts]
    if mode == "strict":
        return F.concat(*_interleave(cols, sep))
    if mode == "skip_nulls":
        return F.concat_ws(sep, *cols)
    if mode == "empty":
        return F.concat(*_interleave([F.coalesce(c, F.lit("")) for c in cols], sep))
    raise ValueError(f"unknown mode {mode!r}")


def _interleave(cols, sep):
    out = []
    for i, c in enumerate(cols):
        if i:
            out.append(F.lit(sep))
        out.append(c)
    return out


def split_once(c, sep: str = "-"):
    """(before, after) the first ``sep``; ``after`` is null without a separator."""
    c = _col(c)
    pos = F.instr(c, sep)
    before = F.when(pos > 0, F.substring_index(c, sep, 1)).otherwise(c)
    after = F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.lit(1 << 30)))
    return before, after


def clip_text(c, n: int, side: str = "left") -> Column:
    """First (or last) ``n`` characters; shorter text is unchanged."""
    c = _col(c)
    if side == "left":
        return F.substring(c, 1, n)
    if side == "right":
        return F.when(F.char_length(c) > n, F.substring(c, -n, n)).otherwise(c)
    raise ValueError(side)


def clean_identifier(c) -> Column:
    """Digits of an id or phone typed into a spreadsheet.

    Removes a trailing ``.0`` (a number stored as float) and a ``-d`` check
    digit, then keeps the digits.  The ``.0`` rule is anchored so ``10.0``
    stays ``10``.
    """
    c = F.trim(_col(c))
    c = F.regexp_replace(c, r"\.0+$", "")
    c = F.regexp_replace(c, r"-\d$", "")
    return null_if_empty(F.regexp_replace(c, r"[^0-9]", ""))


def extract_code(c, pattern: str, group: int = 1, default=None) -> Column:
    """First match of ``pattern`` (group ``group``), else ``default``."""
    v = null_if_empty(F.regexp_extract(_col(c), pattern, group))
    return F.coalesce(v, F.lit(default)) if default is not None else v


def snake_name(c) -> Column:
    """Warehouse-safe snake case for a header label.

    ñ/Ñ become ni/NI, other accents are stripped, ``$ @ & / . : -`` become
    spaces, then trim, lower case and runs of white space become ``_``.
    """
    c = fold_accents(_col(c), enye="ni")
    c = F.regexp_replace(c, r"[$@&/.:\-]", " ")
    c = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.regexp_replace(c, r"\s+", "_")


def camel_name(c) -> Column:
    """camelCase form of :func:`snake_name`."""
    parts = F.split(snake_name(c), "_")
    rest = F.transform(F.slice(parts, 2, 1 << 20),
                       lambda x: F.concat(F.upper(F.substring(x, 1, 1)), F.substring(x, 2, 1 << 20)))
    return F.concat(F.get(parts, 0), F.array_join(rest, ""))
