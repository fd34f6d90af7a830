"""Date and time helpers as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caresight.functions.text import _col, try_cast

# Spanish month names and their numbers, January to December.
SPANISH_MONTHS = {
    "ENERO": 1, "FEBRERO": 2, "MARZO": 3, "ABRIL": 4, "MAYO": 5, "JUNIO": 6,
    "JULIO": 7, "AGOSTO": 8, "SEPTIEMBRE": 9, "OCTUBRE": 10, "NOVIEMBRE": 11, "DICIEMBRE": 12,
}
# Three-letter Spanish month labels used in finance workbooks (Ene-23 ... Dic-24).
SPANISH_MONTH_ABBREVIATIONS = {
    "ENE": 1, "FEB": 2, "MAR": 3, "ABR": 4, "MAY": 5, "JUN": 6,
    "JUL": 7, "AGO": 8, "SEP": 9, "OCT": 10, "NOV": 11, "DIC": 12,
}

_MICROS_PER_DAY = 86_400_000_000
# Largest spreadsheet serial that is still a valid date (9999-12-31).
_MAX_SERIAL = 2_958_465
_NUMBER = r"^[+-]?\d+(\.\d+)?$"


def month_lookup(c, table: dict[str, int]) -> Column:
    """Month number of an upper-case name, via a literal map."""
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, _col(c))


def micros_of_day(ts) -> Column:
    ts = _col(ts)
    return (F.unix_micros(ts.cast("timestamp"))
            - F.unix_micros(F.date_trunc("DAY", ts).cast("timestamp")))


def time_band(ts) -> Column:
    """'A' after 05:59:00 and before 09:00, else 'B' before 15:00, else 'C' before 20:00, else '-1'."""
    us = micros_of_day(ts)
    h = 3_600_000_000
    return (F.when((us > 5 * h + 59 * 60_000_000) & (us < 9 * h), "A")
            .when(us < 15 * h, "B")
            .when(us < 20 * h, "C")
            .otherwise("-1"))


def calendar_days(start, end) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end`` (T-SQL DATEDIFF(DAY))."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def elapsed_days(start, end) -> Column:
    """Whole days elapsed, rounded toward minus infinity (23:00 to 01:00 next day is 0)."""
    diff = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return F.floor(diff / F.lit(_MICROS_PER_DAY)).cast("int")


def hours_between_truncated(start, end) -> Column:
    """Whole hours between two instants after truncating both to the hour."""
    return F.timestamp_diff("HOUR", F.date_trunc("HOUR", _col(start)), F.date_trunc("HOUR", _col(end)))


def age_years(birth, at, rounding: str = "truncate") -> Column:
    """Age as hours / 8766, truncated toward zero or rounded half away from zero."""
    years = hours_between_truncated(birth, at) / F.lit(8766.0)
    if rounding == "truncate":
        return F.when(years >= 0, F.floor(years)).otherwise(F.ceil(years)).cast("int")
    if rounding == "round":
        return F.round(years, 0).cast("int")
    raise ValueError(rounding)


def five_year_band(age) -> Column:
    """'a-b' with a = 5 * (age div 5), b = a + 4."""
    a = (_col(age) / 5).cast("int") * 5
    return F.concat(a.cast("string"), F.lit("-"), (a + 4).cast("string"))


def excel_date(c) -> Column:
    """Spreadsheet serial (days since 1899-12-30, fraction dropped) or ISO text; else null."""
    v = F.trim(_col(c))
    is_num = v.rlike(_NUMBER)
    number = try_cast(v, "double")
    serial = F.when(number < 0, F.ceil(number)).otherwise(F.floor(number))
    from_serial = F.when(is_num & (serial.between(-693593, _MAX_SERIAL)),
                         F.date_add(F.lit("1899-12-30").cast("date"), serial.cast("int")))
    iso = F.try_to_date(F.regexp_extract(v, r"^(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    return F.when(is_num, from_serial).otherwise(iso)


def iso_or_dmy_date(c) -> Column:
    """'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or unpadded 'd/M/yyyy'; the first real date wins."""
    v = F.trim(_col(c))
    iso = F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(v, "yyyy-MM-dd"))
    iso_ts = F.when(v.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                    F.to_date(F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss"))))
    dmy = F.when(v.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(v, "d/M/yyyy"))
    return F.coalesce(iso, iso_ts, dmy)


def spanish_date(c) -> Column:
    """'5 DE ENERO DE 2022' to a date; a five-digit year keeps its first four digits."""
    v = F.upper(F.trim(_col(c)))
    pat = r"^(\d{1,2})\s+DE\s+([A-Z]+)\s+DE\s+(\d{4})\d?$"
    day = F.regexp_extract(v, pat, 1)
    month = month_lookup(F.regexp_extract(v, pat, 2), SPANISH_MONTHS)
    year = F.regexp_extract(v, pat, 3)
    text = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(v.rlike(pat), F.try_to_date(text, "yyyy-MM-dd"))


def flexible_timestamp(c) -> Column:
    """Agenda date cells: 'yyyy-MM-dd HH:mm:ss', Spanish long dates, 'd/M/yyyy' or serials."""
    v = F.trim(_col(c))
    ts = F.when(v.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")))
    dmy = F.when(v.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(v, "d/M/yyyy"))
    serial = F.floor(try_cast(v, "double"))
    from_serial = F.when(v.rlike(_NUMBER) & serial.between(-693593, _MAX_SERIAL),
                         F.date_add(F.lit("1899-12-30").cast("date"), serial.cast("int")))
    day_only = F.coalesce(spanish_date(v), dmy, from_serial)
    return F.coalesce(ts, day_only.cast("timestamp_ntz"))


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def add_months_clamped(d, n: int) -> Column:
    """``d`` plus ``n`` calendar months, clamped to the target month's last day."""
    return F.add_months(_col(d), n)


def working_days_back(d, n: int) -> Column:
    """The day before the ``n``-th Monday-to-Friday day counted back from ``d`` inclusive."""
    d = _col(d)
    span = n * 2 + 7
    days = F.sequence(F.date_sub(d, span), d)
    weekdays = F.filter(days, lambda x: F.dayofweek(x).between(2, 6))
    return F.date_sub(F.element_at(F.reverse(weekdays), n), 1)


def spanish_month_label(c) -> Column:
    """'Ene-23' to the first day of that month (years are 20yy)."""
    v = F.upper(F.trim(_col(c)))
    pat = r"^([A-Z]{3})-(\d{2})$"
    m = month_lookup(F.regexp_extract(v, pat, 1), SPANISH_MONTH_ABBREVIATIONS)
    y = try_cast(F.regexp_extract(v, pat, 2), "int") + 2000
    return F.when(v.rlike(pat) & m.isNotNull(), F.make_date(y, m, F.lit(1)))


def month_label_of(d) -> Column:
    """A date's month as a Spanish label such as 'Ene-23' (the reverse of spanish_month_label)."""
    names = F.array(*[F.lit(k.title()) for k in SPANISH_MONTH_ABBREVIATIONS])
    c = _col(d)
    return F.concat(F.element_at(names, F.month(c)), F.lit("-"), F.date_format(c, "yy"))
