"""Extraction from Spanish clinical notes with native (JVM) regular expressions.

Every pattern runs inside Spark's generated code through ``regexp_extract``
and ``rlike``; ``(?U)`` makes ``\\w``, ``\\d`` and ``\\s`` Unicode-aware so
accented words count as words, and ``(?d)`` makes only a newline end a line
for ``.`` and ``$``, so a carriage return stays part of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caresight.functions.text import _col, null_if_empty

NOTE_FIELDS = ["current_illness", "analysis", "treatment_plan", "recommendations"]

# Oxygen-hours wordings, tried in order.
OXYGEN_CLAUSE = r"(?dU)((?:o2|ox).+?(?=\s{4}|-|\n|$))"
OXYGEN_IN_CLAUSE = r"(?dU)(?:^| )((?:o2|ox).+?[^\d])(\d+\s?h(?:o)?r?a?s?)"
LITRES_THEN_HOURS = r"(?dU)\d\s?l(?:i?t?r?o?s?).+[^\d](\d+\s?h(?:o?r?a?s?))"
ANY_HOURS = r"(?U)(\d+\s?h(?:o?(?:ra?)?s?))"
NIGHT_WORDS = ["sueño", "noche", "nocturno"]
NIGHT_HOURS = "12 horas"

# Oxygen devices and ventilation support, in priority order.
CONCENTRATOR = r"concen?t|cn?o?ne?ce?nt?r?a?d?o?r?"
CYLINDER = r"bala| balñ?a"
CPAP = r" ?cp[a-z]?p"
BPAP = r" ?bp[a-z]?p"

# COPD GOLD letter and mMRC breathlessness score.
GOLD = r"(?iU)gold(?:\s)+(?:de\s+grado\s+)?(?:grado\s+)?(?:\d+)?([A-Ea-e])"
MMRC = r"(?U)(mmrc(?: \w+ )*+\d+(?:/\d+|-\d+)*)"
MMRC_LEAD = r"(?U)^mmrc(?: \w+ )*+"

# Mentions.
OXYGEN_STOPPED = r"(?U)\ssuspensi[oó]n(?: \w+ )*+ox[ií]geno"
NEGATIONS = ["sin ", "no ", "libre ", "libre de "]
NEGATION_OBJECTS = ["evidencia de ", "presenta ", "signos de ", "síntomas de ", "sintomas de "]
# Words between the two parts each end in a space.  They are matched character by character, because repeating a group of
# varying length takes a stack frame per word and a long note would end the process.
ASTHMA_CONTROLLED = (r"(?U)asma(?:\s?|\s*(?!\w[^\w ])\w(?:(?!\w[^\w ])[\w\s])*(?<=\w )\s?)(?<!no )controlad[ao]")


def _extract(text: Column, pattern: str, group: int) -> Column:
    return null_if_empty(F.regexp_extract(text, pattern, group))


def oxygen_hours(c) -> Column:
    """Prescribed oxygen hours from a recommendation text ('16 horas'); night wording gives 12 hours."""
    t = F.regexp_replace(F.lower(_col(c)), "  ", " ")
    clause = _extract(t, OXYGEN_CLAUSE, 1)
    night = F.lit(False)
    for w in NIGHT_WORDS:
        night = night | F.contains(t, F.lit(w))
    return F.coalesce(
        _extract(clause, OXYGEN_IN_CLAUSE, 2),
        _extract(t, OXYGEN_IN_CLAUSE, 2),
        _extract(t, LITRES_THEN_HOURS, 1),
        _extract(t, ANY_HOURS, 1),
        F.when(night, F.lit(NIGHT_HOURS)),
    )


def device_text(plan, recommendations) -> Column:
    """Plan and recommendations joined by a space (nulls skipped), lower case; null when both are."""
    p, r = _col(plan), _col(recommendations)
    return F.when(p.isNotNull() | r.isNotNull(), F.lower(F.concat_ws(" ", p, r)))


def oxygen_device(text) -> Column:
    t = _col(text)
    return (F.when(t.rlike(CONCENTRATOR), "Concentrador")
            .when(t.rlike(CYLINDER), "Bala de oxigeno")
            .when(F.contains(t, F.lit("termo")), "Termo productor de oxigeno"))


def ventilation_support(text) -> Column:
    t = _col(text)
    return F.when(t.rlike(CPAP), "CPAP").when(t.rlike(BPAP), "BPAP")


def map_device_label(c) -> Column:
    """A recorded device value mapped to its label by substring (lower case)."""
    t = F.lower(_col(c))
    return (F.when(F.contains(t, F.lit("concen")), "Concentrador")
            .when(F.contains(t, F.lit("bala")), "Bala de oxigeno")
            .when(F.contains(t, F.lit("termo")), "Termo productor de oxigeno"))


def notes_text(fields=NOTE_FIELDS) -> Column:
    """Note fields joined by a newline (nulls skipped); null when every field is null."""
    cols = [F.col(f) for f in fields]
    any_present = F.lit(False)
    for c in cols:
        any_present = any_present | c.isNotNull()
    return F.when(any_present, F.concat_ws("\n", *cols))


def _mentions(text: Column, word: str) -> Column:
    """Cheap substring test run before a regular expression that needs ``word`` to match."""
    return F.contains(F.lower(text), F.lit(word))


def gold_grade(text) -> Column:
    t = _col(text)
    return F.when(_mentions(t, "gold"), F.upper(_extract(t, GOLD, 1)))


def mmrc_score(text) -> Column:
    t = F.lower(_col(text))
    m = F.when(F.contains(t, F.lit("mmrc")), _extract(t, MMRC, 1))
    return F.regexp_replace(m, MMRC_LEAD, "")


def oxygen_stopped(text) -> Column:
    t = _col(text)
    return F.coalesce(_mentions(t, "suspensi") & t.rlike(OXYGEN_STOPPED), F.lit(False))


def _exacerbation_pattern() -> str:
    prefixes = []
    for n in NEGATIONS:
        prefixes.append(n)
        prefixes.extend(n + o for o in NEGATION_OBJECTS)
    behind = "|".join(prefixes)
    # The lookahead comes first so the negation lookbehind only runs where the word starts.
    return f"(?U)(?=exacerbaci[oó]n)(?<!{behind})exacerbaci[oó]n"


EXACERBATION = _exacerbation_pattern()


def exacerbation(text) -> Column:
    """True when some 'exacerbación' is not directly preceded by a negation."""
    t = F.lower(_col(text))
    return F.coalesce(F.contains(t, F.lit("exacerbaci")) & t.rlike(EXACERBATION), F.lit(False))


def asthma_controlled(text) -> Column:
    t = F.lower(_col(text))
    present = F.contains(t, F.lit("asma")) & F.contains(t, F.lit("controlad"))
    return F.coalesce(present & t.rlike(ASTHMA_CONTROLLED), F.lit(False))
