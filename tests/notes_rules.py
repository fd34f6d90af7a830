"""Plain-Python statements of the note rules, used to check the Spark expressions row by row."""

import re

OXY_CLAUSE = re.compile(r"(?:o2|ox).+?(?=\s{4}|-|\n|$)")
OXY_IN = re.compile(r"(?:^| )((?:o2|ox).+?[^\d])(\d+\s?h(?:o)?r?a?s?)")
LITRES = re.compile(r"\d\s?l(?:i?t?r?o?s?).+[^\d](\d+\s?h(?:o?r?a?s?))")
ANY_H = re.compile(r"(\d+\s?h(?:o?(?:ra?)?s?))")


def oxygen_hours(text):
    if text is None:
        return None
    t = text.lower().replace("  ", " ")
    m = OXY_CLAUSE.search(t)
    if m:
        m2 = OXY_IN.search(m.group(0))
        if m2:
            return m2.group(2)
    m2 = OXY_IN.search(t)
    if m2:
        return m2.group(2)
    m3 = LITRES.search(t)
    if m3:
        return m3.group(1)
    m4 = ANY_H.search(t)
    if m4:
        return m4.group(1)
    if any(w in t for w in ("sueño", "noche", "nocturno")):
        return "12 horas"
    return None


def device(plan, rec):
    if plan is None and rec is None:
        return None, None
    t = " ".join(x for x in (plan, rec) if x is not None).lower()
    if re.search(r"concen?t|cn?o?ne?ce?nt?r?a?d?o?r?", t):
        d = "Concentrador"
    elif re.search(r"bala| balñ?a", t):
        d = "Bala de oxigeno"
    elif "termo" in t:
        d = "Termo productor de oxigeno"
    else:
        d = None
    if re.search(r" ?cp[a-z]?p", t):
        s = "CPAP"
    elif re.search(r" ?bp[a-z]?p", t):
        s = "BPAP"
    else:
        s = None
    return d, s


def joined(fields):
    if all(f is None for f in fields):
        return None
    return "\n".join(f for f in fields if f is not None)


def gold(text):
    if text is None:
        return None
    m = re.search(r"gold(?:\s)+(?:de\s+grado\s+)?(?:grado\s+)?(?:\d+)?([A-Ea-e])", text, re.I)
    return m.group(1).upper() if m else None


def mmrc(text):
    if text is None:
        return None
    m = re.search(r"mmrc(?: \w+ )*\d+(?:\/\d+|-\d+)*", text.lower())
    return re.sub(r"^mmrc(?: \w+ )*", "", m.group(0)) if m else None


NEG = ["sin ", "no ", "libre ", "libre de "]
OBJ = ["", "evidencia de ", "presenta ", "signos de ", "síntomas de ", "sintomas de "]


def exacerbation(text):
    if text is None:
        return False
    t = text.lower()
    for m in re.finditer(r"exacerbaci[oó]n", t):
        before = t[: m.start()]
        if not any(before.endswith(n + o) for n in NEG for o in OBJ):
            return True
    return False


def oxygen_stopped(text):
    return text is not None and re.search(r"\ssuspensi[oó]n(?: \w+ )*ox[ií]geno", text) is not None


def asthma_controlled(text):
    return text is not None and re.search(r"asma(?:\s*\w+ )*\s?(?<!no )controlad[ao]", text.lower()) is not None
