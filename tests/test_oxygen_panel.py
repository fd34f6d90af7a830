"""The oxygen panel against a plain pandas statement of the same rules."""

import os

import pandas as pd
import pytest

import notes_rules as ref
from caresight.plans import respiratory as r


def _label(v):
    if v is None:
        return None
    t = v.lower()
    if "concen" in t:
        return "Concentrador"
    if "bala" in t:
        return "Bala de oxigeno"
    if "termo" in t:
        return "Termo productor de oxigeno"
    return None


def expected_panel(root):
    obs = pd.read_parquet(os.path.join(root, "observations.parquet"))
    ev = pd.read_parquet(os.path.join(root, "clinical_events.parquet"))
    obs["month"] = obs["recorded_at"].dt.to_period("M")
    ev["month"] = ev["recorded_at"].dt.to_period("M")
    vals = {}
    srt = obs.sort_values(["recorded_at", "seq", "observation_id"])
    for (p, m), g in srt[(srt.attribute_id == 21) & srt.value_num.notna()].groupby(["patient_id", "month"]):
        vals.setdefault((p, m), [None, None, None, None])[0] = f"{int(g.value_num.iloc[-1])} horas"
    for (p, m), g in srt[(srt.attribute_id == 23) & srt.value_text.notna()].groupby(["patient_id", "month"]):
        vals.setdefault((p, m), [None, None, None, None])[1] = _label(g.value_text.iloc[-1])
    ev = ev.sort_values(["recorded_at", "event_id"])
    ev["h"] = [ref.oxygen_hours(x) for x in ev.recommendations]
    ev["d"] = [ref.device(a, b)[0] for a, b in zip(ev.treatment_plan, ev.recommendations)]
    for (p, m), g in ev.groupby(["patient_id", "month"]):
        h, d = g.h.dropna(), g.d.dropna()
        v = vals.setdefault((p, m), [None, None, None, None])
        v[2] = h.iloc[-1] if len(h) else None
        v[3] = d.iloc[-1] if len(d) else None
    rows = {}
    for (p, m), (mh, md, nh, nd) in vals.items():
        hours, device = mh or nh, md or nd
        if hours is not None or device is not None:
            rows[(p, m)] = [hours, device]
    out = []
    for p in sorted({p for p, _ in rows}):
        months = sorted(m for q, m in rows if q == p)
        span = pd.period_range(months[0], months[-1], freq="M")
        cols = [[rows.get((p, m), [None, None])[i] for m in span] for i in (0, 1)]
        for i in (0, 1):
            s = pd.Series(cols[i], dtype=object).ffill().bfill()
            cols[i] = [None if pd.isna(x) else x for x in s]
        out += [(int(p), m.to_timestamp().date(), cols[0][k], cols[1][k]) for k, m in enumerate(span)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_plain_statement(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted(tuple(x) for x in r.oxygen_panel(spark, root).collect())
    assert got == expected_panel(root)
