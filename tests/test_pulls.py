"""Daily pulls; the service and its documents are made up for the tests."""

import datetime as dt
import json
from caresight.sources.pulls import read_days


def _document(number, drugs, status=1):
    return {"prescripcion": {"no_prescripcion": number, "f_prescripcion": "2024-03-01", "est_pres": status}, "productos_nutricionales": [], "servicios_complementarios": [],
            "procedimientos": [], "medicamentos": [{"con_orden": k, "desc_med_prin_act": f"Ácido {k}", "dosis": "2,5", "cant_total_f": "10", "principios_activos": []} for k in range(drugs)]}


def test_days_are_fetched_side_by_side_and_failures_are_rows(spark):
    def fetch(day):
        if day.day == 2:
            raise RuntimeError("service unavailable")
        return {1: json.dumps([{"no": 1}, {"no": 2}]), 3: "", 4: "not json"}[day.day]

    pulls = read_days(spark, [dt.date(2024, 1, n) for n in range(1, 5)], fetch)
    assert pulls.rdd.getNumPartitions() == 4
    rows = sorted((r["fetched_for"].day, r["document"] or "", (r["error"] or "").partition(":")[0]) for r in pulls.collect())
    assert rows == [(1, '{"no": 1}', ""), (1, '{"no": 2}', ""), (2, "", "RuntimeError"), (3, "", ""), (4, "", "JSONDecodeError")]


def _service(answers, log):
    def fetch(day):
        with open(log, "a") as file:
            file.write(f"{day}\n")
        answer = answers.get(day.day, [])
        if answer is None:
            raise TimeoutError("made-up fault")
        return json.dumps(answer)
    return fetch
