import random
import re

from caresight.llm.personal_data import KINDS, find_personal_data, without_personal_data

# The patterns as they are usually written; all identifiers below are made up for the test.
FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        double = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(double) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    return [(i, m.start(), m.end()) for i, (k, p) in enumerate(FORMS.items()) for m in re.finditer(p, text or "") if passes(k, m[0])]


def test_fixed_kinds_match_the_plain_patterns(spark):
    rng = random.Random(6)
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "300.1.1.1", "001.02.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (456) 555-2186", "+12",
             "é", "😀", " ", ".", "_k@m.org", "5", "0000000000000000", "\n", "+44 20 7946 0958 ", "a@b.c-d.e"]
    rows = [(i, "".join(rng.choice(parts) + rng.choice(["", " ", "  "]) for _ in range(rng.randrange(30)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "7" * 60_000), (403, "a" * 60_000), (404, "1 " * 30_000), (405, "a@" + "b." * 20_000 + "c"), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(3)
    got = find_personal_data(docs, least_trust=2).collect()
    want = {i: expected(t) for i, t in rows}
    assert len(got) == len(rows) and all([tuple(s) for s in r.spans] == want[r.id] for r in got)


def test_contexts_give_unknown_identifiers_away(spark):
    rows = [(i, f"some text then reach me via user{i}@mail.example.org or not") for i in range(12)]
    rows += [(50, "now via KEY77QWERTY99, thanks"), (51, "under licence 2004-2005-x as before"), (52, "under licence 2011-2012-y as before")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' as spans")
    got = {r.id: r.spans for r in find_personal_data(docs.selectExpr("doc_id as id", "text")).collect()}
    assert [(KINDS[s.kind], rows[12][1][s.start:s.end]) for s in got[50]] == [("other", "KEY77QWERTY99")] and got[51] == got[52] == []
    clean = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert clean[50] == "now via <other>, thanks" and clean[3] == "some text then reach me via <email> or not" and clean[51] == rows[13][1]
    assert find_personal_data(docs.selectExpr("doc_id as id", "text").limit(0)).collect() == []


def test_every_fixed_kind_gives_seeds(spark):
    # All names, numbers and keys are made up for the test.
    names = ["ana", "bea", "carl", "dora", "emil"]
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004", "4012 8888 8888 1881", "5555 5555 5555 4444"]
    texts = [f"please write ({n}@mail.org) today" for n in names] + [f"charge {c} today" for c in cards] + [f"please dial\n+1 (017) 555-77{i}3 today" for i in range(5)]
    unknown = ["now write KEY77QWERTY99 today", "now charge KEY78QWERTY99 today", "now dial KEY79QWERTY99 today", "now (017) KEY80QWERTY99 today"]
    docs = spark.createDataFrame(list(enumerate(texts + unknown)), "id long, text string")
    got = {r.id: [(KINDS[s.kind], (texts + unknown)[r.id][s.start:s.end]) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert [got[len(texts) + i] for i in range(4)] == [[("other", f"KEY{n}QWERTY99")] for n in (77, 78, 79)] + [[]]
    assert all(len(got[i]) == 1 and got[i][0][0] != "other" for i in range(len(texts)))
