import random

from caresight.llm.repeated_windows import without_repeated_windows


def expected(rows, length):
    """The rule stated word by word."""
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - length + 1):
            key = tuple(w[k:k + length])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i for j in range(k, k + length)}
        out.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    some = lambda n: [rng.choice("ab cd ef gh é ñu kk zz".split()) + str(rng.randrange(40)) for _ in range(n)]
    shared, long_one = some(30), some(3000)
    rows = [(1, " ".join(shared)), (2, " ".join(some(9) + shared + some(4))), (3, "\t".join(shared[:9])), (4, " \n".join(shared[5:15])),
            (5, None), (6, ""), (7, " "), (8, " ".join(long_one)), (9, " ".join(some(3) + long_one[100:2500])), (10, " ".join(shared * 3)),
            (11, "x " * 60), (12, "x " * 25), (13, " ".join(shared))]
    return rows + [(20 + k, " ".join(shared)) for k in range(6)]


def test_matches_the_rule_stated_word_by_word(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' as n_words", "1 as starts")
    for length, bits in ((10, 20), (7, 20)):
        got = without_repeated_windows(docs.repartition(3), length=length, width_bits=bits)
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()) == expected(rows, length)


def test_empty_table_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_windows(none, width_bits=20).collect() == []
    text = " ".join(map(str, range(60)))
    got = without_repeated_windows(spark.createDataFrame([(None, text), (4, text), (9, text)], "doc_id long, text string"), width_bits=20)
    assert sorted((r.doc_id or 0, r.n_removed) for r in got.collect()) == [(0, 0), (4, 0), (9, 60)]
