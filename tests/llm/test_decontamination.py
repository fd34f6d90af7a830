import random
import re

from caresight.llm.decontamination import contamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text):
    return re.findall(WORD, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, length):
    """Every window looked for at every place."""
    out = []
    for i, text in docs:
        w, hit, found = plain_words(text), set(), set()
        for item, t in items:
            iw = plain_words(t)
            n = min(length, len(iw))
            for a in range(len(iw) - n + 1) if n else ():
                for b in range(len(w) - n + 1):
                    if w[b:b + n] == iw[a:a + n]:
                        hit |= set(range(b, b + n))
                        found.add(str(item))
        out.append((i, len(w), len(hit), sorted(found)))
    return sorted(out)


def test_same_hits_as_looking_everywhere(spark):
    rng = random.Random(8)
    some = lambda n: [rng.choice(["Ab", "cd", "É", "é", "7x", "the", "of"]) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([1, 2, 3, 5, 9])))) for i in range(5)] + [(10, None), (11, "..."), (12, "Zebra"), (13, "ÉTÉ zebra")]
    items += [(20, "the of the of the of"), (3, "again an item with the same number")]
    docs = [(i, rng.choice([" ", ", ", "-"]).join(some(rng.randrange(60)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "a zebra, a ZEBRA"), (103, "été zebra ÉtÉ zebra ÉTÉ Zebra"), (104, "the of " * 40), (105, items[4][1] + " " + items[4][1])]
    table = spark.createDataFrame(docs, "id long, text string").selectExpr("*", "'x' as word", "1 as start").repartition(3)
    for length in (4, 10):
        got = contamination(table, spark.createDataFrame(items, "item_id long, text string"), length).collect()
        assert sorted((r.id, r.n_words, r.n_hit, r.item_ids) for r in got) == expected(docs, items, length)
        assert all(sum(s.n for s in r.spans) == r.n_hit for r in got)


def test_capitals_are_parts_of_words(spark):
    docs = spark.createDataFrame([(1, "CC BY-NC iPhone McDonald"), (2, "the ITEM")], "id long, text string")
    items = spark.createDataFrame([(1, "The item")], "item_id long, text string")
    assert sorted((r.id, r.n_words, r.n_hit) for r in contamination(docs, items).collect()) == [(1, 5, 0), (2, 2, 2)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert contamination(docs.limit(0), items).collect() == []
    assert [r.n_hit for r in contamination(docs, items.limit(0)).collect()] == [0]
