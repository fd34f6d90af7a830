import itertools
import random

import pytest

from caresight.llm.source_mixing import capped_targets, cheapest_flow, mix_sources, mixed_documents


def test_targets_are_capped_and_dealt_again():
    assert capped_targets([10, 100, 100], [5, 2, 1], 150, 2) == [20, pytest.approx(130 * 2 / 3), pytest.approx(130 / 3)]
    assert capped_targets([0, 4], [5, 1], 6, 2) == [0, 6]
    assert capped_targets([], [], 0, 2) == []


def test_flow_repeats_as_little_as_any_other():
    rng = random.Random(2)
    for _ in range(60):
        names = "ab"
        groups = [(frozenset(m), rng.randrange(1, 4)) for m in ("a", "b", "ab")]
        quotas = {s: rng.randrange(0, 7) for s in names}
        given = cheapest_flow(groups, quotas, 2)
        best = None
        for a, b, x, y in itertools.product(range(7), range(7), range(7), range(7)):  # x, y: what the shared group gives a and b
            if a <= 2 * groups[0][1] and b <= 2 * groups[1][1] and x + y <= 2 * groups[2][1] and a + x <= quotas["a"] and b + y <= quotas["b"]:
                repeats = sum(max(0, g - n) for g, (_, n) in zip((a, b, x + y), groups, strict=True))
                best = max(best or (-1, 0), (a + b + x + y, -repeats))
        assert (sum(given), -sum(max(0, g - n) for g, (_, n) in zip(given, groups, strict=True))) == best


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice(["a", "b", "c", "é", None])], rng.choice([0, 1, 7, 300, 9000])) for i in range(400)] + [(7, ["a"], 5)] * 3
    rows += [(900, None, 50), (None, ["a"], 3)]
    sized = spark.createDataFrame(rows, "id long, sources array<string>, size long").repartition(3)
    got = mix_sources(sized).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    for name in ["a", "b", "c", "é", None]:
        mine = [r for r in got if r.sources == [name]]
        assert sum(r.taken for r in mine) == round(mine[0].target) and mine[0].source_size == sum(r.size for r in mine)
    key = lambda r: (str(r.id), r.size, r.taken)
    assert sorted(map(key, mix_sources(sized.repartition(5)).collect())) == sorted(map(key, got))
    assert mix_sources(sized.limit(0)).collect() == []


def test_mixture_holds_whole_documents(spark):
    rows = [(i if i else None, " ".join(f"w{k}" for k in range(5 + i % 9)), "s" + str(i % 4)) for i in range(60)] + [(99, None, "s1"), (98, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = docs.selectExpr("doc_id as id", "array(source) as sources", "coalesce(regexp_count(text, 'w'), 0L) as size")
    targets = {r.sources[0]: r.target for r in mix_sources(sized).collect()}
    got = mixed_documents(docs).collect()
    assert {tuple(r)[:3] for r in got} <= set(rows) and len({tuple(r) for r in got}) == len(got)
    for source in ("s0", "s1", "s2", "s3"):
        assert sum(len(r.text.split()) for r in got if r.source == source) == pytest.approx(targets[source], abs=13 / 2 + 1)
