import numpy as np

from caresight.llm.embedding_duplicates import link_embeddings


def expected(rows, cosine):
    usable = {i: np.array(v, dtype=float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, dtype=float)).all() and any(v)}
    links = {i: set() for i, _ in rows}
    for a, x in usable.items():
        for b, y in usable.items():
            if a != b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                links[a].add(b)
    root = {i: i for i in links}
    changed = True
    while changed:
        changed = False
        for a in links:
            low = min([root[a], *(root[b] for b in links[a])])
            changed, root[a] = changed or low < root[a], low
    return sorted((i, len(links[i]), root[i]) for i in links)


def test_same_links_as_comparing_all(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    rows = [(i, [float(x) for x in centres[i % 40] + rng.standard_normal(16) * 0.12]) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(30)] + [(500, None), (501, []), (502, [0.0] * 16), (503, [1.0, None] * 8), (504, [float("nan")] * 16),
                                                          (505, [float("inf")] * 16), (506, rows[5][1][:4]), (507, [2 * x for x in rows[5][1]]), (508, [-0.0] * 16)]
    table = spark.createDataFrame(rows, "id long, vector array<double>").selectExpr("*", "1 as weight", "'x' as bucket").repartition(3)
    got = sorted((r.id, r.n_links, r.component_id) for r in link_embeddings(table, recall=0.99999).collect())
    assert got == expected(rows, 0.9)
    assert link_embeddings(table.limit(0)).collect() == []
