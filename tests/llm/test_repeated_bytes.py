import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from caresight.llm.repeated_bytes import _likely_runs, without_repeated_bytes


def expected(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = {j for k in range(len(t) - length + 1) if seen[t[k:k + length]] > 1 for j in range(k, k + length)}
        out.append((str(i), len(t), len(gone), sum(j - 1 not in gone for j in gone), bytes(c for j, c in enumerate(t) if j not in gone)))
    return sorted(out)


def test_matches_counting_every_string(spark):
    rng = random.Random(9)
    some = lambda n: "".join(rng.choice("abé ") for _ in range(n))
    pool = [some(rng.choice([15, 25, 60, 200])) for _ in range(8)]
    rows = [(i, "".join(rng.choice([rng.choice(pool), some(rng.randrange(30))]) for _ in range(rng.randrange(6)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "a" * 300), (203, "ab" * 90), (204, rows[3][1]), (None, rows[4][1]), (None, rows[4][1])]
    rows += [(300 + k, "x" * k + pool[7] + "y" * k) for k in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start", "'x' as kept").repartition(3)
    for length in (20, 31):
        got = without_repeated_bytes(docs, length=length, width_bits=20).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected(rows, length)
    assert without_repeated_bytes(docs.limit(0), width_bits=20).collect() == []


def test_a_task_remembers_no_more_runs_with_more_texts():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdef ", k=3000)) for _ in range(30)]
    batches = [pa.RecordBatch.from_arrays([pa.array([i]), pa.array([i]), pa.array([t])], names=["id", "text_key", "text"]) for i, t in enumerate(texts + texts)]
    runs = _likely_runs(200, 20, SimpleNamespace(value=np.full(1 << 18, 255, np.uint8)))(iter(batches))
    held, carried, found = set(), Counter(), set()
    for batch in runs:
        held.add(runs.gi_frame.f_locals["seen"].nbytes)
        found.update(batch["content"].to_pylist())
        carried.update(c for c, b in zip(batch["content"].to_pylist(), batch["bytes"].to_pylist(), strict=True) if b is not None)
    assert len(held) == 1
    assert set(carried) == found and len(found) > 1000
