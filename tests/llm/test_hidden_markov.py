import itertools
import math
import os
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caresight.llm import hidden_markov
from caresight.llm.hidden_markov import Model, _expected_counts, baum_welch, document_scores, log_likelihood, score_texts


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(3)
    rows = lambda *s: (x := rng.random(s)) / x.sum(axis=-1, keepdims=True)
    model = Model(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), rows(3), rows(3, 3), rows(3, 5).T)
    texts = [[0, 4, 2, 2], [1], [3, 3]]
    got = log_likelihood(model, np.concatenate(texts), np.array([0, 4, 5, 7]))
    for text, value in zip(texts, got, strict=True):
        total = sum(model.start[p[0]] * math.prod(model.steps[a, b] for a, b in zip(p, p[1:])) * math.prod(model.emit[s, q] for s, q in zip(text, p, strict=True))
                    for p in itertools.product(range(3), repeat=len(text)))
        assert value == pytest.approx(math.log(total))


def test_expected_counts_follow_whole_texts():
    rng = np.random.default_rng(4)
    rows = lambda *s: (x := rng.random(s)) / x.sum(axis=-1, keepdims=True)
    model = Model(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), rows(2), rows(2, 2), rows(2, 5).T)
    texts = [[0, 4, 2, 2], [1], [3, 3, 0, 1, 2, 4]]
    emitted, moved, began = np.zeros((5, 2)), np.zeros((2, 2)), np.zeros(2)
    for text in texts:
        paths = list(itertools.product(range(2), repeat=len(text)))
        weights = np.array([model.start[p[0]] * math.prod(model.steps[a, b] for a, b in zip(p, p[1:])) * math.prod(model.emit[s, q] for s, q in zip(text, p, strict=True)) for p in paths])
        for p, w in zip(paths, weights / weights.sum(), strict=True):
            began[p[0]] += w
            for a, b in zip(p, p[1:]):
                moved[a, b] += w
            for s, q in zip(text, p, strict=True):
                emitted[s, q] += w
    for got, want in zip(baum_welch(model, np.concatenate(texts), np.array([0, 4, 5, 11])), (emitted, moved, began), strict=True):
        assert got == pytest.approx(want)


def test_training_keeps_texts_whole():
    rng = np.random.default_rng(5)
    rows = lambda *s: (x := rng.random(s)) / x.sum(axis=-1, keepdims=True)
    model = Model(np.zeros(5, np.uint64), np.zeros(5), np.zeros(5), rows(2), rows(2, 2), rows(2, 5).T, np.ones(2), np.ones(2))
    sizes = np.array([1000, 1, 70])
    group = pa.table({"symbols": [pa.compress(rng.integers(0, 5, sizes.sum(), dtype=np.int32).tobytes(), codec="zstd", asbytes=True)], "sizes": [sizes.tobytes()]})
    none = pa.table({"place": pa.array([], pa.int32()), "word": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "s0": pa.array([], pa.float32()), "s1": pa.array([], pa.float32())})
    got = _expected_counts(SimpleNamespace(value=model))(group, none)
    sums = got["s0"].to_numpy().astype(float) + got["s1"].to_numpy()
    assert [sums[:5].sum(), sums[5:7].sum(), sums[7]] == pytest.approx([1071, 999 + 69, 3], rel=1e-5)


def test_rare_words_have_states_of_their_own(spark, monkeypatch):
    texts = spark.createDataFrame([(i, " ".join(f"{'ab'[(i + j) % 2]}{(i * j) % 17}" for j in range(30))) for i in range(20)], "id long, text string")
    scores = lambda: [r.score for r in score_texts(texts, texts.filter("id > 3")).orderBy("id").collect()]
    all_frequent = scores()
    monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", 3)
    assert scores() == pytest.approx(all_frequent, rel=1e-3)


def test_counts_and_base_score(spark):
    training = ["The cat sat", "the dog", None, "", "the the\tend"]
    texts = [(1, "THE cat"), (2, "unseen words"), (3, None), (4, ""), (4, "the"), (None, "dog dog")]
    counts = Counter(w for t in training for w in [*(t or "").lower().split(), None])
    total = sum(counts.values())
    got = score_texts(spark.createDataFrame(texts, "id long, text string"), spark.createDataFrame([(t,) for t in training], "text string")).collect()
    want = [[*(t or "").lower().split(), None] for _, t in texts]
    row = lambda i, w: (str(i), len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 6))
    assert sorted((str(r.id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(row(i, w) for (i, _), w in zip(texts, want, strict=True))
    assert all(-200 < r.score < 0 for r in got)
    nothing = score_texts(spark.createDataFrame(texts, "id long, text string"), spark.createDataFrame([], "text string")).collect()
    assert {r.n_known for r in nothing} == {0}


def test_beats_single_words_on_texts_not_learned_from(spark):
    scores = document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    model, base = scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.97 * base


def test_every_pass_reads_all_training_texts(spark, monkeypatch):
    texts, passes, step = spark.createDataFrame([(f"text number {i}",) for i in range(40)], "text string"), [], hidden_markov._expected_counts

    def counted(shared):
        passes.append(spark.sparkContext.accumulator(0))
        read, run = passes[-1], step(shared)

        def counting(group, rare):
            read.add(len(group["sizes"][0].as_py()) // 8)
            return run(group, rare)
        return counting

    monkeypatch.setattr(hidden_markov, "_expected_counts", counted)
    score_texts(texts.selectExpr("1L as id", "text").limit(1), texts)
    assert [p.value for p in passes] == [40] * 8
