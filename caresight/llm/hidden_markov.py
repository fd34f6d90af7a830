"""A hidden Markov language model: trained by Baum-Welch over the whole corpus, scored by the forward recursion.

Every word of the corpus is a symbol of the model.  Emissions of the most frequent words go to all tasks; those of the
others stand in a Spark table, which is joined to the texts in every pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm import text_arrays as ta
from caresight.llm.storage import discard, saved
from caresight.sources.tables import read_table

STATES = 8
FREQUENT_WORDS = 1 << 18
GROUP_WORDS = 1 << 20
PASSES = 8
END = np.uint64(1)


@dataclass
class Model:
    """``words`` (sorted fingerprints) with their ``counts`` and ``symbol`` (row in ``emit``), for the most frequent words.

    Any other word has the emissions (expected counts + ``share``) / ``mass``; the expected counts of an unknown word are 0.
    """

    words: np.ndarray
    counts: np.ndarray
    symbol: np.ndarray
    start: np.ndarray
    steps: np.ndarray
    emit: np.ndarray
    share: np.ndarray | None = None
    mass: np.ndarray | None = None

    def with_rare(self, rare: pa.Table) -> tuple[Model, np.ndarray]:
        """The model with the emissions of a group's rare words after its own, and the counts of all these words."""
        place = rare["place"].to_numpy()
        seen, counts = np.zeros((len(place), len(self.start)), np.float32), np.zeros(len(place), np.int64)
        counts[place] = rare["n"].to_numpy()
        for s in range(len(self.start)):
            seen[place, s] = rare[f"s{s}"].to_numpy()
        return replace(self, emit=np.concatenate([self.emit, (seen + self.share) / self.mass]).astype(np.float32)), np.concatenate([self.counts, counts])


def _hashes(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Word fingerprints of all texts, each text closed by END, and where each text begins."""
    words = ta.words_of(texts)
    hashes = ta.word_hashes(texts, words, lower=True) | np.uint64(2)
    return np.insert(hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def flush():
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    for batch in batches:
        for texts in ta.chunks(batch.column(0)):
            held.append(_hashes(texts)[0])
            if sum(map(len, held)) > 8 * GROUP_WORDS:
                yield flush()
    if held:
        yield flush()


GROUPS = "block long, symbols binary, sizes binary, ids array<long>, place int, word long"


def _grouped(shared):
    """Groups of texts as symbols: a row per group, and a row per distinct word in it that is not among the frequent ones."""
    def finish(block: int, ids: list, parts: list) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        hashes = np.concatenate([h for h, _ in parts])
        sizes = np.concatenate([np.diff(b) for _, b in parts])
        symbols = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0)).astype(np.int32)
        rare = frequent[symbols] != hashes if len(frequent) else np.ones(len(hashes), dtype=bool)
        words, place = np.unique(hashes[rare], return_inverse=True)
        symbols[rare] = len(frequent) + place
        ids = pa.concat_arrays(ids)
        group = [pa.array([block]), pa.array([pa.compress(symbols.tobytes(), codec="zstd", asbytes=True)]), pa.array([sizes.astype(np.int64).tobytes()]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64())]
        names = [c.split()[0] for c in GROUPS.split(", ")]
        yield pa.RecordBatch.from_arrays(group, names=names)
        n = len(words)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), *[pa.nulls(n, c.type) for c in group[1:4]], pa.array(np.arange(n, dtype=np.int32)), pa.array(words.view(np.int64))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held, block = [], [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in ta.chunks(batch.column(1)):
                ids.append(batch.column(0).slice(texts.first, len(texts)))
                parts.append(_hashes(texts))
                held += len(parts[-1][0])
                if held > GROUP_WORDS:
                    yield from finish(block, ids, parts)
                    ids, parts, held, block = [], [], 0, block + 1
        if held:
            yield from finish(block, ids, parts)
    return run


def _per_group(groups: DataFrame, rare: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` to every group of texts and the table rows of its rare words."""
    columns = [c for c in rare.columns if c not in ("row", "word")]
    words = groups.filter("word is not null").select("block", "place", "word").join(rare.filter("word is not null").select("word", *columns), "word", "left")
    words = words.select(F.col("block").alias("of_block"), "place", "word", *[F.coalesce(c, F.lit(0).cast(rare.schema[c].dataType)).alias(c) for c in columns])
    return groups.filter("word is null").select("block", "symbols", "sizes", "ids").groupBy("block").cogroup(words.groupBy("of_block")).applyInArrow(work, schema)


def _unpacked(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of a group, and where each of its texts begins."""
    sizes = np.frombuffer(group["sizes"][0].as_py(), np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    return np.frombuffer(pa.decompress(group["symbols"][0].as_py(), 4 * int(begins[-1]), codec="zstd"), np.int32), begins


def baum_welch(model: Model, symbols: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected emissions (a row per symbol), moves and starts of every state over whole texts.

    All texts are worked on side by side: first words of all texts, then second words, and so on.
    """
    sizes, k = np.diff(begins), len(model.start)
    order = np.argsort(-sizes, kind="stable")
    live = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    at = np.concatenate([[0], np.cumsum(live)])
    step = np.repeat(np.arange(len(live)), live)
    seen = symbols[begins[:-1][order][np.arange(at[-1]) - at[step]] + step]
    likely = model.emit[seen]
    steps, ones = model.steps.astype(likely.dtype), np.ones(k, likely.dtype)
    forward, back = np.empty_like(likely), np.ones_like(likely)
    bounds = at.tolist()
    for t in range(len(live)):
        a, b = bounds[t], bounds[t + 1]
        state = forward[a:b]
        np.multiply(forward[bounds[t - 1]:bounds[t - 1] + b - a] @ steps if t else model.start, likely[a:b], out=state, casting="same_kind")
        scale = (state @ ones)[:, None]
        state /= scale
        likely[a:b] /= scale
    for t in range(len(live) - 1, 0, -1):
        a, b = bounds[t], bounds[t + 1]
        likely[a:b] *= back[a:b]
        back[bounds[t - 1]:bounds[t - 1] + b - a] = likely[a:b] @ steps.T
    first = live[0] if len(live) else 0
    before = np.arange(first, at[-1]) - live[step[first:] - 1]
    moved = (forward[before].T @ likely[first:]).astype(float) * model.steps
    forward *= back
    emitted = np.stack([np.bincount(seen, weights=forward[:, s], minlength=len(model.emit)) for s in range(k)], axis=1)
    return emitted, moved, forward[:first].sum(axis=0, dtype=float)


def _expected_counts(shared):
    """One Baum-Welch step over a group: a row per frequent word, then per state for its moves, then one for starts; and a row per rare word."""
    def run(group: pa.Table, rare: pa.Table) -> pa.Table:
        model: Model = shared.value
        own, (full, counts) = len(model.emit), model.with_rare(rare)
        emitted, moved, began = baum_welch(full, *_unpacked(group))
        rows = np.concatenate([emitted[:own], moved, began[None]])
        used = np.flatnonzero(rows.any(axis=1))
        sums = np.concatenate([rows[used], emitted[own:]]).astype(np.float32)
        words = np.empty(len(rare), np.int64)
        words[rare["place"].to_numpy()] = rare["word"].to_numpy()
        return pa.table({"row": pa.concat_arrays([pa.array(used.astype(np.int32)), pa.nulls(len(words), pa.int32())]), "word": pa.concat_arrays([pa.nulls(len(used), pa.int64()), pa.array(words)]),
                         "n": np.concatenate([np.zeros(len(used), np.int64), counts[own:]]), **{f"s{s}": sums[:, s] for s in range(sums.shape[1])}})
    return run


def _fitted(model: Model, rows: np.ndarray, rare: DataFrame) -> Model:
    """The model that follows from expected counts: ``rows`` of the frequent words, and the table of the rare ones.

    Every word, and one unknown word, counts once more than it occurs.  That one is spread over the states as the words of the vocabulary are on average.
    """
    k = len(model.start)
    every = " + ".join(f"s{s}" for s in range(k))
    kinds, *sums = rare.filter("word is not null").agg(F.count("*"), *[F.expr(f"coalesce(sum({x}), 0D)") for s in range(k) for x in (f"s{s}", f"s{s} / ({every})")]).first()
    share = 1 / k + (rows / rows.sum(axis=1, keepdims=True)).sum(axis=0) + sums[1::2]
    share /= share.sum()
    mass = rows.sum(axis=0) + sums[::2] + share * (len(rows) + kinds + 1)
    return replace(model, emit=((rows + share) / mass).astype(np.float32), share=share, mass=mass)


def train(texts: DataFrame, counts: DataFrame, states: int = STATES) -> tuple[Model, DataFrame]:
    """Fit a model to all rows of ``texts`` (column text); ``counts`` has the corpus counts of its words.

    Every pass reads all texts.  Returns the model and the table of its rare words.  What reaches the driver is of fixed size:
    a row for each of the FREQUENT_WORDS.
    """
    spark = texts.sparkSession
    chance = lambda s, i: f"ln((pmod(xxhash64(word, {s}, {i}), 1048576) + 0.5) / 1048576)"
    first = counts.select(F.lit(None).cast("int").alias("row"), "word", "n", *[F.expr(f"float(-n * ({chance(s, 0)} + {chance(s, 1)}) / {2 * states})").alias(f"s{s}") for s in range(states)])
    top = first.orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    words, n = top["word"].to_numpy(), top["n"].to_numpy()
    last = (int(n[-1]), int(words[-1])) if len(words) == FREQUENT_WORDS else (0, 0)
    order = np.argsort(words.view(np.uint64))
    steps = np.full((states, states), 0.1 / max(states - 1, 1))
    np.fill_diagonal(steps, 0.9)
    model = Model(words.view(np.uint64)[order], n[order], np.arange(len(words)), np.full(states, 1 / states), steps / steps.sum(axis=1, keepdims=True), np.zeros((len(words), states)))
    rare = saved(first.filter((F.col("word") != int(END)) & ((F.col("n") < last[0]) | (F.col("n") == last[0]) & (F.col("word") > last[1]))), "emissions")
    model = _fitted(model, np.stack([top[f"s{s}"].to_numpy() for s in range(states)], axis=1)[order].astype(float), rare)
    groups = saved(texts.select(F.lit(None).cast("long").alias("id"), "text").mapInArrow(_grouped(spark.sparkContext.broadcast(model.words)), GROUPS), "text-groups")
    schema = ", ".join(["row int, word long, n long", *[f"s{s} float" for s in range(states)]])
    for _ in range(PASSES):
        sums = _per_group(groups, rare, _expected_counts(spark.sparkContext.broadcast(model)), schema).groupBy("row", "word")
        before, rare = rare, saved(sums.agg(F.max("n").alias("n"), *[F.sum(f"s{s}").cast("float").alias(f"s{s}") for s in range(states)]), "emissions", drop_shuffles=True)
        discard(before)
        got = rare.filter("word is null").toArrow()
        rows = np.zeros((len(words) + states + 1, states))
        rows[got["row"].to_numpy()] = np.stack([got[f"s{s}"].to_numpy() for s in range(states)], axis=1)
        steps, start = rows[len(words):-1] + 0.01, rows[-1] + 0.01
        model = _fitted(replace(model, start=start / start.sum(), steps=steps / steps.sum(axis=1, keepdims=True)), rows[:len(words)], rare)
    discard(groups)
    return model, rare


def log_likelihood(model: Model, symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Natural log probability of each whole sequence, by the scaled forward recursion over all of them at once."""
    sizes = np.diff(begins)
    order = np.argsort(-sizes, kind="stable")
    first, live = begins[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    total, state = np.zeros(len(sizes)), np.tile(model.start, (len(sizes), 1))
    for t, n in enumerate(live.tolist()):
        state = (state[:n] @ model.steps if t else state[:n]) * model.emit[symbols[first[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(sizes))
    out[order] = total
    return out


SCORED = "id long, n_tokens long, n_known long, base_score double, score double"


def _score(shared):
    """A row per text of a group; ``shared`` has the model and the logarithm of what word counts are divided by."""
    def run(group: pa.Table, rare: pa.Table) -> pa.Table:
        model, divisor = shared.value
        (full, counts), (symbols, begins) = model.with_rare(rare), _unpacked(group)
        sizes = np.diff(begins)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        per = lambda values: np.bincount(owner, weights=values[symbols], minlength=len(sizes))
        return pa.table({"id": group["ids"].combine_chunks().flatten(), "n_tokens": sizes, "n_known": per(counts > 0).astype(np.int64),
                         "base_score": per(np.log10(counts + 1.0) - divisor), "score": log_likelihood(full, symbols, begins) / np.log(10)})
    return run


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every text in ``docs`` (columns id and text) under a model of ``training`` (column text).

    Words have A-Z as a-z; the end of a text counts as a token, and a null text is empty.  Returns per row the id, ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (smoothed single-word counts)
    and ``score`` (the hidden Markov model).  Without training text every token is unknown.  Repeated rows and ids are scored
    one by one.  An empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    counts = saved(training.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts", drop_shuffles=True)
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model, rare = train(training, counts)
    groups = saved(docs.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(_grouped(context.broadcast(model.words)), GROUPS), "text-groups")
    scored = _per_group(groups, rare, _score(context.broadcast((model, np.log10(total + kinds + 1.0)))), SCORED)
    return scored.select("id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document under a model learned from six sevenths of them."""
    docs = read_table(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    out = F.coalesce(F.crc32(F.col("id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, docs.filter(~out)).select(F.col("id").alias("doc_id"), out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
