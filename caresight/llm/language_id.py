"""Tell the language of a text by how well samples of each language compress it.

Each language is a suffix automaton of a sample of labelled text: it knows every substring of the sample.
A text is parsed greedily into the longest phrases that the automaton knows.  A text in the sample's language falls
into few long phrases, one in another language into many short ones, so the language with the fewest phrases wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caresight.llm import text_arrays as ta
from caresight.sources.tables import read_table

SAMPLE_DOCS = 40
SAMPLE_CHARS = 20_000
SEGMENT = 256
CHUNK_BYTES = 2 << 20
UNKNOWN = "und"


ENDED = 1 << 30
#: Letters count in lower case, every other ASCII byte as a space; the bytes of other letters stay.
_NORMAL = np.full(256, 32, dtype=np.uint8)
_NORMAL[128:] = np.arange(128, 256)
_NORMAL[97:123] = _NORMAL[65:91] = np.arange(97, 123)


def suffix_automaton(data: bytes, width: int = 256) -> np.ndarray:
    """Transitions of the suffix automaton of ``data``: row s holds the next state per byte value, or 0 for none.

    All bytes of ``data`` are below ``width``.  State 1 is the start.  A walk from it exists for exactly the substrings of ``data``.
    """
    steps: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [0, 0]
    last = 1
    for c in data:
        new = len(steps)
        steps.append({})
        link.append(1)
        length.append(length[last] + 1)
        p = last
        while p and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = link[new] = copy
                while p and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
        last = new
    table = np.zeros((len(steps), width), dtype=np.int32)
    for state, to in enumerate(steps):
        table[state, list(to)] = list(to.values())
    return table


class PhraseCounter:
    """Counts the phrases of many texts against one automaton per language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        parts = [_NORMAL[np.frombuffer(samples[x].encode(), np.uint8)] for x in self.languages]
        used = np.unique(np.concatenate([np.zeros(0, np.uint8), *parts]))
        width = len(used) + 1
        symbol = np.zeros(256, dtype=np.int32)  # bytes that no sample has are symbol 0, which leads nowhere
        symbol[used] = np.arange(1, width)
        self.symbol = symbol[_NORMAL]
        self.start = width
        self.tables = []
        for part in parts:
            # states are kept as row offsets; where a phrase can't grow, the entry says so and begins the next phrase
            to = suffix_automaton(symbol[part].astype(np.uint8).tobytes(), width) * np.int32(width)
            restart = np.where(to[1] > 0, to[1], self.start) | ENDED
            self.tables.append(np.where(to > 0, to, restart).ravel())

    def counts(self, texts: ta.Texts) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns).

        Texts are parsed in segments side by side, so that one numpy step reads a byte of every segment.
        """
        sizes = np.diff(texts.offsets)
        pieces = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), pieces)
        begin = texts.offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEGMENT
        length = np.minimum(SEGMENT, texts.offsets[owner + 1] - begin)
        order = np.argsort(-length, kind="stable")
        begin, length, owner = begin[order], length[order], owner[order]
        live = np.searchsorted(-length, -np.arange(SEGMENT), side="left")
        symbols = self.symbol[texts.data]
        out = np.zeros((len(texts), len(self.languages)), dtype=np.int64)
        columns = [symbols[begin[:n] + t] for t, n in enumerate(live.tolist()) if n]
        for k, table in enumerate(self.tables):
            state = np.full(len(begin), self.start, dtype=np.int32)
            phrases = np.ones(len(begin), dtype=np.int32)
            for column in columns:
                n = len(column)
                to = table[state[:n] + column]
                phrases[:n] += to >> 30
                np.bitwise_and(to, ENDED - 1, out=state[:n])
            out[:, k] = np.bincount(owner, weights=phrases, minlength=len(texts))
        return out


def language_samples(labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS, chars_per_doc: int = SAMPLE_CHARS // SAMPLE_DOCS) -> dict[str, str]:
    """The text each language is learned from, out of rows (id, text, lang).

    At most ``docs_per_language`` documents, those with the smallest hash, and the first ``chars_per_doc``
    characters of each: a fixed amount, so that the automata fit every task.
    """
    head = labelled.filter("lang is not null and text is not null").select("lang", F.substring("text", 1, chars_per_doc).alias("text"))
    head = head.withColumn("key", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("key")
    keys = head.select("lang", "key").distinct().withColumn("place", F.row_number().over(order)).filter(f"place <= {docs_per_language}").drop("place")
    picked = head.join(keys, ["lang", "key"]).distinct().groupBy("lang").agg(F.sort_array(F.collect_list("text")).alias("texts"))
    return {r["lang"]: " ".join(r["texts"]) for r in picked.collect()}


def _predict(samples):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or PhraseCounter(samples.value)
            names = np.array([*counter.languages, UNKNOWN], dtype=object)
            for texts in ta.chunks(batch.column(0), CHUNK_BYTES):
                counts = counter.counts(texts)
                best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                if len(names) > 1:
                    best = counts.argmin(axis=1)
                    ranked = np.sort(counts, axis=1)
                    score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(names) > 2 else np.ones(len(texts))
                rest = [c.slice(texts.first, len(texts)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(names[best], pa.string()), pa.array(score)],
                                                 names=[*batch.schema.names[1:], "lang_pred", "score"])
    return run


def identify_language(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``; languages are learned from ``labelled`` (columns text and lang).

    ``lang_pred`` is the language that parses the text into the fewest phrases, the first by name on a tie, and
    ``score``, from 0 to 1, is the share of phrases that it saves against the runner-up.  A text that is null or
    has no letter gets ``und`` and 0, as does every text when no language is known.  All other columns are kept,
    except former ones called ``lang_pred`` or ``score``.  Only the text decides.
    """
    spark = docs.sparkSession
    kept = docs.drop("lang_pred", "score")
    samples = spark.sparkContext.broadcast(language_samples(labelled.select(F.col(text_col).alias("text"), "lang")))
    form = kept.select(F.col(text_col).alias("_text"), *[kept[f"`{c}`"] for c in kept.columns])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "lang_pred string", "score double"])
    found = form.mapInArrow(_predict(samples), schema)
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (found.withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(letters, F.col("score")).otherwise(0.0)))


def held_out(id_col: str) -> F.Column:
    """A fixed quarter of the documents that nothing is learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), docs.filter(~held_out("doc_id")))
    return found.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score")
