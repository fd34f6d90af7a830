"""Remove word passages that an earlier document already has.

Two passes keep the work small.  The first one builds a count-min sketch: every task counts
the windows of its share of the texts, the counts are merged cell by cell, and a cell never
shows less than the true count.  The second pass groups exactly those windows whose estimate
is two or more, so none that repeats is lost and most of the text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm import text_arrays as ta
from caresight.llm.storage import saved
from caresight.sources.tables import read_table

SKETCH_ROWS = 2
SLICE_BITS = 20
FLUSH_KEYS = 4_000_000
MOST_WINDOWS = 60


def _sample_keys(texts: ta.Texts, length: int):
    """Windows of each text, and for each the fingerprint that stands for it in the sketch.

    A window is counted under the smallest fingerprint among the half-length runs inside it.
    Equal windows have equal smallest runs, so the count of that run is never below the count of
    the window, and neighbouring windows mostly share one run.
    """
    words = ta.words_of(texts)
    sums = ta.prefix_sums(ta.word_hashes(texts, words))
    gram = (length + 1) // 2
    n = len(words.starts)
    if n < length:
        return words, None, None, None, None, None
    at = np.arange(n - gram + 1)
    grams = ta.span_hashes(sums, at, at + gram)
    smallest = ta.sliding_min(grams, length - gram + 1)
    starts, owner = ta.windows(words.bounds, length)
    return words, grams, smallest[starts], starts, owner, gram


def _cells(keys: np.ndarray, width_bits: int) -> list[np.ndarray]:
    mask = np.uint64((1 << width_bits) - 1)
    return [((keys >> np.uint64(31 * row)) & mask).astype(np.int64) + (row << width_bits) for row in range(SKETCH_ROWS)]


def _window_keys(length: int):
    """The fingerprints that a text's windows are counted under; neighbours that share one count it once."""
    def run(texts: ta.Texts) -> np.ndarray:
        _, _, keys, starts, _, _ = _sample_keys(texts, length)
        if starts is None or not len(starts):
            return np.zeros(0, np.uint64)
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1)
        return keys[new]
    return run


def _count_keys(keys_of, width_bits: int):
    """Per task: the sketch cells touched once and those touched more often, by slice of the sketch."""
    def flush(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        cells, counts = np.unique(np.concatenate([c for keys in parts for c in _cells(keys, width_bits)]), return_counts=True)
        slices, begins = np.unique(cells >> SLICE_BITS, return_index=True)
        places = (cells & ((1 << SLICE_BITS) - 1)).astype(np.uint32)
        bounds = [*begins.tolist(), len(cells)]
        rows = [(s, places[a:b][counts[a:b] == 1].tobytes(), places[a:b][counts[a:b] > 1].tobytes())
                for s, a, b in zip(slices.tolist(), bounds, bounds[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
                                          pa.array([r[2] for r in rows], pa.binary())], names=["slice", "once", "often"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for texts in ta.chunks(batch.column(0)):
                parts.append(keys_of(texts))
                held += len(parts[-1])
            if held > FLUSH_KEYS:
                yield from flush(parts)
                parts, held = [], 0
        if held:
            yield from flush(parts)

    return run


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the tasks' counts; only whether a cell reaches two is kept, one bit each."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for s, once, often in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            cells = counts.setdefault(s, np.zeros(1 << SLICE_BITS, dtype=np.uint8))
            places = np.frombuffer(once, dtype=np.uint32)
            cells[places] = np.minimum(cells[places] + 1, 2)
            cells[np.frombuffer(often, dtype=np.uint32)] = 2
    for s, cells in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([np.packbits(cells > 1).tobytes()], pa.binary())],
                                         names=["slice", "bits"])


def repeat_sketch(texts: DataFrame, keys_of, width_bits: int) -> np.ndarray:
    """Bits of the sketch cells that count at least two of the keys that ``keys_of`` finds in the texts.

    The sketch has 2 * 2**width_bits cells whatever the size of the corpus, so fetching and
    broadcasting it takes a fixed 2**(width_bits - 2) bytes.
    """
    partial = texts.mapInArrow(_count_keys(keys_of, width_bits), "slice int, once binary, often binary")
    merged = partial.repartition("slice").mapInArrow(_merge_slices, "slice int, bits binary")
    bits = np.zeros((SKETCH_ROWS << width_bits) // 8, dtype=np.uint8)
    step = (1 << SLICE_BITS) // 8
    for row in merged.toLocalIterator():
        bits[row["slice"] * step:(row["slice"] + 1) * step] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def counted_twice(bits: np.ndarray, keys: np.ndarray, width_bits: int) -> np.ndarray:
    """Which keys the sketch counts at least twice; never false for a key that does occur twice."""
    often = np.ones(len(keys), dtype=bool)
    for cells in _cells(keys, width_bits):
        often &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 > 0
    return often


def _likely_runs(length: int, width_bits: int, sketch):
    """Runs of neighbouring windows that share their smallest half-length run and that the sketch counts at least twice.

    Every run gives a row that says where it stands.  Each distinct run of the task also gives its windows' fingerprints,
    once, with the smallest id that has it, so that a mass of copies isn't compared again and again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            rows: list[list[np.ndarray]] = []
            for texts in ta.chunks(batch.column(2)):
                words, grams, sample, starts, owner, gram = _sample_keys(texts, length)
                if starts is None or not len(starts):
                    continue
                new = np.concatenate([[True], (sample[1:] != sample[:-1]) | (starts[1:] != starts[:-1] + 1) | (np.arange(1, len(starts)) % MOST_WINDOWS == 0)])
                often = counted_twice(bits, sample, width_bits)
                windows = ta.mixed(grams[starts] + ta.mixed(grams[starts + length - gram]))
                begin = np.flatnonzero(new)
                size = np.diff(np.append(begin, len(starts)))
                content = ta.span_hashes(ta.prefix_sums(windows), begin, begin + size)
                keep = often[begin]
                begin, size, content = begin[keep], size[keep], content[keep]
                rows.append([sample[begin], content, ids[owner[begin] + texts.first], keys[owner[begin] + texts.first], starts[begin] - words.bounds[owner[begin]], size,
                             np.split(windows, np.stack([begin, begin + size], axis=1).ravel())[1::2]])
            if not rows:
                continue
            anchor, content, of, key, at, size = (np.concatenate([r[i] for r in rows]) for i in range(6))
            hashes = [h for r in rows for h in r[6]]
            order = np.lexsort((of, content))
            first = order[np.concatenate([[True], content[order[1:]] != content[order[:-1]]])] if len(order) else order
            lists = [None] * len(hashes)
            for i in first.tolist():
                lists[i] = hashes[i].tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(of), pa.array(key), pa.array(at.astype(np.int32)),
                                              pa.array(lists, pa.binary())], names=["anchor", "content", "id", "text_key", "at", "windows"])
    return run


def _first_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each distinct run, the smallest id that has each of its windows."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    content, ids, lists = table["content"].to_numpy(), table["id"].to_numpy(), table["windows"].to_pylist()
    windows = np.frombuffer(b"".join(lists), dtype=np.uint64)
    sizes = np.array([len(x) // 8 for x in lists])
    owner = np.repeat(ids, sizes)
    order = np.lexsort((owner, windows))
    begins = np.concatenate([[True], windows[order[1:]] != windows[order[:-1]]])
    smallest = np.empty_like(owner)
    smallest[order] = owner[order][np.flatnonzero(begins)[np.cumsum(begins) - 1]]
    one = np.unique(content, return_index=True)[1]
    ends = np.cumsum(sizes)
    for cut in range(0, len(one), 1 << 14):
        part = one[cut:cut + (1 << 14)]
        flat = np.concatenate([smallest[ends[i] - sizes[i]:ends[i]] for i in part.tolist()])
        offsets = np.concatenate([[0], np.cumsum(sizes[part])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(content[part]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], names=["content", "first_ids"])


def _without(length: int):
    """Cut the words of the found windows out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(1), batch.column(2)
            kept, n_words, n_removed = [], [], []
            for text, starts in zip(texts, found, strict=True):
                words = text.as_py().encode().split() if text.is_valid else []
                n_words.append(len(words))
                if starts.is_valid:
                    at, bits = (np.asarray(starts.values.field(i)) for i in (0, 1))
                    row, place = np.nonzero(bits[:, None] >> np.arange(64) & 1)
                    gone = ta.covered(at[row] + place, length, len(words))
                    words = [words[i] for i in np.flatnonzero(~gone)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()),
                                              pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                             names=["id", "kept_text", "n_words", "n_removed"])
    return run


def without_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                             width_bits: int = 26) -> DataFrame:
    """Drop every word covered by a window of ``length`` words that also starts in a document with a smaller id.

    Returns one row per input row: the id, ``kept_text`` (kept words joined by one space), ``n_words``
    and ``n_removed``.  Windows are judged on the input texts.  A null text has no words.  Texts shorter than a
    window stay whole.  Repeats inside one document, and between rows with the same id, stay.  Rows with a null id
    are returned whole and count for nobody.  Other columns are ignored, and an empty table gives an empty result.
    ``width_bits`` sets the size of the sketch; a fuller one lets more windows through to the exact pass,
    and the result is the same.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    named = rows.filter("id is not null and text is not null")
    sketch = spark.sparkContext.broadcast(repeat_sketch(named.select("text"), _window_keys(length), width_bits))
    likely = saved(named.mapInArrow(_likely_runs(length, width_bits, sketch),
                                    "anchor long, content long, id long, text_key long, at int, windows binary"), "likely-repeats")
    firsts = (likely.filter("windows is not null").select("anchor", "content", "id", "windows").repartition("anchor")
              .mapInArrow(_first_owners, "content long, first_ids array<long>"))
    # a run's windows stand next to each other, so one number holds which of them an earlier document has
    earlier = F.expr("aggregate(first_ids, named_struct('n', 0, 'bits', 0L), (s, i) -> named_struct('n', s.n + 1, 'bits', s.bits | if(i < id, shiftleft(1L, s.n), 0L)), s -> s.bits)")
    found = (likely.select("content", "id", "text_key", "at").join(saved(firsts, "first-owners"), "content").withColumn("bits", earlier).filter("bits != 0")
             .groupBy("id", "text_key").agg(F.collect_set(F.struct("at", "bits")).alias("starts")))
    return (rows.join(found, ["id", "text_key"], "left").select("id", "text", "starts")
            .mapInArrow(_without(length), "id long, kept_text string, n_words long, n_removed long")
            .withColumnRenamed("id", id_col))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 50-word passages that earlier documents have, as counts and a digest of what stays."""
    kept = without_repeated_windows(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
