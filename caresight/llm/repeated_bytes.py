"""Remove byte strings that occur more than once in a corpus.

Candidates are lined up and sorted column by column.  Every string of the wanted length holds an anchor, the
piece inside it with the smallest fingerprint, and equal strings have the same anchor at the same place.  So only the
surroundings of anchors that occur twice are compared.  They are laid under each other, anchor on anchor, and
built up from the right: each round puts one more byte in front of every row and updates the order of the rows
and the prefix each has in common with the one before it.  The bytes in that order are the rows' Burrows-Wheeler transform.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm import text_arrays as ta
from caresight.llm.repeated_windows import counted_twice, repeat_sketch
from caresight.llm.storage import saved
from caresight.sources.tables import read_table

PLACE_BITS = 28
REMEMBERED = 1 << 21
RUNS = "anchor long, content long, id long, text_key long, start long, windows int, lead int, bytes binary"


def anchor_runs(texts: ta.Texts, length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring strings of ``length`` bytes that share an anchor: anchor fingerprint, first start, number of strings,
    bytes before the anchor, owner, and the running sums for fingerprints of any stretch."""
    gram = length // 2
    sums = ta.prefix_sums(ta._BYTE_VALUES[texts.data])
    nothing = np.zeros(0, np.int64)
    if len(texts.data) < length:
        return nothing.astype(np.uint64), nothing, nothing, nothing, nothing, sums
    n = len(texts.data) - gram + 1
    grams = ta.mixed((sums[gram:] - sums[:-gram]) * ta.powers(ta._INVERSE, n))
    places = np.uint64((1 << PLACE_BITS) - 1)
    smallest = ta.sliding_min((grams & ~places) | (np.arange(n, dtype=np.uint64) & places), length - gram + 1) & places
    inside = np.zeros(len(smallest) + 1, dtype=np.int64)
    long_enough = np.flatnonzero(np.diff(texts.offsets) >= length)
    np.add.at(inside, texts.offsets[long_enough], 1)
    np.add.at(inside, texts.offsets[long_enough + 1] - length + 1, -1)
    valid = np.cumsum(inside[:-1]) > 0
    new = valid.copy()
    new[1:] &= (smallest[1:] != smallest[:-1]) | ~valid[:-1]
    start = np.flatnonzero(new)
    last = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True))
    at = smallest[start].astype(np.int64)
    return grams[at], start, last - start + 1, at - start, np.searchsorted(texts.offsets, start, side="right") - 1, sums


def _likely_runs(length: int, width_bits: int, sketch):
    """The runs whose anchor is likely to repeat; of equal runs in one task only the first carries its bytes.

    A task remembers a fixed number of runs, a place each, so that its work grows with its texts only.  A run whose
    place was taken by another one meanwhile carries its bytes again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = ~np.arange(REMEMBERED, dtype=np.uint64)  # no run with this fingerprint has this place
        for batch in batches:
            for texts in ta.chunks(batch.column(2)):
                anchor, start, windows, lead, owner, sums = anchor_runs(texts, length)
                often = counted_twice(sketch.value, anchor, width_bits)
                anchor, start, windows, lead, owner = (x[often] for x in (anchor, start, windows, lead, owner))
                if not len(anchor):
                    continue
                ends = start + windows + length - 1
                content = ta.mixed(ta.span_hashes(sums, start, ends) ^ ta.mixed(anchor + lead.astype(np.uint64)))
                first = np.zeros(len(content), dtype=bool)
                first[np.unique(content, return_index=True)[1]] = True
                place = content % np.uint64(REMEMBERED)
                first &= seen[place] != content
                seen[place[first]] = content[first]
                data = texts.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), *(c.take(pa.array(owner + texts.first)) for c in batch.columns[:2]),
                     pa.array(start - texts.offsets[owner]), pa.array(windows.astype(np.int32)), pa.array(lead.astype(np.int32)),
                     pa.array([data[a:b] if f else None for a, b, f in zip(start.tolist(), ends.tolist(), first.tolist(), strict=True)], pa.binary())],
                    names=[c.split()[0] for c in RUNS.split(", ")])
    return run


def repeated_starts(rows: np.ndarray, absent: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """For each row and column, whether the ``length`` bytes from there also stand in another row of its group, at the same column.

    Rows are sorted by what follows column c, for c from last to first, and ``common`` is the number of bytes that each row
    shares with the one before it.
    """
    n, width = rows.shape
    found = np.zeros((n, width), dtype=bool)
    order = np.argsort(group, kind="stable")
    group = group[order].astype(np.int64)
    common = np.zeros(n, dtype=np.int32)
    for column in range(width - 1, -1, -1):
        gone = absent[order, column]
        symbol = group * 257 + np.where(gone, 0, rows[order, column].astype(np.int64) + 1)
        move = np.argsort(symbol, kind="stable")
        pairs = np.flatnonzero((symbol[move[1:]] == symbol[move[:-1]]) & ~gone[move[1:]])
        order, fresh = order[move], np.zeros(n, dtype=np.int32)
        if len(pairs):
            ends = np.stack([move[pairs] + 1, move[pairs + 1] + 1], axis=1).ravel()
            fresh[pairs + 1] = np.minimum.reduceat(np.append(common, 0), ends)[::2] + 1
        common = fresh
        same = common >= length
        found[order[same], column] = True
        found[order[np.flatnonzero(same) - 1], column] = True
    return found


def _compare(length: int):
    """Byte ranges of each text that are covered by repeated strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        anchor, content, start, windows, lead = (table.column(i).to_numpy() for i in (0, 1, 4, 5, 6))
        kinds, kind, counts = np.unique(content, return_inverse=True, return_counts=True)
        has = np.flatnonzero(table.column(7).is_valid().to_numpy())
        one = np.zeros(len(kinds), dtype=np.int64)
        one[kind[has]] = has
        several = np.unique(anchor[one], return_inverse=True, return_counts=True)
        compared = np.flatnonzero(several[2][several[1]] > 1)
        yes = np.zeros((len(kinds), length), dtype=bool)
        yes[counts > 1] = True
        widest = length - length // 2
        for part in np.split(compared[np.argsort(several[1][compared], kind="stable")], _cuts(np.sort(several[1][compared]))):
            if not len(part):
                continue
            rows = np.zeros((len(part), widest + length), dtype=np.uint8)
            absent = np.ones(rows.shape, dtype=bool)
            at = one[part]
            for i, (piece, before) in enumerate(zip(table.column(7).take(pa.array(at)).to_pylist(), lead[at].tolist(), strict=True)):
                rows[i, widest - before:widest - before + len(piece)] = np.frombuffer(piece, dtype=np.uint8)
                absent[i, widest - before:widest - before + len(piece)] = False
            found = repeated_starts(rows, absent, several[1][part], length)
            column = np.minimum(widest - lead[at][:, None] + np.arange(widest + 1), rows.shape[1] - 1)
            yes[part, :widest + 1] |= np.take_along_axis(found, column, axis=1)
        marks = np.zeros((len(kinds), length + 2), dtype=np.int8)
        marks[:, 1:-1] = yes
        first_window = np.zeros(len(kinds), dtype=np.int64)
        first_window[kind] = windows
        marks[:, 1:-1][np.arange(length) >= first_window[:, None]] = 0
        change = np.diff(marks, axis=1)
        which, begin = np.nonzero(change == 1)
        end = np.nonzero(change == -1)[1]
        # every row of a kind gets the kind's ranges
        order = np.argsort(kind, kind="stable")
        bounds, ranges = np.searchsorted(kind[order], np.arange(len(kinds) + 1)), counts[which]
        row = order[np.repeat(bounds[which], ranges) + np.arange(ranges.sum()) - np.repeat(np.cumsum(ranges) - ranges, ranges)]
        begin, end = np.repeat(begin, ranges), np.repeat(end, ranges)
        of = table.select([2, 3]).combine_chunks().take(pa.array(row))
        for batch in pa.table([*of.columns, pa.array(start[row] + begin), pa.array(start[row] + end + length - 1)],
                              names=["id", "text_key", "start", "end"]).to_batches(max_chunksize=1 << 16):
            yield batch
    return run


def _cuts(group: np.ndarray, rows: int = 1 << 15) -> np.ndarray:
    """Where to cut sorted groups into parts of about ``rows`` rows without splitting a group."""
    if not len(group):
        return np.zeros(0, np.int64)
    begins = np.flatnonzero(np.diff(group)) + 1
    part = begins // rows
    return begins[np.flatnonzero(np.diff(part, prepend=0))]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, gone, spans = [], [], [], []
        for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
            data = np.frombuffer(text.as_py().encode() if text.is_valid else b"", dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if ranges.is_valid:
                np.add.at(change, np.asarray(ranges.values.field(0)), 1)
                np.add.at(change, np.asarray(ranges.values.field(1)), -1)
            stay = np.cumsum(change[:-1]) == 0
            kept.append(data[stay].tobytes())
            sizes.append(len(data))
            gone.append(len(data) - len(kept[-1]))
            spans.append(int((~stay & np.concatenate([[True], stay[:-1]])[:len(stay)]).sum()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), *[pa.array(x, pa.int64()) for x in (sizes, gone, spans)]],
                                         names=["id", "kept", "n_bytes", "n_removed", "n_spans"])


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, width_bits: int = 26) -> DataFrame:
    """Drop every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Texts are taken as UTF-8; strings never cross texts, may overlap, and are judged on the input.  Returns per row
    the id, ``kept`` (the remaining bytes, which may begin or end inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``
    (stretches removed).  A null text is empty.  Repeated rows lose all they share, whatever their id.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    sketch = spark.sparkContext.broadcast(repeat_sketch(rows.select("text"), lambda texts: anchor_runs(texts, length)[0], width_bits))
    runs = rows.filter(f"octet_length(text) >= {length}").mapInArrow(_likely_runs(length, width_bits, sketch), RUNS)
    found = runs.repartition("anchor").mapInArrow(_compare(length), "id long, text_key long, start long, end long")
    ranges = saved(found, "repeated-ranges").groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    ranges = ranges.withColumnsRenamed({"id": "_id", "text_key": "_key"})
    joined = rows.join(ranges, F.col("text_key").eqNullSafe(F.col("_key")) & F.col("id").eqNullSafe(F.col("_id")), "left")
    return (joined.select("id", "text", "ranges").mapInArrow(_cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumnRenamed("id", id_col))


def unrepeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that occur elsewhere, as counts and a digest of what stays."""
    kept = without_repeated_bytes(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
