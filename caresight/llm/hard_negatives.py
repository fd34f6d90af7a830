"""Hard negatives for training embeddings, found with Fagin's threshold algorithm.

Vectors are packed into blocks.  A block keeps, for every dimension, the order of its vectors by that component.  An anchor
reads these lists from the end that suits the sign of its own component, all dimensions side by side, and computes the
whole score of each vector that it meets.  The components at the current depth bound the score of every vector not met yet, so
the anchor leaves a block as soon as this bound falls below the scores that it already holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caresight.llm.storage import saved
from caresight.sources.tables import read_table

#: Vectors in a block, and anchors that visit it together: what a task holds.
BLOCK_ROWS, GROUP_ANCHORS = 8192, 4096
FIRST_DEPTH = 16
#: Vectors with a larger component take no part.  Below it, scores are exact in double precision up to 8192 dimensions.
LARGEST = 1 << 20


class Block:
    """Some vectors of whole numbers, with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0).T)
        self.sorted = np.take_along_axis(vectors.T, self.order, axis=1)

    def depths(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float | None]]:
        """The vectors met by reading all lists ever deeper, each once, with their scores and the bound for all others.

        The bound is None when no vector is left.
        """
        n = len(self.ids)
        met, left = np.zeros(n, dtype=bool), np.arange(n)
        # a positive component prefers large values, which stand at the end of the list
        high, low = np.flatnonzero(anchor > 0), np.flatnonzero(anchor <= 0)
        done, depth = 0, min(FIRST_DEPTH, n)
        while len(left):
            met[self.order[high, n - depth:n - done]] = True
            met[self.order[low, done:depth]] = True
            new = met[left]
            fresh, left = left[new], left[~new]
            bound = anchor[high] @ self.sorted[high, n - depth] + anchor[low] @ self.sorted[low, depth - 1]
            yield fresh, self.vectors.take(fresh, axis=0) @ anchor, bound if len(left) else None
            done, depth = depth, min(2 * depth, n)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """A row per vector; a shorter vector ends in zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), max(width, 1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` rows by falling score, then by id."""
    return np.lexsort((ids, -scores))[:count]


def nearest(block: Block, anchor: np.ndarray, fits: np.ndarray, windows: list[tuple[float, float]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per window of scores (lowest, highest), the ids and scores of the first ``count`` fitting vectors inside it."""
    held = [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)
    least, most = min(w[0] for w in windows), max(w[1] for w in windows)
    for met, scores, bound in block.depths(anchor):
        useful = (scores >= least) & (scores <= most) & fits[met]
        met, scores = met[useful], scores[useful]
        ready = True
        for k, (lowest, highest) in enumerate(windows):
            inside = (scores >= lowest) & (scores <= highest)
            ids, known = np.append(held[k][0], block.ids[met[inside]]), np.append(held[k][1], scores[inside])
            first = best(known, ids, count)
            held[k] = ids[first], known[first]
            # an equal score might still come with a smaller id
            ready &= bound is None or bound < lowest or len(first) == count and bound < known[first[-1]]
        if ready:
            break
    return held


def _visits(vectors: DataFrame, anchors: DataFrame, search: Callable, found: str, own_label: bool = False) -> DataFrame:
    """Let every anchor visit every block.

    ``vectors`` has id, label, vector and block, ``anchors`` has a group instead of a block.  A task gets one block and one
    group of anchors, and ``search(block, anchor, vector)`` gives the rows found for an anchor there.  With ``own_label`` an
    anchor only meets vectors of its label, which have lists of their own.
    """
    names = [c.split()[0] for c in found.split(", ")]

    def visit(rows: pa.Table, guests: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(rows) and len(guests):
            width = max(max(t["vector"].combine_chunks().value_lengths().to_pylist()) for t in (rows, guests))
            ids, labels, points = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], width)
            parts = {label: Block(ids[at], labels[at], points[at]) for label in np.unique(labels).tolist() for at in [labels == label]} if own_label else {}
            block = None if own_label else Block(ids, labels, points)
            for guest, vector in zip(guests.drop_columns("vector").to_pylist(), matrix(guests["vector"], width)):
                if met := block or parts.get(guest["label"]):
                    out += search(met, guest, vector)
        return pa.table({c: pa.array([int(r[k]) for r in out], pa.int64()) for k, c in enumerate(names)})

    groups, blocks = (df.agg(F.max(c)).first()[0] for df, c in ((anchors, "group"), (vectors, "block")))
    here = vectors.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups or 0))))
    there = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks or 0))))
    return here.groupBy("block", "group").cogroup(there.groupBy("block", "group")).applyInArrow(visit, found)


def _first(found: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
    """The first ``count`` rows of each key over all blocks, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(row))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """Rows of other labels that score high with an anchor, but clearly lower than its positives.

    ``rows`` has id, label and vector (an array of whole numbers).  An anchor's positives are its best other rows of the same
    label.  For each of them, the best rows of other labels are returned whose score is between ``lowest`` and ``highest`` percent of
    the positive's.  Scores are inner products, and ties go to the smaller id.  Fewer are returned where there are no more.
    Rows with a null id, label, vector or component take no part.  Of several rows with one id the smallest takes part.
    """
    usable = rows.filter("id is not null and label is not null and vector is not null").filter(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST)))
    single = usable.groupBy("id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")).select("id", "row.*")
    single = saved(single.withColumn("anchor", is_anchor), "vectors")

    def dealt(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(df.count() // size + 1)).cast("int"))

    vectors = dealt(single.drop("anchor"), BLOCK_ROWS, "block")
    anchors = dealt(single.filter("anchor").drop("anchor"), GROUP_ANCHORS, "group")
    everything = [(-np.inf, np.inf)]

    def same(block: Block, anchor: dict, vector: np.ndarray) -> list[tuple]:
        ((ids, scores),) = nearest(block, vector, block.ids != anchor["id"], everything, positives)
        return [(anchor["id"], i, s) for i, s in zip(ids.tolist(), scores.tolist())]

    def others(block: Block, anchor: dict, vector: np.ndarray) -> list[tuple]:
        pairs = anchor["positives"]
        # whole numbers: the lowest and highest scores with lowest * positive <= 100 * score <= highest * positive
        windows = [(-(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in pairs]
        found = nearest(block, vector, block.labels != anchor["label"], windows, negatives)
        return [(anchor["id"], p["id"], i, p["score"], s) for p, (ids, scores) in zip(pairs, found) for i, s in zip(ids.tolist(), scores.tolist())]

    close = _first(_visits(vectors, anchors, same, "anchor_id long, positive_id long, score long", own_label=True), ["anchor_id"], "score", "positive_id", positives)
    close = close.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))
    guests = saved(anchors.join(close, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    found = _visits(vectors, guests, others, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    ranked = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def whole_numbers(vector: Column) -> Column:
    """Components as whole 256ths, rounded down; null if one of them is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, where every seventh vector has the label after its own."""
    vectors = read_table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vectors.select(F.col("vec_id").alias("id"), label.alias("label"), whole_numbers(F.col("embedding")).alias("vector"))
    return hard_negatives(rows, F.col("id") % 50 == 0)
