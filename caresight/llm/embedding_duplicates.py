"""Link near-duplicate embeddings by cosine, with one-bit codes of randomly rotated vectors.

A vector is rotated at random and each coordinate is kept as a sign.  The signs, with one stored factor per vector, give an
unbiased estimate of any inner product and a bound on its error.  Vectors meet in buckets of equal signs; there
the estimate rules most pairs out, and only the rest is computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm import text_arrays as ta
from caresight.llm.components import connected_components
from caresight.llm.storage import saved
from caresight.sources.tables import read_table

PER_BUCKET = 32
BLOCK = 2048
DEVIATIONS = 6.0
CODED = "bucket long, id long, weight long, vector binary"


def rotation(dimensions: int, table: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng([dimensions, table]).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def table_count(bits: int, cosine: float, recall: float) -> int:
    """Tables needed so that a pair right at the threshold shares a bucket with probability ``recall``."""
    share = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - share))


def bucket_keys(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Per vector and table a bucket: the signs of ``bits`` coordinates after that table's rotation."""
    n, dimensions = unit.shape
    keys = np.empty((n, tables), dtype=np.uint64)
    for t in range(tables):
        turned = np.concatenate([unit @ rotation(dimensions, 1 + t * 64 + k) for k in range(-(-bits // dimensions))], axis=1)[:, :bits]
        signs = (turned > 0) @ (1 << np.arange(bits, dtype=np.uint64))
        keys[:, t] = ta.mixed(signs.astype(np.uint64) + np.uint64((dimensions << 44) + (t << 36)) + np.uint64(1 << 62))
    return keys


def _code(bits: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, weights = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            sizes = pa.compute.list_value_length(batch.column(2)).to_numpy()
            for d in np.unique(sizes):
                rows = np.flatnonzero(sizes == d)
                vectors = batch.column(2).take(pa.array(rows)).flatten().to_numpy().reshape(-1, d)
                keys = bucket_keys(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), bits, tables)
                packed = pa.array([v.tobytes() for v in vectors], pa.binary())
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays([pa.array(keys[:, t].view(np.int64)), pa.array(ids[rows]), pa.array(weights[rows]), packed],
                                                     names=["bucket", "id", "weight", "vector"])
    return run


def _compare(cosine: float, bits: int, tables: int):
    """Compare the vectors of each bucket; a pair that meets in several buckets counts in the first of its tables."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        everything = pa.Table.from_batches(held).combine_chunks()
        sizes = pa.compute.binary_length(everything["vector"]).to_numpy() // 8
        for d in np.unique(sizes).tolist():
            table = everything.filter(pa.array(sizes == d)).combine_chunks()
            group, left, right = (table[c].to_numpy() for c in ("bucket", "part", "other"))
            ids, weights, mine = (table[c].to_numpy() for c in ("id", "weight", "slot"))
            order = np.lexsort((ids, right, left, group))
            group, left, right, ids, weights, mine = (x[order] for x in (group, left, right, ids, weights, mine))
            raw = np.frombuffer(b"".join(table["vector"].take(pa.array(order)).to_pylist()), dtype=np.float64).reshape(-1, d)
            norm = np.linalg.norm(raw, axis=1)
            turned = ((raw / norm[:, None]) @ rotation(d, 0)).astype(np.float32)
            code = np.where(turned > 0, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(d))
            factor = (code * turned).sum(axis=1)
            spread = DEVIATIONS * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(max(d - 1, 1)) * math.sqrt(1 - cosine ** 2)
            unique, place = np.unique(ids, return_inverse=True)
            keys = np.zeros((len(unique), tables), dtype=np.uint64)
            first = np.zeros(len(unique), dtype=np.int64)
            first[place] = np.arange(len(ids))
            keys[:] = bucket_keys(raw[first] / norm[first, None], bits, tables)
            links = np.zeros(len(unique), dtype=np.int64)
            label = np.arange(len(unique))
            ends: list[np.ndarray] = []
            at, step = np.arange(len(ids)), 1
            same = lambda i, j: (group[i] == group[j]) & (left[i] == left[j]) & (right[i] == right[j])
            while len(at := at[at + step < len(ids)]) and len(at := at[same(at, at + step)]):
                x = at[(mine[at] != mine[at + step]) | (left[at] == right[at])]
                for cut in range(0, len(x), 1 << 18):
                    a = x[cut:cut + (1 << 18)]
                    b = a + step
                    estimate = np.einsum("ij,ij->i", code[a], turned[b]) / factor[a]
                    near = estimate + spread[a] >= cosine
                    a, b = a[near], b[near]
                    exact = np.einsum("ij,ij->i", raw[a], raw[b]) / (norm[a] * norm[b]) >= cosine
                    a, b = a[exact], b[exact]
                    p, q = place[a], place[b]
                    ends.append(np.stack([p, q]))
                    once = group[a].view(np.uint64) == keys[p, (keys[p] == keys[q]).argmax(axis=1)]
                    np.add.at(links, p[once], weights[b[once]])
                    np.add.at(links, q[once], weights[a[once]])
                step += 1
            if ends:
                p, q = np.concatenate(ends, axis=1)
                while (label[p] != label[q]).any():
                    low = np.minimum(label[p], label[q])
                    np.minimum.at(label, p, low)
                    np.minimum.at(label, q, low)
            linked = np.flatnonzero((links > 0) | (label != np.arange(len(unique))))
            yield pa.RecordBatch.from_arrays([pa.array(unique[linked]), pa.array(unique[label[linked]]), pa.array(links[linked])], names=["a", "b", "links"])
    return run


def link_embeddings(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.99) -> DataFrame:
    """Links between vectors (columns id and vector) whose cosine, in double precision, is ``cosine`` or more.

    Returns per row the id, ``n_links`` (other rows linked directly) and ``component_id`` (the smallest id that
    links reach).  Every link reported is exact.  A pair right at the threshold is found with probability
    ``recall``, closer ones almost surely.  Equal vectors are always linked and are compared as one.  Vectors that are null, empty or zero, or
    hold null or non-finite numbers, and vectors of different length, link with nothing.  Rows that share an id count as one node.
    An empty table gives an empty result.

    The number of sign bits follows the number of vectors, so that buckets keep their size, and the number of tables
    follows the bits.  Buckets beyond BLOCK vectors are compared part against part in separate groups.
    """
    rows = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"))
    good = rows.filter("id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
                       " and exists(vector, x -> x != 0)").withColumn("vector", F.expr("transform(vector, x -> x + 0.0D)"))
    copies = saved(good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")), "distinct-vectors")
    bits = max(4, math.ceil(math.log2(max(1, copies.count()) / PER_BUCKET)))
    tables = table_count(bits, cosine, recall)
    # part against part: a vector of part i goes to the groups (i, j) for all j, on the side of i
    coded = copies.select("id", "weight", "vector").mapInArrow(_code(bits, tables), CODED)
    coded = saved(coded, "coded-vectors")
    parts = coded.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.count("*").alias("n")).filter("n > 1").drop("n")
    dealt = (coded.join(parts, "bucket").withColumn("slot", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("against", F.explode(F.expr("sequence(0, parts - 1)"))).withColumn("part", F.least("slot", "against")).withColumn("other", F.greatest("slot", "against"))
             .select("bucket", "part", "other", "slot", "id", "weight", "vector").repartition("bucket", "part", "other"))
    found = saved(dealt.mapInArrow(_compare(cosine, bits, tables), "a long, b long, links long"), "vector-links")
    same = good.join(copies.withColumnRenamed("id", "node"), "vector").select("id", "node", "weight")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b").union(same.select("node", "id")))
    counts = same.join(links, "node", "left").groupBy("id").agg(F.max(F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return (rows.select("id").join(counts, "id", "left").join(groups, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the vector with a group's smallest id is kept."""
    found = link_embeddings(read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
