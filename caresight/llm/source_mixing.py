"""Choose documents so that every source reaches its share of the mixture.

Documents are summed up by the set of sources they belong to.  These few sums are the supply of a
flow network, the sources' quotas are its demand, and each further copy of a document costs more than the one before.
The cheapest flow says how many words every group of documents gives; a seeded order of the documents then decides
which of them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from caresight.llm import text_arrays as ta
from caresight.llm.storage import saved
from caresight.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
COPIES = 2
MOST_GROUPS = 200_000
SLOTS = 4096


@F.arrow_udf(LongType())
def n_words(text: pa.Array) -> pa.Array:
    """Number of words, runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    return pa.array(np.concatenate([np.zeros(0, np.int64), *(ta.words_of(texts).counts() for texts in ta.chunks(text))]))


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, copies: int) -> list[float]:
    """Deal ``total`` by weight; what exceeds ``copies`` times a source's size is dealt again to the others."""
    target, open_ = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n > 0]
    while open_:
        left = total - sum(target)
        share = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
        full = [i for i in open_ if share[i] > copies * sizes[i]]
        for i in full or open_:
            target[i] = float(copies * sizes[i]) if full else share[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return target


def cheapest_flow(groups: list[tuple[frozenset, int]], quotas: dict, copies: int) -> list[int]:
    """Words that each group (its sources, its size) gives, so that quotas are met with the fewest repeats.

    Copy after copy is offered to the quotas.  Flow already placed may move to another source of its group to make
    room, which is what keeps repeats, the only cost, at their minimum.
    """
    room, given = dict(quotas), [0] * len(groups)
    sent = [dict.fromkeys(sources, 0) for sources, _ in groups]
    members: dict = {}
    for g, (sources, _) in enumerate(groups):
        for s in sources:
            members.setdefault(s, []).append(g)
    for _ in range(copies):
        for g, (_, size) in enumerate(groups):
            left = size
            while left:
                came, queue, seen, end = {}, deque([g]), {g}, []
                while queue and not end:
                    at = queue.popleft()
                    for s in sent[at]:
                        if s in came:
                            continue
                        came[s] = at
                        if room.get(s, 0):
                            end = [s]
                            break
                        for other in members[s] if len(members[s]) > 1 else ():
                            if other not in seen and sent[other][s]:
                                seen.add(other)
                                came[("group", other)] = s
                                queue.append(other)
                if not end:
                    break
                path, s = [], end[0]
                while True:
                    path.append((came[s], s))
                    if came[s] == g:
                        break
                    s = came[("group", came[s])]
                amount = min([left, room[end[0]], *(sent[a][came[("group", a)]] for a, _ in path[:-1])])
                for a, s in path:
                    sent[a][s] += amount
                    if a != g:
                        sent[a][came[("group", a)]] -= amount
                room[end[0]] -= amount
                given[g] += amount
                left -= amount
    return given


def mix_sources(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, copies: int = COPIES, seed: int = 17) -> DataFrame:
    """Say how many words a mixture takes of every document.

    ``sized`` has ``id``, ``sources`` (an array; a null element is a source of its own) and ``size`` in words.
    The result adds ``taken``, from 0 to ``copies`` times the size, and per document ``source_size`` and
    ``target``, summed over its sources.  Sources in code point order, null last, get the weights in turn.
    The mixture has ``share`` times all words; a source gets at most ``copies`` times its own.  Whole documents are
    taken, but for the last one of a group, of which only the first words are.  Runs with the same seed agree, also
    for repeated rows.  Documents without words or sources give nothing.  An empty table gives an empty result.

    Only one row per distinct set of sources reaches the driver, and more than MOST_GROUPS of them are refused.
    """
    spark = sized.sparkSession
    rows = sized.withColumn("sources", F.array_distinct(F.coalesce("sources", F.array().cast("array<string>"))))
    rows = saved(rows.withColumn("members", F.to_json(F.array_sort("sources"))).withColumn("order", F.xxhash64(F.lit(seed), "id", "size")), "sized-documents")
    found = rows.groupBy("members").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).orderBy("members").limit(MOST_GROUPS + 1).collect()
    if len(found) > MOST_GROUPS:
        raise ValueError(f"more than {MOST_GROUPS} different sets of sources")
    sizes: dict = {}
    for r in found:
        for s in r["sources"]:
            sizes[s] = sizes.get(s, 0) + r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    total = share * sum(r["size"] for r in found)
    target = dict(zip(names, capped_targets([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], total, copies), strict=True))
    given = cheapest_flow([(frozenset(r["sources"]), r["size"]) for r in found], {s: round(t) for s, t in target.items()}, copies)
    plan = spark.createDataFrame(pa.table({
        "members": pa.array([r["members"] for r in found], pa.string()), "group_size": pa.array([r["size"] for r in found], pa.int64()),
        "source_size": pa.array([sum(sizes[s] for s in r["sources"]) for r in found], pa.int64()),
        "target": pa.array([sum(target[s] for s in r["sources"]) for r in found], pa.float64()), "given": pa.array(given, pa.int64())}))
    # running size of a group's documents in seeded order: over slots of the order first, then inside each slot
    slot = F.shiftrightunsigned("order", 52)
    slots = rows.groupBy("members", slot.alias("slot")).agg(F.sum("size").alias("slot_size"))
    slots = slots.withColumn("before", F.sum("slot_size").over(Window.partitionBy("members").orderBy("slot")) - F.col("slot_size")).drop("slot_size")
    inside = Window.partitionBy("members", "slot").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("slot", slot).withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(slots, ["members", "slot"]).join(plan, "members"))
    rest = F.col("given") % F.greatest("group_size", F.lit(1)) - F.col("before") - F.col("inside")
    taken = F.expr("given div greatest(group_size, 1)") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.withColumn("taken", taken.cast("long")).drop("members", "slot", "order", "inside", "before", "group_size", "given")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mixture takes of every document, with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    sized = docs.select(F.col("doc_id").alias("id"), F.array("source").alias("sources"), n_words(F.col("text")).alias("size"))
    return mix_sources(sized).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture itself: whole documents, each as often as comes nearest to the words that it gives.

    So a source misses its target by half of one document at most.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    sized = rows.select(F.col("_row").alias("id"), F.array("source").alias("sources"), n_words(F.col("text")).alias("size"))
    taken = mix_sources(sized).filter("taken > 0").select(F.col("id").alias("_row"), F.expr("int(round(taken / size))").alias("_copies")).filter("_copies > 0").distinct()
    return rows.join(taken, "_row").withColumn("copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns, "copy")
