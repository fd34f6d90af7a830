"""A manifest of a dataset as a hash tree, with a version of the tree for every changed row.

Each source has a tree over its rows, and the roots of the sources make one more tree.  Three neighbours share a parent.
Trees are built in aligned blocks of a few levels: a task builds one block, and the roots of the blocks are the leaves
of the next round, so no task ever holds a whole source.

Blocks are persistent: a changed row makes a new version of its block that shares every node but the changed leaf and the
nodes above it.  The version then goes on above its block, whose surroundings further up are handed down to it.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from caresight.llm.storage import saved
from caresight.operators.windows import global_row_number
from caresight.sources.tables import read_table

FANOUT = 3
#: For each level from a node to the root, the digests on the left and on the right among the children of one parent.
PATH = "array<struct<left: string, right: string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Block:
    """A tree over some digests.  Nodes are only ever added, so every version of the tree stays readable."""

    def __init__(self, leaves: list[str], levels: int):
        self.digests = list(leaves)
        self.children: list[tuple[int, ...]] = [()] * len(leaves)
        self.levels = levels
        row = range(len(leaves))
        for _ in range(levels):
            row = [self.add(tuple(row[k:k + FANOUT])) for k in range(0, len(row), FANOUT)]
        (self.root,) = row

    def add(self, children: tuple[int, ...]) -> int:
        self.digests.append(digest("".join(self.digests[c] for c in children)))
        self.children.append(children)
        return len(self.digests) - 1

    def way(self, leaf: int) -> list[tuple[int, int]]:
        """The nodes from the root down to the parent of a leaf, each with the place of the child to follow."""
        node, out = self.root, []
        for level in reversed(range(self.levels)):
            place = leaf // FANOUT ** level % FANOUT
            out.append((node, place))
            node = self.children[node][place]
        return out

    def path(self, leaf: int) -> list[dict[str, str]]:
        """The surroundings of a leaf, from the bottom up."""
        around = []
        for node, place in reversed(self.way(leaf)):
            digests = [self.digests[c] for c in self.children[node]]
            around.append({"left": "".join(digests[:place]), "right": "".join(digests[place + 1:])})
        return around

    def version(self, leaf: int, new: str) -> int:
        """The root of a version in which the leaf has another digest."""
        self.digests.append(new)
        self.children.append(())
        at = len(self.digests) - 1
        for node, place in reversed(self.way(leaf)):
            children = self.children[node]
            at = self.add((*children[:place], at, *children[place + 1:]))
        return at


def levels_of(size: int, most: int) -> int:
    """Levels of each block in a tree of ``size`` leaves: all of them, unless the tree fits into one block."""
    return next((k for k in range(most) if FANOUT ** k >= size), most)


def folded(new: str, path: list[dict[str, str]]) -> str:
    """The root above a node that has this digest."""
    for around in path:
        new = digest(around["left"] + new + around["right"])
    return new


def _block(rows: pa.Table, levels: int) -> tuple[dict, Block]:
    columns = rows.sort_by("n").to_pydict()
    return columns, Block(columns["digest"], levels_of(columns["size"][0], levels))


def _by_block(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("tree", F.expr(f"n div {FANOUT ** levels}"))


def _above(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of all blocks, as leaves of the next round."""

    def root(rows: pa.Table) -> pa.Table:
        columns, block = _block(rows, levels)
        width = FANOUT ** levels
        return pa.table({"tree": columns["tree"][:1], "n": [columns["n"][0] // width], "size": [-(-columns["size"][0] // width)],
                         "digest": [block.digests[block.root]]})

    return _by_block(nodes, levels).applyInArrow(root, "tree long, n long, size long, digest string")


def _with_paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Adds to every node its path to the root; ``above`` has the paths of the blocks' roots."""

    def paths(rows: pa.Table, upper: pa.Table) -> pa.Table:
        columns, block = _block(rows, levels)
        rest = upper["path"].to_pylist()[0]
        columns["path"] = [block.path(k) + rest for k in range(len(rows))]
        return pa.table({c: columns[c] for c in ("tree", "n", "path")}, schema=pa.schema([("tree", pa.int64()), ("n", pa.int64()), ("path", upper.schema.field("path").type)]))

    return _by_block(nodes, levels).cogroup(above.groupBy("tree", "n")).applyInArrow(paths, f"tree long, n long, path {PATH}")


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of the blocks of these, and so on until each tree has one root."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("size")).first()[0] or 1) > 1:
        rounds.append(saved(_above(rounds[-1], levels), "manifest-roots"))
    return rounds


def manifest(rows: DataFrame, levels: int = 7) -> DataFrame:
    """Places every row in the tree and tells which root follows from its changed state.

    ``rows`` has ``id``, ``source``, ``leaf`` (its digest) and ``changed`` (the digest of its changed state, or null where
    it is unchanged).  Within a source, rows stand in the order of id and leaf, nulls first; sources are ordered by name,
    null first.  Equal rows are leaves of their own.  Returns ``id``, ``leaf``, ``subroot`` (of its source), ``root``,
    ``proof`` (all digests beside the way up) and ``folded_root``.  No rows give no rows.  Blocks have 3**levels leaves.
    """
    order = [F.asc_nulls_first(c) for c in ("source", "id", "leaf")]
    placed = global_row_number(rows.select("id", "source", "leaf", "changed"), order)
    trees = placed.groupBy("source").agg(F.min("row_no").alias("tree"), F.count("*").alias("size")).withColumnRenamed("source", "name")
    leaves = saved(placed.join(trees, F.expr("source <=> name")).select(
        "id", "tree", (F.col("row_no") - F.col("tree")).alias("n"), "size", F.col("leaf").alias("digest"), "changed"), "manifest-leaves")

    rounds = _rounds(leaves.select("tree", "n", "size", "digest"), levels)
    sources = global_row_number(rounds[-1].select("tree", "digest"), [F.asc("tree")])
    tops = _rounds(sources.select(F.lit(0).cast("long").alias("tree"), (F.col("row_no") - 1).alias("n"),
                                  F.lit(sources.count()).cast("long").alias("size"), "digest"), levels)
    top = tops[-1].first()
    paths = tops[-1].select("tree", "n", F.expr(f"cast(array() as {PATH})").alias("path"))
    for nodes in reversed(tops[:-1]):
        paths = _with_paths(nodes, paths, levels)
    # a source's root is the only leaf of its last round
    paths = paths.join(sources.select((F.col("row_no") - 1).alias("n"), F.col("tree").alias("source_tree")), "n").select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("n"), "path")
    for nodes in reversed(rounds[1:-1]):
        paths = _with_paths(nodes, paths, levels)
    paths = saved(paths.join(sources.select("tree", F.col("digest").alias("subroot")), "tree"), "manifest-paths")

    def versions(mine: pa.Table, upper: pa.Table) -> pa.Table:
        columns, block = _block(mine, levels)
        rest, subroot = upper["path"].to_pylist()[0], upper["subroot"].to_pylist()[0]
        proofs, roots = [], []
        for k, (old, new) in enumerate(zip(columns["digest"], columns["changed"])):
            proofs.append("".join(around["left"] + around["right"] for around in block.path(k) + rest))
            roots.append(folded(block.digests[block.version(k, new or old)], rest))
        return pa.table({"id": pa.array(columns["id"], mine.schema.field("id").type), "leaf": columns["digest"],
                         "subroot": [subroot] * len(mine), "proof": proofs, "folded_root": roots})

    found = (_by_block(leaves, levels).cogroup(paths.groupBy("tree", "n"))
             .applyInArrow(versions, f"id {rows.schema['id'].dataType.simpleString()}, leaf string, subroot string, proof string, folded_root string"))
    return found.select("id", "leaf", "subroot", F.lit(top and top["digest"]).cast("string").alias("root"), "proof", "folded_root")


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its number of bytes, a colon and the value, or ``-`` where it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def tampered_documents(spark: SparkSession, root: str) -> DataFrame:
    """Check the documents against their manifest after some of them lost their line breaks."""
    docs = read_table(spark, root, "documents")
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    rows = docs.select(F.col("doc_id").alias("id"), "source", row_digest(*rest, F.col("text")).alias("leaf"),
                       F.when(tampered, row_digest(*rest, F.replace("text", F.lit("\n"), F.lit("")))).alias("changed"))
    found = manifest(rows)
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
