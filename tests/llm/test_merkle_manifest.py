"""The manifest compared with a plain one that keeps each source in memory."""

import zlib
from hashlib import sha256

import pytest

from caresight.llm.merkle_manifest import Block, folded, manifest, tampered_documents


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and the list of siblings of every leaf."""
    beside, owner, row = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(row) > 1:
        for leaf, at in enumerate(owner):
            beside[leaf] += [row[k] for k in range(at // 3 * 3, min(at // 3 * 3 + 3, len(row))) if k != at]
        row = [h(*row[k:k + 3]) for k in range(0, len(row), 3)]
        owner = [at // 3 for at in owner]
    return row[0], beside


def plain_manifest(rows):
    """(id, source, leaf) -> (leaf, subroot, root, proof) in the order of source, id and leaf."""
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2]))
    sources = list(dict.fromkeys(r[1] for r in order))
    trees = {s: plain_tree([r[2] for r in order if r[1] == s]) for s in sources}
    root, above = plain_tree([trees[s][0] for s in sources])
    out = []
    for s, upper in zip(sources, above):
        subroot, beside = trees[s]
        out += [(r[0], r[2], subroot, root, "".join(b + upper)) for r, b in zip((r for r in order if r[1] == s), beside)]
    return out


def test_versions_share_nodes():
    block = Block([h(str(k)) for k in range(7)], 2)
    before, size = block.root, len(block.digests)
    root = block.version(4, "new")
    assert len(block.digests) == size + 3 and block.root == before
    assert set(block.children[root]) & set(block.children[before]) == {block.children[before][k] for k in (0, 2)}
    assert block.digests[root] == folded("new", block.path(4)) != block.digests[before]


@pytest.mark.parametrize("levels", [1, 7])
def test_sources_of_all_sizes(spark, levels):
    # made up: sources of 1 to 30 rows, a null source, a null id and equal rows
    sizes = {"a": 1, "b": 3, "ñ": 4, "c": 30, None: 10, "": 9}
    rows = [(k, s, h(str(s), str(k))) for s, n in sizes.items() for k in range(n)] + [(None, "b", h("x")), (5, "c", h("c", "5")), (5, "c", h("other"))]
    df = spark.createDataFrame([(*r, None if r[0] != 2 else h("changed", r[2])) for r in rows], "id long, source string, leaf string, changed string")
    got = manifest(df, levels).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, plain_manifest(rows)))
    assert all((r["folded_root"] == r["root"]) == (r["id"] != 2) for r in got)


def test_no_rows(spark):
    assert manifest(spark.createDataFrame([], "id long, source string, leaf string, changed string")).collect() == []


def test_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/documents.parquet").collect()
    leaf = lambda r, text: h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r["doc_id"], r["source"], r["lang"], r["n_chars"], text)])
    want = {r[0]: r for r in plain_manifest([(r["doc_id"], r["source"], leaf(r, r["text"])) for r in docs])}
    texts = {r["doc_id"]: r["text"] or "" for r in docs}
    got = tampered_documents(spark, data_root).collect()
    assert len(got) == len(docs)
    for r in got:
        assert (r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == (*want[r["doc_id"]][:4], h(want[r["doc_id"]][4]))
        tampered = zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0 and "\n" in texts[r["doc_id"]]
        assert r["verified"] == (not tampered)
