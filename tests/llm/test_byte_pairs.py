"""Encoding and decoding by byte pairs, compared with the tiktoken library."""

import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from caresight.llm.byte_pairs import RANK_FILE, BytePairs, Vocabulary, _encoded, token_digests
from caresight.llm.text_arrays import chunks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATH = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
# made up: endings, runs of white space, signs, wide characters and long pieces
ODD = ["", " ", "\n", "a", "'s", " 's", "it's we'll I'd 'tis ''s x'r 're", "'l", "don't'", "  two  spaces \n\n tabs\t\tend  ", "a b  c\x1c\x85d", "x" * 5000, "=" * 333 + "ab" * 900,
       "ñandú 12³½ ٣٤ 東京タワー 🧑‍🚀🚀 é", "<|endoftext|> \0\x01", "A" * 70 + "bcd" * 40 + "!?" * 60]


@pytest.fixture(scope="module")
def reference():
    with open(PATH, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, "rb") as file:
        return Vocabulary(file.read())


def encoded(vocabulary, texts):
    return pa.concat_arrays([_encoded(t, vocabulary) for t in chunks(pa.array(texts, pa.string()), 10_000)]).to_pylist()


def test_odd_texts(vocabulary, reference):
    got = encoded(vocabulary, ODD)
    assert got == [reference.encode_ordinary(t) for t in ODD]
    assert vocabulary.decode(pa.array(got, pa.list_(pa.int32()))).to_pylist() == [t.encode() for t in ODD]


def test_random_texts(vocabulary, reference):
    random.seed(5)
    alphabet = ["'", "s", "t", "l", "e", "r", "v", " ", " ", "\n", "\t", "1", "é", "ß", "-", ".", "世", " ", "the", "ing"]
    texts = ["".join(random.choices(alphabet, k=random.randrange(60))) for _ in range(4000)]
    letters = ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (31, 32, 33, 400, 3000)]
    assert encoded(vocabulary, texts + letters) == [reference.encode_ordinary(t) for t in texts + letters]


def test_forgetting_changes_nothing(vocabulary, reference, monkeypatch):
    monkeypatch.setattr("caresight.llm.byte_pairs.KNOWN_PIECES", 10)
    assert encoded(vocabulary, ["unrememberable pieces"] * 3) == [reference.encode_ordinary("unrememberable pieces")] * 3


def test_columns(spark):
    codec = BytePairs(spark, PATH)
    rows = spark.createDataFrame([(1, "some text", "a"), (1, "some text", "a"), (2, None, "b")], "id int, text string, ids string")
    out = rows.select("id", codec.encode("text").alias("found")).withColumn("back", codec.decode("found")).collect()
    assert sorted((r["id"], len(r["found"]), bytes(r["back"])) for r in out) == [(1, 2, b"some text")] * 2 + [(2, 0, b"")]
    assert rows.limit(0).select(codec.encode("text")).collect() == []


def test_digests_of_documents(spark, data_root, reference):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root}/documents.parquet").collect()}
    got = token_digests(spark, data_root).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = reference.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
