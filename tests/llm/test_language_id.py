import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caresight.llm import text_arrays as ta
from caresight.llm.language_id import SEGMENT, PhraseCounter, document_languages, identify_language


def phrases(text: bytes, sample: bytes) -> int:
    """Greedy parse: a phrase grows while the sample contains it; a byte the sample lacks stands alone."""
    total = 0
    for at in range(0, len(text), SEGMENT):
        phrase, total = b"", total + 1
        for c in text[at:at + SEGMENT]:
            grown = phrase + bytes([c])
            if grown in sample:
                phrase = grown
            else:
                total += 1
                phrase = bytes([c]) if bytes([c]) in sample else b""
    return total


def test_phrase_counts_match_a_plain_parse():
    rng = random.Random(1)
    some = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    samples = {"x": some(300, "aabc "), "y": some(300, "abéd ")}
    texts = ["", "a", some(900, "abcdé "), some(40, "aabc "), "zzz", samples["x"]]
    counter = PhraseCounter(samples)
    got = np.concatenate([counter.counts(t) for t in ta.chunks(pa.array(texts))])
    for row, text in zip(got, texts, strict=True):
        assert row.tolist() == [phrases(text.encode(), samples[k].encode()) if text else 0 for k in ("x", "y")]


def test_odd_texts_and_other_columns(spark):
    labelled = spark.createDataFrame([("the cat and the dog were there with them", "en"), ("der hund und die katze sind nicht dort", "de"),
                                      (None, "fr"), ("ignored", None)], "text string, lang string")
    docs = spark.createDataFrame([(1, "The dog, the cat.", 9), (2, "DIE KATZE UND DER HUND", 9), (3, None, 9), (4, "12 + 3", None), (5, "", 9)],
                                 "doc_id long, text string, score long")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, labelled).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "und"] and got[3][1] == 0 and 0 < got[1][1] <= 1
    assert {r.lang_pred for r in identify_language(docs, labelled.limit(0)).collect()} == {"und"}
    assert identify_language(docs.limit(0), labelled).collect() == []


def test_accuracy_on_documents_not_learned_from(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = (document_languages(spark, root).filter("held_out").join(truth, "doc_id")
             .agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0])
    assert right == pytest.approx(1, abs=0.03)
