"""Prepare a training corpus: five stages, each of which works on what the one before it kept.

``run(spark, sf_dir)`` reads the table documents and returns the finished mixture.  Every stage takes
(spark, docs, sf_dir) and returns documents; between stages they are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm.decontamination import contamination
from caresight.llm.jaccard_join import near_duplicates
from caresight.llm.language_id import UNKNOWN, held_out, identify_language
from caresight.llm.personal_data import without_personal_data
from caresight.llm.source_mixing import mixed_documents
from caresight.llm.storage import saved
from caresight.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language; the others have no letter in them."""
    found = identify_language(docs, docs.filter(~held_out("doc_id")).select("text", "lang"))
    return found.filter(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    groups = near_duplicates(docs.select("doc_id", "text"))
    return docs.join(groups.filter("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = contamination(docs.withColumnRenamed("doc_id", "id"), read_table(spark, sf_dir, "benchmark"))
    return found.filter("n_hit = 0").withColumnRenamed("id", "doc_id").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return without_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture: documents as often as their source's target asks for."""
    return mixed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_texts),
    ("personal data", replace_personal_data),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
