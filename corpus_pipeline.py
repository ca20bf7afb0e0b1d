"""Cleans a document corpus and packs it into training batches.

``STAGES`` lists the steps in order.  Each takes the documents that the one
before it kept and returns them in the same columns; the last one returns the
batches.  ``run`` writes every step's result to the shared scratch folder and
reads it again, so a lost executor costs one step at most.

Steps decide by ``doc_id``.  Documents without one cannot be told apart, so they
stay: none is dropped for what another holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.llm.contamination import find_contamination
from quadrant.llm.language import UNKNOWN, predict_language
from quadrant.llm.packing import pack_documents
from quadrant.llm.repeats import remove_repeats
from quadrant.llm.similar import similar_groups
from quadrant.runtime import read_table, scratch_path


def _among(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is in ``kept``, and those without an id."""
    none = docs.sparkSession.createDataFrame([(None,)], kept.select("doc_id").schema)
    ids = kept.select("doc_id").union(none).distinct().withColumnRenamed("doc_id", "_kept")
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents in which no language is recognised."""
    found = predict_language(docs, docs.select("doc_id", "lang")).where(F.col("lang_pred") != UNKNOWN)
    return _among(docs, found)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    groups = similar_groups(docs)
    return _among(docs, groups.where("doc_id = component_id"))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of 100 bytes that stand earlier in the corpus;
    documents of which nothing is left go."""
    kept = remove_repeats(docs, keep=["lang", "source"]).where("n_removed < n_bytes")
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    # A cut may fall inside a character, whose other bytes go too.
    text = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\\uFFFD", ""))
    return kept.select("doc_id", text.alias("text"), "lang", "source").withColumn("n_chars", F.char_length("text").cast("long"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that hold benchmark passages."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def in_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's batch and place in it."""
    return pack_documents(docs)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("packing", in_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs, path = read_table(spark, data_dir, "documents"), scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
