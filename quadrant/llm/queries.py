"""The text operators applied to a folder of corpus tables.

Each function takes ``(spark, data_dir)`` and reads ``documents``, ``pages``,
``benchmark`` or ``labels`` from it.  Results carry ids and digests instead of
texts, so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.llm.alignment import align_tokens, read_pieces, score_links
from quadrant.llm.bytepairs import decode_tokens, encode_texts, read_vocabulary
from quadrant.llm.contamination import find_contamination
from quadrant.llm.language import predict_language
from quadrant.llm.licenses import scan_licenses
from quadrant.llm.linkgraph import judge_urls
from quadrant.llm.maintext import extract_text
from quadrant.llm.packing import pack_documents
from quadrant.llm.quality import judge_quality
from quadrant.llm.repeats import remove_repeats
from quadrant.llm.runs import collapse_runs
from quadrant.llm.samples import fold
from quadrant.llm.similar import similar_groups
from quadrant.llm.toxicity import tag_toxicity
from quadrant.runtime import read_table

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document are passages of 13 words from the benchmark."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, by rules for their urls and trust in their hosts."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that an
    earlier place has too."""
    return (remove_repeats(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = tag_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size("spans").alias("n_spans"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; a third of the known ones is held out."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    found = predict_language(docs, docs.where(~held_out).select("doc_id", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training batch of each document, by length in byte-level tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough, and the counts behind that."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents name or quote."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, keep=["url"]).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The byte-level tokens of each document, and what they decode to."""
    vocabulary = read_vocabulary()
    coded = decode_tokens(encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how well
    the matches agree with the whole corpus."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(), read_pieces())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return (score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def loop_summary(docs: DataFrame) -> DataFrame:
    """The longest stretch of each document that repeats itself, and digests of
    all such stretches and of the text without the repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
