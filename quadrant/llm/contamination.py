"""Finds benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A document that
contains a window contains all of its shingles, so one necessary shingle is
enough to look a window up: the rarest one in the corpus.  Matches of that
shingle are bounded by position and length and then verified word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.llm.columns import plain_words

#: Words in a shingle; shorter windows are looked up by all their words.
SHINGLE = 3

#: Key of the row that every document gets, whether it matches or not.
_EVERY_DOCUMENT = 0


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct windows of the items, each with the sorted ids of its items.

    An item of fewer than ``window`` words is one window, an item without
    words has none.
    """
    words = items.select(F.col(item_id).cast("string").alias("item"), plain_words(F.col(text)).alias("words"))
    n = F.size("words")
    return (words.where(n > 0)
            .select("item", "words", F.explode(F.sequence(F.lit(0), F.greatest(n - window, F.lit(0)))).alias("at"))
            .groupBy(F.slice("words", F.col("at") + 1, F.lit(window)).alias("window"))
            .agg(F.array_sort(F.collect_set("item")).alias("items")))


def _shingle(words: Column, at: Column, width: Column | None = None) -> Column:
    """Hash of the shingle that starts at ``at``, of ``width`` words if given."""
    parts = [F.get(words, at + i) for i in range(SHINGLE)]
    if width is not None:
        parts = [F.when(width > i, part) for i, part in enumerate(parts)]
    return F.xxhash64(*parts)


def _probe(docs: DataFrame, lookup: DataFrame, widths: list[int]) -> DataFrame:
    """Documents' shingles joined with a broadcast ``lookup`` on ``token``."""
    n = F.size("words")
    at = docs.withColumn("at", F.explode(F.sequence(F.lit(0), n)))
    tokens = [F.when(F.col("at") + w <= n, _shingle(F.col("words"), F.col("at"), F.lit(w))) for w in widths]
    token = F.when(F.col("at") == n, F.lit(_EVERY_DOCUMENT).cast("long"))
    if len(widths) == 1:
        at = at.withColumn("token", token.otherwise(tokens[0]))
    else:
        at = at.withColumn("token", F.explode(F.when(F.col("at") == n, F.array(F.lit(_EVERY_DOCUMENT).cast("long")))
                                              .otherwise(F.array(*tokens))))
    return at.join(F.broadcast(lookup), "token")


def find_contamination(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 13,
                       percent: int = 5, block: int = 100_000) -> DataFrame:
    """One row per document: its words, the words inside benchmark windows and
    the items they belong to.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted ids as
    strings), ``contaminated`` (a hit, and at least ``percent`` of the words).
    Repeated rows of one document give one row.  Items without an id count as
    hits but are not listed.  Without items, nothing is hit.

    The windows are broadcast in blocks of at most ``block`` rows, so a larger
    benchmark takes more passes over the documents, not more memory.
    """
    spark = docs.sparkSession
    windows = item_windows(items, item_id, item_text, window)
    size = F.size("window")
    width = F.least(size, F.lit(SHINGLE))
    offsets = (windows.withColumn("width", width)
               .select("*", F.explode(F.sequence(F.lit(0), size - width)).alias("offset"))
               .withColumn("token", _shingle(F.col("window"), F.col("offset"), F.col("width"))))
    shape = windows.agg(F.count("*").alias("n"), F.collect_set(width).alias("widths")).first()
    widths, blocks = sorted(shape["widths"]) or [SHINGLE], 1 + shape["n"] // block

    def part(lookup: DataFrame, b: int) -> DataFrame:
        return lookup.where(F.pmod("token", F.lit(blocks)) == b) if blocks > 1 else lookup

    texts = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("copy"), plain_words(F.col(text)).alias("words"))
    shingles = offsets.select("token").distinct()
    counted = reduce(DataFrame.unionByName, [
        _probe(texts, part(shingles, b), widths).groupBy("token").count() for b in range(blocks)])
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "token")).alias("rarest")
    prefixes = (offsets.join(counted, "token", "left").groupBy("window", "items").agg(rarest)
                .select("rarest.token", "rarest.offset", "window", "items"))
    every = spark.range(1).select(F.lit(_EVERY_DOCUMENT).cast("long").alias("token"), F.lit(0).alias("offset"),
                                  F.lit(None).cast("array<string>").alias("window"),
                                  F.lit(None).cast("array<string>").alias("items"))

    start = F.col("at") - F.col("offset")
    end = start + size
    whole = (start >= 0) & (end <= F.size("words")) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, size) == F.col("window"))
    found = reduce(DataFrame.unionByName, [
        _probe(texts, part(prefixes, b).unionByName(every), widths)
        .where(F.col("window").isNull() | whole)
        .select("doc", "copy", F.size("words").cast("long").alias("n_words"),
                F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), end.alias("end"))).alias("span"), "items")
        for b in range(blocks)])

    def cover(state: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], state["upto"]), F.lit(0))
        return F.struct((state["hit"] + fresh).alias("hit"), F.greatest(state["upto"], span["end"]).alias("upto"))

    hit = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")), cover)["hit"].cast("long")
    return (found.groupBy("doc", "copy")
            .agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
            .select(F.col("doc").alias(doc_id), "n_words", hit.alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))
