"""Packs documents into training batches of similar length with little padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def byte_tokens(text: Column) -> Column:
    """Tokens of a byte-level vocabulary: one per UTF-8 byte and an end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def rounded_length(length: Column) -> Column:
    """``length`` rounded up by less than a 32nd, so that any corpus has at most
    a few thousand different ones."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(length.cast("double"))) - 5, F.lit(0)))
    return (F.ceil(length / step) * step).cast("long")


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper bounds, of at most ``buckets`` buckets, that need the least
    padding when every document is filled up to its bucket's bound.

    ``lengths`` ascend; ``counts`` are the documents of each.  Dynamic
    programming over the last bucket's first length.
    """
    n = len(lengths)
    if not n:
        return []
    upto = np.r_[0.0, np.cumsum(counts)]
    cost = upto[1:] * lengths              # one bucket for the first i + 1 lengths
    cuts = []
    for _ in range(min(buckets, n) - 1):
        before = np.r_[0.0, cost]          # nothing may come before the last bucket
        options = before[:n, None] + (upto[1:] - upto[:n, None]) * lengths
        options[np.tril_indices(n, -1)] = np.inf
        cuts.append(options.argmin(axis=0))
        cost = options.min(axis=0)
    bounds, end = [], n - 1
    for cut in [*reversed(cuts), np.zeros(n, int)]:
        bounds.append(int(lengths[end]))
        end = int(cut[end]) - 1
        if end < 0:
            break
    return bounds[::-1]


def pack_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: Column | None = None, buckets: int = 16,
                   budget: int = 1 << 17, shard_rows: int = 50_000) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``padded`` (its
    bucket's length), ``batch`` and ``slot``, its place in the batch.

    A batch holds documents of one bucket, as many as fit ``budget`` tokens with
    padding; a longer document is a batch of its own.  ``length`` counts tokens
    (``byte_tokens`` of the text by default).  Within a bucket documents are
    dealt to shards of about ``shard_rows``, each with one unfilled batch at most.
    """
    n = (length if length is not None else byte_tokens(F.col(text))).alias("n_tokens")
    sizes = docs.select(F.col(doc_id), n, F.xxhash64(doc_id, text).alias("deal"))
    histogram = sizes.groupBy(rounded_length(F.col("n_tokens")).alias("length")).count().orderBy("length").toPandas()
    lengths, counts = histogram["length"].to_numpy(float), histogram["count"].to_numpy(float)
    bounds = bucket_bounds(lengths, counts, buckets)
    rows = np.diff(np.r_[0, np.searchsorted(lengths, bounds, "right")])
    held = np.add.reduceat(counts, np.r_[0, np.cumsum(rows)[:-1]].astype(int)) if bounds else []

    def by_bucket(values: list[int]) -> Column:
        chosen = F.lit(None).cast("long")
        for bound, value in reversed([*zip(bounds, values)]):
            chosen = F.when(F.col("n_tokens") <= bound, F.lit(value).cast("long")).otherwise(chosen)
        return chosen

    shards = [int(-(-h // shard_rows)) for h in held]
    placed = (sizes.withColumn("padded", by_bucket(bounds)).withColumn("shard", F.pmod("deal", by_bucket(shards)))
              .withColumn("rank", F.row_number().over(Window.partitionBy("padded", "shard").orderBy("deal", doc_id)) - 1))
    fit = F.greatest(F.expr(f"{budget} div padded"), F.lit(1))
    return placed.select(doc_id, "n_tokens", "padded",
                         F.concat_ws("-", "padded", "shard", F.floor(F.col("rank") / fit)).alias("batch"), (F.col("rank") % fit).alias("slot"))
