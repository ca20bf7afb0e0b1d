"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold from 0 to ``folds`` - 1, by the checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, *, key: str, text: str, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of up to ``most`` labelled documents, the ones
    whose ids have the least hashes."""
    chosen = (labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("label"))
              .orderBy(F.xxhash64(key), key).limit(most))
    return docs.select(key, F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), key).select("text", "label")
