"""Joins documents whose sets of word shingles are similar, and numbers the
groups that the links form.

Two sets link when their Jaccard similarity is at least 0.8.  The join is
size-aware.  Light sets are met by enumerating subsets of the size that any
link of theirs must share.  Heavy sets are met in inverted lists: a set lists
a quarter of its shingles, of which linked sets share at least a twentieth of
their size, so shingles that no other set lists rule most sets out, and one of
the rarest others must be common.  A count sketch of the whole corpus puts very
frequent shingles last, so that passages which many documents share meet in no
list.  Lists are not paired out: each round compares their members with one
leader and joins those that link.  Only members of lists that still hold several
groups are held against each other, by bit signatures that bound the overlap.

Sets are named by a 64-bit hash, so that copies are one set.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrant.llm.words import SPACED, Piece, Rolling, mix, pieces, shingles
from quadrant.runtime import ensure_checkpoint_dir, scratch_path


def listed(n):
    """How many shingles a set of ``n`` puts into inverted lists."""
    return n // 4 + 1


def subset_sizes(n: int) -> list[tuple[int, int]]:
    """(m, k): a set of ``n`` shares at least ``k`` shingles with a linked one
    of ``m`` that is no smaller."""
    return [(m, -(-4 * m // 5)) for m in range(n, 5 * n // 4 + 1)]


def light_limit(list_cost: float = 3.0) -> int:
    """The largest set whose subsets cost less than its places in the lists.
    A listed shingle is moved about ``list_cost`` times, a subset once."""
    n = 1
    while sum(comb(n + 1, k) for _, k in subset_sizes(n + 1)) <= list_cost * listed(n + 1):
        n += 1
    return n


def _sets(piece: Piece, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes ordered by document and hash, their documents,
    and each document's set size and name."""
    piece = piece.lower()
    start, end, first = piece.spans(SPACED)
    hashes, doc = shingles(Rolling(piece.data)(start, end), first, width)
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    hashes, doc = hashes[new], doc[new]
    size = np.bincount(doc, minlength=piece.n)
    total = np.r_[np.uint64(0), np.cumsum(mix(hashes))]
    upto = np.cumsum(size)
    return hashes, doc, size, mix(total[upto] - total[upto - size] + size.astype(np.uint64)).view(np.int64)


#: Counters of the shingle sketch and words of a signature, whatever the data.
COUNTERS, SIGNATURE = 1 << 20, 8

_SKETCH = "counts binary"
_SIGNS = [f"s{i}" for i in range(SIGNATURE)]


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % COUNTERS


def _names(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each document's set, and at the end a row with the task's sketch."""
    counts, kind = np.zeros(COUNTERS, np.int64), pa.int64()
    names = ["doc", "n", "node", *_SIGNS, "counts"]
    for batch in batches:
        kind = batch.column("doc").type
        for piece in pieces(batch.column("text")):
            hashes, doc, size, name = _sets(piece, width)
            counts += np.bincount(_counter(hashes), minlength=COUNTERS)
            bits = 64 * SIGNATURE
            odd = np.bincount(doc * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=piece.n * bits).astype(np.uint8) & 1
            signs = np.packbits(odd.reshape(piece.n, bits), axis=1).view(np.int64)
            yield pa.record_batch([batch.column("doc").slice(piece.rows.start, piece.n), size, name, *signs.T.copy(),
                                   pa.nulls(piece.n, pa.binary())], names=names)
    if counts.any():
        none = [pa.nulls(1, pa.int64())] * (2 + SIGNATURE)
        yield pa.record_batch([pa.nulls(1, kind), *none, pa.array([zlib.compress(counts, 1)])], names=names)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(np.frombuffer(zlib.decompress(x.as_py()), np.int64) for b in batches for x in b.column("counts"))
    if not isinstance(total, int):
        yield pa.record_batch([pa.array([zlib.compress(total, 1)])], names=["counts"])


def frequency_classes(sketches: DataFrame) -> bytes:
    """For every counter how often its shingles occur: 0 up to eight times the
    mean, then one more for each doubling; compressed."""
    parts = [zlib.decompress(r["counts"]) for r in sketches.repartition(16).mapInArrow(_added, _SKETCH).toLocalIterator()]
    total = sum((np.frombuffer(x, np.int64) for x in parts), np.zeros(COUNTERS, np.int64))
    usual = 8 * total.mean() + 8
    return zlib.compress(np.ceil(np.log2(np.maximum(total / usual, 1))).astype(np.uint8), 1)


def _lists(batches: Iterator[pa.RecordBatch], width: int, light: int, classes: bytes) -> Iterator[pa.RecordBatch]:
    """What a set is looked up by: ``token``, ``node``, ``n``, negative for subsets."""
    frequency = np.frombuffer(zlib.decompress(classes), np.uint8)
    for batch in batches:
        for piece in pieces(batch.column("text")):
            hashes, doc, size, name = _sets(piece, width)
            once = np.zeros(piece.n, bool)
            once[np.unique(name, return_index=True)[1]] = True
            first = np.cumsum(size) - size
            # Sets next to the limit may link with heavy ones.
            heavy = once & (5 * size >= 4 * (light + 1))
            by = np.lexsort((frequency[_counter(hashes)], doc))  # stable: then by hash
            place = np.arange(len(doc)) - first[doc]
            chosen = heavy[doc] & (place < listed(size[doc]))
            token, of, n = [hashes[by[chosen]].view(np.int64)], [doc[chosen]], [size[doc[chosen]]]
            for d in np.flatnonzero(once & (size > 0) & (size <= light)):
                own = hashes[first[d]:first[d] + size[d]]
                keys = [np.uint64(m) + np.add.reduce(mix(np.array(part))) for m, k in subset_sizes(int(size[d])) for part in combinations(own, k)]
                token.append(mix(np.array(keys, np.uint64)).view(np.int64))
                of.append(np.full(len(keys), d))
                n.append(np.full(len(keys), -size[d]))
            yield pa.record_batch([np.concatenate(token), name[np.concatenate(of)], np.concatenate(n)], names=["token", "node", "n"])


def _linked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The pairs of texts whose shingle sets link."""
    def coded(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, row, size, _ = _sets(piece, width)
        return mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), row, size

    for batch in batches:
        for piece in pieces(batch.column("text_a")):
            own, row, size = coded(piece)
            other, _, other_size = coded(next(pieces(batch.column("text_b").slice(piece.rows.start, piece.n), 1 << 62)))
            common = np.bincount(row[np.isin(own, other)], minlength=piece.n)
            link = pa.array(100 * common >= 80 * (size + other_size - common))
            rows = batch.slice(piece.rows.start, piece.n).filter(link)
            yield pa.record_batch([rows.column("a"), rows.column("b")], names=["a", "b"])


#: Links that one task follows.  Small graphs take several rounds too, in which
#: empty partitions would cost more than the links.
LINKS_PER_TASK = 500_000


def components(links: DataFrame, *, most_rounds: int = 50) -> DataFrame:
    """``node`` and ``root``, the least node that links (``a``, ``b``) lead to,
    for every node that has one; by alternating stars."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    tasks = 1 + edges.count() // LINKS_PER_TASK
    edges, before = edges.coalesce(tasks), None
    for _ in range(most_rounds):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(tasks)
        edges = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .coalesce(tasks).distinct().coalesce(tasks))
        least = edges.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks)
        edges = (edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).coalesce(tasks).distinct().coalesce(tasks).checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components are not settled after {most_rounds} rounds")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def similar_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                   leader_rounds: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct runs of
    ``width`` words) and ``component_id``, the smallest id that links lead to.

    A text of fewer words is one shingle.  Texts without words link with
    nothing, so their component is their own id.  So do texts that only rows
    without an id hold.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "similar")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    signs = "".join(f", {s} long" for s in _SIGNS)
    named = kept(texts.mapInArrow(lambda b: _names(b, width), f"doc {kind}, n long, node long{signs}, {_SKETCH}"), "sets")
    sets = named.where("counts is null").select("doc", "n", "node")
    classes = frequency_classes(named.where("counts is not null").select("counts"))

    light = light_limit()
    by_token, by_node = Window.partitionBy("token"), Window.partitionBy("node")
    lists = (texts.select("text").mapInArrow(lambda b: _lists(b, width, light, classes), "token long, node long, n long")
             .repartition("token").withColumn("rarity", F.count("*").over(by_token)).where("rarity > 1")
             .dropDuplicates(["token", "node"]))
    # A heavy set of n needs n/20 common shingles among those it lists.
    spare = F.expr("shared - (n + 19) div 20 + 1")
    heavy = (lists.where("n > 0").withColumn("shared", F.count("*").over(by_node))
             .withColumn("place", F.row_number().over(by_node.orderBy("rarity", "token"))).where(F.col("place") <= spare))
    index = kept(heavy.select("token", "node", "n")
                 .union(lists.where("n < 0").select("token", "node", -F.col("n"))), "index")

    first = sets.where("n > 0").groupBy("node").agg(F.min("doc").alias("doc"))
    involved = kept(texts.join(first.join(index.select("node").distinct(), "node"), "doc")
                    .dropDuplicates(["node"]).select("node", "text"), "texts")
    fits = (5 * F.col("n") >= 4 * F.col("m")) & (5 * F.col("m") >= 4 * F.col("n"))
    compared = links = spark.createDataFrame([], "a long, b long")
    groups = spark.createDataFrame([], "node long, root long")

    def compare(pairs: DataFrame, name: str) -> None:
        nonlocal compared, links, groups
        fresh = kept(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                     .join(compared, ["a", "b"], "left_anti"), f"pairs-{name}")
        if fresh.isEmpty():
            return
        compared = compared.union(fresh)
        side = lambda c: involved.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"))
        found = kept(fresh.join(side("a"), "a").join(side("b"), "b").mapInArrow(lambda b: _linked(b, width), "a long, b long"),
                     f"links-{name}")
        if not found.isEmpty():
            links = links.union(found)
            groups = components(links)

    for i in range(leader_rounds + 1):
        grouped = (index.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
                   .withColumn("several", F.min("root").over(by_token) != F.max("root").over(by_token)).where("several"))
        if i < leader_rounds:
            leader = F.first(F.struct("node", "n", "root")).over(by_token.orderBy(F.xxhash64("node", F.lit(i))))
            pairs = (grouped.withColumn("leader", leader).withColumn("m", F.col("leader.n"))
                     .where((F.col("leader.root") != F.col("root")) & fits).select(F.col("leader.node").alias("a"), F.col("node").alias("b")))
        else:
            signed = grouped.join(named.where("n > 0").dropDuplicates(["node"]).select("node", *_SIGNS), "node")
            other = signed.select("token", F.col("node").alias("b"), F.col("n").alias("m"), F.col("root").alias("other"),
                                  *[F.col(s).alias(f"t{s}") for s in _SIGNS])
            differ = sum((F.bit_count(F.col(s).bitwiseXOR(F.col(f"t{s}"))) for s in _SIGNS), F.lit(0))
            may_link = 9 * differ <= F.col("n") + F.col("m")  # linked sets differ in a ninth of their sizes at most
            pairs = (signed.withColumnRenamed("node", "a").join(other, "token")
                     .where((F.col("a") < F.col("b")) & (F.col("root") != F.col("other")) & fits & may_link).select("a", "b"))
        compare(pairs, str(i))

    grouped = sets.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.where("n > 0").groupBy("root").agg(F.min("doc").alias("least"))
    return (grouped.join(least, "root", "left")
            .select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc")).alias("component_id")))
