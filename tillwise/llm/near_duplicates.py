"""Near-duplicate documents: MinHash candidates, exact confirmation, connected groups.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold.  The steps:

1. One-permutation MinHash: every shingle is hashed once, the hash picks a bin
   and the smallest hash of a bin is kept; empty bins copy a filled bin chosen
   by a fixed probing order (optimal densification).
2. Documents with equal sets form one class and go on as one row.
3. Bands of the signature are bucket keys.  A bucket is a star: its members are
   compared with one centre, never all with all.
4. Candidates are confirmed on the full sets.  Members of a bucket that are then
   still in different groups are compared by their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.llm.storage import WorkFolder
from tillwise.llm.text_arrays import Words, byte_class, mixed, pieces, utf8_bytes

WHITE_SPACE = ((0x09, 0x0D), (0x20, 0x20))
TOLERANCE = 1e-6


def _shingle_sets(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, joined, and their bounds."""
    data, bounds = utf8_bytes(batch.column("text"))
    found = Words(data, bounds, byte_class(outside=WHITE_SPACE))
    sets = []
    for start, end in zip(found.first, found.first[1:]):
        h = found.hashes[start:end]
        width = min(words, len(h))
        shingles = np.zeros(len(h) - width + 1 if width else 0, np.uint64)
        for i in range(width):
            shingles = mixed(shingles * np.uint64(3) + h[i:len(h) - width + 1 + i])
        sets.append(np.unique(shingles))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes)))


@lru_cache(maxsize=4)
def _probes(bins: int) -> np.ndarray:
    """For every bin, the order in which it looks for a filled bin."""
    rng = np.random.default_rng(bins)
    return np.argsort(rng.random((bins, bins)), axis=1).T


def _signatures(hashes: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash of each non-empty set, with every bin filled."""
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    slot = row * bins + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(slot), bool)  # hashes ascend within a set, so a bin's first one is its minimum
    first[1:] = slot[1:] != slot[:-1]
    values = np.zeros(len(sizes) * bins, np.uint64)
    filled = np.zeros(len(sizes) * bins, bool)
    values[slot[first]] = hashes[first]
    filled[slot[first]] = True
    source = values.copy()
    empty = np.flatnonzero(~filled & np.repeat(sizes > 0, bins))
    for probe in _probes(bins):
        if not len(empty):
            break
        other = empty // bins * bins + probe[empty % bins]
        hit = filled[other]
        values[empty[hit]] = source[other[hit]]
        empty = empty[~hit]
    return values.reshape(-1, bins)


def set_signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, size and 128-bit digest of the shingle set, and one bucket key per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            hashes, bounds = _shingle_sets(batch, words)
            sums = [np.concatenate(([0], np.cumsum(mixed(hashes ^ np.uint64(salt))))).astype(np.uint64)
                    for salt in (1, 2)]
            digest = [(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64) for total in sums]
            signature = _signatures(hashes, bounds, bands * rows).reshape(-1, bands, rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), signature.shape[:2])
            for i in range(rows):
                keys = mixed(keys * np.uint64(5) + signature[:, :, i])
            size = np.diff(bounds)
            offsets = np.arange(len(size) + 1, dtype=np.int32) * bands
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), *map(pa.array, digest),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest_a long, digest_b long, buckets array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and the distinct shingle hashes of each document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            hashes, bounds = _shingle_sets(batch, words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def near_duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8,
                          bands: int = 40, rows: int = 5) -> DataFrame:
    """Group documents whose word-shingle sets are similar, directly or through others.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text with fewer than ``words`` words has its whole word sequence as
    its only shingle; a null or blank text has none and is linked with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` of the group) and ``kept`` (true for that document).
    Repeated rows get equal results.  A row without a ``doc_id`` is in no group:
    its ``component_id`` is null and it is kept.  Other columns of ``docs`` are
    ignored.  With 40 bands of 5 bins, a pair at similarity 0.8 misses all
    common buckets with a probability of about 1e-7.
    """
    spark = docs.sparkSession
    work = WorkFolder(spark, "near-duplicates")
    signed = work.save(set_signatures(docs, words, bands, rows), "signed")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = work.save(
        usable.groupBy("digest_a", "digest_b")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("buckets").alias("buckets")),
        "classes")
    members = classes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    live = work.save(members.join(shared.select("bucket"), "bucket"), "live")
    sets = work.save(
        shingle_sets(docs.join(live.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), words)
        .dropDuplicates(["doc_id"]), "sets")
    groups = _link(live, sets, similarity, work)
    named = (classes.join(groups, "node", "left")
             .select("digest_a", "digest_b", F.coalesce("component", "node").alias("component_id")))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    result = (signed.drop("buckets").join(named, ["digest_a", "digest_b"], "left")
              .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce(alone, "component_id"))))
    return result.select("doc_id", "n_shingles", "component_id",
                         F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _link(live: DataFrame, sets: DataFrame, similarity: float, work: WorkFolder) -> DataFrame:
    """Components (``node``, ``component``) of the nodes that share buckets.

    First every bucket is a star: its members are compared with one centre.
    Members that are still in different groups then go through a search by rare
    shingles, which leaves out no similar pair.
    """
    centres = live.groupBy("bucket").agg(F.min(F.struct("node", "size")).alias("centre"))
    close = F.least("size", "centre.size") >= similarity * F.greatest("size", "centre.size") - TOLERANCE
    star = (live.join(centres, "bucket").where((F.col("node") != F.col("centre.node")) & close)
            .select(F.col("centre.node").alias("a"), F.col("node").alias("b"),
                    (F.col("size") + F.col("centre.size")).alias("total")).distinct())
    groups = connected_components(_confirmed(star, sets, similarity), work, "star")
    rest = work.save(_unsettled(live, groups, similarity), "unsettled")
    if rest.isEmpty():
        return groups
    pairs = _rare_pairs(rest, sets, similarity, work)
    component = rest.select("node", "component")
    links = (_confirmed(pairs, sets, similarity)
             .join(component.toDF("a", "group_a"), "a").join(component.toDF("b", "group_b"), "b"))
    merged = connected_components(links.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")), work, "rest")
    moves = merged.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return (groups.join(moves, "component", "full")
            .select(F.coalesce("node", "component").alias("node"), F.coalesce("into", "component").alias("component")))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar; ``total`` is the sum of their sizes."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
            .where(common >= similarity * (F.col("total") - common) - TOLERANCE).select("a", "b"))


def _unsettled(live: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Nodes that share a bucket with a node of another group and of a fitting size."""
    live = live.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = live.groupBy("bucket", "component").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    mixed = sizes.groupBy("bucket").agg(F.count(F.lit(1)).alias("groups"), F.min("least").alias("least"),
                                        F.max("most").alias("most")).where("groups > 1")
    fits = ((F.col("size") >= similarity * F.col("least") - TOLERANCE)
            & (F.col("most") >= similarity * F.col("size") - TOLERANCE))
    return live.join(mixed, "bucket").where(fits).select("node", "size", "component").distinct()


def _rare_pairs(nodes: DataFrame, sets: DataFrame, similarity: float, work: WorkFolder) -> DataFrame:
    """All pairs of different groups that can be similar by the places of a shingle they share.

    Each node's shingles are ordered from the rarest to the most common.  What
    two nodes share begins with some shingle; all that comes before it in either
    order is not shared.  So a similar pair has that shingle near the front of
    both, and nodes with many shingles of their own drop out at once.  In the
    list of a shingle, nodes of its largest group are not compared with each other.
    """
    held = (sets.join(nodes, F.col("doc_id") == F.col("node"))
            .select("node", F.explode("shingles").alias("shingle")))
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ordered = (held.join(shared, "shingle").groupBy("node")
               .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle")))["shingle"].alias("shingles")))
    own = F.col("size") - F.size("shingles")  # shingles that no other node has come first
    lists = work.save(
        ordered.join(nodes, "node")
        .select("node", "size", "component", own.alias("own"), F.posexplode("shingles").alias("place", "shingle"))
        .withColumn("left", F.col("size") - F.col("own") - F.col("place"))
        .where(F.col("left") >= similarity * F.col("size") - TOLERANCE).drop("own", "place"), "lists")
    largest = (lists.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("main"),
                                       F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").drop("groups"))
    lists = lists.join(largest, "shingle")
    a, b = lists.where("component <> main").alias("a"), lists.alias("b")
    total = F.col("a.size") + F.col("b.size")
    possible = ((F.col("a.component") != F.col("b.component"))
                & ((F.col("b.component") == F.col("b.main")) | (F.col("a.node") < F.col("b.node")))
                & (F.least("a.left", "b.left") * (1 + similarity) >= similarity * total - TOLERANCE))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & possible)
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), total.alias("total")).distinct())
