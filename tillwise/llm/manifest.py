"""A manifest of a dataset as a Merkle tree: one digest for the whole, a proof for every row.

Rows are the leaves.  The leaves of one source, in ascending ``doc_id`` order,
are hashed in runs of three until one digest is left, the source's subroot; the
subroots, in order of their source, are hashed likewise to the root.

The tree is stored as records that lead from a digest to the digests below it,
SEGMENT_LEVELS levels at a time.  To prove rows, Spark descends from the root:
the base-3 digits of a leaf's rank tell which child to follow in each run, and
the other children of the run are what the proof needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.ranking import with_positions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
SEGMENT_LEVELS = 6
SEGMENT = RUN ** SEGMENT_LEVELS


@dataclass
class Manifest:
    """``leaves`` has one row per dataset row.  ``source_records`` and ``root_records``
    hold the records of the sources' trees and of the tree above them, lowest first."""

    root: str | None
    leaves: DataFrame
    source_records: list[DataFrame]
    root_records: list[DataFrame]


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 of a row: each field as its UTF-8 length, a colon and its value, or ``-`` if null."""
    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _runs(digests: Column) -> Column:
    """The digests one level up."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / RUN).cast("int"))
    return F.transform(numbers, lambda i: _joined(F.slice(digests, i * RUN + 1, RUN)))


def _segments(nodes: DataFrame) -> DataFrame:
    """Hash ``nodes`` (``tree``, ``place``, ``digest``, and the tree's number of nodes ``n``) in segments.

    ``levels`` holds the digests of every level of a segment, its own digest last.
    A tree that fits into one segment ends where one digest is left.
    """
    segments = (nodes.groupBy("tree", F.floor(F.col("place") / SEGMENT).alias("place"))
                .agg(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("nodes"),
                     F.first("n").alias("n")))

    def add_level(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        ended = (F.col("n") <= SEGMENT) & (F.size(top) == 1)
        return F.when(ended, levels).otherwise(F.concat(levels, F.array(_runs(top))))

    levels = F.reduce(F.sequence(F.lit(1), F.lit(SEGMENT_LEVELS)), F.array("nodes"), add_level)
    return (segments.withColumn("levels", levels)
            .select("tree", "place", F.element_at(F.element_at("levels", -1), 1).alias("digest"),
                    F.ceil(F.col("n") / SEGMENT).alias("n"), "levels"))


def _store_tree(nodes: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Store segments over segments until every tree has one digest; returns those and the number of tables."""
    spark, height = nodes.sparkSession, 0
    while height == 0 or nodes.where("n > 1").head(1):
        _segments(nodes).write.parquet(f"{folder}-{height}")
        nodes = spark.read.parquet(f"{folder}-{height}").drop("levels")
        height += 1
    return nodes, height


def write_manifest(docs: DataFrame, folder: str, fields: Sequence[str] = FIELDS) -> Manifest:
    """Store the manifest of ``docs`` in ``folder`` and return it.

    Every row counts, repeated ones too; rows of one ``doc_id`` are ordered by
    their digests, and a null ``doc_id`` or ``source`` comes first.  An empty
    dataset has no root.  Columns outside ``fields`` do not matter, but
    ``doc_id`` and ``source`` must be there.
    """
    spark = docs.sparkSession
    docs.select("doc_id", "source", leaf_digest(fields).alias("leaf")).write.parquet(f"{folder}/digests")
    placed = with_positions(spark.read.parquet(f"{folder}/digests"), ["source", "doc_id", "leaf"])
    sources = placed.groupBy("source").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    sources = with_positions(sources, ["source"], "tree").withColumnRenamed("source", "name")
    (placed.join(sources, F.col("source").eqNullSafe(F.col("name")))
     .select("doc_id", "source", "leaf", "tree", (F.col("position") - F.col("first")).alias("place"), "n")
     .write.parquet(f"{folder}/leaves"))
    leaves = spark.read.parquet(f"{folder}/leaves")
    subroots, source_tables = _store_tree(leaves.select("tree", "place", F.col("leaf").alias("digest"), "n"),
                                          f"{folder}/source-records")
    top = subroots.select(F.lit(1).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), "digest",
                          F.lit(subroots.count()).alias("n"))
    root, root_tables = _store_tree(top, f"{folder}/root-records")
    (root.select(F.col("digest").alias("root"), F.lit(source_tables).alias("source_tables"),
                 F.lit(root_tables).alias("root_tables")).write.parquet(f"{folder}/root"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """A manifest that ``write_manifest`` stored."""
    stored = spark.read.parquet(f"{folder}/root").first()
    source_tables, root_tables = (stored.source_tables, stored.root_tables) if stored else (1, 1)

    def records(name: str, tables: int) -> list[DataFrame]:
        return [spark.read.parquet(f"{folder}/{name}-{i}").where(F.size("levels") > 1)
                .select("digest", "levels").dropDuplicates(["digest"]) for i in range(tables)]

    return Manifest(stored.root if stored else None, spark.read.parquet(f"{folder}/leaves"),
                    records("source-records", source_tables), records("root-records", root_tables))


def _steps(levels: Column, place: Column) -> Column:
    """The way down a segment to its node ``place``: at each level the digit and the children not taken."""
    below = F.slice(levels, 1, F.size(levels) - 1)

    def step(nodes: Column, height: Column) -> Column:
        number = F.floor(place / F.pow(F.lit(RUN), height))
        digit = (number % RUN).cast("int")
        run = F.slice(nodes, (number - digit + 1).cast("int"), RUN)
        return F.struct(digit.alias("digit"), F.filter(run, lambda _, i: i != digit).alias("others"))

    return F.reverse(F.transform(below, step))


def _below(frontier: DataFrame, records: DataFrame) -> DataFrame:
    """Add the digests below those of the frontier; a digest without a record is a finished tree of one node."""
    return frontier.join(records, "digest", "left").withColumn(
        "levels", F.coalesce("levels", F.array(F.array("digest"))))


def _descend(frontier: DataFrame, records: DataFrame) -> DataFrame:
    """Follow every child down one table of records."""
    return (_below(frontier, records)
            .select("*", F.posexplode(F.element_at("levels", 1)).alias("child", "below"))
            .select("tree", (F.col("place") * SEGMENT + F.col("child")).alias("place"), F.col("below").alias("digest"),
                    "subroot", F.concat("path", _steps(F.col("levels"), F.col("child"))).alias("path")))


def prove(requests: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to requested rows of ``manifest.leaves``.

    ``proof`` lists the steps from the leaf up to the root: the leaf's place in
    its run (``digit``) and the digests of the run's ``others``.
    """
    spark = requests.sparkSession
    frontier = spark.createDataFrame(
        [(1, 0, manifest.root, None, [])] if manifest.root else [],
        "tree long, place long, digest string, subroot string, path array<struct<digit int, others array<string>>>")
    for records in reversed(manifest.root_records):
        frontier = _descend(frontier, records)
    frontier = frontier.withColumns({"tree": F.col("place") + 1, "place": F.lit(0).cast("long"), "subroot": F.col("digest")})
    for records in reversed(manifest.source_records[1:]):
        frontier = _descend(frontier, records)
    lowest = _below(frontier, manifest.source_records[0]).select(
        "tree", F.col("place").alias("segment"), "subroot", "path", "levels")
    path = F.concat("path", _steps(F.col("levels"), F.col("place") % SEGMENT))
    return (requests.withColumn("segment", F.floor(F.col("place") / SEGMENT)).join(lowest, ["tree", "segment"])
            .select(*requests.columns, "subroot", F.lit(manifest.root).alias("root"), F.reverse(path).alias("proof")))


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to; null without a leaf."""
    def up(digest: Column, step: Column) -> Column:
        others = step["others"]
        return _joined(F.concat(F.slice(others, 1, step["digit"]), F.array(digest),
                                F.slice(others, step["digit"] + 1, RUN)))

    return F.reduce(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def verify_rows(received: DataFrame, manifest: Manifest, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Check a received copy of the dataset against its manifest.

    Returns every row of ``manifest.leaves`` with its ``proof``, the
    ``folded_root`` of the row received for it and ``verified`` (whether that is
    the root).  A row that did not arrive has a null ``folded_root`` and is not
    verified.  If several rows of one ``doc_id`` arrived, an unchanged one
    counts, else the one with the smallest digest.
    """
    digests = received.select(F.col("doc_id").alias("id"), leaf_digest(fields).alias("digest"))
    found = digests.groupBy("id").agg(F.min("digest").alias("changed"), F.count_distinct("digest").alias("versions"))
    several = (digests.join(found.where("versions > 1").select(F.col("id").alias("several")),
                            F.col("id").eqNullSafe(F.col("several")), "left_semi")
               .select(F.col("digest").alias("unchanged")).distinct())
    requests = (manifest.leaves.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left")
                .join(several, F.col("leaf") == F.col("unchanged"), "left")
                .select(*manifest.leaves.columns, F.coalesce("unchanged", "changed").alias("arrived")))
    folded = prove(requests, manifest).withColumn("folded_root", fold("arrived", "proof")).drop("arrived")
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
