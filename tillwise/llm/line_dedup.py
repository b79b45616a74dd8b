"""Removal of lines that several documents share, with DataFrame operations only."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import WorkFolder

WHITE_SPACE = "\t\n\x0b\x0c\r "


def line_key(line: Column) -> Column:
    """What makes two lines equal: outer white space and the case of A-Z don't count."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _hashes(line: Column) -> Column:
    """128 bits that stand for a line's key."""
    key = line_key(line)
    return F.struct(F.xxhash64(F.lit(1), key).alias("h1"), F.xxhash64(F.lit(2), key).alias("h2"))


def drop_repeated_lines(docs: DataFrame, min_length: int = 10, min_documents: int = 2,
                        carry: Sequence[str] = ()) -> DataFrame:
    """Drop lines that at least ``min_documents`` documents hold, except in the first of them.

    Lines end at ``\\n``; a null or empty text is one empty line.  Lines whose
    key is shorter than ``min_length`` characters always stay.  The document
    that keeps a line is the one with the smallest ``doc_id``, and it keeps every
    occurrence.

    Returns one row per input row: ``doc_id``, ``text`` (the lines that stay, in
    order), ``n_lines`` (before dropping) and ``n_dropped``.  Repeated rows get
    equal results.  A row without a ``doc_id`` stays whole and counts for no
    line.  Other columns of ``docs`` are ignored, but for those named in
    ``carry``, which come back in a struct column ``row``.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"),
                        F.split(text, "\n", -1).alias("lines"), *([F.struct(*carry).alias("row")] if carry else []))
    counted = split.where("doc_id is not null")

    def long_enough(line: Column) -> Column:
        return F.char_length(line_key(line)) >= min_length

    held = counted.select("doc_id", F.explode(F.array_distinct(
        F.transform(F.filter("lines", long_enough), _hashes))).alias("h")).select("doc_id", "h.*")
    counts = held.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("keeper"))
    # stored first, so that Spark can pick the join by its size and split the rows of a very common line
    repeated = WorkFolder(docs.sparkSession, "repeated-lines").save(
        counts.where(F.col("documents") >= min_documents).drop("documents"), "lines")
    placed = (counted.select("doc_id", "version", F.posexplode("lines").alias("position", "line"))
              .where(long_enough(F.col("line")))
              .select("doc_id", "version", "position", _hashes(F.col("line")).alias("h"))
              .select("doc_id", "version", "position", "h.*"))
    dropped = (placed.join(repeated, ["h1", "h2"]).where("doc_id <> keeper")
               .groupBy("doc_id", "version").agg(F.collect_set("position").alias("dropped")))
    joined = split.join(dropped, ["doc_id", "version"], "left")
    everything = F.sequence(F.lit(0), F.size("lines") - 1)
    stay = F.transform(F.array_except(everything, "dropped"), lambda i: F.get("lines", i))
    return joined.select(
        "doc_id", F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(stay), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        *(["row"] if carry else []))
