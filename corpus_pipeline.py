"""From raw documents to training tokens in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept.  ``run`` applies them in order, with every result stored as
Parquet and read again, so a lost executor never costs more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.byte_pair import decode_tokens, encode_texts
from tillwise.llm.decontamination import benchmark_hits
from tillwise.llm.language_id import identify_languages, train_language_model
from tillwise.llm.line_dedup import drop_repeated_lines
from tillwise.llm.near_duplicates import near_duplicate_groups
from tillwise.llm.queries import BYTE_VOCABULARY, held_out, vocabulary_path
from tillwise.llm.storage import WorkFolder
from tillwise.sources.tables import table_path


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` less the rejected ids.  The ids are stored first, so that Spark knows their size when it picks a join."""
    ids = WorkFolder(docs.sparkSession, name).save(rejected.select("doc_id"), "rejected")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the languages that ``docs`` has labels for.

    A score is too low if it lies nearer to equal shares of all languages than to
    what 95% of the labelled documents reach that the model did not learn from.
    Without labels, every document with a letter stays.
    """
    labelled = docs.where("lang is not null")
    model = train_language_model(labelled.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    usual = identify_languages(labelled.where(held_out()), model).where("score > 0").approxQuantile("score", [0.05], 0.001)
    limit = (usual[0] + 1 / len(model.languages)) / 2 if usual else 0.0
    found = identify_languages(docs, model)
    return _without(docs, found.where((F.col("score") == 0) | (F.col("score") < limit)), "language-stage")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep a line that several documents share only in the first of them."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    left = drop_repeated_lines(docs, carry=others)
    values = {c: F.col("row").getField(c) for c in others} | {
        "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*(values[c].alias(c) for c in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (80% of five-word shingles in common)."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"), "similarity-stage")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    hits = benchmark_hits(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return _without(docs, hits.where("n_hit > 0"), "benchmark-stage")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to.

    The ids are stored before they are decoded, so that a core never runs the
    Python processes of both steps at once.
    """
    path = vocabulary_path(BYTE_VOCABULARY)
    tokens = WorkFolder(spark, "encoding-stage").save(encode_texts(docs, path), "tokens")
    return decode_tokens(tokens, path).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_shared_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_passages),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    work = WorkFolder(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
