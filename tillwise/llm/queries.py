"""Corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and reads whole tables.  Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names,
unless a folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import quality
from tillwise.llm.byte_pair import decode_tokens, encode_texts
from tillwise.llm.decontamination import benchmark_hits
from tillwise.llm.language_id import identify_languages, train_language_model
from tillwise.llm.line_dedup import drop_repeated_lines
from tillwise.llm.near_duplicates import near_duplicate_groups
from tillwise.llm.page_text import main_text
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.token_files import read_token_files, write_token_files
from tillwise.session import new_work_dir
from tillwise.sources.tables import table_path

FOLDS = 5
DOCUMENT_END = 1
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder`` or the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fixed fifth of all documents, by id, that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model trained on four fifths of those with a known language."""
    docs = _table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_file_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and list what the files hold: place, length and checksum."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), folder,
                      vocabulary_path(WORD_VOCABULARY, tokenizer_dir), DOCUMENT_END)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode the tokens, and give digests of both."""
    path = vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    decoded = decode_tokens(encode_texts(_table(spark, data_dir, "documents"), path), path)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by word pairs; one document of each group is kept."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), words=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document (0 poor, 1 well written but toxic, 2 good), and whether to keep it.

    A document is kept if its chance to be of the highest grade reaches the limit
    that parts good from poor and toxic documents best among the rated ones.
    """
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    rated = labels.where(~held_out()).select("doc_id", grade.alias("grade")).where("grade is not null")
    drawn, counts = quality.draw_rated(rated)  # before the join, so that no text is shuffled
    model = quality.train_quality_model(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), counts)
    return quality.grade_documents(docs, model).withColumn("kept", F.col("tail_probability") >= model.limit)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines shared between documents are dropped."""
    return drop_repeated_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    hits = benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens every document has, and whether they fit into a context of CONTEXT_TOKENS."""
    counts = count_tokens(_table(spark, data_dir, "documents"), vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
