"""Language identification with a string kernel.

A text is cut into blocks; a block is the set of its character n-grams of
several lengths (a blended spectrum), hashed to a fixed number of places.  The
kernel of two texts is the mean, over their blocks, of shared n-grams divided by
the root of both set sizes.  A few landmark texts stand for the training data
(Nystroem approximation), and one ridge regression per language is fitted on the
kernel values to them.  Scoring is one matrix product per batch of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import WorkFolder
from tillwise.llm.text_arrays import pieces, utf8_bytes

PLACES = 1 << 14
LENGTHS = (1, 2, 3, 4)
BLOCK_BYTES = 4096
BLOCKS_AT_ONCE = 256
UNKNOWN = "und"

_LETTERS = np.where([chr(b).isalpha() or b >= 0x80 for b in range(256)], np.arange(256), ord(" ")).astype(np.uint32)


@dataclass
class LanguageModel:
    """Landmark vectors, and the weight of each landmark (and a constant) for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def _block_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Unit n-gram presence vectors of some blocks, the text of each block, and its share of that text."""
    data, bounds = utf8_bytes(pc.utf8_lower(column))
    codes = _LETTERS[data]
    sizes = np.diff(bounds)
    blocks = -(-sizes // BLOCK_BYTES)
    text = np.repeat(np.arange(len(sizes)), blocks)
    order = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = bounds[text] + order * BLOCK_BYTES
    ends = np.minimum(starts + BLOCK_BYTES, bounds[text + 1])
    for low in range(0, len(text), BLOCKS_AT_ONCE):
        first, last = starts[low:low + BLOCKS_AT_ONCE], ends[low:low + BLOCKS_AT_ONCE]
        part = codes[first[0]:last[-1]]
        row = np.repeat(np.arange(len(first)) * PLACES, last - first)
        left = np.repeat(last - first[0], last - first) - np.arange(len(part))  # bytes up to the block's end
        present = np.zeros(len(first) * PLACES, np.float32)
        gram = np.zeros(len(part), np.uint32)
        for length in LENGTHS:
            n = len(part) - length + 1
            if n <= 0:
                break
            gram = gram[:n] * np.uint32(257) + part[length - 1:]
            place = (gram + np.uint32(length)) * np.uint32(0x9E3779B1) >> np.uint32(32 - 14)
            inside = left[:n] >= length
            present[(row[:n] + place)[inside]] = 1
        present = present.reshape(-1, PLACES)
        present /= np.sqrt(present.sum(axis=1, keepdims=True))
        yield present, text[low:low + BLOCKS_AT_ONCE], (last - first) / sizes[text[low:low + BLOCKS_AT_ONCE]]


def _means(column: pa.Array, product: np.ndarray | None) -> np.ndarray:
    """Mean block vector of each text, or its products with the rows of ``product``."""
    out = np.zeros((len(column), PLACES if product is None else len(product)), np.float32)
    for vectors, text, share in _block_vectors(column):
        values = vectors if product is None else vectors @ product.T
        np.add.at(out, text, values * share[:, None].astype(np.float32))
    return out


def _vectors(texts: DataFrame, product: np.ndarray | None) -> tuple[list[str], np.ndarray]:
    """Collect the language and ``_means`` of a bounded number of texts."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_rows=BLOCKS_AT_ONCE):
            rows = [row.tobytes() for row in _means(batch.column("text"), product)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "vector"])

    rows = sorted(map(tuple, texts.select("lang", "text").mapInArrow(compute, "lang string, vector binary").collect()))
    return [lang for lang, _ in rows], np.array([np.frombuffer(v, np.float32) for _, v in rows])


def train_language_model(labelled: DataFrame, per_language: int = 400, landmarks_per_language: int = 32,
                         max_landmarks: int = 8192, ridge: float = 1e-3) -> LanguageModel:
    """Fit the model on about ``per_language`` random texts of each language.

    ``labelled`` has ``text`` and ``lang``; rows where either is null or the text
    has no letter are left out.  Every language is learned; with very many, each
    has fewer texts and landmarks, so that there are about ``max_landmarks`` in all.  Without any usable row the model knows no language.
    """
    usable = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in
              usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, PLACES), np.float32), np.zeros((1, 0)))
    part = min(1.0, max_landmarks / landmarks_per_language / len(counts))
    per_language, landmarks_per_language = max(10, per_language * part), max(1, landmarks_per_language * part)
    work = WorkFolder(labelled.sparkSession, "language-model")
    share = {lang: min(1.0, per_language / n) for lang, n in counts.items()}
    sample = work.save(usable.sampleBy("lang", share, seed=7), "sample")
    held = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    marks = work.save(sample.sampleBy(
        "lang", {lang: min(1.0, landmarks_per_language / n) for lang, n in held.items()}, seed=11), "landmarks")
    if marks.isEmpty():
        marks = sample
    _, landmarks = _vectors(marks, None)
    names, kernel = _vectors(sample, landmarks)
    values, axes = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    useful = values > 1e-6 * values[-1]
    project = axes[:, useful] / np.sqrt(values[useful])
    features = np.column_stack([kernel @ project, np.ones(len(names))])
    languages = sorted(set(names))
    targets = np.array(names)[:, None] == np.array(languages)[None]
    balance = (1 / targets.sum(axis=0))[np.argmax(targets, axis=1)][:, None]
    penalty = ridge * np.eye(features.shape[1])
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(features.T @ (features * balance) + penalty, features.T @ (targets * balance))
    return LanguageModel(languages, landmarks, np.vstack([project @ solved[:-1], solved[-1:]]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score`` (0 to
    1, the language's share of the positive regression outputs).  A text that is
    null or has no letter is ``und`` with score 0, as is every text if the model
    knows no language.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in pieces(batches, max_rows=BLOCKS_AT_ONCE):
            kernel = _means(batch.column("text"), model.landmarks)
            outputs = np.maximum(kernel @ model.weights[:-1] + model.weights[-1], 1e-9)
            best = outputs.argmax(axis=1)
            score = outputs[np.arange(len(best)), best] / outputs.sum(axis=1)
            usable = batch.column("usable")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.if_else(usable, pa.array(model.languages).take(pa.array(best)), UNKNOWN),
                 pc.if_else(usable, pa.array(score), 0.0)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("usable"))
    if not model.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")
