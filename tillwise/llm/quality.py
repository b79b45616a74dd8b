"""Document quality on an ordered scale: cumulative-link regression on hashed text.

One weight vector over hashed features scores a text; ordered thresholds turn the
score into the probability of reaching each grade.  That gives an expected grade
for ranking and a tail probability for selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text_arrays import LETTER_CODES, Words, byte_class, mixed, pieces, utf8_bytes

PLACES = 1 << 18
LETTER_GAPS = ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
SIGN_GAPS = ((0x00, 0x20), (0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x7F, 0xFF))
UPPER = byte_class(outside=((0x00, 0x40), (0x5B, 0xFF)))
STEM_BYTES = 4
#: Shares of signs, capitals and repeated words are features in steps of 1/10.
STEPS = 10


@dataclass
class QualityModel:
    """Feature weights, ascending thresholds between the grades 0, 1, ..., and the
    tail probability from which a text counts as one of the highest grade."""

    weights: np.ndarray
    thresholds: np.ndarray
    limit: float = 0.5


def _stems(data: np.ndarray, words: Words) -> np.ndarray:
    """A hashed place for the first letters of each word, so that inflected forms share a weight."""
    stems = np.zeros(len(words.start), np.uint64)
    for i in range(STEM_BYTES):
        place = words.start + i
        letters = LETTER_CODES[data[np.minimum(place, len(data) - 1)]]
        stems = mixed(stems * np.uint64(3) + np.where(place < words.end, letters, np.uint64(0)))
    return (stems >> np.uint64(46)).astype(np.int64)


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, joined, and their bounds: words, word
    beginnings, runs of signs and steps of three shares."""
    data, bounds = utf8_bytes(column)
    words = Words(data, bounds, byte_class(outside=LETTER_GAPS))
    signs = Words(data, bounds, byte_class(outside=SIGN_GAPS))
    capitals = np.concatenate(([0], np.cumsum(UPPER[data])))
    places = [(found.hashes >> np.uint64(46)).astype(np.int64) ^ salt for found, salt in ((words, 0), (signs, 1))]
    stems = _stems(data, words)
    sets = []
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        own = places[0][words.first[i]:words.first[i + 1]]
        marks = places[1][signs.first[i]:signs.first[i + 1]]
        distinct = np.unique(own)
        shares = (len(marks) / max(len(own) + len(marks), 1), (capitals[high] - capitals[low]) / max(high - low, 1),
                  len(distinct) / max(len(own), 1))
        steps = [PLACES + k * (STEPS + 1) + int(share * STEPS) for k, share in enumerate(shares)]
        sets.append(np.concatenate((np.unique(np.concatenate((distinct, marks, stems[words.first[i]:words.first[i + 1]]))), steps)))
    return np.concatenate(sets).astype(np.int64), np.concatenate(([0], np.cumsum(list(map(len, sets)))))


def draw_rated(rated: DataFrame, sample: int = 6000) -> tuple[DataFrame, dict[int, int]]:
    """About ``sample`` random rows, equally many of each ``grade`` where there are enough, and the rows of each grade in all."""
    rated = rated.where("grade is not null")
    counts = {r["grade"]: r["count"] for r in rated.groupBy("grade").count().collect()}
    return (rated.sampleBy("grade", _shares(counts, sample), seed=5) if counts else rated), counts


def train_quality_model(rated: DataFrame, counts: dict[int, int] | None = None, sample: int = 6000,
                        turns: int = 400, least_documents: int = 5, least_shift: float = 3.0, penalty: float = 1e-4) -> QualityModel:
    """Fit on about ``sample`` random rows of ``text`` and ``grade`` (0, 1, ...; null rows are left out).

    Every grade gets an equal part of the sample, or all its rows if it has fewer,
    so that the words of a rare grade are learned too; rows are weighted back to
    the grades' real shares.  A fifth of the sample sets the model's ``limit``:
    where the share kept of the highest grade most exceeds that of any other.
    If ``rated`` is a sample by ``draw_rated`` already, give its ``counts``.
    Only features that are in ``least_documents`` sampled texts get a weight, and
    only if the share of those texts that reach some grade lies ``least_shift``
    standard errors off the overall share; else the many neutral words of a long text would outweigh a few telling ones.
    Without rows, every text gets grade 0 and tail probability 0.5.
    """
    usable = rated.select("text", F.col("grade").cast("int")).where("text is not null and grade is not null")
    chosen = usable
    if counts is None:
        chosen, counts = draw_rated(usable, sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids, bounds = _features(batch.column("text"))
            rows = [ids[a:b].astype(np.int32).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(rows, pa.binary())], ["grade", "ids"])

    rows = sorted(map(tuple, chosen.mapInArrow(extract, "grade int, ids binary").collect()))
    size = PLACES + 3 * (STEPS + 1)
    if not rows:
        return QualityModel(np.zeros(size), np.zeros(1))
    grades = np.array([g for g, _ in rows])
    ids = [np.frombuffer(x, np.int32) for _, x in rows]
    owner = np.repeat(np.arange(len(ids)), list(map(len, ids)))
    flat = np.concatenate(ids)
    drawn = np.bincount(grades)
    row_weights = np.array([counts[g] / drawn[g] for g in grades])

    def fit(rows: np.ndarray) -> QualityModel:
        used = rows[owner]
        telling = _telling(grades[rows], (np.cumsum(rows) - 1)[owner[used]], flat[used], size, least_documents, least_shift)
        used &= telling[flat]
        return _fit(grades[rows], (np.cumsum(rows) - 1)[owner[used]], flat[used], size, turns, penalty, row_weights[rows])

    apart = np.random.default_rng(5).random(len(ids)) < 0.2
    if set(grades[apart]) == set(grades[~apart]) == set(grades) and len(set(grades)) > 1:
        trial = fit(~apart)
        score = np.bincount(owner, trial.weights[flat], minlength=len(ids))[apart]
        limit = _limit(grades[apart], 1 / (1 + np.exp(np.clip(trial.thresholds[-1] - score, -30, 30))))
    else:
        limit = 0.5
    model = fit(np.ones(len(ids), bool))
    return QualityModel(model.weights, model.thresholds, limit)


def _shares(counts: dict[int, int], sample: int) -> dict[int, float]:
    """The share of each grade's rows to draw; what a small grade leaves goes to the others."""
    shares, left = {}, sample
    for done, (grade, n) in enumerate(sorted(counts.items(), key=lambda c: (c[1], c[0]))):
        shares[grade] = min(1.0, left / (len(counts) - done) / n)
        left -= shares[grade] * n
    return shares


def _limit(grades: np.ndarray, tail: np.ndarray) -> float:
    """The tail probability that best parts the highest grade from each other grade."""
    edges = np.unique(tail)
    limits = np.concatenate(([0.5], (edges[1:] + edges[:-1]) / 2))
    kept = {g: 1 - np.searchsorted(np.sort(tail[grades == g]), limits) / (grades == g).sum() for g in np.unique(grades)}
    top = kept.pop(grades.max())
    return float(limits[np.argmax(top - np.max(list(kept.values()), axis=0))])


def _telling(grades: np.ndarray, owner: np.ndarray, flat: np.ndarray, size: int, least_documents: int,
             least_shift: float) -> np.ndarray:
    """Which features go along with reaching a grade, or with missing it."""
    count = np.bincount(flat, minlength=size)
    telling = np.zeros(size, bool)
    for step in range(grades.max()):
        above = (grades > step).astype(float)
        shift = np.bincount(flat, (above - above.mean())[owner], minlength=size)
        telling |= np.abs(shift) > least_shift * above.std() * np.sqrt(count)
    return telling & (count >= least_documents)


def _fit(grades: np.ndarray, owner: np.ndarray, flat: np.ndarray, size: int, turns: int,
         penalty: float, row_weights: np.ndarray) -> QualityModel:
    """Minimise the weighted cumulative logistic loss with Adam steps."""
    row_weights = row_weights / row_weights.mean()
    used, column = np.unique(flat, return_inverse=True)
    reached = grades[:, None] > np.arange(max(grades.max(), 1))[None]
    share = np.clip(np.average(reached, axis=0, weights=row_weights), 1e-3, 1 - 1e-3)
    values = np.concatenate((np.zeros(len(used)), np.log(1 / share - 1)))  # weights, then thresholds
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, turns + 1):
        score = np.bincount(owner, values[column], minlength=len(grades))
        error = 1 / (1 + np.exp(np.clip(values[len(used):] - score[:, None], -30, 30))) - reached
        error *= row_weights[:, None]
        slope = np.concatenate((np.bincount(column, error.sum(axis=1)[owner], minlength=len(used)),
                                -error.sum(axis=0))) / len(grades)
        slope[:len(used)] += penalty * values[:len(used)]
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope ** 2 - spread)
        values -= 0.05 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-8)
    weights = np.zeros(size)
    weights[used] = values[:len(used)]
    return QualityModel(weights, np.maximum.accumulate(values[len(used):]))


def grade_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Grade every whole text.

    Returns one row per input row: ``doc_id``, ``expected_grade`` and
    ``tail_probability`` (that the text reaches the highest grade).  A null text
    is graded as an empty one.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in pieces(batches):
            ids, bounds = _features(batch.column("text"))
            score = np.add.reduceat(model.weights[ids], bounds[:-1])  # every text has features
            reach = 1 / (1 + np.exp(np.clip(model.thresholds - score[:, None], -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(reach.sum(axis=1)), pa.array(reach[:, -1])],
                ["doc_id", "expected_grade", "tail_probability"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        grade, "doc_id long, expected_grade double, tail_probability double")
