"""Quartile digests: short fingerprints that stay alike when a text is edited.

Byte triplets are hashed into 256 buckets.  The digest keeps, for each bucket,
in which quartile of the document's counts it lies (2 bits), and the length on a
log scale (8 bits).  The bytes of a triplet lie some places apart, so that
the counts depend more on the document than on its language.  Triplets wrap round
the end of a text, so that short texts have them too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.llm.text_arrays import pieces, utf8_bytes

BUCKETS = 256
TRIPLET = (0, 7, 17)
FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
DIGEST_BYTES = 1 + BUCKETS // 4
LENGTH_STEP = 1.1
#: Difference at which two digests count as unrelated: about that of independent quartiles.
UNRELATED = 1.25 * BUCKETS
LENGTH_WEIGHT, LENGTH_LIMIT = 2, 20


def _digests(column: pa.Array) -> np.ndarray:
    """One row of DIGEST_BYTES bytes per text."""
    data, bounds = utf8_bytes(column)
    sizes = np.diff(bounds)
    counts = np.zeros((len(sizes), BUCKETS), np.int64)
    if len(data):
        text = np.repeat(np.arange(len(sizes)), sizes)
        wraps = np.flatnonzero(np.arange(len(data)) + TRIPLET[-1] >= bounds[1:][text])
        start, size = bounds[text[wraps]], sizes[text[wraps]]
        mixed, wrapped = np.zeros(len(data), np.uint32), np.zeros(len(wraps), np.uint32)
        for place, factor in zip(TRIPLET, FACTORS):
            mixed[:max(len(data) - place, 0)] ^= data[place:] * np.uint32(factor)
            wrapped ^= data[start + (wraps - start + place) % size] * np.uint32(factor)
        mixed[wraps] = wrapped
        slot = text * BUCKETS + (mixed * np.uint32(0x27D4EB2F) >> np.uint32(24))
        counts = np.bincount(slot, minlength=counts.size).reshape(counts.shape)
    quarters = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    levels = (counts[:, :, None] > quarters[:, None, :]).sum(axis=2, dtype=np.uint8).reshape(len(sizes), -1, 4)
    packed = levels[:, :, 0] | levels[:, :, 1] << 2 | levels[:, :, 2] << 4 | levels[:, :, 3] << 6
    length = np.minimum(np.log1p(sizes) / np.log(LENGTH_STEP), 255).astype(np.uint8)
    return np.column_stack([length, packed])


def _fingerprints(text: pd.Series) -> pd.Series:
    batch = pa.RecordBatch.from_pydict({"text": pa.array(text, pa.large_string(), from_pandas=True)})
    return pd.Series([row.tobytes().hex() for part in pieces([batch]) for row in _digests(part.column("text"))],
                     dtype=object)


def fingerprint(text: str | Column) -> Column:
    """Hexadecimal digest of a whole text; null counts as empty, equal texts have equal digests."""
    return F.pandas_udf(_fingerprints, "string")(text)


def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    left, right = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(-1, DIGEST_BYTES).astype(np.int16)
                   for x in (a, b))
    levels = sum(np.abs((left[:, 1:] >> shift & 3) - (right[:, 1:] >> shift & 3)).sum(axis=1) for shift in (0, 2, 4, 6))
    length = np.minimum(np.abs(left[:, 0] - right[:, 0]), LENGTH_LIMIT) * LENGTH_WEIGHT
    return pd.Series(np.clip(1 - (levels + length) / UNRELATED, 0, 1))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Likeness of two fingerprints, from 0 (unrelated) to 1 (equal); null counts as that of an empty text."""
    empty = F.lit("00" * DIGEST_BYTES)
    return F.pandas_udf(_likeness, "double")(F.coalesce(a, empty), F.coalesce(b, empty))
