"""Benchmark passages in training documents, found by Wu-Manber multi-pattern search.

Every run of ``window`` words of a benchmark item is a pattern.  The search
looks at the last block of bytes of a pattern-long stretch of text: a shift
table says how far no pattern can end, so most positions are never looked at.
Where the shift is zero, the patterns with that block are compared directly.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text_arrays import Words, byte_class, pieces, utf8_bytes

#: Words are runs of digits, letters and non-ASCII characters.
NO_WORD = ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LOWER_BYTES = np.frombuffer(bytes(range(256)).lower(), np.uint8)

#: Benchmark text searched for at once; larger benchmarks are taken in blocks of this size.
BLOCK_BYTES = 16 << 20
SHORT_PATTERN = 24
STRETCH = 2048
SHIFT_BITS = 20


class PatternSearch:
    """Finds all occurrences of many byte patterns."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.least = min(map(len, patterns))
        width = min(8, self.least)
        self.mask = np.uint64((1 << 8 * width) - 1)
        self.last = self.least - width  # where the last block of a pattern's head starts
        heads = np.frombuffer(b"".join(p[:self.least] for p in patterns) + bytes(8), np.uint8)
        starts = np.arange(len(patterns)) * self.least
        self.shifts = np.full(1 << SHIFT_BITS, self.last + 1)
        for place in range(self.last + 1):
            blocks = self._blocks(heads, starts + place)
            self.shifts[self._slots(blocks)] = self.last - place  # later places allow smaller shifts
        self.order = np.argsort(blocks, kind="stable")
        self.blocks = blocks[self.order]

    def _blocks(self, text: np.ndarray, places: np.ndarray) -> np.ndarray:
        every = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        return every[places] & self.mask

    @staticmethod
    def _slots(blocks: np.ndarray) -> np.ndarray:
        return (blocks * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def find(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """Position and pattern number of each occurrence; ``text`` ends with 8 spare bytes."""
        end = len(text) - 8 - self.least + 1
        cursor = np.arange(0, max(end, 0), STRETCH)  # all stretches are searched side by side
        stop = np.minimum(cursor + STRETCH, end)
        found = []
        while len(cursor):
            blocks = self._blocks(text, cursor + self.last)
            shift = self.shifts[self._slots(blocks)]
            here = shift == 0
            if here.any():
                found.append((cursor[here], blocks[here]))
            cursor = cursor + np.maximum(shift, 1)
            inside = cursor < stop
            cursor, stop = cursor[inside], stop[inside]
        if not found:
            return
        places, blocks = map(np.concatenate, zip(*found))
        low, high = (np.searchsorted(self.blocks, blocks, side) for side in ("left", "right"))
        raw = text.tobytes()
        for i in np.flatnonzero(low < high).tolist():
            for number in self.order[low[i]:high[i]].tolist():
                if raw.startswith(self.patterns[number], places[i]):
                    yield int(places[i]), number


class BenchmarkIndex:
    """The windows of a set of benchmark items, ready for search."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        owners = defaultdict(set)
        for item_id, text in items:
            words = ITEM_WORD.findall((text or "").translate(LOWER))
            width = min(window, len(words))
            for i in range(len(words) - width + 1 if width else 0):
                owners[tuple(words[i:i + width])].add(item_id)
        by_length = defaultdict(list)
        for words, ids in owners.items():
            pattern = f" {' '.join(words)} ".encode()
            by_length[len(pattern) < SHORT_PATTERN].append((pattern, len(words), ids - {None}))
        self.searches = [(PatternSearch([p for p, _, _ in group]), group) for group in by_length.values()]

    def search(self, text: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """Position, word count and items of each window that occurs in ``text``."""
        for search, group in self.searches:
            for place, number in search.find(text):
                yield place, *group[number][1:]


def _spaced(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words set apart by one space, texts by three; and where each word starts."""
    sizes = words.end - words.start
    before = np.cumsum(sizes) - sizes
    starts = before + np.arange(len(sizes)) + 1 + 2 * words.text
    text = np.full((starts[-1] + sizes[-1] if len(sizes) else 0) + 1 + 8, ord(" "), np.uint8)
    every = np.arange(sizes.sum())
    text[np.repeat(starts - before, sizes) + every] = LOWER_BYTES[data[np.repeat(words.start - before, sizes) + every]]
    return text, starts


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find benchmark passages in every whole document.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter item; a document word inside an occurrence of a window is hit.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` and
    ``item_ids`` (items with windows in the document, sorted as text).  Null
    texts have no words; an item without an id can hit words but isn't listed.
    Other columns of both tables are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast([tuple(r) for r in items.where(block == i).collect()]) for i in range(parts)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in pieces(batches):
            data, bounds = utf8_bytes(batch.column("text"))
            words = Words(data, bounds, byte_class(outside=NO_WORD))
            text, starts = _spaced(data, words)
            change = np.zeros(len(starts) + 1, np.int64)
            owners = defaultdict(set)
            for items in blocks:
                if index is None or len(blocks) > 1:  # one block of a large benchmark is held at a time
                    index = BenchmarkIndex(items.value, window)
                for place, count, ids in index.search(text):
                    first = np.searchsorted(starts, place + 1)
                    change[first] += 1
                    change[first + count] -= 1
                    owners[int(words.text[first])] |= ids
            hit = np.concatenate(([0], np.cumsum(np.cumsum(change[:-1]) > 0)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(hit[words.first])),
                 pa.array([sorted(owners.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_hit", "item_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_words long, n_hit long, item_ids array<string>")
