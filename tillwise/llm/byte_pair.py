"""Byte-pair encoding and decoding with a given byte-level vocabulary.

The distinct words of a batch are merged together: their symbols lie in one flat
array, and each round replaces, in every word at once, the pair that comes first
in the merge list.  Pairs are found by binary search over sorted pair keys.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text_arrays import pieces

#: How byte-level vocabularies cut text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a process remembers; more would save little time and take much memory.
KNOWN_WORDS = 1 << 16
NEVER = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class BytePairCodec:
    """Encodes texts to token ids and back.

    Every merge of the vocabulary must make a token that no other merge makes
    (true of any vocabulary trained by merging); merging all places of a word's
    first pair at once then equals merging them one by one.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        size = max([*ids.values(), *self.special.values()]) + 1
        texts = [b""] * size
        for token, i in ids.items():
            texts[i] = bytes(map(letters.__getitem__, token))
        for token, i in self.special.items():
            texts[i] = token.encode()
        self.size = size
        self.token_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.token_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, size))
        self.token_sizes = np.diff(self.token_ends, prepend=0)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        keys = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        if len(np.unique(made)) < len(made):
            raise ValueError("two merges of the vocabulary make the same token")
        self.made = made
        self.rank_of_key = np.argsort(keys)
        self.keys = keys[self.rank_of_key]
        self.pattern = regex.compile(WORD_PATTERN)
        self.breaks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.word_ids = np.zeros(0, np.int32)
        self.word_starts = np.zeros(1, np.int64)

    def _words(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return self.pattern.findall(text)
        parts = self.breaks.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.pattern.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, joined, and the bounds of each text in them."""
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        numbers, counts = [], []
        for text in texts:
            found = list(map(self.numbers.__getitem__, self._words(text)))
            numbers.append(np.array(found, np.int64))
            counts.append(len(found))
        self._learn()
        words = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        sizes = self.word_starts[words + 1] - self.word_starts[words]
        ends = np.cumsum(sizes)
        ids = self.word_ids[np.repeat(self.word_starts[words] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        return ids, np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        sizes = self.token_sizes[ids]
        ends = np.cumsum(sizes)
        starts = self.token_ends[ids] - ends  # where a token's bytes lie, less where they go
        return self.token_bytes[np.repeat(starts, sizes) + np.arange(sizes.sum())].tobytes()

    def _learn(self) -> None:
        """Encode the words numbered since the last call."""
        known = len(self.word_starts) - 1
        fresh = list(islice(self.numbers, known, None))
        if not fresh:
            return
        coded = [w.encode() for w in fresh]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        symbols = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        whole = {i: self.special[w] for i, w in enumerate(fresh) if w in self.special}
        ids, word = self._merge(symbols, np.repeat(np.arange(len(fresh)), sizes))
        for i, special in whole.items():
            place = np.flatnonzero(word == i)
            ids[place[0]] = special
            ids, word = np.delete(ids, place[1:]), np.delete(word, place[1:])
        ends = np.cumsum(np.bincount(word, minlength=len(fresh)))
        self.word_starts = np.concatenate((self.word_starts, self.word_starts[-1] + ends))
        self.word_ids = np.concatenate((self.word_ids, ids.astype(np.int32)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the merge list, or NEVER."""
        wanted = left * self.size + right
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[place] == wanted, self.rank_of_key[place], NEVER)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over the symbols of many words; returns the tokens and their words."""
        done = []
        ranks = np.full(len(symbols), NEVER)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(starts, append=len(word))
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            finished = best == NEVER
            if finished.any():
                done.append((symbols[finished], word[finished]))
                symbols, word, ranks, best = (x[~finished] for x in (symbols, word, ranks, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == best)
            chained = np.concatenate(([False], np.diff(at) == 1))  # as in "aaa": every other pair merges
            order = np.arange(len(at))
            at = at[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            at -= np.arange(len(at))
            changed = np.concatenate((at, at[at > 0] - 1))
            ranks[changed] = NEVER
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        symbols, word = (np.concatenate(x) if done else np.zeros(0, np.int64) for x in (list(zip(*done)) or [(), ()]))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]


def _shared_vocabulary(df: DataFrame, path: str):
    """Send the vocabulary file's text to the executors (its size is fixed by the file)."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array<int>) of each document's whole text.

    The names of special tokens in a text become those tokens.  A null or empty
    text has no tokens.  One row per input row; other columns are ignored.
    """
    vocabulary = _shared_vocabulary(docs, vocabulary_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(vocabulary.value)
        for batch in pieces(batches):
            ids, bounds = codec.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_tokens(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and the ``text`` that the tokens stand for.

    Bytes that form no valid UTF-8 become replacement characters.  Null tokens
    give an empty text.
    """
    vocabulary = _shared_vocabulary(encoded, vocabulary_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [codec.decode(row.values.to_numpy()).decode("utf-8", "replace") if row.is_valid else ""
                         for row in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("token_ids"), pa.array(texts, pa.string())],
                    ["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(
        decode, "doc_id long, token_ids array<int>, text string")
