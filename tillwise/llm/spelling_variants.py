"""Spelling variants: words one edit apart, found by an index of variable-length grams.

1. A dictionary holds the grams that are frequent among the words.  A word is
   cut into one gram per position, made longer as long as it is in the dictionary.
2. One edit can change only grams that reach over its place.  So of a word's
   rarest grams, as few are taken as no single edit could change together;
   two words that are one edit apart have one of those in common.
3. The lists of these grams are joined, and each pair is verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import WorkFolder
from tillwise.llm.text_arrays import Words, byte_class, pieces, utf8_bytes

SHORTEST_GRAM, LONGEST_GRAM = 2, 8
DICTIONARY_GRAMS = 100_000
KNOWN_WORDS = 1 << 17
ASCII_LETTERS = np.zeros(256, bool)
ASCII_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: First byte of U+00C0 to U+00FF in UTF-8.
ACCENTED = 0xC3


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` (occurrences) over all whole texts.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of
    at least ``min_length`` characters.  A null text has none; other columns are
    ignored.  Each piece of text is counted before Spark adds up the counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in pieces(batches):
            data, bounds = utf8_bytes(batch.column("text"))
            accent = data == ACCENTED
            inside = ASCII_LETTERS[data] | accent
            inside[1:] |= accent[:-1]
            found = Words(np.where(inside, data, 0).astype(np.uint8), bounds, byte_class(outside=[(0, 0)]))
            letters = np.concatenate(([0], np.cumsum(inside & ~accent)))
            long = np.flatnonzero(letters[found.end] - letters[found.start] >= min_length)
            _, first, n = np.unique(found.hashes[long], return_index=True, return_counts=True)
            text = data.tobytes().lower()
            spans = map(slice, found.start[long[first]].tolist(), found.end[long[first]].tolist())
            for word, times in zip(map(text.__getitem__, spans), n.tolist()):
                total[word] += times
            if len(total) > KNOWN_WORDS:
                yield _counted(total)
                total = Counter()
        yield _counted(total)

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counted(total: Counter[str] | Counter[bytes], name: str = "word") -> pa.RecordBatch:
    strings = pa.array(list(total), pa.binary() if name == "word" else pa.string()).cast(pa.string())
    return pa.RecordBatch.from_arrays([strings, pa.array(list(total.values()), pa.int64())], [name, "n"])


def gram_dictionary(words: DataFrame, max_grams: int = DICTIONARY_GRAMS) -> dict[str, int]:
    """The frequent grams of distinct ``words`` and their frequencies.

    A gram is frequent if it makes up more than one in ``max_grams`` of all
    grams.  So there are never more than ``max_grams``, whatever the words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for word in (word for batch in batches for word in batch.column("word").to_pylist()):
            for size in range(SHORTEST_GRAM, LONGEST_GRAM):
                total.update(word[i:i + size] for i in range(len(word) - size + 1))
            if len(total) > KNOWN_WORDS:
                yield _counted(total, "gram")
                total = Counter()
        yield _counted(total, "gram")

    grams = WorkFolder(words.sparkSession, "gram-dictionary").save(
        words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    total = grams.agg(F.sum("n")).first()[0] or 0
    return dict(map(tuple, grams.where(F.col("n") > total / max_grams).collect()))


def deciding_grams(word: str, length: int, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The rarest grams of ``word``, with their places, that no single edit can change together.

    ``length`` is that of the shorter word of a pair; a gram has at most half of it,
    so that there are always two grams with no letter in common.  The order
    (frequency, gram, place) is the same in every word: the first gram that two
    words one edit apart have in common is among these in both of them.
    """
    longest = max(SHORTEST_GRAM, min(LONGEST_GRAM, (length + 1) // 2))
    grams = []
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(word) and end - start < longest and word[start:end] in frequent:
            end += 1
        gram = word[start:end]
        # A gram that only the end of the word keeps from growing changes with a letter put behind it.
        open_end = end == len(word) and end - start < longest and gram in frequent
        grams.append((frequent.get(gram, 0), gram, start, end if open_end else end - 1))
    grams.sort()
    latest_start, earliest_end, chosen = -1, len(word) + 1, []
    for _, gram, start, last in grams:
        chosen.append((gram, start))
        latest_start, earliest_end = max(latest_start, start), min(earliest_end, last)
        if latest_start > earliest_end:
            return chosen
    return [*chosen, ("", 0)]  # too short: one edit can change every gram, so compare all such words


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``words`` that one inserted, deleted or replaced character sets apart.

    ``n_a`` and ``n_b`` are their ``n``.  Each pair comes once.
    """
    frequent = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                rows: list[tuple[int, str, bool]] = []
                part = batch.slice(start, 4096)
                for i, word in enumerate(part.column("word").to_pylist()):
                    size = len(word)
                    rows += [(i, f"{size} {place} {gram}", False)
                             for gram, place in deciding_grams(word, size, frequent.value)]
                    # As the longer word of a pair: behind the extra letter, grams lie one place further on.
                    rows += [(i, f"{size - 1} {place - shift} {gram}", True)
                             for gram, place in deciding_grams(word, size - 1, frequent.value)
                             for shift in ((0, 1) if place else (0,))]
                at, keys, longer = zip(*rows)
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(at)).columns, pa.array(keys), pa.array(longer)],
                                                 ["word", "n", "list", "longer"])

    lists = WorkFolder(words.sparkSession, "gram-index").save(
        words.select("word", "n").mapInArrow(index, "word string, n long, list string, longer boolean")
        .withColumn("list", F.xxhash64("list")), "lists")
    shorter = lists.where("not longer").select("list", F.col("word").alias("a"), F.col("n").alias("n_a"))
    others = lists.select("list", "longer", F.col("word").alias("b"), F.col("n").alias("n_b"))
    close = (F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    return (shorter.join(others, (shorter["list"] == others["list"]) & close)
            .select("a", "n_a", "b", "n_b").distinct())


def group_variants(words: DataFrame, times: float = 10) -> DataFrame:
    """Find the usual form of every word in a table of distinct ``word`` and ``n``.

    Returns per word: ``n_near`` (words one edit apart), ``form`` (the most
    frequent of those, the first in code-point order if several are, and only if
    it is at least ``times`` as frequent as the word; else null), ``form_n``
    (its frequency) and ``root`` (the word reached by going from form to form).
    Null words are left out; other columns are ignored.
    """
    work = WorkFolder(words.sparkSession, "spelling-variants")
    words = work.save(words.select("word", F.col("n").cast("long")).where("word is not null"), "words")
    pairs = near_words(words)
    best = (pairs.select(F.col("a").alias("word"), F.struct(-F.col("n_b"), "b").alias("other"))
            .union(pairs.select("b", F.struct(-F.col("n_a"), "a")))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("other").alias("best")))
    usual = -F.col("best.col1") >= times * F.col("n")
    formed = work.save(
        words.join(best, "word", "left")
        .select("word", F.when(usual, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(usual, -F.col("best.col1")).alias("form_n")), "formed")
    roots, turn = work.save(formed.where("form is not null").select("word", F.col("form").alias("root")), "roots"), 0
    while True:  # each turn doubles the way; a form is more frequent than its word, so the way ends
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots, turn = work.save(roots.join(further, "root", "left")
                                .select("word", F.coalesce("next", "root").alias("root")), f"roots-{turn}"), turn + 1
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
