"""Spelling variants against a comparison of all words with all."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tillwise.llm.spelling_variants import count_words, deciding_grams, group_variants

WORDS = "word string, n long"


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}
    result = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        usual = form.get(word)
        result[word] = (usual, root, counts[word], len(near[word]), counts.get(usual))
    return result


def variants(spark, counts):
    rows = group_variants(spark.createDataFrame(list(counts.items()), WORDS)).collect()
    assert len(rows) == len(counts)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("seed", range(3))
def test_equal_to_all_pairs(spark, seed):
    """Few letters and common parts make many near words, some of only one or two letters."""
    rng = np.random.default_rng(seed)
    parts = ["a", "b", "ab", "tion", "ing", "é", "ñ", "que"]
    made = {"".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(500)}
    edits = {w[:i] + str(rng.choice(["", "x", w[i] + "b"])) + w[i + 1:] for w in made for i in [rng.integers(len(w))]}
    counts = {w: int(10 ** rng.uniform(0, 4)) for w in sorted(made | edits) if w}
    assert variants(spark, counts) == expected_variants(counts)


def test_chains_lead_to_the_last_form(spark):
    counts = {"abcdefgh": 100_000, "abcdefg": 10_000, "abcdef": 1000, "abcde": 100, "abcd": 10, "abc": 1, "x" * 50_000: 3}
    found = variants(spark, counts)
    assert {w: row[1] for w, row in found.items()} == {w: w if w[0] == "x" else "abcdefgh" for w in counts}


def test_no_edit_changes_all_deciding_grams():
    word = "thingtion"
    for i in range(len(word)):
        left = {(gram, place) for gram, place in deciding_grams(word, 9, {"th": 9, "ti": 9, "tio": 9, "on": 9})
                if place > i or place + len(gram) <= i}
        assert left


def test_words_of_texts(spark):
    texts = ["Élan élan ELAN Elan", "Straße×weg naïve.NAïVE-naïve", None, "", "naïve" + "日本" + "élan", "a b c"]
    expected = Counter(w for t in texts for w in re.findall("[a-zA-ZÀ-ÿ]+", t or ""))
    lowered = Counter()
    for word, n in expected.items():
        lowered["".join(c.lower() if c.isascii() else c for c in word)] += n
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = {r.word: r.n for r in count_words(docs, min_length=4, min_count=2).collect()}
    assert found == {w: n for w, n in lowered.items() if len(w) >= 4 and n >= 2}


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], WORDS)).count() == 0
    assert group_variants(spark.createDataFrame([(None, 3), ("alone", None)], WORDS)).first().root == "alone"
    assert count_words(spark.createDataFrame([], "text string")).count() == 0
