"""Token counts against the tokenizers' own libraries."""

from __future__ import annotations

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwise.llm.token_counts import count_tokens

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def texts():
    """Made-up texts with every kind of white space, special names, and long runs without a space."""
    rng = np.random.default_rng(11)
    signs = list(" \n\t\x1c\x85 　'se.1é́ß中😀") + ["<|endoftext|>", "<s>", " the ", " word "]
    return [None, "", " ", "one", "two  spaces", "x" * 30_000, "a longer text, of words. " * 3000,
            *("".join(rng.choice(signs, 400)) for _ in range(60)), "one", "one"]


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library(spark, name):
    path, rows = os.path.join(os.environ["TOKENIZER_DIR"], name), list(enumerate(texts()))
    if name.endswith(".model"):
        library = SentencePieceProcessor(model_file=path)
        expected = {i: len(library.encode(text or "")) for i, text in rows}
    else:
        library = Tokenizer.from_file(path)
        expected = {i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in rows}
    docs = spark.createDataFrame([(i, text, -1) for i, text in rows], "doc_id long, text string, n_tokens int")
    found = count_tokens(docs, path).collect()
    assert {r.doc_id: r.n_tokens for r in found} == expected
    assert {r.doc_id: r.n_bytes for r in found} == {i: len((text or "").encode()) for i, text in rows}


def test_rows_without_an_id_and_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    schema = "doc_id long, text string"
    rows = count_tokens(spark.createDataFrame([(None, "one"), (None, "one")], schema), path).collect()
    assert [(r.doc_id, r.n_tokens) for r in rows] == [(None, 1)] * 2
    assert count_tokens(spark.createDataFrame([], schema), path).count() == 0
