"""How many tokens texts have, without keeping the tokens.

Texts are cut at spaces between words, where no token can reach across, so a
part stays small however long its text is.  The parts go to the tokenizer's own
library in batches of about equal size in bytes, each distinct one only once;
Arrow functions return nothing but the lengths.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwise.llm.text_arrays import pieces

BATCH_BYTES = 1 << 18
KNOWN_PARTS = 1 << 18
WORD_SPACE = re.compile(r" (?<=\S )(?=\S)")


class TokenCounter:
    """Counts tokens as the library does that a tokenizer file is for.

    ``.model`` files are read by sentencepiece, others by tokenizers.  ``lead``
    is the space before a part, unless the library adds one by itself.  Texts
    are cut only if the tokenizer's tokens keep to words.
    """

    def __init__(self, name: str, content: bytes):
        self.known: dict[str, int] = {}
        if name.endswith(".model"):
            model = SentencePieceProcessor(model_proto=content)
            vocabulary = map(model.id_to_piece, range(model.get_piece_size()))
            self.lead = ""
            self.cuts = model.encode("a b") == model.encode("a") + model.encode("b") and not any(
                "▁" in piece.lstrip("▁") for piece in vocabulary)
            self.sizes: Callable[[list[str]], Iterable[int]] = lambda texts: map(
                len, model.encode(texts, num_threads=1))
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
            model = Tokenizer.from_buffer(content)
            model.no_padding()
            model.no_truncation()
            words = model.pre_tokenizer.pre_tokenize_str("a b") if model.pre_tokenizer else [("a b", (0, 3))]
            self.lead = " "
            self.cuts = all(end <= 1 or start >= 1 for _, (start, end) in words) and not any(
                " " in token.content or token.lstrip or token.rstrip
                for token in model.get_added_tokens_decoder().values())
            self.sizes = lambda texts: map(len, model.encode_batch_fast(texts, add_special_tokens=False))

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if len(self.known) > KNOWN_PARTS:
            self.known = {}
        parts = [WORD_SPACE.split(text) if self.cuts else [text] for text in texts]
        heads = [part.pop(0) for part in parts]
        fresh = list(set().union(*parts) - self.known.keys())
        self.known.update(zip(fresh, self._batched([self.lead + part for part in fresh])))
        inner = np.fromiter((sum(map(self.known.__getitem__, part)) for part in parts), np.int64, len(parts))
        return inner + np.fromiter(self._batched(heads), np.int64, len(heads))

    def _batched(self, texts: list[str]) -> Iterator[int]:
        """Ask the library in batches of about BATCH_BYTES."""
        batch = np.cumsum([len(text.encode()) for text in texts]) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(batch)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            yield from self.sizes(texts[start:end])


@lru_cache(maxsize=1)
def _counter(name: str, content: bytes) -> TokenCounter:
    """The counter of this Python worker, kept from task to task."""
    return TokenCounter(name, content)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    Begin and end tokens are not added; names of special tokens inside a text
    are treated as the tokenizer's library does by default.  A null or empty
    text has no tokens.  One row per input row, repeated rows and rows without
    a ``doc_id`` included; other columns are ignored.
    """
    with open(tokenizer_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())  # its size is fixed by the file
    name = os.path.basename(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name, content.value)
        for batch in pieces(batches):
            text = pc.fill_null(batch.column("text"), "")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(text).cast(pa.int64()), pa.array(counter.count(text.to_pylist()))],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
