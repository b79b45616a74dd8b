"""Token-id files: a corpus as flat unsigned integers with 64-bit document offsets.

A corpus folder holds one group of files per shard and a table of the shards:

- ``<shard>.tokens``: all token ids of the shard's documents, one after another,
  as little-endian unsigned integers (2 bytes each if the vocabulary allows, else 4);
- ``<shard>.offsets``: unsigned 64-bit positions in it, one per document and one for the end;
- ``<shard>.documents``: the signed 64-bit id of each document;
- ``shards/``: a Parquet table with each shard's number, file name, integer width and counts.

Shards follow each other in ascending document order.  Where a shard starts in
the whole corpus is the sum of the token counts before it, so writers need not
know of each other.  Readers map the files into memory.
"""

from __future__ import annotations

import json
import operator
import os
import string
import unicodedata
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm.text_arrays import pieces

KNOWN_WORDS = 1 << 19
WORDS_AT_ONCE = 5000
LIST_WORDS = 50
STOP = "."
READ_TOKENS = 1 << 20
TEXT_BYTES = 1 << 21
#: Control characters at which Python splits words but tokenizers see a symbol.
NOT_SPACE = "\x1c\x1d\x1e\x1f"

SHARD_SCHEMA = "shard int, name string, width int, documents long, tokens long"


def _lower(word: str) -> str:
    """The word as the tokenizer's own normaliser writes it: composed letters, each in lower case."""
    return word.lower() if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()


class WordEncoder:
    """Token ids by the tokenizers library, asking it once for each distinct word.

    Valid for tokenizers that compose letters, drop white space, lower the case
    and cut words between letters and other characters.  Most words are letters
    with some punctuation behind.  Their letters go to the library in lower case
    and as lists cut at spaces, which is much faster than a call, a normaliser
    and a regular expression for every word.
    """

    def __init__(self, tokenizer: str, end_id: int):
        self.whole = Tokenizer.from_str(tokenizer)
        self.whole.no_padding()
        self.whole.no_truncation()
        spec = json.loads(tokenizer)
        at_spaces = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
        spec["pre_tokenizer"]["pretokenizers"] = [
            at_spaces if step["type"] == "Split" else step for step in spec["pre_tokenizer"]["pretokenizers"]]
        self.letters = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "padding": None, "truncation": None}))
        self.stop_id = self.letters.encode(STOP, add_special_tokens=False).ids[0]
        size = max(self.whole.get_vocab_size(), end_id + 1)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.dtype).tobytes()
        self.known: dict[str, bytes] = {}
        self.known_letters: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with the end id appended."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.known_letters = {}, {}
        words = [text.split() if not any(c in text for c in NOT_SPACE) else [text] for text in texts]
        self._learn(list(set().union(*words) - self.known.keys()))
        return [np.frombuffer(b"".join([*map(self.known.__getitem__, found), self.end]), self.dtype) for found in words]

    def _learn(self, fresh: list[str]) -> None:
        letters, rest = [], []
        for word in fresh:
            head = word.rstrip(string.punctuation)
            lower = _lower(head)
            if lower.isalpha():
                letters.append(lower)
                rest.append(word[len(head):])
            else:
                letters.append("")
                rest.append(word)
        self._learn_letters(list(set(letters) - self.known_letters.keys()))
        others = list(set(rest))
        coded = self.whole.encode_batch_fast(others, add_special_tokens=False)
        tails = {part: np.array(c.ids, self.dtype).tobytes() for part, c in zip(others, coded)}
        self.known.update(zip(fresh, map(operator.add, map(self.known_letters.__getitem__, letters),
                                         map(tails.__getitem__, rest))))

    def _learn_letters(self, fresh: list[str]) -> None:
        """Ask for words of letters in lists, with a full stop behind each word to tell their ids apart."""
        for start in range(0, len(fresh), WORDS_AT_ONCE):
            some = fresh[start:start + WORDS_AT_ONCE]
            lists = [f" {STOP} ".join([*some[i:i + LIST_WORDS], ""]) for i in range(0, len(some), LIST_WORDS)]
            coded = self.letters.encode_batch_fast(lists, add_special_tokens=False)
            ids = np.array([i for c in coded for i in c.ids], self.dtype)
            ends = np.flatnonzero(ids == self.stop_id) * self.dtype.itemsize
            starts = np.concatenate(([0], ends[:-1] + self.dtype.itemsize))
            self.known_letters.update(zip(some, map(ids.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, end_id: int) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer, end_id)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; local files are mapped into memory."""
    store, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True), path) if isinstance(store, fs.LocalFileSystem) else (store, path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text and write the corpus to ``folder``, in ascending ``doc_id`` order.

    ``end_id`` closes each document; a null or empty text has only that.  Rows
    without a ``doc_id`` can't be addressed and are refused with an error.
    Repeated rows are written as often as they occur.  ``folder`` must be
    visible to all executors.  A task that runs twice writes files of its own
    name; only the files of the run that counted are listed in ``shards/``.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    store, path = _store(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        encoder = _encoder(tokenizer.value, end_id)
        store, path = _store(folder)
        shard = TaskContext.get().partitionId()
        name = f"{shard:07d}-{uuid.uuid4().hex}"
        documents = tokens = 0
        with ExitStack() as files:
            ids_file, offsets_file, documents_file = (
                files.enter_context(store.open_output_stream(f"{path}/{name}.{kind}"))
                for kind in ("tokens", "offsets", "documents"))
            for batch in pieces(batches, max_bytes=TEXT_BYTES):
                coded = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
                sizes = np.fromiter(map(len, coded), np.uint64, len(coded))
                ids_file.write(np.concatenate(coded).tobytes())
                offsets_file.write((np.uint64(tokens) + np.cumsum(sizes) - sizes).astype("<u8").tobytes())
                documents_file.write(batch.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                documents += len(coded)
                tokens += int(sizes.sum())
            offsets_file.write(np.array([tokens], "<u8").tobytes())
        yield pa.RecordBatch.from_pydict(
            {"shard": pa.array([shard], pa.int32()), "name": [name], "width": pa.array([encoder.dtype.itemsize], pa.int32()),
             "documents": [documents], "tokens": [tokens]})

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.raise_error(F.lit("a document has no doc_id")).cast("long"))
    (docs.select(doc_id.alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, SHARD_SCHEMA).write.parquet(f"{folder}/shards"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus back: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards").where("documents > 0")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    placed = shards.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    tasks = max(1, shards.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            def values(kind: str, dtype: str) -> np.ndarray:
                with store.open_input_file(f"{path}/{shard['name']}.{kind}") as file:
                    return np.frombuffer(file.read_buffer(), dtype)

            ids, documents = values("tokens", f"<u{shard['width']}"), values("documents", "<i8")
            offsets = values("offsets", "<u8").astype(np.int64)
            cuts = np.flatnonzero(np.diff(offsets[:-1] // READ_TOKENS)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(documents)]):
                low, high = offsets[first], offsets[last]
                part = ids[low:high].astype("<u4")
                column = pa.Array.from_buffers(
                    pa.large_binary(), int(last - first),
                    [None, pa.py_buffer((offsets[first:last + 1] - low) * 4), pa.py_buffer(part)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(documents[first:last]), pa.array(offsets[first:last] + shard["base"]),
                     pa.array(np.diff(offsets[first:last + 1])), column.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "token_ids"])

    return placed.repartition(tasks, "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary")
