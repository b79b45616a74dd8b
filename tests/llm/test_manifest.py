"""The dataset manifest against a tree hashed in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillwise.llm.manifest import FIELDS, read_manifest, verify_rows, write_manifest
from tillwise.session import new_work_dir

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def roots(rows: list[tuple]) -> tuple[dict, str]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: top([x[2] for x in sorted(groups[s])]) for s in order}
    return subroots, top(list(subroots.values()))


@pytest.fixture(scope="module")
def rows():
    """Sources of 1 to 800 rows, so that trees of one and of several segments occur."""
    sizes = {None: 2, "": 1, "a": 3, "é": 9, "b": 10, "large": 800}
    made = [(source, i) for source, n in sizes.items() for i in range(n)]
    return [(number, source, "en" if i % 3 else None, i, None if i % 7 == 0 else f"line {i}\nlast: ü")
            for number, (source, i) in enumerate(made)]


def test_roots_and_proofs(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("clash") for c in ("root", "leaf", "place", "digest")})
    folder = new_work_dir(spark, "test-manifest")
    write_manifest(docs.repartition(5), folder)
    manifest = read_manifest(spark, folder)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    found = verify_rows(changed.where("doc_id <> 5"), manifest).collect()
    subroots, root = roots(rows)
    assert manifest.root == root and len(found) == len(rows)
    by_id = {row[0]: row for row in rows}
    for r in found:
        row = by_id[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (leaf(row), subroots[row[1]], root)
        assert r.verified == (r.doc_id != 5 and (r.doc_id % 2 == 1 or row[4] is None))
        up = r.leaf
        for step in r.proof:
            up = digest("".join([*step.others[:step.digit], up, *step.others[step.digit:]]))
        assert up == root


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = [(None, None, None, None, None)] * 2 + [(1, "a", "en", 1, "x")] * 5 + [(1, "a", "en", 1, "y"), (2, "a", "en", 1, "z")]
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = write_manifest(docs, new_work_dir(spark, "test-manifest"))
    assert manifest.root == roots(rows)[1]
    found = verify_rows(docs, manifest).collect()
    assert len(found) == len(rows) and all(r.verified for r in found)
    assert [r.verified for r in verify_rows(docs.where("text = 'z'"), manifest).collect()].count(True) == 1


def test_one_row_and_no_rows(spark):
    one = [(7, "a", None, 3, "abc")]
    manifest = write_manifest(spark.createDataFrame(one, SCHEMA), new_work_dir(spark, "test-manifest"))
    assert manifest.root == leaf(one[0])
    assert verify_rows(spark.createDataFrame(one, SCHEMA), manifest).first().verified
    none = spark.createDataFrame([], SCHEMA)
    manifest = write_manifest(none, new_work_dir(spark, "test-manifest"), FIELDS)
    assert manifest.root is None and verify_rows(none, manifest).count() == 0
