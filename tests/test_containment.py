"""Looking up item sets in baskets, and what the rules of a shop are then used for.  All rows are made up."""

from __future__ import annotations

import itertools
import random

from tillwise.operators import baskets

BASKETS = "InvoiceNo string, items array<string>"


def _random_baskets(n, seed=3):
    rng = random.Random(seed)
    return [(str(i), sorted(rng.sample("abcdefgh", rng.randint(1, 5)) + ["z"] * (rng.random() < 0.7))) for i in range(n)]


def test_each_segment_has_its_own_rules(spark):
    rows = [("Big", no, items) for no, items in _random_baskets(700, 6)] + [
        ("Small", str(i), ["a", "b"]) for i in range(6)] + [("Tiny", str(i), ["a", "b"]) for i in range(4)]
    got = baskets.segment_rules(spark.createDataFrame(rows, "Segment string, " + BASKETS), 0.01, 5, 0.3).collect()
    want = set()
    for segment in ("Big", "Small", "Tiny"):
        held = [set(items) for s, _, items in rows if s == segment]
        counts = {}
        for items in held:
            for k in range(1, len(items) + 1):
                for c in itertools.combinations(sorted(items), k):
                    counts[c] = counts.get(c, 0) + 1
        for items, n in counts.items():
            if len(items) > 1 and n >= 5 and 100 * n >= len(held):
                for c in items:
                    rest = tuple(v for v in items if v != c)
                    if n / counts[rest] >= 0.3:
                        want.add((segment, rest, c, round(n / counts[rest], 9), round(n / len(held), 9)))
    assert {(r.Segment, tuple(r.antecedent), r.consequent[0], round(r.confidence, 9), round(r.support, 9))
            for r in got} == want
    assert len(got) == len(want)
