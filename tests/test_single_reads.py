"""Inputs that take long to work out are read once, however often a report uses them.  All rows are made up."""

from __future__ import annotations

from tillwise.operators import baskets, rule_reports

BASKETS = "InvoiceNo string, items array<string>"
ROWS = [(str(i), ["a", "b", "c"][: 2 + i % 2]) for i in range(40)]


def counted(df):
    """``df`` and a counter of the rows that were read of it."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), reads


def test_rules_by_lift(spark):
    bk, reads = counted(spark.createDataFrame(ROWS, BASKETS))
    rules = {(*r.antecedent, "->", *r.consequent): r for r in baskets.rules_by_lift(bk, 0.3, 1.0).collect()}
    assert len(rules) == 12 and reads.value == len(ROWS)
    rule = rules["a", "->", "b", "c"]
    assert (rule.antecedent_support, rule.consequent_support, rule.support, rule.confidence) == (1.0, 0.5, 0.5, 0.5)


def test_mining_summary(spark):
    bk, reads = counted(spark.createDataFrame(ROWS, BASKETS))
    counts = {r.setting: r.result_count for r in baskets.mining_summary(bk, 0.3, 0.8, 1.0, 0.3).collect()}
    assert counts == {"rules_support_0.8": 2, "rules_support_0.3": 12, "pairs_support_0.3": 3}
    assert reads.value == len(ROWS)


def test_related_rules(spark):
    term, reads = counted(spark.createDataFrame([("C",)], "term string"))
    rules = baskets.association_rules(spark.createDataFrame(ROWS, BASKETS), 0.3, 0.3)
    assert rule_reports.related_rules(rules, term).count() == 7
    assert reads.value == 1
