"""Serving and report queries over a stored rules table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import ellipsize
from tillwise.functions.ranking import with_positions
from tillwise.operators.baskets import with_rank
from tillwise.session import new_work_dir
from tillwise.sources.tables import stored

# Codes that are not products (postage, fees, adjustments).
NON_PRODUCT_CODES = ["POST", "DOT", "M", "BANK CHARGES", "AMAZONFEE", "ADJ", "C2"]


def rule_order() -> list[Column]:
    """Strongest lift first, ties by the antecedent then consequent text."""
    return [F.col("lift").desc(), F.col("antecedent_str"), F.col("consequent_str")]


def query_rules(rules: DataFrame, min_confidence: float = 0.3, min_lift: float = 1.0,
                min_support: float | None = None, limit: int = 100) -> DataFrame:
    """Rules meeting inclusive thresholds, strongest lift first, at most ``limit``, ranked."""
    cond = (F.col("confidence") >= min_confidence) & (F.col("lift") >= min_lift)
    if min_support is not None:
        cond = cond & (F.col("support") >= min_support)
    top = rules.filter(cond).orderBy(*rule_order()).limit(limit)
    return with_rank(top, rule_order())


def rule_kpis(rules: DataFrame, min_confidence: float = 0.3, min_lift: float = 2.0,
              min_support: float = 0.01, limit: int = 20) -> DataFrame:
    """Count and mean measures of the rules a rules page shows after its filters and cut."""
    shown = query_rules(rules, min_confidence, min_lift, min_support, limit)
    return shown.agg(F.count(F.lit(1)).alias("rule_count"),
                     F.avg("confidence").alias("avg_confidence"),
                     F.avg("lift").alias("avg_lift"),
                     F.avg("support").alias("avg_support"))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Rank every row of an unbounded result with the distributed ranking."""
    return with_positions(df, list(order), rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))


def _has_item(side: str, term: Column, mode: str) -> Column:
    if mode == "exact":
        return F.exists(side, lambda x: F.lower(x) == F.lower(term))
    if mode == "substring":
        return F.lower(F.concat_ws(", ", side)).contains(F.lower(term))
    if mode == "regex":
        return F.lower(F.concat_ws(", ", side)).rlike(F.lower(term))
    raise ValueError("mode must be exact, substring or regex")


def related_rules(rules: DataFrame, term, mode: str = "exact") -> DataFrame:
    """Rules whose antecedent or consequent involves ``term`` (ignoring case), ranked by lift.

    ``term`` is a string or a one-row DataFrame with a ``term`` column (so the
    term can itself be computed by Spark).  ``exact`` compares whole items, so
    '2242' does not match '22423'; ``substring`` and ``regex`` search the joined text.
    """
    if isinstance(term, DataFrame):
        term = stored(term, f"{new_work_dir(term.sparkSession, 'term')}/term")  # ranking reads it more than once
        joined = rules.crossJoin(F.broadcast(term.select(F.col("term").alias("_term"))))
        t = F.col("_term")
    else:
        joined, t = rules, F.lit(term)
    hit = joined.filter(_has_item("antecedent", t, mode) | _has_item("consequent", t, mode))
    hit = hit.select(*rules.columns)
    return rank_all(hit, rule_order()).select("rank", *rules.columns)


def rule_graph(related: DataFrame, max_edges: int = 20, label_width: int = 30) -> DataFrame:
    """Directed lift-weighted edges from the first related rules; labels cut to a width.

    When cutting makes two edges equal, the later rule's weight wins.
    """
    first = related.filter(F.col("rank") <= max_edges)
    edges = first.select(F.substring("antecedent_str", 1, label_width).alias("source"),
                         F.substring("consequent_str", 1, label_width).alias("target"),
                         "lift", "rank")
    return edges.groupBy("source", "target").agg(F.max_by("lift", "rank").alias("weight"))


def rule_graph_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("source").alias("node")).union(edges.select("target")).distinct()


def strongest_rules(rules: DataFrame, top_n: int = 10, width: int = 25) -> DataFrame:
    """Top rules by lift with a short display name 'A ➡ C'."""
    top = rules.orderBy(*rule_order()).limit(top_n)
    ranked = with_rank(top, rule_order())
    name = F.concat(ellipsize("antecedent_str", width), F.lit(" ➡ "), ellipsize("consequent_str", width))
    return ranked.select("rank", name.alias("rule_name"), "confidence", "lift", "support")


def histogram(df: DataFrame, value_col: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the least and greatest value.

    The greatest value falls in the last bin; when all values are equal they
    all fall in bin 1.  Empty bins are listed with count 0; no input, no rows.
    """
    values = df.select(F.col(value_col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).filter(F.col("lo").isNotNull())
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    binned = values.crossJoin(F.broadcast(bounds)).select(
        F.when(F.col("width") == 0, F.lit(1))
        .otherwise(F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")) + 1, F.lit(bins)))
        .cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = bounds.select("lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_end"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def lookup_rows(table: DataFrame, ids: DataFrame, key: str = "rule_id") -> DataFrame:
    """Rows whose key is among ``ids``; unknown ids give nothing."""
    return table.join(ids.select(key).distinct(), key, "left_semi")


def count_rows(table: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Row count under an optional predicate."""
    t = table.filter(predicate) if predicate is not None else table
    return t.agg(F.count(F.lit(1)).alias("count"))


def count_rules(rules: DataFrame, strong_lift: float = 2.0, weak_lift: float = 1.0) -> DataFrame:
    return rules.agg(F.count(F.lit(1)).alias("total_rules"),
                     F.count_if(F.col("lift") >= strong_lift).alias("strong_rules"),
                     F.count_if(F.col("lift") < weak_lift).alias("weak_rules"))


def involves_codes(codes: Sequence[str] = tuple(NON_PRODUCT_CODES)) -> Column:
    """True when either rule side holds one of ``codes`` (trimmed, ignoring case)."""
    wanted = F.array(*[F.lit(c.strip().upper()) for c in codes])
    def side_hit(side):
        return F.exists(side, lambda x: F.array_contains(wanted, F.upper(F.trim(x))))
    return side_hit("antecedent") | side_hit("consequent")
