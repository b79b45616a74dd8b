"""Market-basket analysis: baskets, frequent itemsets, association rules and pair counts.

Support is ``freq / N`` with ``N`` the number of baskets considered; an itemset is
frequent when ``freq >= ceil(min_support * N)`` (equivalently ``freq / N >= min_support``).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import array_str
from tillwise.functions.ranking import with_positions
from tillwise.session import new_work_dir
from tillwise.sources.tables import stored

RULE_COLUMNS = ["rule_id", "antecedent", "consequent", "antecedent_str", "consequent_str",
                "confidence", "lift", "support"]


def build_baskets(lines: DataFrame, min_basket_size: int = 2, item_col: str = "StockCode",
                  basket_col: str | list[str] = "InvoiceNo") -> DataFrame:
    """Distinct items per basket, sorted by code points; smaller baskets are dropped.

    Partial aggregation builds the sets map-side, so repeated lines cost nothing
    after the first stage.
    """
    baskets = (lines.groupBy(basket_col)
               .agg(F.array_sort(F.collect_set(item_col)).alias("items"))
               .withColumn("n_items", F.size("items").cast("int")))
    if min_basket_size and min_basket_size > 1:
        baskets = baskets.filter(F.col("n_items") >= min_basket_size)
    return baskets


def _basket_count(baskets: DataFrame) -> DataFrame:
    return baskets.agg(F.count(F.lit(1)).alias("_N"))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All itemsets contained in at least ``ceil(min_support * N)`` baskets.

    Sets grow by one item a round.  A row of ``open_sets`` is a frequent set that
    a basket holds, with the items of that basket that still make it a frequent
    set.  Only two such items together can make a longer set, so baskets shrink
    from round to round, and what is shuffled follows their number.
    """
    work = new_work_dir(baskets.sparkSession, "itemsets")
    open_sets = stored(baskets.select(F.monotonically_increasing_id().alias("basket"),
                                      F.array().cast("array<string>").alias("held"), F.array_sort("items").alias("items")),
                       f"{work}/baskets")
    total = open_sets.count()
    needed = math.ceil(min_support * total)
    found = []
    while True:
        options = open_sets.select("basket", "held", F.explode("items").alias("item"))
        counts = options.groupBy("held", "item").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= needed)
        found.append(stored(counts, f"{work}/sets-{len(found) + 1}"))
        if found[-1].count() <= len(found):  # a set of n + 1 items has n + 1 subsets of n items, all frequent
            break
        kept = (options.join(found[-1], ["held", "item"]).groupBy("basket", "held")
                .agg(F.array_sort(F.collect_list("item")).alias("items")).where(F.size("items") > 1))
        kept = stored(kept, f"{work}/open-{len(found)}")
        open_sets = kept.select("basket", "held", "items", F.posexplode("items").alias("place", "item")).select(
            "basket", F.concat("held", F.array("item")).alias("held"),
            F.expr("slice(items, place + 2, size(items))").alias("items"))
    return reduce(DataFrame.unionByName, found).select(
        F.concat("held", F.array("item")).alias("items"), "freq", (F.col("freq") / total).alias("support"))


def rule_id(antecedent: Column, consequent: Column) -> Column:
    """Content hash of the two sorted rule sides, stable across runs and partitionings."""
    return F.sha1(F.concat(F.concat_ws(",", antecedent), F.lit(" -> "), F.concat_ws(",", consequent)))


def format_rules(rules: DataFrame) -> DataFrame:
    """Sorted sides, their ', '-joined text and a content-hash ``rule_id``."""
    sided = rules.withColumns({"antecedent": F.array_sort("antecedent"),
                               "consequent": F.array_sort("consequent")})
    return sided.select(
        rule_id(F.col("antecedent"), F.col("consequent")).alias("rule_id"),
        "antecedent", "consequent",
        array_str("antecedent").alias("antecedent_str"),
        array_str("consequent").alias("consequent_str"),
        "confidence", "lift", "support")


def association_rules(baskets: DataFrame, min_support: float = 0.01,
                      min_confidence: float = 0.3) -> DataFrame:
    """Rules ``A -> c`` with a single-item consequent and confidence >= the minimum.

    ``support = freq(A + c) / N``, ``lift = confidence / (freq(c) / N)``.
    """
    sets = frequent_itemsets(baskets, min_support)
    splits = sets.where(F.size("items") > 1).select("freq", "support", F.explode("items").alias("item"), "items").select(
        "freq", "support", F.array_remove("items", F.col("item")).alias("antecedent"), F.array("item").alias("consequent"))
    given = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_given"))
    usual = sets.select(F.col("items").alias("consequent"), F.col("support").alias("_usual"))
    rules = splits.join(given, "antecedent").withColumn("confidence", F.col("freq") / F.col("_given"))
    rules = rules.where(F.col("confidence") >= min_confidence).join(usual, "consequent")
    return format_rules(rules.withColumn("lift", F.col("confidence") / F.col("_usual")))


def segment_rules(baskets: DataFrame, min_support: float = 0.01, min_baskets: int = 5,
                  min_confidence: float = 0.3) -> DataFrame:
    """Association rules of each ``Segment``, measured over the baskets of that segment only.

    An itemset must also be in ``min_baskets`` baskets, because in a small
    segment a share alone lets chance through.  Segments are mined one after
    another, each spread over the cluster, so there should be few of them.
    ``baskets`` should be a stored table, best partitioned by ``Segment``.
    """
    parts = [baskets.sparkSession.createDataFrame(
        [], "Segment string, antecedent array<string>, consequent array<string>, "
            "confidence double, lift double, support double")]
    for segment, size in baskets.groupBy("Segment").count().orderBy("Segment").collect():
        needed = max(min_baskets, math.ceil(round(min_support * size, 9)))
        if needed > size:
            continue
        # half a basket less, so that rounding the share back to a count gives ``needed``
        rules = association_rules(baskets.where(F.col("Segment") == segment), (needed - 0.5) / size, min_confidence)
        parts.append(rules.select(F.lit(segment).alias("Segment"), "antecedent", "consequent",
                                  "confidence", "lift", "support"))
    return reduce(DataFrame.unionByName, parts)


def top_rules(rules: DataFrame, top_n: int = 20, sort_by: str = "lift") -> DataFrame:
    """The strongest ``top_n`` rules by lift, confidence or support (ties by the side texts)."""
    if sort_by not in ("lift", "confidence", "support"):
        raise ValueError("sort_by must be lift, confidence or support")
    ranked = rules.orderBy(F.col(sort_by).desc(), "antecedent_str", "consequent_str").limit(top_n)
    return with_rank(ranked, [F.col(sort_by).desc(), F.col("antecedent_str"), F.col("consequent_str")])


def with_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Rank the rows of an already-limited result (a top-k) from 1.

    Only used after ``limit``, so the unpartitioned window sees at most k rows.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _splits(itemsets: DataFrame, max_len: int | None) -> DataFrame:
    """Every split of each itemset of two or more items into antecedent and consequent."""
    multi = itemsets.filter(F.size("items") >= 2)
    if max_len:
        multi = multi.filter(F.size("items") <= max_len)
    masks = F.expr("sequence(1, shiftleft(1, size(items)) - 2)")
    exploded = multi.select("items", F.col("freq").alias("freq_s"), "support", F.explode(masks).alias("mask"))
    return exploded.select(
        "items", "freq_s", "support",
        F.expr("filter(items, (x, i) -> shiftright(mask, i) & 1 = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> shiftright(mask, i) & 1 = 0)").alias("consequent"))


def rules_by_lift(baskets: DataFrame, min_support: float = 0.02, min_lift: float = 1.0,
                  max_len: int | None = None) -> DataFrame:
    """Every split of each frequent itemset (multi-item consequents too), kept by lift.

    Splits grow as ``2^k - 2`` per itemset of size k; ``max_len`` bounds k when
    low supports make very long itemsets frequent.
    """
    sets = frequent_itemsets(baskets, min_support)
    lookup = sets.select(F.col("items").alias("_side"), F.col("freq").alias("_f"), F.col("support").alias("_s"))
    splits = _splits(sets, max_len)
    with_a = splits.join(lookup.withColumnRenamed("_side", "antecedent")
                         .withColumnsRenamed({"_f": "freq_a", "_s": "antecedent_support"}), "antecedent")
    with_c = with_a.join(lookup.withColumnRenamed("_side", "consequent")
                         .withColumnRenamed("_s", "consequent_support"), "consequent")
    rules = with_c.select("antecedent", "consequent", "antecedent_support", "consequent_support", "support",
                          (F.col("freq_s") / F.col("freq_a")).alias("confidence"))
    rules = rules.withColumn("lift", F.col("confidence") / F.col("consequent_support"))
    return rules.filter(F.col("lift") >= min_lift)


def frequent_pairs(baskets: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Unordered item pairs bought together in at least ``min_support`` of baskets.

    Apriori pruning: a pair can only be frequent when both items are, so each
    basket is first cut to its frequent items (at most ``1 / min_support`` times
    the mean basket size of them exist) before its pairs are formed.
    """
    n = _basket_count(baskets)
    items = baskets.select("InvoiceNo", F.explode("items").alias("item"))
    item_freq = items.groupBy("item").agg(F.count(F.lit(1)).alias("_f"))
    frequent = (item_freq.crossJoin(F.broadcast(n))
                .filter(F.col("_f") / F.col("_N") >= min_support).agg(F.collect_list("item").alias("_frequent")))
    cut = (baskets.crossJoin(F.broadcast(frequent))  # one row
           .select(F.array_sort(F.array_intersect("items", "_frequent")).alias("items")))
    pairs = cut.select(F.explode(F.expr(
        "flatten(transform(items, (a, i) -> transform(slice(items, i + 2, size(items)), b -> struct(a, b))))"
    )).alias("p")).select(F.col("p.a").alias("item_a"), F.col("p.b").alias("item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("pair_count"))
    return (counts.crossJoin(F.broadcast(n))
            .filter(F.col("pair_count") / F.col("_N") >= min_support)
            .select("item_a", "item_b", "pair_count",
                    (F.col("pair_count") / F.col("_N")).alias("support")))


def mining_summary(baskets: DataFrame, low_support: float = 0.01, high_support: float = 0.02,
                   min_lift: float = 1.0, pair_support: float = 0.02) -> DataFrame:
    """Result counts per mining setting; rules are mined once at the lower support."""
    baskets = stored(baskets, f"{new_work_dir(baskets.sparkSession, 'mining_summary')}/baskets")
    rules = rules_by_lift(baskets, low_support, min_lift)
    counts = rules.agg(
        F.count_if(F.col("support") >= high_support).alias("high"),
        F.count(F.lit(1)).alias("low"))
    pairs = frequent_pairs(baskets, pair_support).agg(F.count(F.lit(1)).alias("pairs"))
    both = counts.crossJoin(pairs)
    return both.select(F.explode(F.array(
        F.struct(F.lit(f"rules_support_{high_support}").alias("setting"), F.col("high").alias("result_count")),
        F.struct(F.lit(f"rules_support_{low_support}").alias("setting"), F.col("low").alias("result_count")),
        F.struct(F.lit(f"pairs_support_{pair_support}").alias("setting"), F.col("pairs").alias("result_count")),
    )).alias("r")).select("r.setting", F.col("r.result_count").cast("long").alias("result_count"))


def item_vocabulary(baskets: DataFrame) -> DataFrame:
    """Every item in some basket with its zero-based position in code-point order."""
    items = baskets.select(F.explode("items").alias("item")).distinct()
    vocab = with_positions(items, [F.col("item")], "_pos", "vocab_size")
    return vocab.select("item", (F.col("_pos") - 1).cast("int").alias("index"),
                        F.col("vocab_size").cast("int").alias("vocab_size"))


def encode_baskets(baskets: DataFrame) -> DataFrame:
    """Sparse presence vectors: sorted vocabulary positions of each basket's items."""
    vocab = item_vocabulary(baskets)
    exploded = baskets.select("InvoiceNo", F.explode("items").alias("item"))
    indexed = exploded.join(vocab, "item")
    return (indexed.groupBy("InvoiceNo")
            .agg(F.first("vocab_size").alias("vocab_size"),
                 F.array_sort(F.collect_list("index")).alias("indices")))


def density_clusters(baskets: DataFrame, min_samples: int = 5) -> DataFrame:
    """Density clustering of standardised 0/1 basket vectors at eps = 0.5.

    Two different baskets are at least 2 apart once standardised, so only
    identical baskets are neighbours: a basket is a core point (and its set a
    cluster) when at least ``min_samples`` invoices share its exact item set;
    everything else is noise (-1).  Cluster numbers come from a distributed
    ranking of the qualifying sets.
    """
    sets = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("group_size"))
    dense = sets.filter(F.col("group_size") >= min_samples)
    numbered = with_positions(dense.select("items"), [F.col("items")], "_pos")
    numbered = numbered.select("items", (F.col("_pos") - 1).cast("int").alias("_cluster"))
    labelled = sets.join(numbered, "items", "left")
    out = baskets.select("InvoiceNo", "items").join(labelled, "items")
    return out.select(
        "InvoiceNo",
        F.coalesce(F.col("_cluster"), F.lit(-1)).cast("int").alias("Cluster"),
        F.col("group_size").cast("long").alias("group_size"),
        (F.col("group_size") < min_samples).alias("is_noise"))
