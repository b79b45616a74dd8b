"""Distributed ranking.

``row_number``/``ntile`` over an unpartitioned window move a whole table into
one task.  Here the table is range-partitioned on the ordering, each partition
is sorted and numbered locally, and the per-partition row counts (one row per
partition, so a bounded broadcast) give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id = partition id << 33 | row within partition


def _num_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_positions(df: DataFrame, order: Sequence[str | Column], pos_col: str = "position",
                   total_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    The ordering must be strict (break ties with a key column).  The numbered
    range partitions are checkpointed, so the counts and the rows read the
    same materialised partitioning.
    """
    n_parts = partitions or _num_partitions(df)
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    pid = F.shiftright("_mid", _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"))
    out = (ranged.withColumn("_pid", pid).withColumn("_local", local)
           .join(F.broadcast(offsets), "_pid")
           .withColumn(pos_col, F.col("_offset") + F.col("_local") + 1))
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    return out.drop("_mid", "_pid", "_local", "_offset", "_total")


def ntile_of(position: str | Column, total: str | Column, buckets: int) -> Column:
    """The bucket (1..buckets) of a 1-based position, as SQL ``ntile`` assigns it:
    the first ``total % buckets`` buckets hold one row more than the rest."""
    r = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / buckets)
    m = n - q * buckets
    cut = m * (q + 1)
    big = F.floor((r - 1) / (q + 1)) + 1
    small = m + F.floor((r - cut - 1) / F.greatest(q, F.lit(1))) + 1
    return F.when(r <= cut, big).otherwise(small).cast("int")


def with_ntile(df: DataFrame, order: Sequence[str | Column], buckets: int, out_col: str) -> DataFrame:
    """Distributed equivalent of ``ntile(buckets) over (order by ...)``."""
    ranked = with_positions(df, order, "_pos", "_n_total")
    return ranked.withColumn(out_col, ntile_of("_pos", "_n_total", buckets)).drop("_pos", "_n_total")


def exact_quantiles(df: DataFrame, group_col: str, value_col: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position ``p * (n - 1)``.

    No task holds a whole group: values are first reduced to a histogram
    (value, count), which is range-partitioned on (group, value) and
    checkpointed; each partition gets local running counts, and per-partition
    totals (one row per partition and group, broadcast) give global offsets.
    The rows holding the two order statistics around each position are then
    picked out with one conditional aggregate.
    """
    names = list(names or [f"q{p}" for p in probs])
    n_parts = partitions or _num_partitions(df)
    hist = (df.select(group_col, value_col).where(F.col(value_col).isNotNull())
            .groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_w")))
    ranged = (hist.repartitionByRange(n_parts, group_col, value_col)
              .withColumn("_pid", F.spark_partition_id()))
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    local = Window.partitionBy("_pid", group_col).orderBy(value_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_before", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    per_part = ranged.groupBy("_pid", group_col).agg(F.sum("_w").alias("_pw"))
    earlier = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid", group_col,
        F.coalesce(F.sum("_pw").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_pw").over(Window.partitionBy(group_col)).alias("_n"))
    cum = (with_local.join(F.broadcast(offsets), ["_pid", group_col])
           .withColumn("_start", F.col("_offset") + F.col("_before")))
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            holds = (F.col("_start") <= idx) & (idx < F.col("_start") + F.col("_w"))
            aggs.append(F.max(F.when(holds, F.col(value_col))).alias(f"_{side}{i}"))
    aggs.append(F.first("_n").alias("_n"))
    picked = cum.groupBy(group_col).agg(*aggs)
    out = [F.col(group_col)]
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(p) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        out.append((lo + (hi - lo) * frac).alias(name))
    return picked.select(*out)
