"""Profiling and data-quality reports.  Each report is one or two passes over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.columns import percent
from tillwise.functions.ranking import exact_quantiles

RAW_EXPECTED_TYPES = {
    "InvoiceNo": "string", "StockCode": "string", "Description": "string", "Quantity": "int",
    "InvoiceDate": "string", "UnitPrice": "double", "CustomerID": "string", "Country": "string",
}
RAW_RANGES = {"Quantity": (0, 10000), "UnitPrice": (0, 10000)}


def data_profile(clean: DataFrame) -> DataFrame:
    """Size, distinct keys (null counts as one more value), date range and money totals."""
    def distinct_with_null(c):
        has_null = F.coalesce(F.max(F.when(F.col(c).isNull(), 1).otherwise(0)), F.lit(0))
        return (F.count_distinct(c) + has_null).cast("long")
    return clean.agg(
        F.count(F.lit(1)).alias("total_records"),
        distinct_with_null("CustomerID").alias("unique_customers"),
        distinct_with_null("StockCode").alias("unique_products"),
        distinct_with_null("Country").alias("unique_countries"),
        distinct_with_null("InvoiceNo").alias("unique_invoices"),
        F.min("InvoiceDate").alias("date_min"),
        F.max("InvoiceDate").alias("date_max"),
        F.sum("TotalAmount").alias("total_revenue"),
        F.avg("TotalAmount").alias("avg_transaction_value"))


def missing_values(df: DataFrame) -> DataFrame:
    """Null (and, for floating columns, NaN) count and share for every column."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"{f.name}__missing_count"))
    wide = df.agg(*aggs)
    names = df.columns
    long = (wide.select("_total", F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(i).alias("_ord"),
                 F.col(f"`{n}__missing_count`").alias("missing_count"))
        for i, n in enumerate(names)])).alias("_r"))
        .select("_r.*", "_total"))
    return long.orderBy("_ord").select(
        "column_name", "missing_count",
        percent("missing_count", "_total").alias("missing_pct"),
        F.col("_total").alias("total_rows"))


def duplicate_check(df: DataFrame, key: Sequence[str] = ("InvoiceNo", "StockCode")) -> DataFrame:
    """Surplus whole-row copies, and key groups seen on more than one row.

    Whole rows are told apart by a digest next to the key, so that long texts
    are not shuffled, and rows are shuffled by key alone, which serves both
    groupings.
    """
    texts = [(F.col(f"`{c}`") + 0 if kind in ("double", "float") else F.col(f"`{c}`")).cast("string")  # -0.0 equals 0.0
             for c, kind in df.dtypes]
    # nulls are kept apart from texts, and each text ends where its length says
    values = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    rows = (df.select(*key, F.unhex(F.md5(F.concat(*values))).alias("_row")).repartition(*key)
            .groupBy(*key, "_row").agg(F.count(F.lit(1)).alias("_n")))
    keyed = rows.groupBy(*key).agg(F.sum("_n").alias("_kn"))
    full = rows.agg(F.sum("_n").alias("total_rows"), F.sum(F.col("_n") - 1).alias("full_row"))
    pairs = keyed.agg(F.count_if(F.col("_kn") > 1).alias("invoice_stock"))
    both = full.crossJoin(pairs)
    long = both.select(
        F.coalesce(F.col("total_rows"), F.lit(0)).alias("total_rows"),
        F.explode(F.array(
            F.struct(F.lit("full_row").alias("check"),
                     F.coalesce(F.col("full_row"), F.lit(0)).alias("duplicate_count")),
            F.struct(F.lit("invoice_stock").alias("check"),
                     F.col("invoice_stock").alias("duplicate_count")))).alias("_r"))
    return long.select(
        "_r.check", F.col("_r.duplicate_count").cast("long").alias("duplicate_count"),
        percent("_r.duplicate_count", "total_rows").alias("duplicate_pct"),
        F.col("total_rows").cast("long").alias("total_rows"))


def type_check(df: DataFrame, expected: Mapping[str, str] = None) -> DataFrame:
    """Expected columns that are missing or have a different type name."""
    expected = dict(expected or RAW_EXPECTED_TYPES)
    actual = dict(df.dtypes)
    rows = [(name, want, actual.get(name)) for name, want in expected.items()
            if actual.get(name) != want]
    schema = "column_name string, expected_type string, actual_type string"
    return df.sparkSession.createDataFrame(rows, schema)


def range_check(df: DataFrame, ranges: Mapping[str, tuple] = None) -> DataFrame:
    """Values strictly outside [min, max] per column (either bound optional; nulls pass).

    Only columns present in the table with at least one violation are reported.
    """
    ranges = {c: b for c, b in (ranges or RAW_RANGES).items() if c in df.columns}
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c, (lo, hi) in ranges.items():
        below = F.count_if(F.col(c) < lo) if lo is not None else F.lit(0).cast("long")
        above = F.count_if(F.col(c) > hi) if hi is not None else F.lit(0).cast("long")
        aggs += [below.alias(f"{c}__below"), above.alias(f"{c}__above")]
    wide = df.agg(*aggs)
    parts = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("_ord"),
                      F.col(f"`{c}__below`").alias("below_min"),
                      F.col(f"`{c}__above`").alias("above_max"))
             for i, c in enumerate(ranges)]
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "column_name string, below_min bigint, above_max bigint, "
                "violation_count bigint, violation_pct double")
    long = wide.select("_total", F.explode(F.array(*parts)).alias("_r")).select("_r.*", "_total")
    long = long.withColumn("violation_count", F.col("below_min") + F.col("above_max"))
    return (long.filter(F.col("violation_count") > 0).orderBy("_ord")
            .select("column_name", "below_min", "above_max", "violation_count",
                    percent("violation_count", "_total").alias("violation_pct")))


def referential_integrity(child: DataFrame, parent: DataFrame, key: str = "StockCode",
                          child_key=None) -> DataFrame:
    """Child rows whose key has no parent row (a null key is an orphan), per key value.

    The parent side is reduced to its distinct keys; adaptive execution picks a
    broadcast at run time when that side turns out small.
    """
    ck = child_key if child_key is not None else F.col(key)
    keyed = child.select(ck.alias("_k"))
    total = keyed.agg(F.count(F.lit(1)).alias("_total"))
    parents = parent.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = keyed.join(parents, "_k", "left_anti")
    per_key = orphans.groupBy("_k").agg(F.count(F.lit(1)).alias("orphan_lines"))
    return (per_key.crossJoin(F.broadcast(total))
            .select(F.col("_k").alias(key), "orphan_lines",
                    percent("orphan_lines", "_total").alias("orphan_pct")))


def validate_transactions(df: DataFrame, key: Sequence[str] = ("InvoiceNo", "StockCode"),
                          expected: Mapping[str, str] = None,
                          ranges: Mapping[str, tuple] = None) -> DataFrame:
    """One long report of missing, duplicate-key, type and range checks.

    Missing and range counts come from one wide aggregate and the duplicate
    count from one grouping on the key, so the input is scanned twice in all;
    type checks read only the schema.  ``passed`` is true when no type or
    range row has a positive value.  A column of the wrong type is checked as far as its
    values are numbers; without a key column there is no duplicate row.
    """
    expected = expected or {c: RAW_EXPECTED_TYPES[c] for c in
                            ("InvoiceNo", "StockCode", "Quantity", "UnitPrice")}
    ranges = {c: b for c, b in (ranges or RAW_RANGES).items() if c in df.columns}
    keyed = set(key) <= set(df.columns)
    actual = dict(df.dtypes)
    type_failures = [name for name, want in expected.items() if actual.get(name) != want]
    aggs = [F.count(F.lit(1)).alias("_total")]
    for f in df.schema.fields:
        missing = F.col(f"`{f.name}`").isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(F.col(f"`{f.name}`"))
        aggs.append(F.count_if(missing).alias(f"_miss_{f.name}"))
    for c, (lo, hi) in ranges.items():
        number, out = F.col(c).try_cast("double"), F.lit(False)
        if lo is not None:
            out = out | (number < lo)
        if hi is not None:
            out = out | (number > hi)
        aggs.append(F.count_if(out).alias(f"_range_{c}"))
    wide = df.agg(*aggs)
    if keyed:
        pairs = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                 .agg(F.count_if(F.col("_n") > 1).alias("_pairs")))
        wide = wide.crossJoin(pairs)

    def row(check, name, value):
        return F.struct(F.lit(check).alias("check"), F.lit(name).alias("column_name"),
                        value.cast("long").alias("value"))
    rows = [row("missing", f.name, F.col(f"`_miss_{f.name}`")) for f in df.schema.fields]
    if keyed:
        rows.append(row("duplicate", ",".join(key), F.col("_pairs")))
    rows += [row("type", name, F.lit(1)) for name in type_failures]
    rows += [row("range", c, F.col(f"_range_{c}")) for c in ranges]
    range_total = sum((F.col(f"_range_{c}") for c in ranges), F.lit(0))
    passed = F.lit(not type_failures) & (range_total == 0)
    long = wide.select("_total", passed.alias("passed"), F.explode(F.array(*rows)).alias("_r"))
    long = long.filter((F.col("_r.check") != "range") | (F.col("_r.value") > 0))
    pct = F.when(F.col("_r.check") == "type", F.lit(None).cast("double")) \
        .otherwise(percent("_r.value", "_total"))
    return long.select("_r.check", "_r.column_name", "_r.value", pct.alias("pct"), "passed")


def summary_stats(df: DataFrame, columns: Sequence[str] = ("Quantity", "UnitPrice", "TotalAmount")) -> DataFrame:
    """count, mean, median, min, max, sample std and quartiles per numeric column.

    Moments come from one partial aggregation; quantiles are exact (linear
    interpolation) and computed with the distributed histogram method, so no
    task has to hold all distinct values of a column.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("_ord"),
                 F.col(c).cast("double").alias("v"))
        for i, c in enumerate(columns)])).alias("_r")).select("_r.*")
    moments = long.groupBy("column_name", "_ord").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.min("v").alias("min"), F.max("v").alias("max"),
        F.stddev_samp("v").alias("std"))
    quantiles = exact_quantiles(long, "column_name", "v", [0.5, 0.25, 0.75], ["median", "q1", "q3"])
    stats = moments.join(quantiles, "column_name", "left")
    return stats.orderBy("_ord").select("column_name", "count", "mean", "median", "min", "max", "std", "q1", "q3")


def feed_quality(records: DataFrame, decoded: DataFrame) -> DataFrame:
    """Health of a message feed: copies, re-sent messages and unusable records.

    ``copy_rows`` are rows repeating an earlier (topic, partition, offset);
    ``resent_records`` are distinct positions whose exact key and value were
    already delivered at another position; ``undecodable`` carry a value that
    is not a transaction message; ``missing_event_time`` decode but have no
    usable event time.  Each figure is one aggregate over a partial grouping.
    """
    positions = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("key").alias("key"), F.first("value").alias("value"))
    messages = positions.groupBy("key", "value").agg(F.count(F.lit(1)).alias("_positions"))
    pos = positions.agg(F.sum("_copies").alias("total_records"), F.count(F.lit(1)).alias("distinct_positions"))
    msg = messages.agg(F.count(F.lit(1)).alias("distinct_messages"),
                       F.sum(F.col("_positions") - 1).alias("resent_records"))
    dec = decoded.agg(
        F.count_if(F.col("InvoiceNo").isNull()).alias("undecodable"),
        F.count_if(F.col("InvoiceNo").isNotNull() & F.col("EventTime").isNull()).alias("missing_event_time"))
    out = pos.crossJoin(msg).crossJoin(dec)
    return out.select(
        F.col("total_records").cast("long"), F.col("distinct_positions").cast("long"),
        F.col("distinct_messages").cast("long"),
        (F.col("total_records") - F.col("distinct_positions")).cast("long").alias("copy_rows"),
        F.col("resent_records").cast("long"), F.col("undecodable").cast("long"),
        F.col("missing_event_time").cast("long"))
