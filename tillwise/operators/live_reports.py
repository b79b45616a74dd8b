"""Serving and report queries over the live revenue, product and alert tables.

"Now" is the ``as_of`` argument: a timestamp, or ``None`` for the greatest
WindowStart in the table (computed as a one-row aggregate, never collected).
Figures over overlapping sliding windows are added as they are, so a line can
count up to (length / slide) times; ``non_overlapping`` keeps only windows
whose start is a multiple of their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.baskets import with_rank


def _with_as_of(df: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        ref = df.agg(F.max("WindowStart").alias("_as_of"))
        return df.crossJoin(F.broadcast(ref))
    return df.withColumn("_as_of", F.lit(as_of).cast("timestamp"))


def _recent(df: DataFrame, as_of, seconds: int) -> DataFrame:
    t = _with_as_of(df, as_of)
    return t.filter(F.col("WindowStart") >= F.col("_as_of") - F.make_interval(secs=F.lit(seconds))).drop("_as_of")


def non_overlapping(df: DataFrame) -> DataFrame:
    """Keep windows whose start is a whole multiple of their length (tumbling subset)."""
    length = F.unix_timestamp("WindowEnd") - F.unix_timestamp("WindowStart")
    return df.filter(F.unix_timestamp("WindowStart") % length == 0)


def recent_revenue(revenue: DataFrame, minutes: int = 15, as_of=None, limit: int = 1000) -> DataFrame:
    """Revenue windows of the last ``minutes``, newest first, at most ``limit``, ranked."""
    order = [F.col("WindowStart").desc(), F.col("Country")]
    rows = _recent(revenue, as_of, minutes * 60).orderBy(*order).limit(limit)
    return with_rank(rows, order).select("rank", "WindowStart", "WindowEnd", "Country", "TotalRevenue",
                                         "TransactionCount", "UniqueCustomers")


def recent_top_products(products: DataFrame, minutes: int = 10, as_of=None, limit: int = 10) -> DataFrame:
    """Highest-revenue product windows of the last ``minutes``; a product may repeat per window."""
    order = [F.col("TotalRevenue").desc(), F.col("WindowStart").desc(), F.col("StockCode"), F.col("Description")]
    rows = _recent(products, as_of, minutes * 60).orderBy(*order).limit(limit)
    return with_rank(rows, order).select("rank", "WindowStart", "WindowEnd", "StockCode", "Description",
                                         "TotalQuantity", "TotalRevenue", "TransactionCount")


def revenue_kpis(recent: DataFrame, non_overlapping_only: bool = False) -> DataFrame:
    """Headline totals over revenue windows; summed_customers adds distinct counts as they are.

    With ``non_overlapping_only`` only windows starting on a multiple of their
    length are added, so each line counts once.
    """
    if non_overlapping_only:
        recent = non_overlapping(recent)
    agg = recent.agg(F.sum("TotalRevenue").alias("total_revenue"),
                     F.sum("TransactionCount").cast("long").alias("total_lines"),
                     F.sum("UniqueCustomers").cast("long").alias("summed_customers"))
    return agg.select(
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        F.coalesce("total_lines", F.lit(0)).cast("long").alias("total_lines"),
        F.coalesce("summed_customers", F.lit(0)).cast("long").alias("summed_customers"),
        F.coalesce(F.try_divide("total_revenue", F.col("total_lines").cast("double")), F.lit(0.0))
        .alias("avg_line_value"))


def revenue_timeline(recent: DataFrame) -> DataFrame:
    """Revenue, lines and countries per window start, in time order."""
    return (recent.groupBy("WindowStart")
            .agg(F.sum("TotalRevenue").alias("revenue"), F.sum("TransactionCount").cast("long").alias("lines"),
                 F.count_distinct("Country").alias("countries"))
            .orderBy("WindowStart"))


def country_totals(recent: DataFrame, top_n: int | None = None, non_overlapping_only: bool = False) -> DataFrame:
    """Revenue, lines and summed customers per country, ranked by revenue."""
    if non_overlapping_only:
        recent = non_overlapping(recent)
    per = recent.groupBy("Country").agg(F.sum("TotalRevenue").alias("revenue"),
                                        F.sum("TransactionCount").cast("long").alias("lines"),
                                        F.sum("UniqueCustomers").cast("long").alias("summed_customers"))
    order = [F.col("revenue").desc(), F.col("Country")]
    if top_n:
        per = per.orderBy(*order).limit(top_n)
    return with_rank(per, order).select("Country", "revenue", "lines", "summed_customers", "rank")


def product_leaderboard(products: DataFrame, minutes: int = 10, as_of=None, top_n: int = 10) -> DataFrame:
    """Top products of the last ``minutes`` by revenue, with each one's share of the top."""
    per = (_recent(products, as_of, minutes * 60).groupBy("StockCode", "Description")
           .agg(F.sum("TotalRevenue").alias("revenue"), F.sum("TotalQuantity").cast("long").alias("quantity"),
                F.sum("TransactionCount").cast("long").alias("lines")))
    order = [F.col("revenue").desc(), F.col("StockCode"), F.col("Description")]
    top = with_rank(per.orderBy(*order).limit(top_n), order)
    total = top.agg(F.sum("revenue").alias("_total"))
    return top.crossJoin(F.broadcast(total)).select(
        "rank", "StockCode", "Description", "revenue", "quantity", "lines",
        (100.0 * F.try_divide(F.col("revenue"), F.col("_total"))).alias("share_pct"))


def _alert_order() -> list[Column]:
    return [F.col("WindowStart").desc(), F.col("AlertType").asc_nulls_first(),
            F.col("StockCode").asc_nulls_first(), F.col("CustomerID").asc_nulls_first()]


def recent_alerts(alerts: DataFrame, hours: int = 1, as_of=None, limit: int = 100) -> DataFrame:
    """Alerts of the last ``hours`` (age from WindowStart), newest first, at most ``limit``."""
    rows = _recent(alerts, as_of, hours * 3600).orderBy(*_alert_order()).limit(limit)
    return with_rank(rows, _alert_order()).select("rank", "AlertType", "WindowStart", "StockCode",
                                                  "CustomerID", "Message")


HIGH_DEMAND_TYPES = ("HIGH_DEMAND", "HIGH_DEMAND_ALERT")


def alert_kpis(alerts: DataFrame, hours: int = 24, as_of=None, critical_pct: float = 5.0) -> DataFrame:
    """Alerts of the last ``hours``: all, high demand (either type name) and critical."""
    rows = _recent(alerts, as_of, hours * 3600)
    critical = (F.col("DemandIncreasePct") > critical_pct) if "DemandIncreasePct" in alerts.columns \
        else F.lit(False)
    return rows.agg(F.count(F.lit(1)).alias("total_alerts"),
                    F.count_if(F.col("AlertType").isin(*HIGH_DEMAND_TYPES)).alias("high_demand_alerts"),
                    F.count_if(F.coalesce(critical, F.lit(False))).alias("critical_alerts"))


def alert_feed(alerts: DataFrame, limit: int = 10, as_of=None) -> DataFrame:
    """The latest alerts with severity, quantity, percent over average and age in hours."""
    top = _with_as_of(alerts, as_of).orderBy(*_alert_order()).limit(limit)
    ranked = with_rank(top, _alert_order())
    severity = (F.when(F.col("AlertType").isin(*HIGH_DEMAND_TYPES), "error")
                .when(F.col("AlertType") == "STOCK_OUT_RISK", "warning").otherwise("info"))
    pct = F.when(F.col("AvgQuantity") > 0, (F.col("CurrentQuantity") / F.col("AvgQuantity") - 1) * 100)
    age = (F.unix_micros("_as_of") - F.unix_micros("WindowStart")) / 3.6e9
    return ranked.select("rank", "AlertType", "StockCode", "CustomerID", severity.alias("severity"),
                         F.coalesce(F.col("CurrentQuantity"), F.lit(0)).cast("long").alias("quantity"),
                         pct.alias("pct_over_avg"), age.alias("age_hours"))
