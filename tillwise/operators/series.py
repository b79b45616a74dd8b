"""Daily demand series per product and the inventory measures built on a forecast.

Chain: daily_sales -> top_product_series -> active_product_series ->
fill_series_gaps -> (demand_profile, cap_outliers, add_holiday_features) ->
a forecast -> safety_stock.  Every step is a DataFrame transformation; scalar
"latest date" style values are one-row aggregates joined back, never collected.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import is_bank_holiday
from tillwise.functions.columns import snapped


def daily_sales(lines: DataFrame) -> DataFrame:
    """Units and revenue per product and UTC day with at least one line."""
    dated = lines.filter(F.col("InvoiceDate").isNotNull())
    return dated.groupBy("StockCode", F.to_date("InvoiceDate").alias("Date")).agg(
        F.sum("Quantity").cast("long").alias("Quantity"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("Revenue"))


def top_products(series: DataFrame, top_n: int = 50) -> DataFrame:
    """The ``top_n`` products by total units (ties: smallest code); at most top_n rows."""
    totals = series.groupBy("StockCode").agg(F.sum("Quantity").alias("_units"))
    return totals.orderBy(F.col("_units").desc(), "StockCode").limit(top_n).select("StockCode")


def top_product_series(series: DataFrame, top_n: int = 50) -> DataFrame:
    """Series of the best-selling products; the key list is bounded by top_n, so it is broadcast."""
    return series.join(F.broadcast(top_products(series, top_n)), "StockCode", "left_semi")


def active_product_series(series: DataFrame, max_idle_days: int = 30) -> DataFrame:
    """Drop products whose last sale is more than ``max_idle_days`` before the latest sale."""
    last = series.groupBy("StockCode").agg(F.max("Date").alias("_last"))
    latest = series.agg(F.max("Date").alias("_latest"))
    active = (last.crossJoin(F.broadcast(latest))
              .filter(F.col("_last") >= F.date_sub("_latest", max_idle_days)).select("StockCode"))
    return series.join(active, "StockCode", "left_semi")


def fill_series_gaps(series: DataFrame, min_days: int = 10) -> DataFrame:
    """Daily, gap-free series from each product's first to last sale day (missing days = 0).

    Products with fewer than ``min_days`` sale days are dropped.
    """
    spans = (series.groupBy("StockCode")
             .agg(F.count(F.lit(1)).alias("_days"), F.min("Date").alias("_first"), F.max("Date").alias("_last"))
             .filter(F.col("_days") >= min_days))
    grid = spans.select("StockCode", F.explode(F.sequence("_first", "_last")).alias("Date"))
    filled = grid.join(series, ["StockCode", "Date"], "left")
    return filled.select("StockCode", "Date",
                         F.coalesce("Quantity", F.lit(0)).cast("long").alias("Quantity"),
                         F.coalesce("Revenue", F.lit(0.0)).alias("Revenue"))


def demand_profile(filled: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Share of zero days per product; intermittent when strictly above ``threshold``."""
    prof = filled.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if(F.col("Quantity") > 0).alias("nonzero_days"))
    prof = prof.withColumn("sparsity", 1 - F.col("nonzero_days") / F.col("total_days"))
    return prof.withColumn(
        "strategy", F.when(F.col("sparsity") > threshold, "intermittent").otherwise("regular"))


def cap_outliers(filled: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Cap daily units at Q3 + whisker * IQR per product (exact interpolated quartiles)."""
    fences = filled.groupBy("StockCode").agg(
        F.percentile("Quantity", F.lit(0.25)).alias("_q1"),
        F.percentile("Quantity", F.lit(0.75)).alias("_q3"))
    fences = fences.select("StockCode", (F.col("_q3") + whisker * (F.col("_q3") - F.col("_q1"))).alias("cap"))
    capped = filled.join(fences, "StockCode")
    cq = F.least(F.col("Quantity").cast("double"), F.col("cap"))
    return capped.select("StockCode", "Date", "Quantity", "cap", cq.alias("CappedQuantity"),
                         F.log1p(cq).alias("LogQuantity"))


def holiday_calendar(start: DataFrame, holidays: DataFrame, horizon_days: int = 30,
                     country: str = "United Kingdom") -> DataFrame:
    """One row per day from the earliest to the latest ``Date`` of ``start`` plus the horizon.

    ``bank_holiday`` follows the standing bank-holiday rules; ``table_holidays``
    lists the names from the holiday table for ``country`` or all countries.
    """
    span = start.agg(F.min("Date").alias("_a"), F.max("Date").alias("_b"))
    days = span.select(F.explode(F.sequence("_a", F.date_add("_b", horizon_days))).alias("Date"))
    named = (holidays.filter((F.col("country") == country) | F.col("country").isNull())
             .groupBy(F.col("holiday_date").alias("Date"))
             .agg(F.array_sort(F.collect_set("holiday")).alias("table_holidays")))
    cal = days.join(named, "Date", "left").select(
        "Date", is_bank_holiday("Date").alias("bank_holiday"),
        F.coalesce("table_holidays", F.array().cast("array<string>")).alias("table_holidays"))
    return cal.withColumn("is_holiday", F.col("bank_holiday") | (F.size("table_holidays") > 0))


def weekday_profile(filled: DataFrame) -> DataFrame:
    """Mean, least and greatest daily units per product and day of the week."""
    return filled.groupBy("StockCode", F.dayofweek("Date").alias("_dow")).agg(
        F.avg("Quantity").alias("yhat"),
        F.min("Quantity").cast("double").alias("yhat_lower"),
        F.max("Quantity").cast("double").alias("yhat_upper"))


def future_dates(filled: DataFrame, periods: int = 30) -> DataFrame:
    """The ``periods`` dates after each product's own last date."""
    last = filled.groupBy("StockCode").agg(F.max("Date").alias("_last"))
    return last.select("StockCode", F.explode(
        F.sequence(F.date_add("_last", 1), F.date_add("_last", periods))).alias("ds"))


def weekday_forecast(filled: DataFrame, periods: int = 30) -> DataFrame:
    """Seasonal-naive forecast: each future day gets its weekday's mean, min and max."""
    prof = weekday_profile(filled)
    fut = future_dates(filled, periods).withColumn("_dow", F.dayofweek("ds"))
    return fut.join(prof, ["StockCode", "_dow"]).select("StockCode", "ds", "yhat", "yhat_lower", "yhat_upper")


def normal_quantile(p: float) -> float:
    """Standard normal quantile (a constant for a given service level)."""
    return NormalDist().inv_cdf(p)


def safety_stock(forecast: DataFrame, service_level: float = 0.95) -> DataFrame:
    """Safety stock and reorder point per product from its forecast horizon.

    std_demand = (max upper - min lower) / 4; safety_stock = z * std_demand;
    reorder_point = safety_stock + (0.8 * max upper if mean < 1 or std > mean, else mean).
    """
    z = normal_quantile(service_level)
    agg = forecast.groupBy("StockCode").agg(
        F.avg("yhat").alias("yhat"), F.max("yhat_upper").alias("yhat_upper"),
        F.min("yhat_lower").alias("yhat_lower"))
    agg = agg.withColumn("std_demand", (F.col("yhat_upper") - F.col("yhat_lower")) / 4.0)
    agg = agg.withColumn("safety_stock", z * F.col("std_demand"))
    base = F.when((F.col("yhat") < 1) | (F.col("std_demand") > F.col("yhat")), 0.8 * F.col("yhat_upper")) \
        .otherwise(F.col("yhat"))
    return agg.withColumn("reorder_point", F.col("safety_stock") + base)


def stock_recommendation(stock: DataFrame) -> DataFrame:
    """Whole-unit advice: safety stock, reorder point, daily demand and days of cover."""
    return stock.select(
        "StockCode",
        F.floor(snapped("safety_stock")).cast("long").alias("safety_stock_units"),
        F.floor(snapped("reorder_point")).cast("long").alias("reorder_point_units"),
        F.floor(snapped("yhat")).cast("long").alias("daily_demand_units"),
        F.floor(snapped(F.try_divide(F.col("safety_stock"), F.col("yhat")))).cast("long").alias("days_of_cover"))


def actual_vs_forecast(filled: DataFrame, capped: DataFrame, periods: int = 30) -> DataFrame:
    """Actuals, training values and weekday-rule forecast side by side, per product and date."""
    spans = filled.groupBy("StockCode").agg(F.min("Date").alias("_a"), F.max("Date").alias("_b"))
    grid = spans.select("StockCode", "_b", F.explode(
        F.sequence("_a", F.date_add("_b", periods))).alias("ds"))
    prof = weekday_profile(filled)
    hist = capped.select("StockCode", F.col("Date").alias("ds"),
                         F.col("Quantity").alias("actual"), F.col("CappedQuantity").alias("training"))
    out = (grid.withColumn("_dow", F.dayofweek("ds"))
           .join(hist, ["StockCode", "ds"], "left")
           .join(prof, ["StockCode", "_dow"], "left"))
    return out.select("StockCode", "ds", (F.col("ds") > F.col("_b")).alias("is_future"),
                      F.col("actual").cast("long").alias("actual"), "training",
                      "yhat", "yhat_lower", "yhat_upper")
