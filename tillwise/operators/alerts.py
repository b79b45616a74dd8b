"""Live alerts: windowed aggregates with a threshold filter, batch or streaming.

Every alert carries WindowStart, a literal AlertType and AlertTime.  The clock
is an argument (a Column or timestamp); by default the current time of the run.
All comparisons are strict.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.functions.columns import safe_ratio
from tillwise.operators import windows as W
from tillwise.operators.windows import WindowTable

DEFAULT_THRESHOLDS = {
    "demand_multiplier": 2.5,
    "sell_rate_per_hour": 100.0,
    "price_ratio": 1.5,
    "max_line_ratio": 5.0,
    "max_lines_per_hour": 50,
    "max_spend_per_hour": 10000.0,
    "stock_hours": 24.0,
}

# How long after its WindowStart an alert's window ends, in minutes.
WINDOW_MINUTES = {"HIGH_DEMAND": 15, "HIGH_SELL_RATE": 30, "PRICE_ANOMALY": 20, "SUSPICIOUS_ACTIVITY": 60}

PRODUCT = ("StockCode", "Description")


def _clock(alert_time) -> Column:
    if alert_time is None:
        return F.current_timestamp()
    if isinstance(alert_time, Column):
        return alert_time
    return F.lit(alert_time).cast("timestamp")


def live_inventory_alerts(threshold: float = 3.0, alert_time=None) -> WindowTable:
    """Units in a sliding window above ``threshold`` times the mean line quantity.

    For positive quantities this fires when a window has more than
    ``threshold`` lines of the product.
    """
    def hits(rows: DataFrame) -> DataFrame:
        return (rows.filter(F.col("TotalQuantity") > F.col("AvgQuantity") * threshold)
                .withColumns({"AlertType": F.lit("HIGH_DEMAND_ALERT"), "AlertTime": _clock(alert_time)}))

    return WindowTable(PRODUCT, "15 minutes", slide="5 minutes", watermark="15 minutes", finish=hits, measures=lambda: {
        "TotalQuantity": W.total("Quantity"), "AvgQuantity": W.mean("Quantity")})


def high_demand_alerts(threshold: float = 2.5, alert_time=None) -> WindowTable:
    """High demand per product with the (line-count based) demand increase."""
    def hits(rows: DataFrame) -> DataFrame:
        return (rows.filter(F.col("CurrentQuantity") > F.col("AvgQuantity") * threshold)
                .withColumns({"AlertType": F.lit("HIGH_DEMAND"),
                              "Message": F.lit("Product experiencing unusually high demand"),
                              "AlertTime": _clock(alert_time),
                              "DemandIncreasePct": safe_ratio("CurrentQuantity", "AvgQuantity") - 1}))

    return WindowTable(PRODUCT, "15 minutes", slide="5 minutes", watermark="20 minutes", finish=hits, measures=lambda: {
        "CurrentQuantity": W.total("Quantity"), "AvgQuantity": W.mean("Quantity"), "CurrentTransactions": W.lines()})


def _sell_rate(finish: Callable[[DataFrame], DataFrame], length: str = "30 minutes") -> WindowTable:
    """Units sold per product, and at what rate an hour."""
    hours = W.seconds(length) / 3600
    return WindowTable(
        PRODUCT, length, watermark=length, measures=lambda: {"SoldQuantity": W.total("Quantity")},
        finish=lambda rows: finish(rows.withColumn("HourlySellRate", F.col("SoldQuantity") / hours)))


def stock_out_risk(stock: DataFrame, max_hours: float = 24.0, alert_time=None) -> WindowTable:
    """Products whose current sell rate would empty the counted stock within ``max_hours``.

    Products without a stock row are left out.
    """
    def hits(rate: DataFrame) -> DataFrame:
        joined = rate.join(stock.select("StockCode", "CurrentStock"), "StockCode")
        joined = joined.withColumn("HoursToStockOut", safe_ratio("CurrentStock", "HourlySellRate"))
        return joined.filter(F.col("HoursToStockOut") < max_hours).select(
            "WindowStart", "StockCode", "Description", "SoldQuantity", "HourlySellRate", "CurrentStock",
            "HoursToStockOut", F.lit("STOCK_OUT_RISK").alias("AlertType"), _clock(alert_time).alias("AlertTime"))

    return _sell_rate(hits)


def high_sell_rate(max_rate: float = 100.0, alert_time=None) -> WindowTable:
    """Without stock data: products selling more than ``max_rate`` units an hour."""
    def hits(rate: DataFrame) -> DataFrame:
        return rate.filter(F.col("HourlySellRate") > max_rate).select(
            "WindowStart", "StockCode", "Description", "HourlySellRate", F.lit("HIGH_SELL_RATE").alias("AlertType"),
            F.lit("Product selling at high rate - check inventory").alias("Message"),
            _clock(alert_time).alias("AlertTime"))

    return _sell_rate(hits)


def price_anomalies(ratio: float = 1.5, alert_time=None) -> WindowTable:
    """Prices in a window far from the window's mean price (above t x mean or below (2 - t) x mean)."""
    def hits(rows: DataFrame) -> DataFrame:
        far = ((F.col("MaxPrice") > F.col("CurrentAvgPrice") * ratio)
               | (F.col("MinPrice") < F.col("CurrentAvgPrice") * (2 - ratio)))
        return rows.filter(far).drop("WindowEnd").withColumns({
            "AlertType": F.lit("PRICE_ANOMALY"), "Message": F.lit("Unusual price variation detected"),
            "AlertTime": _clock(alert_time)})

    return WindowTable(PRODUCT, "20 minutes", watermark="30 minutes", finish=hits, measures=lambda: {
        "CurrentAvgPrice": W.mean("UnitPrice"), "MinPrice": W.least("UnitPrice"), "MaxPrice": W.most("UnitPrice")})


def suspicious_activity(max_line_ratio: float = 5.0, max_lines: int = 50, max_spend: float = 10000.0,
                        alert_time=None) -> WindowTable:
    """Customers with an outsized line, too many lines or very high spend in an hour."""
    def hits(rows: DataFrame) -> DataFrame:
        unusual = ((F.col("MaxTransaction") > max_line_ratio * F.col("_mean"))
                   | (F.col("HourlyTransactions") > max_lines) | (F.col("HourlySpend") > max_spend))
        return rows.filter(unusual).drop("WindowEnd", "_mean").withColumns({
            "AlertType": F.lit("SUSPICIOUS_ACTIVITY"), "Message": F.lit("Unusual customer activity detected"),
            "AlertTime": _clock(alert_time)})

    return WindowTable(("CustomerID", "Country"), "1 hour", watermark="1 hour", finish=hits, measures=lambda: {
        "HourlySpend": W.total("TotalAmount"), "HourlyTransactions": W.lines(),
        "MaxTransaction": W.most("TotalAmount"), "_mean": W.mean("TotalAmount")})


def all_alerts(thresholds: Mapping[str, float] | None = None, alert_time=None) -> dict[str, WindowTable]:
    """The four live checks with one threshold set, by name."""
    t = dict(DEFAULT_THRESHOLDS) | dict(thresholds or {})
    return {
        "high_demand": high_demand_alerts(t["demand_multiplier"], alert_time),
        "high_sell_rate": high_sell_rate(t["sell_rate_per_hour"], alert_time),
        "price_anomalies": price_anomalies(t["price_ratio"], alert_time),
        "suspicious_activity": suspicious_activity(t["max_line_ratio"], int(t["max_lines_per_hour"]),
                                                   t["max_spend_per_hour"], alert_time),
    }


def to_alert_table(alerts: DataFrame) -> DataFrame:
    """Shape any alert output to the stored alerts schema (absent columns null)."""
    cols = []
    for f in schemas.ALERTS.fields:
        cols.append((F.col(f.name) if f.name in alerts.columns else F.lit(None)).cast(f.dataType).alias(f.name))
    return alerts.select(*cols)


def stacked_alerts(alerts: Mapping[str, DataFrame]) -> DataFrame:
    """One alerts table from several alert outputs."""
    frames = [to_alert_table(df) for df in alerts.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def alerts_by_product(alerts: DataFrame) -> DataFrame:
    """Alerts per type and product; alerts without a product share one row per type."""
    return alerts.groupBy("AlertType", "StockCode").agg(F.count(F.lit(1)).alias("AlertCount"))


def alert_incidents(alerts: DataFrame) -> DataFrame:
    """Alerts of one type, product and customer whose windows overlap or touch, as one incident.

    Alerts are counted per window first, so the ordered step sees each window of
    a product or customer once, however many alerts it has.
    """
    subject = ["AlertType", "StockCode", "CustomerID"]
    minutes = F.create_map(*[F.lit(v) for pair in WINDOW_MINUTES.items() for v in pair])[F.col("AlertType")]
    windows = (alerts.groupBy(*subject, "WindowStart").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_end", F.col("WindowStart") + F.make_dt_interval(mins=minutes)))
    in_time = Window.partitionBy(*subject).orderBy("WindowStart")
    # windows of one type are equally long, so the one before ends last
    starts = F.coalesce(F.col("WindowStart") > F.lag("_end").over(in_time), F.lit(True))
    numbered = windows.withColumn("_starts", starts.cast("int")).withColumn("_incident", F.sum("_starts").over(in_time))
    return numbered.groupBy(*subject, "_incident").agg(
        F.min("WindowStart").alias("IncidentStart"), F.max("_end").alias("IncidentEnd"),
        F.sum("_n").alias("AlertCount")).drop("_incident")


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Alerts per type and the products they affect (duplicates kept, sorted).

    Codes are counted per (type, code) first, so the final per-type step
    handles distinct codes with counts rather than every alert row.
    """
    per_code = alerts.groupBy("AlertType", "StockCode").agg(F.count(F.lit(1)).alias("_n"))
    return per_code.groupBy("AlertType").agg(
        F.sum("_n").alias("AlertCount"),
        F.flatten(F.transform(
            F.array_sort(F.collect_list(F.when(F.col("StockCode").isNotNull(), F.struct("StockCode", "_n")))),
            lambda e: F.array_repeat(e["StockCode"], e["_n"].cast("int")))).alias("AffectedProducts"))
