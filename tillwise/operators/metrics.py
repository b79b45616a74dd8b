"""Event-time window metrics over transaction lines.

Counts are of lines, not invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import safe_ratio
from tillwise.operators import windows as W
from tillwise.operators.windows import WindowTable


def stream_lines(decoded: DataFrame) -> DataFrame:
    """Decoded lines that carry an event time."""
    return decoded.filter(F.col("EventTime").isNotNull())


#: Revenue, lines and about how many distinct customers per country.
LIVE_REVENUE = WindowTable(
    ("Country",), "5 minutes", slide="1 minute", watermark="10 minutes",
    measures=lambda: {
        "TotalRevenue": W.total("TotalAmount"),
        "TransactionCount": W.lines(),
        "UniqueCustomers": W.about_distinct("CustomerID")})

#: Units, revenue and lines per product and description; no ranking.
LIVE_PRODUCTS = WindowTable(
    ("StockCode", "Description"), "10 minutes", slide="2 minutes", watermark="10 minutes",
    measures=lambda: {
        "TotalQuantity": W.total("Quantity"),
        "TotalRevenue": W.total("TotalAmount"),
        "TransactionCount": W.lines()})

LIVE_CUSTOMER_ACTIVITY = WindowTable(
    ("CustomerID",), "5 minutes", watermark="10 minutes",
    measures=lambda: {
        "CustomerSpend": W.total("TotalAmount"),
        "TransactionCount": W.lines()})

#: Country revenue metrics with exact distinct customers.
REVENUE_METRICS = WindowTable(
    ("Country",), "5 minutes", slide="1 minute", watermark="10 minutes",
    measures=lambda: {
        "TotalRevenue": W.total("TotalAmount"),
        "TransactionCount": W.lines(),
        "UniqueCustomers": W.distinct("CustomerID"),
        "AvgOrderValue": W.mean("TotalAmount"),
        "TotalQuantity": W.total("Quantity")},
    finish=lambda rows: rows.withColumn("RevenuePerCustomer", safe_ratio("TotalRevenue", "UniqueCustomers")))

PRODUCT_METRICS = WindowTable(
    ("StockCode", "Description"), "10 minutes", slide="2 minutes", watermark="15 minutes",
    measures=lambda: {
        "TotalQuantity": W.total("Quantity"),
        "TotalRevenue": W.total("TotalAmount"),
        "TransactionCount": W.lines(),
        "AvgPrice": W.mean("UnitPrice"),
        "UniqueCustomers": W.distinct("CustomerID")},
    finish=lambda rows: rows.withColumn("RevenuePerTransaction", safe_ratio("TotalRevenue", "TransactionCount")))

CUSTOMER_METRICS = WindowTable(
    ("CustomerID", "Country"), "15 minutes", slide="5 minutes", watermark="20 minutes",
    measures=lambda: {
        "CustomerSpend": W.total("TotalAmount"),
        "TransactionCount": W.lines(),
        "TotalItems": W.total("Quantity"),
        "UniqueProducts": W.distinct("StockCode"),
        "AvgTransactionValue": W.mean("TotalAmount")})

#: Revenue, lines and distinct customers per clock hour.
HOURLY_TRENDS = WindowTable(
    (), "1 hour", watermark="1 hour",
    measures=lambda: {
        "HourlyRevenue": W.total("TotalAmount"),
        "HourlyTransactions": W.lines(),
        "HourlyCustomers": W.distinct("CustomerID")},
    finish=lambda rows: rows.select("WindowStart", "WindowEnd", F.hour("WindowStart").alias("Hour"),
                                    "HourlyRevenue", "HourlyTransactions", "HourlyCustomers"))

COUNTRY_METRICS = WindowTable(
    ("Country",), "10 minutes", watermark="15 minutes",
    measures=lambda: {
        "CountryRevenue": W.total("TotalAmount"),
        "CountryTransactions": W.lines(),
        "CountryCustomers": W.distinct("CustomerID"),
        "UniqueProducts": W.distinct("StockCode"),
        "AvgOrderValue": W.mean("TotalAmount")},
    finish=lambda rows: rows.withColumn("RevenuePerCustomer", safe_ratio("CountryRevenue", "CountryCustomers")))

ALL_METRICS = {
    "revenue_metrics": REVENUE_METRICS,
    "product_metrics": PRODUCT_METRICS,
    "customer_metrics": CUSTOMER_METRICS,
    "hourly_trends": HOURLY_TRENDS,
    "country_metrics": COUNTRY_METRICS,
}
