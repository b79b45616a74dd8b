"""Declared schemas of the input tables, the message feed and the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw invoice lines as exported by the shop system.
RAW_TRANSACTIONS = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
])

RAW_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields]

# Records as delivered by a message source (the column layout of a Kafka source).
STREAM_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# JSON body of one live transaction message.
TRANSACTION_MESSAGE = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("TotalAmount", T.DoubleType()),
    T.StructField("EventTime", T.StringType()),
])

STOCK_LEVELS = T.StructType([
    T.StructField("StockCode", T.StringType()),
    T.StructField("CurrentStock", T.LongType()),
    T.StructField("CountedAt", T.TimestampType()),
])

HOLIDAY_DATES = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday", T.StringType()),
    T.StructField("country", T.StringType()),
])

RULES = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("antecedent", T.ArrayType(T.StringType())),
    T.StructField("consequent", T.ArrayType(T.StringType())),
    T.StructField("antecedent_str", T.StringType()),
    T.StructField("consequent_str", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("lift", T.DoubleType()),
    T.StructField("support", T.DoubleType()),
])

FORECASTS = T.StructType([
    T.StructField("StockCode", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("ForecastQuantity", T.DoubleType()),
    T.StructField("LowerBound", T.DoubleType()),
    T.StructField("UpperBound", T.DoubleType()),
])

SAFETY_STOCK = T.StructType([
    T.StructField("StockCode", T.StringType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("std_demand", T.DoubleType()),
    T.StructField("safety_stock", T.DoubleType()),
    T.StructField("reorder_point", T.DoubleType()),
])

CUSTOMER_SEGMENTS = T.StructType([
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Recency", T.IntegerType()),
    T.StructField("Frequency", T.LongType()),
    T.StructField("Monetary", T.DoubleType()),
    T.StructField("R_Score", T.IntegerType()),
    T.StructField("F_Score", T.IntegerType()),
    T.StructField("M_Score", T.IntegerType()),
    T.StructField("RFM_Score", T.StringType()),
    T.StructField("Segment", T.StringType()),
    T.StructField("Cluster", T.IntegerType()),
    T.StructField("ClusterLabel", T.StringType()),
])

LIVE_REVENUE = T.StructType([
    T.StructField("WindowStart", T.TimestampType()),
    T.StructField("WindowEnd", T.TimestampType()),
    T.StructField("Country", T.StringType()),
    T.StructField("TotalRevenue", T.DoubleType()),
    T.StructField("TransactionCount", T.LongType()),
    T.StructField("UniqueCustomers", T.LongType()),
    T.StructField("AvgOrderValue", T.DoubleType()),
    T.StructField("TotalQuantity", T.LongType()),
    T.StructField("RevenuePerCustomer", T.DoubleType()),
])

LIVE_PRODUCTS = T.StructType([
    T.StructField("WindowStart", T.TimestampType()),
    T.StructField("WindowEnd", T.TimestampType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("TotalQuantity", T.LongType()),
    T.StructField("TotalRevenue", T.DoubleType()),
    T.StructField("TransactionCount", T.LongType()),
    T.StructField("AvgPrice", T.DoubleType()),
    T.StructField("UniqueCustomers", T.LongType()),
    T.StructField("RevenuePerTransaction", T.DoubleType()),
])

ALERTS = T.StructType([
    T.StructField("AlertType", T.StringType()),
    T.StructField("WindowStart", T.TimestampType()),
    T.StructField("WindowEnd", T.TimestampType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Message", T.StringType()),
    T.StructField("AlertTime", T.TimestampType()),
    T.StructField("CurrentQuantity", T.LongType()),
    T.StructField("AvgQuantity", T.DoubleType()),
    T.StructField("CurrentTransactions", T.LongType()),
    T.StructField("DemandIncreasePct", T.DoubleType()),
    T.StructField("HourlySellRate", T.DoubleType()),
    T.StructField("CurrentAvgPrice", T.DoubleType()),
    T.StructField("MinPrice", T.DoubleType()),
    T.StructField("MaxPrice", T.DoubleType()),
    T.StructField("HourlySpend", T.DoubleType()),
    T.StructField("HourlyTransactions", T.LongType()),
    T.StructField("MaxTransaction", T.DoubleType()),
])

# The published result tables and their key columns.
RESULT_TABLES = {
    "association_rules": (RULES, ["rule_id"]),
    "demand_forecasts": (FORECASTS, ["StockCode", "Date"]),
    "safety_stock": (SAFETY_STOCK, ["StockCode"]),
    "customer_segments": (CUSTOMER_SEGMENTS, ["CustomerID"]),
    "live_revenue": (LIVE_REVENUE, ["WindowStart", "Country"]),
    "live_products": (LIVE_PRODUCTS, ["WindowStart", "StockCode", "Description"]),
    "alerts": (ALERTS, ["AlertType", "WindowStart", "StockCode", "Description",
                        "CustomerID", "Country"]),
}
