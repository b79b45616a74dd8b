"""Parsing, cleaning and calendar features of raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import normalize_customer_id, parse_timestamp, percent
from tillwise.schemas import RAW_COLUMNS

MAX_QUANTITY = 10000
MAX_PRICE = 10000.0


def parse_lines(raw: DataFrame) -> DataFrame:
    """Normalise the text fields and parse the invoice time; no row is dropped.

    StockCode is trimmed (case kept), Description trimmed and upper-cased,
    CustomerID trimmed without a trailing '.0', InvoiceDate parsed as UTC from
    either export format (anything else becomes null).
    """
    return raw.withColumns({
        "StockCode": F.trim("StockCode"),
        "Description": F.upper(F.trim("Description")),
        "CustomerID": normalize_customer_id("CustomerID"),
        "InvoiceDate": parse_timestamp("InvoiceDate"),
    })


def _valid_sale(require_customer: bool = True, max_quantity=None, max_price=None):
    cond = (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)
    if require_customer:
        cond = cond & F.col("CustomerID").isNotNull()
    if max_quantity is not None:
        cond = cond & (F.col("Quantity") <= max_quantity)
    if max_price is not None:
        cond = cond & (F.col("UnitPrice") <= max_price)
    # a null Quantity or UnitPrice makes the predicate null, which drops the row
    return cond


def clean_transactions(raw: DataFrame, max_quantity: int = MAX_QUANTITY,
                       max_price: float = MAX_PRICE) -> DataFrame:
    """Clean sales lines: a customer, 0 < Quantity <= cap, 0 < UnitPrice <= cap.

    Adds ``TotalAmount = Quantity * UnitPrice``.  Repeated lines are kept.
    """
    parsed = parse_lines(raw.select(*RAW_COLUMNS))
    kept = parsed.filter(_valid_sale(True, max_quantity, max_price))
    return kept.withColumn("TotalAmount", F.col("Quantity") * F.col("UnitPrice"))


def valid_sales(raw: DataFrame, require_customer: bool = True,
                require_date: bool = False) -> DataFrame:
    """Looser sales filter used by basket mining and forecasting: positive quantity
    and price, no upper cap; baskets need a customer, forecasts a parsed date."""
    parsed = parse_lines(raw.select(*RAW_COLUMNS)).filter(_valid_sale(require_customer))
    if require_date:
        parsed = parsed.filter(F.col("InvoiceDate").isNotNull())
    return parsed


def cleaning_audit(raw: DataFrame, max_quantity: int = MAX_QUANTITY,
                   max_price: float = MAX_PRICE) -> DataFrame:
    """Counts of removed lines by the first rule each fails, in one pass."""
    customer = normalize_customer_id("CustomerID")
    q, p = F.col("Quantity"), F.col("UnitPrice")
    reason = (F.when(customer.isNull(), F.lit("null_customer"))
              .when(q.isNull() | p.isNull() | (q <= 0) | (p <= 0), F.lit("invalid"))
              .when((q > max_quantity) | (p > max_price), F.lit("outlier")))
    counts = raw.select(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("initial_count"),
        F.count_if(F.col("reason") == "null_customer").alias("null_customer"),
        F.count_if(F.col("reason") == "invalid").alias("invalid"),
        F.count_if(F.col("reason") == "outlier").alias("outlier"),
        F.count_if(F.col("reason").isNull()).alias("final_count"))
    return counts.select(
        "initial_count", "null_customer", "invalid", "outlier", "final_count",
        (F.col("initial_count") - F.col("final_count")).alias("removed"),
        percent(F.col("initial_count") - F.col("final_count"), "initial_count").alias("removed_pct"))


def extract_returns(raw: DataFrame) -> DataFrame:
    """Return and write-off lines (Quantity < 0), raw and unfiltered otherwise."""
    return raw.select(*RAW_COLUMNS).filter(F.col("Quantity") < 0)


def add_temporal_features(df: DataFrame, ts_col: str = "InvoiceDate") -> DataFrame:
    """Calendar fields of a timestamp: DayOfWeek has Sunday = 1, WeekOfYear is ISO."""
    ts = F.col(ts_col)
    return df.withColumns({
        "Year": F.year(ts),
        "Month": F.month(ts),
        "Day": F.dayofmonth(ts),
        "DayOfWeek": F.dayofweek(ts),
        "Hour": F.hour(ts),
        "Quarter": F.quarter(ts),
        "WeekOfYear": F.weekofyear(ts),
    })


def flatten_window(df: DataFrame, window_col: str = "window", with_text: bool = False) -> DataFrame:
    """Replace a window struct by WindowStart / WindowEnd columns."""
    cols = {"WindowStart": F.col(f"{window_col}.start"), "WindowEnd": F.col(f"{window_col}.end")}
    if with_text:
        cols["WindowStartText"] = F.col(f"{window_col}.start").cast("string")
    out = df.withColumns(cols).drop(window_col)
    first = list(cols)
    return out.select(*first, *[c for c in out.columns if c not in first])
