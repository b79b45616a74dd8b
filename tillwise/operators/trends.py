"""Revenue trend reports over clean sales lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def growth_rate(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100; 0 when previous is 0, null when it is null."""
    return (F.when(previous.isNull(), F.lit(None).cast("double"))
            .when(previous == 0, F.lit(0.0))
            .otherwise((current - previous) / previous * 100.0))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months.

    ``month_number`` counts calendar months after the first purchase.
    """
    month = F.year("InvoiceDate") * 12 + F.month("InvoiceDate")
    active = clean.where(F.col("InvoiceDate").isNotNull()).select("CustomerID", month.alias("month")).distinct()
    first = active.groupBy("CustomerID").agg(F.min("month").alias("first"))
    counts = (active.join(first, "CustomerID")
              .groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("month_number"))
              .agg(F.count(F.lit(1)).alias("customers")))
    sizes = counts.where("month_number = 0").select("first", F.col("customers").alias("cohort_size"))
    start = F.make_date(F.floor((F.col("first") - 1) / 12).cast("int"), (F.col("first") - 1) % 12 + 1, F.lit(1))
    return counts.join(sizes, "first").select(
        F.date_format(start, "yyyy-MM").alias("cohort"), "month_number", "customers", "cohort_size",
        (100 * F.col("customers") / F.col("cohort_size")).alias("retention_pct"))


def unified_daily_sales(clean: DataFrame, live: DataFrame) -> DataFrame:
    """Daily sales per country: clean lines up to their last day, live lines after it."""
    def daily(lines: DataFrame, time: str, source: str) -> DataFrame:
        return (lines.where(F.col(time).isNotNull()).groupBy(F.to_date(time).alias("Date"), "Country")
                .agg(F.sum("TotalAmount").alias("Revenue"), F.sum("Quantity").alias("Quantity"),
                     F.count(F.lit(1)).alias("Lines")).withColumn("source", F.lit(source)))

    batch = daily(clean, "InvoiceDate", "batch")
    cutover = batch.agg(F.max("Date").alias("cutover"))  # one row
    later = (daily(live, "EventTime", "live").crossJoin(F.broadcast(cutover))
             .where(F.col("cutover").isNull() | (F.col("Date") > F.col("cutover"))).drop("cutover"))
    return batch.unionByName(later)


def monthly_revenue_growth(clean: DataFrame) -> DataFrame:
    """Revenue per UTC month and its growth over the previous month with sales.

    The window runs over the monthly aggregate (one row per month), never over lines.
    """
    monthly = (clean.filter(F.col("InvoiceDate").isNotNull())
               .groupBy(F.date_format("InvoiceDate", "yyyy-MM").alias("month"))
               .agg(F.sum("TotalAmount").alias("revenue")))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return monthly.select("month", "revenue", growth_rate(F.col("revenue"), prev).alias("growth_pct"))


def month_labels(first_month: str, last_month: str) -> list[str]:
    """'yyyy-MM' labels from first to last month inclusive."""
    y, m = map(int, first_month.split("-"))
    y2, m2 = map(int, last_month.split("-"))
    out = []
    while (y, m) <= (y2, m2):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def pivot_matrix(df: DataFrame, row_col: str, col_col: str, value_col: str,
                 values: list | None = None, agg: str = "sum") -> DataFrame:
    """Long-to-wide reshape: one row per ``row_col``, one column per ``col_col`` value.

    Passing ``values`` avoids the extra job that discovers the distinct column values.
    """
    grouped = df.groupBy(row_col)
    pivoted = grouped.pivot(col_col, values) if values is not None else grouped.pivot(col_col)
    return pivoted.agg(F.expr(f"{agg}(`{value_col}`)"))


def country_month_revenue(clean: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Country-by-month revenue matrix with columns ``m_yyyy_MM`` (null: no sales)."""
    labels = month_labels(first_month, last_month)
    dated = (clean.filter(F.col("InvoiceDate").isNotNull())
             .select("Country", F.date_format("InvoiceDate", "yyyy-MM").alias("month"), "TotalAmount"))
    wide = pivot_matrix(dated, "Country", "month", "TotalAmount", labels)
    return wide.select("Country", *[F.col(f"`{m}`").alias("m_" + m.replace("-", "_")) for m in labels])


def returns_by_product(parsed: DataFrame) -> DataFrame:
    """Returned and sold units per product and UTC month, with the return rate.

    ``parsed`` are raw lines after ``cleaning.parse_lines`` (trimmed codes,
    parsed dates).  Returns are lines with negative quantity; sales are lines
    with positive quantity and price.  Undated lines are left out.
    """
    dated = parsed.filter(F.col("InvoiceDate").isNotNull())
    month = F.date_format("InvoiceDate", "yyyy-MM")
    returned = F.when(F.col("Quantity") < 0, -F.col("Quantity"))
    sold = F.when((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0), F.col("Quantity"))
    agg = dated.groupBy("StockCode", month.alias("month")).agg(
        F.coalesce(F.sum(returned), F.lit(0)).cast("long").alias("returned_units"),
        F.count(returned).alias("return_lines"),
        F.coalesce(F.sum(sold), F.lit(0)).cast("long").alias("sold_units"))
    agg = agg.filter(F.col("return_lines") > 0)
    return agg.withColumn("return_rate", F.try_divide(F.col("returned_units").cast("double"),
                                                      F.col("sold_units").cast("double")))
