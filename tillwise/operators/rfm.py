"""Recency / frequency / monetary scoring and rule-based customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.ranking import with_ntile
from tillwise.session import new_work_dir
from tillwise.sources.tables import save_table

# Rule-based segments on the three quintile scores; the first matching rule wins.
SEGMENT_RULES = [
    ("Champions", "R_Score >= 4 AND F_Score >= 4 AND M_Score >= 4"),
    ("Loyal Customers", "R_Score >= 3 AND F_Score >= 3"),
    ("Potential Loyalists", "R_Score >= 4 AND F_Score <= 2"),
    ("Big Spenders", "R_Score >= 3 AND M_Score >= 4"),
    ("At Risk", "R_Score <= 2 AND F_Score >= 3"),
    ("Lost Customers", "R_Score <= 2 AND F_Score <= 2"),
]
OTHER_SEGMENT = "Others"


def compute_rfm(clean: DataFrame, reference_date=None) -> DataFrame:
    """Per customer: days since the last purchase, distinct invoices, total spend.

    ``reference_date`` defaults to the date of the latest invoice plus one day;
    it is computed as a one-row aggregate joined back, so nothing is collected.
    It comes from the customers, who are stored for it, so lines are read once.
    """
    dated = clean.filter(F.col("InvoiceDate").isNotNull() & F.col("CustomerID").isNotNull())
    per_customer = dated.groupBy("CustomerID").agg(
        F.to_date(F.max("InvoiceDate")).alias("_last"),
        F.count_distinct("InvoiceNo").alias("Frequency"),
        F.sum("TotalAmount").alias("Monetary"))
    if reference_date is None:
        spark = clean.sparkSession
        path = save_table(per_customer, f"{new_work_dir(spark, 'rfm')}/customers")
        per_customer = spark.read.schema(per_customer.schema).parquet(path)
        ref = per_customer.agg(F.date_add(F.max("_last"), 1).alias("_ref"))
        joined = per_customer.crossJoin(F.broadcast(ref))
    else:
        joined = per_customer.withColumn("_ref", F.to_date(F.lit(str(reference_date))))
    rfm = joined.select(
        "CustomerID",
        F.datediff("_ref", "_last").cast("int").alias("Recency"),
        "Frequency", "Monetary")
    return rfm.filter((F.col("Recency") >= 0) & (F.col("Frequency") > 0) & (F.col("Monetary") > 0))


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """Quintile scores over all customers (ties broken by CustomerID).

    R_Score = 6 - quintile of Recency, F_Score / M_Score = quintile of
    Frequency / Monetary (rounded to cents).  Ranking is distributed.
    """
    scored = with_ntile(rfm, [F.col("Recency"), F.col("CustomerID")], 5, "_r")
    scored = with_ntile(scored, [F.col("Frequency"), F.col("CustomerID")], 5, "F_Score")
    scored = with_ntile(scored, [F.round("Monetary", 2), F.col("CustomerID")], 5, "M_Score")
    scored = scored.withColumn("R_Score", (F.lit(6) - F.col("_r")).cast("int")).drop("_r")
    return scored.withColumn(
        "RFM_Score", F.concat(F.col("R_Score").cast("string"), F.col("F_Score").cast("string"),
                              F.col("M_Score").cast("string")))


def segment_expr():
    expr = None
    for name, cond in SEGMENT_RULES:
        expr = (F.when(F.expr(cond), F.lit(name)) if expr is None
                else expr.when(F.expr(cond), F.lit(name)))
    return expr.otherwise(F.lit(OTHER_SEGMENT))


def rfm_segments(rfm: DataFrame) -> DataFrame:
    scored = rfm_scores(rfm)
    return scored.select("CustomerID", "Recency", "Frequency", "Monetary",
                         "R_Score", "F_Score", "M_Score", "RFM_Score",
                         segment_expr().alias("Segment"))


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, revenue and mean recency / frequency per segment."""
    return segments.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("Monetary").alias("revenue"),
        F.avg("Recency").alias("avg_recency"),
        F.avg("Frequency").alias("avg_frequency"))
