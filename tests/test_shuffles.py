"""What large tables cost: how often rows are read and shuffled, and how large written files get."""

from __future__ import annotations

from tillwise import schemas
from tillwise.operators import metrics, quality, rfm
from tillwise.plans import catalog
from tillwise.sources import tables
from tillwise.sources.stream import decode_transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _input(spark, folder, **schema_by_table) -> str:
    for name, schema in schema_by_table.items():
        tables.save_table(spark.createDataFrame([], schema), tables.table_path(str(folder), name))
    return str(folder)


def test_sliding_windows_shuffle_lines_before_repeating_them(spark):
    lines = metrics.stream_lines(decode_transactions(spark.createDataFrame([], schemas.STREAM_RECORDS)))
    assert _plan(metrics.PRODUCT_METRICS.of(lines)).count("Exchange hashpartitioning") == 1


def test_sliding_windows_across_spans_match_sparks_windows(spark):
    from pyspark.sql import functions as F

    table = metrics.LIVE_PRODUCTS
    lines = spark.range(0, 4000, 1).select(
        F.timestamp_micros(F.col("id") * 7_300_001 - 9_000_000_000).alias("EventTime"), (F.col("id") % 3).cast("string").alias("StockCode"),
        F.lit("x").alias("Description"), F.lit(2).alias("Quantity"), F.lit(1.5).alias("TotalAmount"))
    want = (lines.groupBy(F.window("EventTime", table.length, table.slide).alias("w"), "StockCode")
            .agg(F.count(F.lit(1)).alias("n")).select("w.start", "w.end", "StockCode", "n"))
    got = table.of(lines).select("WindowStart", "WindowEnd", "StockCode", "TransactionCount")
    assert want.count() > 700 and sorted(got.collect()) == sorted(want.collect())


def test_duplicate_check_shuffles_digests_once(spark):
    rows = spark.createDataFrame([("1", "a", None, 0.0), ("1", "a", "-", 0.0), ("1", "a", "-", -0.0), ("2", "a", "-", 1.0)],
                                 "InvoiceNo string, StockCode string, Description string, UnitPrice double")
    checked = quality.duplicate_check(rows)
    shuffles = [line for line in _plan(checked).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("Description" in line for line in shuffles)
    assert {r.check: r.duplicate_count for r in checked.collect()} == {"full_row": 1, "invoice_stock": 1}


def test_csv_tables_have_files_of_bounded_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CSV_FILE_RECORDS", 10, raising=False)
    path = tables.save_table(spark.range(95).coalesce(1), str(tmp_path / "export"), "csv")
    assert len(list((tmp_path / "export").glob("*.csv"))) == 10
    assert tables.load_table(spark, path, "csv").count() == 95


def test_alert_reports_decode_the_feed_once(spark, tmp_path):
    data = _input(spark, tmp_path, stream_records=schemas.STREAM_RECORDS)
    assert "from_json" not in _plan(catalog.alert_kpis(spark, data))


def test_forecast_reports_read_the_lines_once(spark, tmp_path):
    data = _input(spark, tmp_path, invoice_lines=schemas.RAW_TRANSACTIONS)
    assert not any("invoice_lines" in file for file in catalog.safety_stock(spark, data).inputFiles())


def test_rfm_reads_lines_once(spark):
    from datetime import datetime

    from pyspark.sql import functions as F

    seen = spark.sparkContext.accumulator(0)

    @F.udf("timestamp")
    def day(number):
        seen.add(1)
        return datetime(2024, 5, 1 + number)

    lines = spark.range(20).select((F.col("id") % 4).cast("string").alias("CustomerID"), F.col("id").alias("InvoiceNo"),
                                   day("id").alias("InvoiceDate"), F.lit(1.0).alias("TotalAmount"))
    recency = {r.CustomerID: r.Recency for r in rfm.compute_rfm(lines.repartition(2)).collect()}
    assert recency == {"0": 4, "1": 3, "2": 2, "3": 1}
    assert seen.value <= 2 * 20  # the filter on dates may work them out once more


def test_table_overview_sums_up_sales_once(spark, tmp_path, monkeypatch):
    data = _input(spark, tmp_path, invoice_lines=schemas.RAW_TRANSACTIONS, stream_records=schemas.STREAM_RECORDS,
                  stock_levels=schemas.STOCK_LEVELS)
    calls, daily_sales = [], catalog.daily_sales
    monkeypatch.setattr(catalog, "daily_sales", lambda *args: calls.append(args) or daily_sales(*args))
    assert catalog.table_overview(spark, data).count() == 6
    assert len(calls) == 1
