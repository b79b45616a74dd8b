"""End-to-end batch jobs: input tables in, named result tables written.

Each job writes with overwrite semantics, so a rerun leaves the same tables.
Output locations are arguments; nothing is collected to the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.operators import baskets, cleaning, clustering, containment, forecast, quality, rfm
from tillwise.operators import series as S
from tillwise.sources.results import conform_result, upsert_rows
from tillwise.sources.tables import load_table, save_table

log = logging.getLogger(__name__)


@dataclass
class JobResult:
    """Where a job wrote its tables, plus report frames computed along the way."""
    tables: dict[str, str] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.tables[name])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """The newest ``snapshot=NNNNNN`` folder of a published table, if any."""
    hpath, fs = _hadoop_fs(spark, table_dir)
    if not fs.exists(hpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                   if st.isDirectory() and st.getPath().getName().startswith("snapshot="))
    return f"{table_dir}/{names[-1]}" if names else None


def publish_keyed(spark: SparkSession, rows: DataFrame, table_dir: str, keys: list[str]) -> str:
    """Upsert ``rows`` into a published table by key, writing a new snapshot folder.

    The previous snapshot is only read, never overwritten, so a failed publish
    leaves the last good snapshot in place.
    """
    prev = latest_snapshot(spark, table_dir)
    merged = upsert_rows(spark.read.parquet(prev), rows, keys) if prev else rows
    number = int(prev.rsplit("=", 1)[1]) + 1 if prev else 1
    path = f"{table_dir}/snapshot={number:06d}"
    save_table(merged, path)
    return path


def csv_import_job(spark: SparkSession, export: str, out_dir: str) -> JobResult:
    """Load the shop system's CSV export, as it is, into the raw table, in place of the previous run's.

    Types are declared, so a code of digits stays text whatever the export holds.
    """
    lines = load_table(spark, export, "csv", schemas.RAW_TRANSACTIONS)
    return JobResult({"invoice_lines": save_table(lines, f"{out_dir}/invoice_lines")})


def preprocess_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> JobResult:
    """Raw export -> cleaned lines with calendar fields, returns, audit and profile."""
    raw = raw.select(*schemas.RAW_COLUMNS)
    cleaned = cleaning.add_temporal_features(cleaning.clean_transactions(raw))
    result = JobResult()
    result.tables["cleaned_transactions"] = save_table(cleaned, f"{out_dir}/cleaned_transactions")
    result.tables["returns_transactions"] = save_table(
        cleaning.extract_returns(raw), f"{out_dir}/returns_transactions")
    result.tables["cleaning_audit"] = save_table(cleaning.cleaning_audit(raw), f"{out_dir}/cleaning_audit")
    written = spark.read.parquet(result.tables["cleaned_transactions"])
    result.tables["data_profile"] = save_table(quality.data_profile(written), f"{out_dir}/data_profile")
    result.reports["cleaning_audit"] = result.read(spark, "cleaning_audit")
    result.reports["data_profile"] = result.read(spark, "data_profile")
    return result


def basket_rules(lines: DataFrame, min_basket_size: int = 2, min_support: float = 0.01,
                 min_confidence: float = 0.3) -> DataFrame:
    """Rules of the basket job from raw or cleaned lines (valid sales with a customer)."""
    valid = cleaning.valid_sales(lines.select(*schemas.RAW_COLUMNS)) \
        if dict(lines.dtypes).get("InvoiceDate") == "string" else \
        lines.filter((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0) & F.col("CustomerID").isNotNull())
    bk = baskets.build_baskets(valid, min_basket_size)
    return baskets.association_rules(bk, min_support, min_confidence)


def basket_job(spark: SparkSession, lines: DataFrame, out_dir: str, min_basket_size: int = 2,
               min_support: float = 0.01, min_confidence: float = 0.3) -> JobResult:
    """Lines -> association_rules (replacing the previous run), then publish by rule_id."""
    rules = conform_result(basket_rules(lines, min_basket_size, min_support, min_confidence),
                           schemas.RULES)
    result = JobResult()
    result.tables["association_rules"] = save_table(rules, f"{out_dir}/association_rules")
    written = result.read(spark, "association_rules")
    result.tables["published_rules"] = publish_keyed(spark, written, f"{out_dir}/published/association_rules",
                                                     ["rule_id"])
    return result


def recommendation_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> JobResult:
    """Raw export -> association_rules, and recommendations with what each customer may want to buy next."""
    result = basket_job(spark, raw, out_dir)
    histories = baskets.build_baskets(cleaning.valid_sales(raw), 1, basket_col="CustomerID")
    offers = containment.recommend_products(result.read(spark, "association_rules"), histories)
    result.tables["recommendations"] = save_table(offers, f"{out_dir}/recommendations")
    return result


def segment_rules_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> JobResult:
    """Raw export -> segment_rules: what the customers of each RFM segment buy together."""
    segments = rfm.rfm_segments(rfm.compute_rfm(cleaning.clean_transactions(raw))).select("CustomerID", "Segment")
    lines = cleaning.valid_sales(raw).join(segments, "CustomerID")
    result = JobResult()
    result.tables["segment_baskets"] = save_table(
        baskets.build_baskets(lines, 2, basket_col=["Segment", "InvoiceNo"]), f"{out_dir}/segment_baskets",
        partition_by=["Segment"])
    result.tables["segment_rules"] = save_table(
        baskets.segment_rules(result.read(spark, "segment_baskets")), f"{out_dir}/segment_rules")
    return result


def forecast_lines(lines: DataFrame) -> DataFrame:
    """Positive quantity and price with a parsed date; raw (string dates) or cleaned input."""
    if dict(lines.dtypes).get("InvoiceDate") == "string":
        return cleaning.valid_sales(lines.select(*schemas.RAW_COLUMNS), require_customer=False,
                                    require_date=True)
    return lines.filter((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0) & F.col("InvoiceDate").isNotNull())


def fit_demand(spark: SparkSession, filled: DataFrame, holidays: DataFrame | None, out_dir: str,
               periods: int = 30) -> JobResult:
    """Gap-free series -> forecast_fits, and forecast_failures with the products that could not be fitted."""
    result = JobResult()
    result.tables["forecast_fits"] = save_table(forecast.forecast_fits(filled, holidays, periods),
                                                f"{out_dir}/forecast_fits")
    result.tables["forecast_failures"] = save_table(forecast.fit_status(result.read(spark, "forecast_fits")),
                                                    f"{out_dir}/forecast_failures")
    result.reports["forecast_failures"] = result.read(spark, "forecast_failures")
    return result


def forecast_job(spark: SparkSession, lines: DataFrame, holidays: DataFrame, out_dir: str,
                 top_n: int = 50, periods: int = 30, service_level: float = 0.95,
                 max_idle_days: int = 30, min_days: int = 10) -> JobResult:
    """Lines -> demand_forecasts and safety_stock for the top products; failed fits reported.

    The fitted rows are written once to a staging table; the forecasts, the
    safety stock and the failure report are all read from it.
    """
    daily = spark.read.parquet(save_table(S.daily_sales(forecast_lines(lines)), f"{out_dir}/daily_sales"))
    filled = S.fill_series_gaps(S.active_product_series(S.top_product_series(daily, top_n), max_idle_days),
                                min_days)
    result = fit_demand(spark, filled, holidays, out_dir, periods)
    fits = result.read(spark, "forecast_fits")
    horizon = forecast.forecast_demand(fits)
    published = conform_result(horizon, schemas.FORECASTS,
                               {"ds": "Date", "yhat": "ForecastQuantity", "yhat_lower": "LowerBound",
                                "yhat_upper": "UpperBound"})
    result.tables["demand_forecasts"] = save_table(published, f"{out_dir}/demand_forecasts")
    result.tables["safety_stock"] = save_table(
        conform_result(S.safety_stock(horizon, service_level), schemas.SAFETY_STOCK), f"{out_dir}/safety_stock")
    return result


def replenishment_job(spark: SparkSession, lines: DataFrame, stock: DataFrame, out_dir: str,
                      max_idle_days: int = 30, min_days: int = 10, periods: int = 30,
                      service_level: float = 0.95) -> JobResult:
    """Lines and counted stock -> reorder_plan: which products to reorder, and how many units they are short."""
    series = S.active_product_series(S.daily_sales(forecast_lines(lines)), max_idle_days)
    forecasts = S.weekday_forecast(S.fill_series_gaps(series, min_days), periods)
    points = S.safety_stock(forecasts, service_level).select("StockCode", "reorder_point")
    plan = points.join(stock.select("StockCode", "CurrentStock"), "StockCode", "left")
    plan = plan.select("StockCode", "reorder_point", "CurrentStock",
                       (F.col("reorder_point") - F.col("CurrentStock")).alias("shortfall"),
                       (F.col("CurrentStock") <= F.col("reorder_point")).alias("reorder"))
    return JobResult({"reorder_plan": save_table(plan, f"{out_dir}/reorder_plan")})


def segmentation_job(spark: SparkSession, clean: DataFrame, out_dir: str, k: int = 5, seed: int = 42,
                     max_iter: int = 20) -> JobResult:
    """Clean lines -> customer_segments: RFM scores and segment, k-means cluster and its label.

    Also writes cluster_summary (size and mean RFM per cluster).  The RFM table
    is written first, so scoring, clustering and labelling read materialised rows.
    """
    result = JobResult()
    result.tables["customer_rfm"] = save_table(rfm.rfm_segments(rfm.compute_rfm(clean)), f"{out_dir}/customer_rfm")
    scored = result.read(spark, "customer_rfm")
    feats = clustering.standardize_features(scored)
    members = clustering.cluster_customers(feats, k, seed, max_iter)
    stats = clustering.cluster_stats(members, scored)
    labelled = clustering.label_clusters(members, stats)
    segments = scored.join(labelled, "CustomerID")
    result.tables["customer_segments"] = save_table(conform_result(segments, schemas.CUSTOMER_SEGMENTS),
                                                    f"{out_dir}/customer_segments")
    result.tables["cluster_summary"] = save_table(
        clustering.cluster_stats(result.read(spark, "customer_segments"), scored), f"{out_dir}/cluster_summary")
    result.reports["cluster_summary"] = result.read(spark, "cluster_summary")
    return result


def batch_all_jobs(spark: SparkSession, raw: DataFrame, holidays: DataFrame, out_dir: str) -> DataFrame:
    """Run the four batch jobs in one session; later jobs read the written cleaned table.

    Returns one row per written table with its row count and the job status.
    A failing job is reported as 'failed' and does not stop jobs that do not
    need its output.
    """
    rows: list[tuple[str, str, str]] = []
    done: dict[str, str] = {}

    def attempt(job: str, names: list[str], run):
        try:
            res = run()
            for n in names:
                done[n] = res.tables[n]
                rows.append((job, n, "ok"))
        except Exception:
            log.exception("job %s failed", job)
            for n in names:
                rows.append((job, n, "failed"))
            return None
        return res

    pre = attempt("preprocess", ["cleaned_transactions", "returns_transactions"],
                  lambda: preprocess_job(spark, raw, f"{out_dir}/preprocess"))
    cleaned = spark.read.parquet(pre.tables["cleaned_transactions"]) if pre else None
    for job, names, fn in (
            ("basket", ["association_rules"], lambda: basket_job(spark, cleaned, f"{out_dir}/basket")),
            ("forecast", ["demand_forecasts", "safety_stock"],
             lambda: forecast_job(spark, cleaned, holidays, f"{out_dir}/forecast")),
            ("segmentation", ["customer_segments"],
             lambda: segmentation_job(spark, cleaned, f"{out_dir}/segmentation"))):
        if cleaned is None:
            rows.extend((job, n, "failed") for n in names)
        else:
            attempt(job, names, fn)
    counts = None
    for job, name, status in rows:
        if status == "ok":
            part = spark.read.parquet(done[name]).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            part = spark.createDataFrame([(0,)], "row_count bigint")
        part = part.select(F.lit(job).alias("job"), F.lit(name).alias("table_name"),
                           F.col("row_count").cast("long").alias("row_count"), F.lit(status).alias("status"))
        counts = part if counts is None else counts.unionByName(part)
    return counts
