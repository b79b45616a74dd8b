"""The named query catalog.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as ``<name>.parquet`` (``invoice_lines``, ``stream_records``,
``stock_levels``, ``holiday_dates``), and returns a lazy DataFrame.  They are
thin bindings of the operators to those tables with the default parameters of
each report; the operators themselves take DataFrames and keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import (alerts, baskets, cleaning, clustering, containment, density, forecast, forecast_reports,
                                live_reports, metrics, quality, rfm, rule_reports, trends)
from tillwise.operators import series as S
from tillwise.plans import jobs
from tillwise.session import new_work_dir, use_utc
from tillwise.sources import results, stream, tables
from tillwise.streaming import live

# The history span of the invoice export, used for the fixed month columns.
HISTORY_FIRST_MONTH = "2023-12"
HISTORY_LAST_MONTH = "2024-12"
# The split date of the recent-period rules runs (patch and upsert demonstrations).
RECENT_PERIOD_START = "2024-06-01"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.invoice_lines(spark, data_dir)


def _export_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with the columns and types that its files have."""
    use_utc(spark)
    return tables.read_named(spark, data_dir, "invoice_lines")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(_raw(spark, data_dir))


# ---------------------------------------------------------------- cleaning and quality

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(_raw(spark, data_dir))


def extract_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.extract_returns(_raw(spark, data_dir))


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_profile(_clean(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_values(_raw(spark, data_dir))


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_check(_raw(spark, data_dir))


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.range_check(_raw(spark, data_dir))


def type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.type_check(_export_as_stored(spark, data_dir))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return quality.referential_integrity(raw, tables.stock_levels(spark, data_dir), "StockCode",
                                         child_key=F.trim("StockCode"))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_transactions(_export_as_stored(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.summary_stats(_clean(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_revenue_growth(_clean(spark, data_dir))


def country_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.country_month_revenue(_clean(spark, data_dir), HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cohort_retention(_clean(spark, data_dir))


def unified_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    records = tables.stream_records(spark, data_dir)
    sales = stream.decode_transactions(records.dropDuplicates(["key", "value"]))
    return trends.unified_daily_sales(_clean(spark, data_dir), metrics.stream_lines(sales))


# ---------------------------------------------------------------- customers

def compute_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.compute_rfm(_clean(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm.compute_rfm(_clean(spark, data_dir)))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segment_summary(rfm_segments(spark, data_dir))


# ---------------------------------------------------------------- market baskets

def _valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_sales(_raw(spark, data_dir), require_customer=True)


def _baskets(spark: SparkSession, data_dir: str, min_size: int = 2) -> DataFrame:
    return baskets.build_baskets(_valid_lines(spark, data_dir), min_size)


def _rules(spark: SparkSession, data_dir: str, since: str | None = None,
           before: str | None = None) -> DataFrame:
    """basket_job rules, optionally from lines dated in [since, before) only."""
    valid = _valid_lines(spark, data_dir)
    day = F.to_date("InvoiceDate")
    if since:
        valid = valid.filter(day >= F.lit(since).cast("date"))
    if before:
        valid = valid.filter(day < F.lit(before).cast("date"))
    return baskets.association_rules(baskets.build_baskets(valid, 2), 0.01, 0.3)


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baskets(spark, data_dir, 2)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(_baskets(spark, data_dir, 2), 0.01)


def basket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "basket_job")
    return jobs.basket_job(spark, _raw(spark, data_dir), out).read(spark, "association_rules")


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.top_rules(_rules(spark, data_dir), top_n=100, sort_by="lift")


def rules_by_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.rules_by_lift(_baskets(spark, data_dir, 1), 0.02, 1.0)


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_pairs(_baskets(spark, data_dir, 1), 0.02)


def mining_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.mining_summary(_baskets(spark, data_dir, 1))


def encode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.encode_baskets(_baskets(spark, data_dir, 1))


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.density_clusters(_baskets(spark, data_dir, 1), min_samples=5)


def query_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_reports.query_rules(_rules(spark, data_dir), 0.3, 1.0, None, 100)


def rule_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_reports.rule_kpis(_rules(spark, data_dir), 0.3, 2.0, 0.01, 20)


def _top_unit_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the code with the most valid-line units (ties: smallest code)."""
    units = _valid_lines(spark, data_dir).groupBy("StockCode").agg(F.sum("Quantity").alias("units"))
    return units.orderBy(F.col("units").desc(), "StockCode").limit(1).select(F.col("StockCode").alias("term"))


def related_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_reports.related_rules(_rules(spark, data_dir), _top_unit_code(spark, data_dir), "exact")


def rule_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_reports.rule_graph(related_rules(spark, data_dir), 20, 30)


def rule_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_reports.rule_graph_nodes(rule_graph(spark, data_dir))


def strongest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_reports.strongest_rules(_rules(spark, data_dir), 10, 25)


def lift_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_reports.histogram(_rules(spark, data_dir), "lift", 30)


def lookup_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = _rules(spark, data_dir)
    top3 = rules.orderBy(*rule_reports.rule_order()).limit(3).select("rule_id")
    ids = top3.unionByName(spark.createDataFrame([("no-such-rule",)], "rule_id string"))
    return rule_reports.lookup_rows(rules, ids, "rule_id")


def count_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_reports.count_rules(_rules(spark, data_dir), 2.0, 1.0)


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = tables.save_table(df, f"{new_work_dir(spark, name)}/{name}")
    return spark.read.parquet(path)


def update_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rules with their measures in the recent period, which are looked up without mining it."""
    target = _write_and_read(spark, _rules(spark, data_dir), "association_rules")
    recent = _valid_lines(spark, data_dir).filter(F.to_date("InvoiceDate") >= F.lit(RECENT_PERIOD_START).cast("date"))
    patch = containment.measure_rules(target, baskets.build_baskets(recent, 2), 0.01, 0.3)
    patched = results.update_rows(target, patch, ["rule_id"], ["confidence", "lift", "support"])
    return _write_and_read(spark, patched, "association_rules_patched")


def recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "recommendation_job")
    return jobs.recommendation_job(spark, _raw(spark, data_dir), out).read(spark, "recommendations")


def basket_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "basket_segments")
    return jobs.segment_rules_job(spark, _raw(spark, data_dir), out).read(spark, "segment_rules")


def delete_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _rules(spark, data_dir).filter(~rule_reports.involves_codes())
    return _write_and_read(spark, kept, "association_rules_pruned")


def publish_rules_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _rules(spark, data_dir, before=RECENT_PERIOD_START)
    new = _rules(spark, data_dir)
    return _write_and_read(spark, results.upsert_rows(target, new, ["rule_id"]), "association_rules_upserted")


# ---------------------------------------------------------------- demand series and forecasts

def _forecast_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_sales(_raw(spark, data_dir), require_customer=False, require_date=True)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_sales(_forecast_lines(spark, data_dir))


def top_product_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the daily series first, because this and every later step reads it several times."""
    return S.top_product_series(_write_and_read(spark, daily_sales(spark, data_dir), "daily_sales"), 50)


def active_product_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.active_product_series(top_product_series(spark, data_dir), 30)


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fill_series_gaps(active_product_series(spark, data_dir), 10)


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.demand_profile(fill_series_gaps(spark, data_dir), 0.6)


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cap_outliers(fill_series_gaps(spark, data_dir))


def add_holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.holiday_calendar(fill_series_gaps(spark, data_dir), tables.holiday_dates(spark, data_dir), 30)


def weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weekday_forecast(fill_series_gaps(spark, data_dir), 30)


def safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.safety_stock(weekday_forecast(spark, data_dir), 0.95)


def stock_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stock_recommendation(safety_stock(spark, data_dir))


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = fill_series_gaps(spark, data_dir)
    return S.actual_vs_forecast(filled, S.cap_outliers(filled), 30)


def _forecast_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_fits(fill_series_gaps(spark, data_dir), tables.holiday_dates(spark, data_dir), 30)


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the fitted products; the failed ones are listed in the run's forecast_failures table."""
    fitted = jobs.fit_demand(spark, fill_series_gaps(spark, data_dir), tables.holiday_dates(spark, data_dir),
                             new_work_dir(spark, "forecast_demand"))
    return forecast.forecast_demand(fitted.read(spark, "forecast_fits"))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_components(_forecast_fits(spark, data_dir))


def forecast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _forecast_lines(spark, data_dir)
    busiest = (lines.groupBy("StockCode").agg(F.count(F.lit(1)).alias("_lines"))
               .orderBy(F.col("_lines").desc(), "StockCode").limit(1).select("StockCode"))
    one = S.daily_sales(lines).join(F.broadcast(busiest), "StockCode", "left_semi")
    return forecast.forecast_baseline(one, 30)


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "forecast_job")
    result = jobs.forecast_job(spark, _raw(spark, data_dir), tables.holiday_dates(spark, data_dir), out)
    return result.read(spark, "demand_forecasts")


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_reports.search_products(weekday_forecast(spark, data_dir), "a")


def forecast_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_reports.forecast_kpis(weekday_forecast(spark, data_dir), 7)


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_reports.forecast_comparison(weekday_forecast(spark, data_dir), 10, None)


def safety_stock_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_reports.safety_stock_ranking(safety_stock(spark, data_dir), "", "safety_stock", 20)


def safety_stock_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_reports.box_stats(safety_stock(spark, data_dir), "safety_stock", 1.5)


def safety_stock_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_reports.histogram(safety_stock(spark, data_dir), "safety_stock", 30)


def replenishment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "replenishment_job")
    stock = tables.stock_levels(spark, data_dir)
    return jobs.replenishment_job(spark, _raw(spark, data_dir), stock, out).read(spark, "reorder_plan")


def safety_stock_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_reports.safety_stock_kpis(safety_stock(spark, data_dir), "")


def scan_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_reports.scan_results(weekday_forecast(spark, data_dir),
                                         [F.col("StockCode"), F.col("ds")], None, 10000)


def product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    top = S.top_products(daily_sales(spark, data_dir), 1)
    return forecast_reports.product_forecast(weekday_forecast(spark, data_dir), top, 30, 1000)


# ---------------------------------------------------------------- customer clusters

def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.compute_rfm(_clean(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.standardize_features(_rfm(spark, data_dir))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_customers(standardize_features(spark, data_dir), k=5, seed=42, max_iter=20)


def customer_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer groups of any shape by recency, frequency and spend, and the accounts that are in none."""
    points = _write_and_read(spark, standardize_features(spark, data_dir), "customer_features")
    return density.density_clusters(points, clustering.Z_COLUMNS, "CustomerID", eps=0.5, min_samples=5)


def segment_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How clearly each RFM segment stands apart from the others."""
    scored = _write_and_read(spark, rfm_segments(spark, data_dir), "customer_rfm")
    points = clustering.standardize_features(scored).join(scored.select("CustomerID", "Segment"), "CustomerID")
    return clustering.group_separation(points, clustering.Z_COLUMNS, "Segment").select(
        "Segment", F.col("members").alias("customers"), "silhouette")


def _score_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in clustering for the cluster reports: cluster = R_Score - 1."""
    return rfm_segments(spark, data_dir).select("CustomerID", (F.col("R_Score") - 1).cast("int").alias("Cluster"))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = standardize_features(spark, data_dir).join(_score_clusters(spark, data_dir), "CustomerID")
    return clustering.silhouette(feats, list(clustering.Z_COLUMNS), "Cluster")


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_stats(_score_clusters(spark, data_dir), _rfm(spark, data_dir))


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    members = _score_clusters(spark, data_dir)
    stats = clustering.cluster_stats(members, _rfm(spark, data_dir))
    return clustering.label_clusters(members, stats).select("CustomerID", "Cluster", "ClusterLabel")


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.segment_distribution(label_clusters(spark, data_dir))


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.k_sweep(standardize_features(spark, data_dir), range(3, 8), 42, 20)


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "segmentation_job")
    return jobs.segmentation_job(spark, _clean(spark, data_dir), out).read(spark, "customer_segments")


def gaussian_mixture_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.gaussian_mixture_clusters(
        clustering.basket_vectors(_baskets(spark, data_dir, 1)), k=5, seed=42) \
        .select("InvoiceNo", "Cluster", "probability")


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.compare_clusterings(_baskets(spark, data_dir, 1), k=5, seed=42, min_samples=5)


# ---------------------------------------------------------------- live feed

def _records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stream.read_transaction_stream(spark, tables.table_path(data_dir, "stream_records"))


def _stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded stream lines with an event time, from the stored records as a table."""
    use_utc(spark)
    return metrics.stream_lines(stream.decode_transactions(tables.stream_records(spark, data_dir)))


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "decode")
    path = live.decode_to_table(_records_stream(spark, data_dir), out)
    return live.read_decoded(spark, path)


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = stream.encode_transactions(_clean(spark, data_dir))
    path = f"{new_work_dir(spark, 'encode')}/messages"
    stream.write_messages(messages, path)
    return spark.read.parquet(path)


def live_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.LIVE_REVENUE.of(_stream_lines(spark, data_dir))


def live_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.LIVE_PRODUCTS.of(_stream_lines(spark, data_dir))


def live_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.LIVE_CUSTOMER_ACTIVITY.of(_stream_lines(spark, data_dir))


def revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.REVENUE_METRICS.of(_stream_lines(spark, data_dir))


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.PRODUCT_METRICS.of(_stream_lines(spark, data_dir))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.CUSTOMER_METRICS.of(_stream_lines(spark, data_dir))


def hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.HOURLY_TRENDS.of(_stream_lines(spark, data_dir))


def country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.COUNTRY_METRICS.of(_stream_lines(spark, data_dir))


def all_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "live_metrics")
    paths = live.run_all_metrics(_records_stream(spark, data_dir), out)
    counts = [live.read_table(spark, p).agg(F.lit(name).alias("metric"),
                                                  F.count(F.lit(1)).alias("row_count"))
              for name, p in paths.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def live_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "live_job")
    paths = live.run_live_job(_records_stream(spark, data_dir), out, threshold=2.5)
    return live.read_table(spark, paths["live_revenue"])


def stream_dedup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "single_sales")
    return live.read_table(spark, live.run_single_sales(_records_stream(spark, data_dir), out))


def live_inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.live_inventory_alerts(threshold=2.5).of(_stream_lines(spark, data_dir))


def high_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.high_demand_alerts(2.5).of(_stream_lines(spark, data_dir))


def stock_out_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.stock_out_risk(tables.stock_levels(spark, data_dir), 24.0).of(_stream_lines(spark, data_dir))


def high_sell_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.high_sell_rate(100.0).of(_stream_lines(spark, data_dir))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.price_anomalies(1.5).of(_stream_lines(spark, data_dir))


def suspicious_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.suspicious_activity(5.0, 50, 10000.0).of(_stream_lines(spark, data_dir))


def _alerts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored alerts table computed over the whole feed as a batch, which is decoded once for all checks."""
    lines = _write_and_read(spark, _stream_lines(spark, data_dir), "stream_lines")
    found = alerts.stacked_alerts({name: check.of(lines) for name, check in alerts.all_alerts().items()})
    return _write_and_read(spark, found, "alerts")


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "alerts")
    return live.read_alerts(spark, live.run_all_alerts(_records_stream(spark, data_dir), out))


def alerts_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alerts_by_product(_alerts_table(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_incidents(_alerts_table(spark, data_dir))


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_summary(_alerts_table(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.recent_alerts(_alerts_table(spark, data_dir), hours=1, limit=100)


def alert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.alert_kpis(_alerts_table(spark, data_dir), hours=24)


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.alert_feed(_alerts_table(spark, data_dir), limit=10)


def recent_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.recent_revenue(revenue_metrics(spark, data_dir), minutes=15, limit=1000)


def recent_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.recent_top_products(live_products(spark, data_dir), minutes=10, limit=10)


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.revenue_kpis(recent_revenue(spark, data_dir))


def revenue_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.revenue_timeline(recent_revenue(spark, data_dir))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.country_totals(recent_revenue(spark, data_dir))


def product_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.product_leaderboard(live_products(spark, data_dir), minutes=10, top_n=10)


# ---------------------------------------------------------------- jobs and table overview

def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "preprocess_job")
    return jobs.preprocess_job(spark, _raw(spark, data_dir), out).read(spark, "cleaned_transactions")


def batch_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "batch_all_jobs")
    return jobs.batch_all_jobs(spark, _raw(spark, data_dir), tables.holiday_dates(spark, data_dir), out)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each published result table once, then reports row counts and stored bytes."""
    out = new_work_dir(spark, "results")
    paths = {"demand_forecasts": tables.save_table(weekday_forecast(spark, data_dir), f"{out}/demand_forecasts")}
    produced = {
        "association_rules": basket_job(spark, data_dir),
        "safety_stock": S.safety_stock(spark.read.parquet(paths["demand_forecasts"]), 0.95),
        "customer_segments": rfm_segments(spark, data_dir),
        "live_revenue": revenue_metrics(spark, data_dir),
        "alerts": _alerts_table(spark, data_dir),
    }
    for name, df in produced.items():
        paths[name] = tables.save_table(df, f"{out}/{name}")
    return results.table_overview(spark, paths)


# ---------------------------------------------------------------- further reports

def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    records = tables.stream_records(spark, data_dir)
    return quality.feed_quality(records, stream.decode_transactions(records))


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.returns_by_product(cleaning.parse_lines(_raw(spark, data_dir)))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_accuracy(fill_series_gaps(spark, data_dir), tables.holiday_dates(spark, data_dir),
                                      holdout_days=28, min_train_days=56)
