"""Hand-computed cases for thresholds and branches of the batch operators.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from tillwise.functions.calendar import is_bank_holiday
from tillwise.operators import alerts, baskets, cleaning, forecast, quality, rfm, series
from tillwise.operators.rule_reports import histogram
from tillwise.schemas import RAW_TRANSACTIONS

RAW_ROWS = [
    ("700100", "31007", "blue kettle", 4, "2024-03-08 14:05:00", 7.25, "40001", "Norway"),
    ("C700101", "31007", "blue kettle", -2, "2024-03-08 15:40:00", 7.25, "40001", "Norway"),
    ("700102", "52110C", "tin of buttons", 3, "2024-03-09 09:12:00", 1.80, None, "Malta"),
]


def raw(spark, rows=RAW_ROWS):
    return spark.createDataFrame(rows, RAW_TRANSACTIONS)


def test_clean_keeps_one_of_three_with_calendar_fields(spark):
    out = cleaning.add_temporal_features(cleaning.clean_transactions(raw(spark))).collect()
    assert len(out) == 1
    row = out[0]
    assert row.Description == "BLUE KETTLE"
    assert math.isclose(row.TotalAmount, 29.0)
    assert (row.DayOfWeek, row.WeekOfYear) == (6, 10)


def test_audit_charges_first_failed_rule(spark):
    a = cleaning.cleaning_audit(raw(spark)).first()
    assert (a.null_customer, a.invalid, a.outlier, a.final_count) == (1, 1, 0, 1)
    assert a.removed_pct == 66.67
    assert a.null_customer + a.invalid + a.outlier == a.removed


def test_quantity_bounds_in_cleaning_and_range_check(spark):
    rows = [(str(i), "1", "x", q, "2024-01-01 10:00:00", 1.0, "1", "UK")
            for i, q in enumerate([0, 10000, 10001, None])]
    df = raw(spark, rows)
    assert [r.Quantity for r in cleaning.clean_transactions(df).collect()] == [10000]
    rc = {r.column_name: r for r in quality.range_check(df).collect()}
    assert set(rc) == {"Quantity"} and rc["Quantity"].above_max == 1 and rc["Quantity"].below_min == 0


def test_customer_id_and_dates_are_parsed(spark):
    rows = [("1", " 22423 ", None, 1, "11/5/2024 9:06", 1.0, "12345.0", "UK"),
            ("2", "22423", "x", 1, "2024-02-30 10:00:00", 1.0, " 12345 ", "UK")]
    out = sorted(cleaning.clean_transactions(raw(spark, rows)).collect(), key=lambda r: r.InvoiceNo)
    assert out[0].StockCode == "22423" and out[0].CustomerID == "12345" and out[0].Description is None
    assert out[0].InvoiceDate == dt.datetime(2024, 11, 5, 9, 6)
    assert out[1].InvoiceDate is None and out[1].CustomerID == "12345"


def test_duplicates_and_orphans(spark):
    row = ("1", "A", "x", 1, "2024-01-01 10:00:00", 1.0, "1", "UK")
    dup = {r.check: r.duplicate_count for r in quality.duplicate_check(raw(spark, [row] * 3)).collect()}
    assert dup == {"full_row": 2, "invoice_stock": 1}
    child = raw(spark, [row, ("2", None, "x", 1, "", 1.0, "1", "UK")])
    parent = spark.createDataFrame([("B",)], "StockCode string")
    orphans = {r.StockCode: r.orphan_lines for r in quality.referential_integrity(child, parent).collect()}
    assert orphans == {"A": 1, None: 1}


def test_recency_frequency_and_spend(spark):
    rows = [("51", "a", dt.datetime(2024, 5, 2), 12.5), ("51", "b", dt.datetime(2024, 5, 20), 7.5),
            ("51", "b", dt.datetime(2024, 5, 20), 30.0), ("52", "c", dt.datetime(2024, 5, 31), 9.0)]
    df = spark.createDataFrame(rows, "CustomerID string, InvoiceNo string, InvoiceDate timestamp, TotalAmount double")
    fixed = {r.CustomerID: (r.Recency, r.Frequency, r.Monetary) for r in rfm.compute_rfm(df, "2024-06-10").collect()}
    assert fixed == {"51": (21, 2, 50.0), "52": (10, 1, 9.0)}
    assert {r.CustomerID: r.Recency for r in rfm.compute_rfm(df).collect()} == {"51": 12, "52": 1}


@pytest.mark.parametrize("r,f,m,expected", [
    (4, 4, 4, "Champions"), (3, 3, 1, "Loyal Customers"), (4, 2, 1, "Potential Loyalists"),
    (3, 2, 4, "Big Spenders"), (2, 3, 1, "At Risk"), (1, 1, 5, "Lost Customers"), (3, 2, 3, "Others")])
def test_segment_rules(spark, r, f, m, expected):
    df = spark.createDataFrame([(r, f, m)], "R_Score int, F_Score int, M_Score int")
    assert df.select(rfm.segment_expr().alias("s")).first().s == expected


def _brute_itemsets(rows, min_count):
    counts = {}
    for items in rows:
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), k):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_fp_growth_fixture_and_brute_force(spark):
    data = [("1", ["a", "b", "c"]), ("2", ["a", "b"]), ("3", ["a", "c"]), ("4", ["a", "b", "c"])]
    bk = spark.createDataFrame(data, "InvoiceNo string, items array<string>")
    sets = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(bk, 0.3).collect()}
    assert sets == _brute_itemsets([d[1] for d in data], math.ceil(0.3 * 4))
    assert len(sets) == 7
    rules = baskets.association_rules(bk, 0.3, 0.3).collect()
    assert len(rules) == 9
    b_to_a = [r for r in rules if r.antecedent == ["b"] and r.consequent == ["a"]][0]
    assert (b_to_a.confidence, b_to_a.lift, b_to_a.support) == (1.0, 1.0, 0.75)
    assert b_to_a.antecedent_str == "b" and len(b_to_a.rule_id) == 40


def test_baskets_are_read_once_however_often_rules_are_used(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    data = [(str(i), ["a", "b", "c"][: 2 + i % 2]) for i in range(40)]
    bk = spark.createDataFrame(data, "InvoiceNo string, items array<string>")
    rules = baskets.association_rules(bk.mapInArrow(counted, bk.schema), 0.3, 0.3)
    assert rules.count() == 9 and rules.where("lift > 2").count() == 0
    assert reads.value == len(data)


def test_rules_by_lift_and_pairs_match_brute_force(spark):
    data = [("1", ["a", "b", "c"]), ("2", ["a", "b"]), ("3", ["a", "c"]), ("4", ["a", "b", "c"]), ("5", ["d"])]
    bk = spark.createDataFrame(data, "InvoiceNo string, items array<string>")
    n = len(data)
    freq = _brute_itemsets([d[1] for d in data], 1)
    want = set()
    for s, f_s in freq.items():
        if len(s) < 2 or f_s / n < 0.4:
            continue
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                c = tuple(x for x in s if x not in a)
                lift = (f_s / freq[a]) / (freq[c] / n)
                if lift >= 1.0:
                    want.add((a, c))
    got = {(tuple(r.antecedent), tuple(r.consequent)) for r in baskets.rules_by_lift(bk, 0.4, 1.0).collect()}
    assert got == want
    pairs = {(r.item_a, r.item_b): r.pair_count for r in baskets.frequent_pairs(bk, 0.4).collect()}
    assert pairs == {k: v for k, v in freq.items() if len(k) == 2 and v / n >= 0.4}


def test_density_clusters_only_group_identical_baskets(spark):
    data = [(str(i), ["a", "b"]) for i in range(5)] + [(str(10 + i), ["a"]) for i in range(4)]
    out = {r.InvoiceNo: r for r in baskets.density_clusters(
        spark.createDataFrame(data, "InvoiceNo string, items array<string>"), 5).collect()}
    assert {out[str(i)].Cluster for i in range(5)} == {0}
    assert all(out[str(10 + i)].is_noise and out[str(10 + i)].Cluster == -1 for i in range(4))


def _series(spark, code, days, qty=1):
    base = dt.date(2024, 1, 1)
    return [(code, base + dt.timedelta(days=d), qty, float(qty)) for d in days]


def test_active_and_gap_filling_boundaries(spark):
    schema = "StockCode string, Date date, Quantity long, Revenue double"
    rows = (_series(spark, "late", [0, 100]) + _series(spark, "kept", [0, 70]) + _series(spark, "gone", [0, 69]))
    active = {r.StockCode for r in series.active_product_series(spark.createDataFrame(rows, schema), 30).collect()}
    assert active == {"late", "kept"}
    nine = _series(spark, "nine", range(9))
    regular = _series(spark, "regular", [0, 3, 6, 9, 12, 15, 18, 21, 22, 24])
    sparse = _series(spark, "sparse", [0, 3, 6, 9, 12, 15, 18, 21, 22, 25])
    filled = series.fill_series_gaps(spark.createDataFrame(nine + regular + sparse, schema), 10)
    prof = {r.StockCode: r for r in series.demand_profile(filled, 0.6).collect()}
    assert set(prof) == {"regular", "sparse"}
    assert prof["regular"].total_days == 25 and prof["regular"].strategy == "regular"
    assert prof["sparse"].total_days == 26 and prof["sparse"].strategy == "intermittent"


def test_safety_stock_fixture(spark):
    fc = spark.createDataFrame([("a", 20.0, 4.0, 36.0), ("b", 0.5, 0.0, 4.0), ("c", 2.0, 0.0, 20.0)],
                               "StockCode string, yhat double, yhat_lower double, yhat_upper double")
    got = {r.StockCode: (r.safety_stock, r.reorder_point) for r in series.safety_stock(fc, 0.95).collect()}
    for code, (ss, rp) in {"a": (13.1588, 33.1588), "b": (1.6449, 4.8449), "c": (8.2243, 24.2243)}.items():
        assert math.isclose(got[code][0], ss, abs_tol=1e-4) and math.isclose(got[code][1], rp, abs_tol=1e-4)


BANK_HOLIDAYS = {
    2021: ["2021-01-01", "2021-04-02", "2021-04-05", "2021-05-03", "2021-05-31", "2021-08-30", "2021-12-27",
           "2021-12-28"],
    2022: ["2022-01-03", "2022-04-15", "2022-04-18", "2022-05-02", "2022-05-30", "2022-08-29", "2022-12-26",
           "2022-12-27"],
    2023: ["2023-01-02", "2023-04-07", "2023-04-10", "2023-05-01", "2023-05-29", "2023-08-28", "2023-12-25",
           "2023-12-26"],
    2024: ["2024-01-01", "2024-03-29", "2024-04-01", "2024-05-06", "2024-05-27", "2024-08-26", "2024-12-25",
           "2024-12-26"],
}


def test_bank_holidays_follow_standing_rules(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2021-01-01', DATE'2024-12-31')) AS d")
    got = sorted(str(r.d) for r in days.filter(is_bank_holiday("d")).collect())
    assert got == sorted(d for year in BANK_HOLIDAYS.values() for d in year)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "StockCode string, Description string, CustomerID string, Country string, "
                                       "Quantity int, UnitPrice double, TotalAmount double, EventTime timestamp")


def test_alert_thresholds(spark):
    t0 = dt.datetime(2024, 12, 10, 10, 1)
    two = [("p", "P", "c", "UK", 4, 1.0, 4.0, t0)] * 2
    three = [("q", "Q", "c", "UK", 4, 1.0, 4.0, t0)] * 3
    hd = {r.StockCode: r for r in alerts.high_demand_alerts(2.5, t0).of(_lines(spark, two + three)).collect()}
    assert set(hd) == {"q"} and hd["q"].DemandIncreasePct == 2.0
    rate = [("r", "R", "c", "UK", 50, 1.0, 50.0, t0), ("s", "S", "c", "UK", 51, 1.0, 51.0, t0)]
    assert [r.StockCode for r in alerts.high_sell_rate(100.0, t0).of(_lines(spark, rate)).collect()] == ["s"]
    stock = spark.createDataFrame([("u", 479), ("v", 480)], "StockCode string, CurrentStock long")
    ten = [("u", "U", "c", "UK", 10, 1.0, 10.0, t0), ("v", "V", "c", "UK", 10, 1.0, 10.0, t0)]
    assert [r.StockCode for r in alerts.stock_out_risk(stock, 24.0, t0).of(_lines(spark, ten)).collect()] == ["u"]
    prices = [("w", "W", "c", "UK", 1, 10.0, 10.0, t0), ("w", "W", "c", "UK", 1, 30.0, 30.0, t0),
              ("x", "X", "c", "UK", 1, 10.0, 10.0, t0), ("x", "X", "c", "UK", 1, 31.0, 31.0, t0)]
    assert [r.StockCode for r in alerts.price_anomalies(1.5, t0).of(_lines(spark, prices)).collect()] == ["x"]
    many = [("i", "I", "m", "UK", 1, 1.0, 1.0, t0)] * 51
    big = [("i", "I", "b", "UK", 10001, 1.0, 10001.0, t0)]
    spike = [("i", "I", "s", "UK", 1, 1.0, 1.0, t0)] * 5 + [("i", "I", "s", "UK", 1, 100.0, 100.0, t0)]
    sus = sorted(r.CustomerID for r in alerts.suspicious_activity().of(_lines(spark, many + big + spike)).collect())
    assert sus == ["b", "m", "s"]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 30]], "lift double")
    hist = {r["bin"]: r["count"] for r in histogram(df, "lift", 30).collect()}
    assert len(hist) == 30 and hist[30] == 1 and sum(hist.values()) == 5
    same = spark.createDataFrame([(2.0,), (2.0,)], "lift double")
    assert {r["bin"]: r["count"] for r in histogram(same, "lift", 30).collect()}[1] == 2


def test_related_rules_match_whole_items(spark):
    from tillwise.operators.rule_reports import related_rules
    rules = spark.createDataFrame(
        [("r1", ["2242"], ["9"], "2242", "9", 0.5, 2.0, 0.1), ("r2", ["22423"], ["9"], "22423", "9", 0.5, 3.0, 0.1)],
        "rule_id string, antecedent array<string>, consequent array<string>, antecedent_str string, "
        "consequent_str string, confidence double, lift double, support double")
    assert [r.rule_id for r in related_rules(rules, "2242", "exact").collect()] == ["r1"]
    assert sorted(r.rule_id for r in related_rules(rules, "2242", "substring").collect()) == ["r1", "r2"]


def test_merged_parts_equal_the_lines(spark):
    """Made-up lines in three batches, with nulls, in every table and alert check."""
    from tillwise.operators import alerts, metrics
    t0 = dt.datetime(2024, 12, 10, 10, 0)
    rows = [(p, None if i % 7 == 0 else "P", None if i % 5 == 0 else f"c{i % 4}", "UK" if i % 3 else None,
             None if i % 11 == 0 else i % 9, 1.0 + i % 13, float(i % 17), t0 + dt.timedelta(seconds=i * 97 % 9000))
            for i, p in enumerate("abcd" * 100)]
    lines = _lines(spark, rows).withColumn("batch", F.hash("*") % 3)
    checks = metrics.ALL_METRICS | {"live": metrics.LIVE_REVENUE, "products": metrics.LIVE_PRODUCTS,
                                    "customers": metrics.LIVE_CUSTOMER_ACTIVITY,
                                    "inventory": alerts.live_inventory_alerts(2.5, t0)} | alerts.all_alerts(None, t0)
    for name, table in checks.items():
        one, *others = [table.parts(lines.where(F.col("batch") == b)) for b in (-2, -1, 0, 1, 2)]
        for other in others:
            one = table.merge(one.unionByName(other))

        def rounded(df):
            return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())

        assert rounded(table.total(one)) == rounded(table.of(lines)), name


def test_non_overlapping_windows_count_each_line_once(spark):
    from tillwise.operators import metrics
    from tillwise.operators.live_reports import revenue_kpis
    t0 = dt.datetime(2024, 12, 10, 10, 1)
    lines = _lines(spark, [("p", "P", "c", "UK", 1, 10.0, 10.0, t0), ("p", "P", "d", "UK", 1, 5.0, 5.0, t0)])
    windows = metrics.LIVE_REVENUE.of(lines)
    assert revenue_kpis(windows).first().total_revenue == 75.0  # each line sits in five sliding windows
    assert revenue_kpis(windows, non_overlapping_only=True).first().total_revenue == 15.0


def test_publish_keyed_writes_upserted_snapshots(spark, tmp_path):
    from tillwise.plans.jobs import latest_snapshot, publish_keyed
    table = str(tmp_path / "published")
    schema = "rule_id string, lift double"
    first = publish_keyed(spark, spark.createDataFrame([("a", 1.0), ("b", 2.0)], schema), table, ["rule_id"])
    second = publish_keyed(spark, spark.createDataFrame([("b", 5.0), ("c", 3.0)], schema), table, ["rule_id"])
    assert latest_snapshot(spark, table) == second != first
    assert sorted(spark.read.parquet(first).collect()) == [("a", 1.0), ("b", 2.0)]
    assert sorted(spark.read.parquet(second).collect()) == [("a", 1.0), ("b", 5.0), ("c", 3.0)]


def test_type_check_lists_missing_and_mistyped_columns(spark):
    df = spark.createDataFrame([("1", "A", 2)], "InvoiceNo string, StockCode string, Quantity bigint")
    got = {r.column_name: (r.expected_type, r.actual_type) for r in quality.type_check(df).collect()}
    assert got["Quantity"] == ("int", "bigint") and got["Country"] == ("string", None)
    assert "InvoiceNo" not in got and "StockCode" not in got
    report = {(r.check, r.column_name): r for r in quality.validate_transactions(df).collect()}
    assert report[("type", "Quantity")].value == 1 and report[("type", "UnitPrice")].pct is None
    assert all(r.passed is False for r in report.values())


def test_type_checks_through_the_catalog(spark, tmp_path):
    from tillwise.plans import catalog
    export = raw(spark).drop("Country").withColumn("Quantity", F.col("Quantity").cast("string"))
    export.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    found = {r.column_name: r.actual_type for r in catalog.type_check(spark, str(tmp_path)).collect()}
    assert found == {"Country": None, "Quantity": "string"}
    assert catalog.validate_transactions(spark, str(tmp_path)).where("not passed").count() > 0


def test_jobs_read_a_csv_export_as_they_read_parquet(spark, tmp_path):
    from tillwise.plans import jobs
    from tillwise.sources.tables import load_table, save_table
    path = save_table(raw(spark), str(tmp_path / "export"), "csv")
    exported = load_table(spark, path, "csv", RAW_TRANSACTIONS)
    results = [jobs.preprocess_job(spark, df, str(tmp_path / name)) for name, df in (("a", exported), ("b", raw(spark)))]
    for name in ("cleaned_transactions", "returns_transactions", "data_profile"):
        left, right = (sorted(map(str, r.read(spark, name).collect())) for r in results)
        assert left == right


def test_customers_of_a_cohort_come_back(spark):
    from tillwise.operators.trends import cohort_retention
    rows = [("1", dt.datetime(2023, 12, 5)), ("1", dt.datetime(2024, 2, 1)), ("1", dt.datetime(2024, 2, 9)),
            ("2", dt.datetime(2023, 12, 30)), ("3", dt.datetime(2024, 1, 1)), ("3", None)]
    got = sorted(map(tuple, cohort_retention(spark.createDataFrame(rows, "CustomerID string, InvoiceDate timestamp")).collect()))
    assert got == [("2023-12", 0, 2, 2, 100.0), ("2023-12", 2, 1, 2, 50.0), ("2024-01", 0, 1, 1, 100.0)]


def test_live_days_follow_the_last_batch_day(spark):
    from tillwise.operators.trends import unified_daily_sales
    schema = "{} timestamp, Country string, TotalAmount double, Quantity int"
    old = spark.createDataFrame([(dt.datetime(2024, 12, 9, 10), "UK", 5.0, 1)], schema.format("InvoiceDate"))
    new = spark.createDataFrame([(dt.datetime(2024, 12, 9, 12), "UK", 7.0, 1), (dt.datetime(2024, 12, 10), None, 3.0, 2)],
                                schema.format("EventTime"))
    assert [(str(r.Date), r.Country, r.Revenue, r.source) for r in unified_daily_sales(old, new).orderBy("Date").collect()] == [
        ("2024-12-09", "UK", 5.0, "batch"), ("2024-12-10", None, 3.0, "live")]
    assert unified_daily_sales(old.limit(0), new).count() == 2


def test_csv_brings_every_text_back(spark, tmp_path):
    """Made-up descriptions with everything that has a meaning in CSV."""
    from tillwise.plans.jobs import csv_import_job
    from tillwise.sources.tables import save_table
    texts = [None, "", " ", "  outer spaces\t", "comma, \"quotes\"", '"', '""', "\\", 'back\\"slash\\', "two\nlines", "a\r\nb", "\r",
             "\n", "# no comment", "null", "é 日本 😀", "x" * 5000, "'", ',"', "00123", "line\u2028separator", "\\n", "\\N"]
    rows = [("0536365", t, t, i - 3, t, i / 7, t, "UK") for i, t in enumerate(texts)] * 2 + [(None, None, None, None, None, None, None, None)]
    lines = spark.createDataFrame(rows, RAW_TRANSACTIONS)
    export = save_table(lines, str(tmp_path / "export"), "csv")
    for _ in range(2):  # the second run replaces the first
        result = csv_import_job(spark, export, str(tmp_path / "raw"))
    loaded = result.read(spark, "invoice_lines")
    assert loaded.dtypes == lines.dtypes
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, lines.collect()))


def test_validation_reports_a_broken_export(spark):
    lines = spark.createDataFrame([("1", "n/a", 2.0), ("1", "20000", -1.0), ("2", None, 3.0)],
                                  "InvoiceNo string, Quantity string, UnitPrice double")
    found = {(r.check, r.column_name): r.value for r in quality.validate_transactions(lines).collect()}
    assert found == {("missing", "InvoiceNo"): 0, ("missing", "Quantity"): 1, ("missing", "UnitPrice"): 0,
                     ("type", "StockCode"): 1, ("type", "Quantity"): 1, ("range", "Quantity"): 1, ("range", "UnitPrice"): 1}


def test_alerts_by_product_count_each_alert_once(spark):
    """Made-up alerts, two of them without a product."""
    found = alerts.alerts_by_product(spark.createDataFrame(
        [("HIGH_DEMAND", "a"), ("HIGH_DEMAND", "a"), ("PRICE_ANOMALY", "a"), ("SUSPICIOUS_ACTIVITY", None),
         ("SUSPICIOUS_ACTIVITY", None)], "AlertType string, StockCode string"))
    assert {tuple(r) for r in found.collect()} == {("HIGH_DEMAND", "a", 2), ("PRICE_ANOMALY", "a", 1), ("SUSPICIOUS_ACTIVITY", None, 2)}


def test_messages_decode_to_the_lines_they_were_made_from(spark):
    """Made-up sales, encoded for the live topic and read back."""
    from tillwise.sources.stream import decode_transactions, encode_transactions
    rows = [("1", "A", 'a "quoted" name', 2, dt.datetime(2024, 5, 1, 10), 1.5, "7", "UK"),
            ("2", "B", None, 1, dt.datetime(2024, 5, 1, 9), 3.0, None, "France"), ("3", "C", "no date", 1, None, 1.0, "8", "UK")]
    clean = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string, Quantity int, "
                                        "InvoiceDate timestamp, UnitPrice double, CustomerID string, Country string")
    messages = encode_transactions(clean)
    assert [bytes(r.key) for r in messages.orderBy("seq").collect()] == [b"2", b"1"]
    lines = decode_transactions(messages.withColumn("timestamp", F.current_timestamp())).collect()
    assert {(r.InvoiceNo, r.Description, r.TotalAmount, r.CustomerID, r.EventTime) for r in lines} == {
        ("1", 'a "quoted" name', 3.0, "7", rows[0][4]), ("2", None, 3.0, None, rows[1][4])}


def test_touching_alert_windows_are_one_incident(spark):
    def at(minute):
        return dt.datetime(2024, 3, 1, 9) + dt.timedelta(minutes=minute)

    rows = [("HIGH_DEMAND", "7", None, at(m)) for m in (0, 5, 5, 20, 36)] + [
        ("HIGH_DEMAND", "8", None, at(5)), ("SUSPICIOUS_ACTIVITY", None, "c", at(0)), ("SUSPICIOUS_ACTIVITY", None, "c", at(60))]
    table = spark.createDataFrame(rows, "AlertType string, StockCode string, CustomerID string, WindowStart timestamp")
    got = {tuple(r) for r in alerts.alert_incidents(table).collect()}
    assert got == {("HIGH_DEMAND", "7", None, at(0), at(35), 4), ("HIGH_DEMAND", "7", None, at(36), at(51), 1),
                   ("HIGH_DEMAND", "8", None, at(5), at(20), 1), ("SUSPICIOUS_ACTIVITY", None, "c", at(0), at(120), 2)}


def test_inventory_alert_needs_more_lines_than_the_threshold(spark):
    t0 = dt.datetime(2024, 12, 10, 10, 1)
    sold = [("p", "P", "c", "UK", 4, 1.0, 4.0, t0)] * 3 + [("q", "Q", "c", "UK", 4, 1.0, 4.0, t0)] * 2
    rows = alerts.live_inventory_alerts(2.5, t0).of(_lines(spark, sold)).collect()
    assert {(r.StockCode, r.TotalQuantity, r.AvgQuantity, r.AlertType) for r in rows} == {("p", 12, 4.0, "HIGH_DEMAND_ALERT")}
    assert sorted(r.WindowStart.minute for r in rows) == [0, 50, 55]


def test_baseline_forecast_follows_the_week(spark):
    first = dt.date(2024, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(140)]
    series_rows = spark.createDataFrame([("p", d, 5 if d.weekday() == 6 else 20) for d in days],
                                        "StockCode string, Date date, Quantity long")
    ahead = [r for r in forecast.forecast_baseline(series_rows, 28).collect() if r.is_future]
    assert len(ahead) == 28 and min(r.ds for r in ahead) == days[-1] + dt.timedelta(days=1)
    sundays = [r.yhat for r in ahead if r.ds.weekday() == 6]
    others = [r.yhat for r in ahead if r.ds.weekday() != 6]
    assert len(sundays) == 4 and max(sundays) < 10 and 15 < min(others) and max(others) < 25
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in ahead)
