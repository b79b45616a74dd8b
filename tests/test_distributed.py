"""Properties of the distributed pieces: ranking, the forecast job and the streaming sinks.

Series and records here are made up for the tests, or cut from the sf0.001 tables.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from dataclasses import replace

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import sf_dir
from tillwise.functions.ranking import with_ntile
from tillwise.operators import forecast, metrics
from tillwise.sources import stream, tables
from tillwise.streaming import live


def _ntile(n: int, r: int, k: int) -> int:
    q, m = divmod(n, k)
    cut = m * (q + 1)
    return (r - 1) // (q + 1) + 1 if r <= cut else m + (r - cut - 1) // q + 1


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4), min_size=1, max_size=40), st.integers(1, 6))
def test_distributed_ntile_equals_sql_ntile(spark, values, partitions):
    rows = [(v, f"id{i:03d}") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "v int, id string").repartition(partitions)
    got = {r.id: r.tile for r in with_ntile(df, [F.col("v"), F.col("id")], 5, "tile").collect()}
    ordered = sorted(rows)
    want = {rid: _ntile(len(rows), i + 1, 5) for i, (_, rid) in enumerate(ordered)}
    assert got == want
    sql = {r.id: r.tile for r in df.selectExpr("id", "ntile(5) OVER (ORDER BY v, id) AS tile").collect()}
    assert got == sql


def _planted_series(spark, days=210):
    start = dt.date(2024, 1, 1)
    weekly = [2.0, 8.0, 9.0, 9.0, 8.0, 6.0, 0.5]
    rows = []
    for t in range(days):
        d = start + dt.timedelta(days=t)
        rows.append(("planted", d, int(round(10 + 0.05 * t + weekly[d.weekday()] * 2)), 0.0))
    return spark.createDataFrame(rows, "StockCode string, Date date, Quantity long, Revenue double")


def test_forecast_invariants_and_planted_cycle(spark):
    filled = _planted_series(spark)
    fits = forecast.forecast_fits(filled, None, periods=30)
    fc = forecast.forecast_demand(fits).toPandas()
    assert len(fc) == 30 and (forecast.fit_status(fits).count() == 0)
    assert (fc.yhat_lower >= 0).all() and (fc.yhat_lower <= fc.yhat).all() and (fc.yhat <= fc.yhat_upper).all()
    again = forecast.forecast_demand(forecast.forecast_fits(filled, None, periods=30)).toPandas()
    pd.testing.assert_frame_equal(fc.sort_values("ds").reset_index(drop=True),
                                  again.sort_values("ds").reset_index(drop=True))
    fc["dow"] = pd.to_datetime(fc.ds).dt.weekday
    by_day = fc.groupby("dow").yhat.mean()
    assert by_day[2] > by_day[6] * 2  # Wednesdays sell far more than Sundays in the planted cycle
    assert fc.sort_values("ds").yhat.iloc[-7:].mean() > 20  # trend carried into the horizon


def _record_chunks(spark, parts):
    """The sf0.001 records in broker order, cut into contiguous chunks; some events come hours late."""
    pdf = tables.stream_records(spark, sf_dir("0.001")).orderBy("timestamp", "partition", "offset").toPandas()
    size = math.ceil(len(pdf) / parts)
    return [pdf.iloc[i * size:(i + 1) * size] for i in range(parts)]


def _write_chunk(spark, chunk, folder, i):
    """One Parquet file per chunk, with UTC-adjusted microsecond timestamps."""
    chunk = chunk.copy()
    chunk["timestamp"] = pd.to_datetime(chunk["timestamp"]).dt.tz_localize("UTC")
    chunk.to_parquet(os.path.join(folder, f"stream_records_{i}.parquet"), index=False,
                     coerce_timestamps="us", allow_truncated_timestamps=True)


def _batch_result(spark, name):
    lines = metrics.stream_lines(stream.decode_transactions(tables.stream_records(spark, sf_dir("0.001"))))
    return metrics.ALL_METRICS[name].of(lines)


def _same(a, b):
    cols = a.columns
    assert sorted(cols) == sorted(b.columns)
    left = a.select(*cols).toPandas().sort_values(cols[:3]).reset_index(drop=True)
    right = b.select(*cols).toPandas().sort_values(cols[:3]).reset_index(drop=True)
    pd.testing.assert_frame_equal(left, right, check_dtype=False, rtol=1e-9)


def test_live_tables_equal_a_batch_run_whatever_the_batches(spark, tmp_path):
    source, out = str(tmp_path / "stream_records.parquet"), str(tmp_path / "out")
    os.makedirs(source)
    chunks = _record_chunks(spark, 8)
    for part in (range(5), range(5, 8)):  # the second run resumes after a stop
        for i in part:
            _write_chunk(spark, chunks[i], source, i)
        paths = live.run_all_metrics(stream.read_transaction_stream(spark, source, max_per_trigger=1), out)
    for name in metrics.ALL_METRICS:
        _same(live.read_table(spark, paths[name]), _batch_result(spark, name))


def test_stream_reads_a_single_file_and_a_folder_of_files(spark, tmp_path):
    chunks = _record_chunks(spark, 3)
    folder, single = str(tmp_path / "many" / "stream_records.parquet"), str(tmp_path / "one")
    for path in (folder, single):
        os.makedirs(path)
    for i, chunk in enumerate(chunks):
        _write_chunk(spark, chunk, folder, i)
    _write_chunk(spark, pd.concat(chunks), single, 0)
    _write_chunk(spark, chunks[0], single, 1)  # a neighbour that is not part of the table
    counts = [live.read_decoded(spark, live.decode_to_table(stream.read_transaction_stream(spark, path), str(tmp_path / out))).count()
              for path, out in ((folder, "a"), (f"{single}/stream_records_0.parquet", "b"))]
    assert counts == [sum(map(len, chunks))] * 2


def test_failing_table_stops_the_live_job(spark, tmp_path):
    source = str(tmp_path / "source")
    os.makedirs(source)
    _write_chunk(spark, _record_chunks(spark, 20)[0], source, 0)

    def broken(rows):
        return rows.withColumn("Hour", F.when(
            F.col("HourlyTransactions") > 0, F.raise_error(F.lit("disk full")).cast("int")))

    tables_kept = {"good": metrics.HOURLY_TRENDS, "bad": replace(metrics.HOURLY_TRENDS, finish=broken)}
    with pytest.raises(Exception, match="disk full"):
        live.keep_tables(stream.read_transaction_stream(spark, source), str(tmp_path / "out"), tables_kept, "1 second")


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)), min_size=1, max_size=60),
       st.integers(1, 7))
def test_exact_quantiles_equal_numpy(spark, rows, partitions):
    import numpy as np

    from tillwise.functions.ranking import exact_quantiles
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.q1, r.med, r.q3) for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75], ["q1", "med", "q3"],
                                                             partitions=partitions).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g], dtype=float)
        want = np.percentile(vals, [25, 50, 75], method="linear")
        assert np.allclose(got[g], want)


def test_forecast_accuracy_scores_held_out_days(spark):
    acc = forecast.forecast_accuracy(_planted_series(spark, 300), None, holdout_days=28, min_train_days=56).first()
    assert acc.days == 28 and acc.mae_model >= 0 and acc.mae_weekday >= 0
    assert acc.mae_model < acc.mae_weekday  # the trend is carried by the model, not by weekday means


def _records(rows):
    """Topic records for made-up transaction messages: (offset, json text or None)."""
    out = []
    for offset, body in rows:
        out.append({"key": b"k", "value": None if body is None else body.encode(), "topic": "t", "partition": 0,
                    "offset": offset, "timestamp": pd.Timestamp("2024-12-10 12:00:00", tz="UTC"),
                    "timestampType": 0})
    return pd.DataFrame(out)


def _message(ts, country="UK", amount=10.0):
    return ('{"InvoiceNo": "1", "StockCode": "A", "Description": "nan", "Quantity": 1, "InvoiceDate": "x", '
            f'"UnitPrice": {amount}, "CustomerID": "7", "Country": "{country}", "TotalAmount": {amount}, '
            f'"EventTime": "{ts}"}}')


def test_bad_messages_decode_to_null_fields(spark):
    pdf = _records([(0, _message("2024-12-10T10:00:00+01:00")), (1, '{"InvoiceNo": "2", "Quan'), (2, None),
                    (3, '{"InvoiceNo": "3"}')])
    recs = spark.createDataFrame(pdf, tables.schemas.STREAM_RECORDS)
    rows = sorted(stream.decode_transactions(recs).collect(), key=lambda r: str(r.InvoiceNo))
    assert len(rows) == 4
    ok = [r for r in rows if r.InvoiceNo == "1"][0]
    assert ok.EventTime == dt.datetime(2024, 12, 10, 9, 0) and ok.Description == "nan"
    assert sum(1 for r in rows if r.InvoiceNo is None and r.EventTime is None) == 2
    partial = [r for r in rows if r.InvoiceNo == "3"][0]
    assert partial.Quantity is None and partial.EventTime is None


def _feed(source, number, rows):
    os.makedirs(source, exist_ok=True)
    _records(rows).astype({"partition": "int32", "timestampType": "int32"}).to_parquet(os.path.join(source, f"part_{number}.parquet"), index=False, coerce_timestamps="us")


def test_late_line_counts_and_cleared_alert_disappears(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    _feed(source, 0, [(i, _message("2024-12-10T12:00:00Z", amount=price)) for i, price in enumerate((10.0, 10.0, 28.0))])
    alerts = live.run_all_alerts(stream.read_transaction_stream(spark, source), out)

    def price_alerts():
        return [r for r in live.read_alerts(spark, alerts).collect() if r.AlertType == "PRICE_ANOMALY"]

    assert [r.CurrentAvgPrice for r in price_alerts()] == [16.0]
    # a day later another line of that time arrives, and 28 is no longer far from the mean
    _feed(source, 1, [(9, _message("2024-12-11T15:00:00Z"))])
    _feed(source, 2, [(10, _message("2024-12-10T12:02:00Z", amount=28.0))])
    live.run_all_alerts(stream.read_transaction_stream(spark, source, max_per_trigger=1), out)
    assert price_alerts() == []


def test_repeated_messages_count_once(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    sale, other = _message("2024-12-10T12:00:00Z"), _message("2024-12-10T12:00:00Z", amount=5.0)
    _feed(source, 0, [(0, sale), (0, sale), (1, other)])
    _feed(source, 1, [(70, sale)])
    path = live.run_single_sales(stream.read_transaction_stream(spark, source, max_per_trigger=1), out)
    rows = live.read_table(spark, path).collect()
    assert len(rows) == 5 and {(r.TransactionCount, r.TotalRevenue) for r in rows} == {(2, 15.0)}


def test_approximate_customers_within_ten_percent(spark):
    from tillwise.plans import catalog
    d = sf_dir("0.01")
    approx = catalog.live_revenue(spark, d).select("WindowStart", "Country", F.col("UniqueCustomers").alias("a"))
    exact = catalog.revenue_metrics(spark, d).select("WindowStart", "Country", F.col("UniqueCustomers").alias("e"))
    joined = approx.join(exact, ["WindowStart", "Country"], "full_outer")
    allowed = F.greatest(F.floor(F.col("e") * 0.1), F.lit(1))
    bad = joined.filter(F.col("a").isNull() | F.col("e").isNull() | (F.abs(F.col("a") - F.col("e")) > allowed))
    assert bad.count() == 0
