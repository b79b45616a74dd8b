"""Report and serving queries over stored forecasts and safety stock.

Forecast tables hold ``periods`` rows for each of at most ``top_n`` products,
so the ranked outputs here are small; per-product steps use partitioned windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import snapped
from tillwise.operators.baskets import with_rank


def search_products(forecast: DataFrame, term: str = "") -> DataFrame:
    """Sorted distinct forecast codes containing the upper-cased term; all codes if none does."""
    codes = forecast.select("StockCode").distinct()
    hit = F.col("StockCode").contains(F.lit(term.upper()))
    flagged = codes.withColumn("_hit", hit)
    any_hit = flagged.agg(F.max(F.col("_hit").cast("int")).alias("_any"))
    kept = (flagged.crossJoin(F.broadcast(any_hit))
            .filter(F.col("_hit") | (F.coalesce(F.col("_any"), F.lit(0)) == 0))
            .select("StockCode", (F.coalesce(F.col("_any"), F.lit(0)) == 1).alias("matched")))
    return with_rank(kept, [F.col("StockCode")]).select("rank", "StockCode", "matched")


def forecast_kpis(forecast: DataFrame, horizon: int = 7) -> DataFrame:
    """Mean, total, peak and lowest forecast over each product's first ``horizon`` days."""
    first = forecast.withColumn("_n", F.row_number().over(Window.partitionBy("StockCode").orderBy("ds")))
    return first.filter(F.col("_n") <= horizon).groupBy("StockCode").agg(
        F.avg("yhat").alias("mean_forecast"), F.sum("yhat").alias("total_forecast"),
        F.max("yhat").alias("peak_forecast"), F.min("yhat").alias("min_forecast"))


def forecast_comparison(forecast: DataFrame, top_n: int = 10, selected: str | None = None) -> DataFrame:
    """Total and peak forecast of the top products; a selected product outside them
    replaces the last place.  Without ``selected`` the last product in the order is used."""
    per = forecast.groupBy("StockCode").agg(F.sum("yhat").alias("total"), F.max("yhat").alias("peak"))
    ranked = per.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total").desc(), "StockCode")).cast("int"))
    if selected is None:
        pick = ranked.agg(F.max("rank").alias("_sel_rank"))
    else:
        pick = ranked.filter(F.col("StockCode") == selected).agg(F.max("rank").alias("_sel_rank"))
    both = ranked.crossJoin(F.broadcast(pick))
    is_sel = F.col("rank") == F.col("_sel_rank")
    keep = (F.col("rank") < top_n) | ((F.col("rank") == top_n) & (F.col("_sel_rank") <= top_n)) | is_sel
    return both.filter(keep).select("StockCode", "total", "peak", "rank",
                                    F.coalesce(is_sel, F.lit(False)).alias("is_selected"))


def _search(df: DataFrame, search: str) -> DataFrame:
    if not search:
        return df
    return df.filter(F.lower("StockCode").contains(search.lower()))


def safety_stock_ranking(stock: DataFrame, search: str = "", sort_by: str = "safety_stock",
                         top_n: int | None = 20) -> DataFrame:
    """Products by safety stock (or reorder point or demand), in whole units, ranked."""
    if sort_by not in ("safety_stock", "reorder_point", "yhat"):
        raise ValueError("sort_by must be safety_stock, reorder_point or yhat")
    order = [F.col(sort_by).desc(), F.col("StockCode")]
    top = _search(stock, search).orderBy(*order)
    if top_n:
        top = top.limit(top_n)
    ranked = with_rank(top, order)
    return ranked.select("rank", "StockCode",
                         F.bround(snapped("safety_stock")).cast("long").alias("safety_stock"),
                         F.bround(snapped("reorder_point")).cast("long").alias("reorder_point"),
                         F.bround(snapped("yhat")).cast("long").alias("daily_demand"))


def box_stats(df: DataFrame, value_col: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (extreme values inside the fences) and the outlier count."""
    v = F.col(value_col)
    q = df.agg(F.percentile(v, F.lit(0.25)).alias("q1"), F.percentile(v, F.lit(0.5)).alias("median"),
               F.percentile(v, F.lit(0.75)).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo, hi = F.col("q1") - whisker * F.col("iqr"), F.col("q3") + whisker * F.col("iqr")
    inside = (v >= lo) & (v <= hi)
    stats = df.select(value_col).crossJoin(F.broadcast(q)).groupBy("q1", "median", "q3", "iqr").agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count_if(~inside).alias("outlier_count"))
    return stats


def safety_stock_kpis(stock: DataFrame, search: str = "") -> DataFrame:
    return _search(stock, search).agg(
        F.sum("safety_stock").alias("total_safety_stock"),
        F.avg("safety_stock").alias("mean_safety_stock"),
        F.max("safety_stock").alias("max_safety_stock"),
        F.count(F.lit(1)).alias("product_count"))


def scan_results(table: DataFrame, order: list, predicate=None, cap: int = 10000) -> DataFrame:
    """Rows of a result table with an optional predicate, in order, up to ``cap``, ranked."""
    t = table.filter(predicate) if predicate is not None else table
    top = t.orderBy(*order).limit(cap)
    ranked = with_rank(top, order)
    return ranked.select("rank", *table.columns)


def product_forecast(forecast: DataFrame, stock_code, horizon: int = 30, cap: int = 1000) -> DataFrame:
    """One product's next days of forecast in whole units (half to even), date text.

    ``stock_code`` is a string or a one-row DataFrame with a ``StockCode`` column.
    """
    if isinstance(stock_code, DataFrame):
        rows = forecast.join(F.broadcast(stock_code.select(F.trim("StockCode").alias("StockCode"))),
                             "StockCode", "left_semi")
    else:
        rows = forecast.filter(F.col("StockCode") == F.trim(F.lit(stock_code)))
    first = rows.orderBy("ds").limit(min(horizon, cap))
    return first.select("StockCode", F.date_format("ds", "yyyy-MM-dd").alias("ds"),
                        F.bround(snapped("yhat")).cast("long").alias("yhat"),
                        F.bround(snapped("yhat_lower")).cast("long").alias("yhat_lower"),
                        F.bround(snapped("yhat_upper")).cast("long").alias("yhat_upper"))
