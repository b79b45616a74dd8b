"""Per-product demand forecasts: Spark prepares each product's grid, NumPy fits it.

Spark does all the data work (series, gap filling, capping, the holiday
calendar and the horizon dates); the only Python that touches rows is the
per-product fit in ``applyInPandas``.  A group is one product's days, so task
memory stays small however large the input, and products spread over tasks.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import demand_model
from tillwise.operators import series as S

# Ship the model code with the task, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[demand_model.__name__])


def _fit(grid: DataFrame) -> DataFrame:
    cols = grid.select("StockCode", "ds", F.col("y").cast("double"), "is_holiday", "strategy")
    return cols.groupBy("StockCode").applyInPandas(demand_model.forecast_group, demand_model.OUTPUT_SCHEMA)


def model_grid(filled: DataFrame, holidays: DataFrame | None, periods: int = 30,
               strategy: DataFrame | str | None = None) -> DataFrame:
    """History rows (with the training target) plus ``periods`` horizon rows per product.

    Regular products train on capped units (the model takes ``log1p`` itself);
    intermittent ones on raw units.  Holiday flags come from the calendar.
    """
    if isinstance(strategy, DataFrame):
        capped = S.cap_outliers(filled).select("StockCode", F.col("Date").alias("ds"), "CappedQuantity")
        hist = (filled.select("StockCode", F.col("Date").alias("ds"), F.col("Quantity").cast("double").alias("raw"))
                .join(capped, ["StockCode", "ds"])
                .join(strategy.select("StockCode", "strategy"), "StockCode")
                .withColumn("y", F.when(F.col("strategy") == "regular", F.col("CappedQuantity"))
                            .otherwise(F.col("raw")))
                .select("StockCode", "ds", "y", "strategy"))
        plan = strategy.select("StockCode", "strategy")
    else:
        hist = filled.select("StockCode", F.col("Date").alias("ds"), F.col("Quantity").cast("double").alias("y"),
                             F.lit(strategy or "baseline").alias("strategy"))
        plan = hist.select("StockCode", "strategy").distinct()
    fut = S.future_dates(filled, periods).join(plan, "StockCode").select(
        "StockCode", "ds", F.lit(None).cast("double").alias("y"), "strategy")
    grid = hist.unionByName(fut)
    if holidays is not None:
        cal = S.holiday_calendar(filled, holidays, periods).select(F.col("Date").alias("ds"), "is_holiday")
        grid = grid.join(F.broadcast(cal), "ds", "left")
    else:
        grid = grid.withColumn("is_holiday", F.lit(False))
    return grid


def forecast_fits(filled: DataFrame, holidays: DataFrame | None, periods: int = 30) -> DataFrame:
    """All fitted rows (history and horizon, components, status) of the routed model.

    The calendar broadcast is bounded by the history span plus the horizon
    (one row per day), not by the data volume.
    """
    profile = S.demand_profile(filled)
    return _fit(model_grid(filled, holidays, periods, profile))


def forecast_demand(fits: DataFrame) -> DataFrame:
    """Horizon rows of successful fits: StockCode, ds, yhat, bounds, strategy."""
    return (fits.filter((F.col("status") == "ok") & F.col("is_future"))
            .select("StockCode", "ds", "yhat", "yhat_lower", "yhat_upper", "strategy"))


def fit_status(fits: DataFrame) -> DataFrame:
    """One row per product whose fit failed, with the reason."""
    return fits.filter(F.col("status") != "ok").select("StockCode", "strategy", "status")


def forecast_components(fits: DataFrame) -> DataFrame:
    """Trend, weekly, yearly and holiday terms per product and day, in model scale."""
    return (fits.filter(F.col("status") == "ok")
            .select("StockCode", "ds", "is_future", "strategy", "trend", "weekly", "yearly", "holidays"))


def forecast_baseline(series: DataFrame, periods: int = 30) -> DataFrame:
    """Default additive model (weekly + yearly, no holidays) over a raw daily series."""
    fits = _fit(model_grid(series, None, periods, "baseline"))
    return (fits.filter(F.col("status") == "ok")
            .select("StockCode", "ds", "is_future", "yhat", "yhat_lower", "yhat_upper"))


def forecast_accuracy(filled: DataFrame, holidays: DataFrame | None, holdout_days: int = 28,
                      min_train_days: int = 56) -> DataFrame:
    """Held-out accuracy: refit on all but each product's last ``holdout_days`` and
    compare the routed model and the weekday rule with what was actually sold.

    Products with fewer than ``min_train_days`` training days are skipped.
    Returns per product: strategy, days scored, mean actual units and the mean
    absolute error of both methods.
    """
    last = filled.groupBy("StockCode").agg(F.max("Date").alias("_last"), F.min("Date").alias("_first"))
    cut = last.withColumn("_cut", F.date_sub("_last", holdout_days)).filter(
        F.datediff("_cut", "_first") + 1 >= min_train_days)
    train = filled.join(cut, "StockCode").filter(F.col("Date") <= F.col("_cut")).select(*filled.columns)
    actual = (filled.join(cut, "StockCode").filter(F.col("Date") > F.col("_cut"))
              .select("StockCode", F.col("Date").alias("ds"), F.col("Quantity").cast("double").alias("actual")))
    model = forecast_demand(forecast_fits(train, holidays, holdout_days)) \
        .select("StockCode", "ds", F.col("yhat").alias("model"), "strategy")
    rule = S.weekday_forecast(train, holdout_days).select("StockCode", "ds", F.col("yhat").alias("rule"))
    scored = actual.join(model, ["StockCode", "ds"]).join(rule, ["StockCode", "ds"])
    return scored.groupBy("StockCode", "strategy").agg(
        F.count(F.lit(1)).alias("days"), F.avg("actual").alias("mean_actual"),
        F.avg(F.abs(F.col("model") - F.col("actual"))).alias("mae_model"),
        F.avg(F.abs(F.col("rule") - F.col("actual"))).alias("mae_weekday"))
