"""Physical-plan checks: no row-at-a-time Python, predicates and projections reach the scan."""

from __future__ import annotations

import pytest

from tests.oracle import sf_dir
from tillwise.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "clean_transactions", "cleaning_audit", "data_profile", "validate_transactions", "summary_stats",
    "rfm_segments", "build_baskets", "frequent_pairs", "encode_baskets", "density_clusters",
    "daily_sales", "fill_series_gaps", "weekday_forecast", "safety_stock", "add_holiday_features",
    "revenue_metrics", "product_metrics", "alert_summary", "recent_alerts", "standardize_features",
    "silhouette", "label_clusters"])
def test_no_python_row_udfs(spark, name):
    plan = _plan(getattr(catalog, name)(spark, sf_dir("0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_forecast_fit_is_the_only_python_step(spark):
    plan = _plan(catalog.forecast_components(spark, sf_dir("0.001")))
    assert "FlatMapGroupsInPandas" in plan and "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(catalog.monthly_revenue_growth(spark, sf_dir("0.001")))
    assert "PushedFilters: [IsNotNull(Quantity), IsNotNull(UnitPrice), GreaterThan(Quantity,0)" in plan
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "Description" not in read and "Country" not in read and "InvoiceNo" not in read
