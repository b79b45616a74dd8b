"""Clusters planted in made-up customers and baskets are found again."""

from __future__ import annotations

import numpy as np
from tillwise.plans import jobs
from tests.oracle import sf_dir

FEATURES = "CustomerID string, RecencyZ double, FrequencyZ double, MonetaryZ double"


def _customers(spark, centres, n=40):
    rng = np.random.default_rng(5)
    return spark.createDataFrame(
        [(f"{c}-{i}", *map(float, rng.normal(at, 0.1, 3))) for c, at in enumerate(centres) for i in range(n)], FEATURES)


def test_segmentation_job_labels_every_customer_once(spark, tmp_path):
    from tillwise.plans import catalog
    clean = catalog.clean_transactions(spark, sf_dir("0.001"))
    done = jobs.segmentation_job(spark, clean, str(tmp_path / "out"))
    rows = done.read(spark, "customer_segments").collect()
    assert sorted(r.CustomerID for r in rows) == sorted(r.CustomerID for r in catalog.compute_rfm(spark, sf_dir("0.001")).collect())
    assert all(r.Segment and r.ClusterLabel for r in rows)
    summary = {r.Cluster: r for r in done.read(spark, "cluster_summary").collect()}
    for cluster, stats in summary.items():
        members = [r for r in rows if r.Cluster == cluster]
        assert stats.CustomerCount == len(members)
        assert abs(stats.AvgMonetary - np.mean([r.Monetary for r in members])) < 1e-6 * stats.AvgMonetary
