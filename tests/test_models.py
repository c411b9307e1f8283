"""Learned and unsupervised scores: held-out accuracy and basic invariants."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.latest import latest_transactions


def test_fraud_classifier_held_out_auc(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = jobs.fraud_classifier_job(spark, folder)
    truth = latest_transactions(jobs.raw_transactions(jobs.landing(spark, folder))).select(
        "transaction_key", F.col("is_fraud").cast("double").alias("label"), "transaction_timestamp"
    )
    joined = scores.join(truth, "transaction_key").cache()
    # Scored rows are exactly the labelled transactions on or after the cut-off.
    assert joined.where(F.to_date("transaction_timestamp") < F.lit("2026-03-22").cast("date")).count() == 0
    assert joined.where("fraud_probability < 0 or fraud_probability > 1").count() == 0
    assert joined.where("label = 1").count() >= 100
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(joined)
    assert auc >= 0.62


def test_anomaly_scores_and_segments(spark, sf01):
    scores = jobs.amount_anomaly_scores_job(spark, sf01)
    assert scores.where("anomaly_score < 0").count() == 0
    assert scores.count() == scores.select("transaction_key").distinct().count()
    segments = jobs.customer_segments_job(spark, sf01, k=4)
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= set(range(4))
    assert segments.count() == segments.select("customer_id").distinct().count()


def test_identity_clusters_are_connected_components(spark, sf01):
    clusters = {r.customer_id: r for r in jobs.shared_identity_clusters_job(spark, sf01).collect()}
    links = latest_transactions(jobs.raw_transactions(jobs.landing(spark, sf01))).where("customer_id is not null")
    # Plain union-find over the same links.
    parent = {c: c for c in clusters}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ident = {}
    for r in links.select("customer_id", "device_id", "ip_address").collect():
        for ident in (("d", r.device_id), ("i", r.ip_address)):
            if ident[1] is None:
                continue
            other = by_ident.setdefault(ident, r.customer_id)
            a, b = find(other), find(r.customer_id)
            if a != b:
                parent[max(a, b)] = min(a, b)
    for customer, row in clusters.items():
        root = find(customer)
        members = [c for c in clusters if find(c) == root]
        assert row.cluster_id == min(members)
        assert row.cluster_size == len(members)
