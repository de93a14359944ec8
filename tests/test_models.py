"""Model jobs meet their quality bounds at sf0.01 and keep their structural promises."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from finlytics.plans import models, transactions


def _auc(labels, scores) -> float:
    r = pd.Series(scores).rank().to_numpy()
    y = pd.Series(labels).to_numpy()
    p, n = (y == 1).sum(), (y == 0).sum()
    return (r[y == 1].sum() - p * (p + 1) / 2) / (p * n)


def test_split_is_reproducible_and_about_80_percent(spark, sf001):
    a = models.train_test_split_job(spark, sf001).toPandas().sort_values("loan_id")
    b = models.train_test_split_job(spark, sf001).repartition(5).toPandas().sort_values("loan_id")
    assert (a.split.values == b.split.values).all()
    assert 0.76 <= (a.split == "train").mean() <= 0.84
    assert a.loan_id.is_unique


def test_default_models_and_scoring(spark, sf001):
    report = models.default_modeling_job(spark, sf001).toPandas().set_index("model")
    assert set(report.index) == {"logistic_regression", "random_forest"}
    assert (report.auc >= 0.80).all() and (report.accuracy >= 0.76).all()
    for c in ("auc", "accuracy", "weighted_precision", "weighted_recall"):
        assert report[c].between(0, 1).all()
    scores = models.model_scoring_job(spark, sf001).toPandas()
    loans = pd.read_parquet(f"{sf001}/loan_applications.parquet")[["loan_id", "loan_status"]]
    merged = scores.merge(loans, on="loan_id").dropna()
    assert len(scores) == len(loans)
    assert _auc(merged.loan_status, merged.default_probability) >= 0.80
    assert (merged.prediction == merged.loan_status).mean() >= 0.76


def test_importances_and_drivers(spark, sf001):
    imp = models.feature_importance_job(spark, sf001).toPandas()
    assert len(imp) == 12 and abs(imp.Importance.sum() - 1) < 1e-6
    assert "credit_score" in list(imp.Feature[:3])
    drivers = models.lr_drivers_job(spark, sf001).toPandas().set_index("feature")
    assert drivers.loc["credit_score", "coefficient"] < 0 and drivers.loc["credit_score", "rank"] <= 3
    assert drivers.loc["dti", "coefficient"] > 0


def test_categories_have_a_slot_less_than_values(spark, sf001):
    drivers = models.lr_drivers_job(spark, sf001).toPandas()
    loans = models.usable_loans(models.read_source(spark, sf001, "loan_applications"))
    train = loans.where("split = 'train'").toPandas()
    assert not drivers.feature.str.contains("unknown").any()
    for c in ("home_ownership", "purpose"):
        slots = set(drivers.feature[drivers.feature.str.startswith(f"{c}=")])
        assert len(slots) == train[c].nunique() - 1 and slots <= {f"{c}={v}" for v in train[c]}


def test_predictions_cover_the_test_loans(spark, sf001):
    usable = models.usable_loans(models.read_source(spark, sf001, "loan_applications"))
    expected = {r.loan_id for r in usable.where("split = 'test'").collect()}
    for job in (models.lr_predictions_job, models.rf_predictions_job):
        got = job(spark, sf001).toPandas()
        assert set(got.loan_id) == expected and got.probability.between(0, 1).all()
        assert ((got.probability > 0.5) == (got.prediction == 1)).all()
        assert _auc(got.loan_status, got.probability) >= 0.80
    assert models.rf_confusion_job(spark, sf001).toPandas()["count"].sum() == len(expected)


def test_unseen_categories_are_scored(spark, sf0001):
    found = models.LoanModels(models.read_source(spark, sf0001, "loan_applications"))
    found.test = found.test.withColumn("purpose", F.lit("a purpose that no loan had"))
    assert found.predictions(found.lr).where("probability is null").count() == 0


def test_feature_encoding_matches_direct_ranking(spark, sf001):
    enc = models.feature_encoding_job(spark, sf001).toPandas().set_index("loan_id")
    raw = pd.read_parquet(f"{sf001}/loan_applications.parquet").set_index("loan_id")
    for c in ("home_ownership", "purpose"):
        counts = raw[c].dropna().value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v.encode()))
        expected = raw[c].map({v: float(i) for i, v in enumerate(order)})
        assert enc[f"{c}_index"].reindex(raw.index).equals(expected)
    complete = raw.drop(columns=["loan_status"]).notna().all(axis=1)
    assert enc.features.reindex(raw.index)[~complete].isna().all()
    levels = {c: raw[c].dropna().nunique() for c in ("home_ownership", "purpose")}
    for loan_id, row in enc[complete.reindex(enc.index)].iterrows():
        slots, start = list(row.features[10:]), 0
        assert len(slots) == sum(k - 1 for k in levels.values())
        for c in ("home_ownership", "purpose"):
            k, idx = levels[c], int(row[f"{c}_index"])
            assert slots[start:start + k - 1] == [1.0 if i == idx else 0.0 for i in range(k - 1)]
            start += k - 1


def test_customer_clusters_are_stable(spark, sf001):
    out = models.customer_clusters_job(spark, sf001).toPandas()
    cols = ["f_frequency", "f_spend", "f_intl"]
    centres = out.groupby("cluster")[cols].mean()
    assert out.cluster.nunique() == 4
    x = out[cols].to_numpy()
    d = ((x[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[range(len(out)), [list(centres.index).index(c) for c in out.cluster]]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_fraud_classifier_and_anomalies(spark, sf001):
    clf = models.fraud_classifier_job(spark, sf001).toPandas()
    assert _auc(clf.is_fraud, clf.fraud_probability) >= 0.90
    tp = ((clf.prediction == 1) & (clf.is_fraud == 1)).sum()
    assert tp / (clf.is_fraud == 1).sum() >= 0.40 and tp / max(1, (clf.prediction == 1).sum()) >= 0.50
    anomalies = models.anomaly_scores_job(spark, sf001).toPandas()
    labels = pd.read_parquet(f"{sf001}/card_payments.parquet").drop_duplicates("payment_id")
    merged = anomalies.merge(labels[["payment_id", "is_fraud"]], on="payment_id")
    flagged = merged[merged.is_anomaly == 1]
    assert len(flagged) >= 0.01 * len(merged)
    assert flagged.is_fraud.mean() >= 5 * merged[merged.is_anomaly == 0].is_fraud.mean()


def test_approximate_reports_within_bounds(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/customer_transactions.parquet")
    approx = transactions.approx_distinct_counts_job(spark, sf001).first()
    for name, col in transactions.APPROX_COLUMNS.items():
        exact = raw[col].nunique()
        assert (approx[name] == exact) if exact <= 100 else abs(approx[name] - exact) <= 0.05 * exact
    pct = transactions.amount_percentiles_job(spark, sf001).toPandas()
    for row in pct.itertuples():
        vals = raw[raw.channel.isna() if row.channel is None else raw.channel == row.channel].amount.dropna()
        vals = vals.sort_values().to_numpy()
        assert row.n_amounts == len(vals)
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - q * len(vals)) for i in ranks) <= 0.01 * len(vals) + 1
        assert row.p25 <= row.p50 <= row.p75 <= row.p99


def test_segments_cover_every_customer(spark, sf001):
    seg = transactions.customer_segments_job(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/customer_transactions.parquet")
    assert len(seg) == raw.customer_id.nunique() and seg.customer_id.is_unique
    assert set(seg.segment.dropna()) <= {"Low", "Mid", "High"}
