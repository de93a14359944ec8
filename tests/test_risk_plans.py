"""Plans on claims, cards and branches: odd rows, stored failures, forecasts and model choice."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from finlytics.operators.graph import connected_components
from finlytics.plans import compromise, forecasts, quality_audit, retention, selection
from finlytics.plans.models import loan_model_dir
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [
    (compromise.compromise_merchants_job, compromise.COMPROMISE_MERCHANTS_SQL),
    (retention.customer_retention_job, retention.CUSTOMER_RETENTION_SQL),
])
def test_no_rows(spark, sf001, scratch_dir, job, sql):
    for table in ("insurance_claims", "claim_payouts", "claim_register", "card_payments", "payment_merchants",
                  "customer_transactions", "branch_performance", "branch_directory", "loan_applications"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{scratch_dir}/{table}.parquet")
    assert job(spark, scratch_dir).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 400)] + [(1000, i) for i in range(1001, 3000)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 401)} | {i: 1000 for i in range(1000, 3000)}


def test_failing_rows_are_kept_once(spark, sf001):
    for _ in range(2):
        report = {r.rule: r.rows_failed for r in quality_audit.audit_sources(spark, sf001).collect()}
    stored = spark.read.parquet(quality_audit.failures_path(spark, sf001))
    kept = {r.rule: r["count"] for r in stored.groupBy("rule").count().collect()}
    assert kept == {rule: n for rule, n in report.items() if n}
    months = stored.where("rule = 'branch_month'").selectExpr("get_json_object(record, '$.Month') as m").toPandas().m
    assert not months.dropna().str.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])").any()


def test_forecast_beats_the_last_known_month(spark, sf001):
    found = forecasts.revenue_forecast_job(spark, sf001).toPandas()
    exp = duck(sf001).execute("""
        SELECT branch_id, Month AS month, sum(coalesce(Revenue, 0)::DECIMAL(18,2))::DOUBLE AS revenue
        FROM branch_performance p JOIN branch_directory d ON trim(p.Branch_Name) = d.Branch_Name
        WHERE regexp_full_match(Month, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY ALL""").df()
    months = sorted(found.month.unique())
    assert len(found) == 150 * 6 and months[2] == exp.month.max()
    assert found.forecast_revenue.notna().all() and found[found.month > months[2]].actual_revenue.isna().all()
    known = found[found.month <= months[2]].merge(exp, how="left").fillna({"revenue": 0})
    assert_same_rows(known[["branch_id", "month", "actual_revenue"]],
                     known[["branch_id", "month", "revenue"]].rename(columns={"revenue": "actual_revenue"}))
    before = (pd.Period(months[0]) - 1).strftime("%Y-%m")
    last = known[["branch_id"]].merge(exp[exp.month == before], how="left").revenue.fillna(0)
    error = (known.forecast_revenue - known.revenue).abs().sum()
    assert error <= 0.95 * (last - known.revenue).abs().sum()


def test_model_selection(spark, sf001):
    found = selection.select_model_job(spark, sf001).toPandas()
    chosen = found[found.is_chosen == 1]
    assert len(found) == 5 and len(chosen) == 1 and found.cv_auc.min() >= 0.70
    assert chosen.cv_auc.iloc[0] == found.cv_auc.max() and chosen.test_auc.iloc[0] >= 0.77
    assert found[found.is_chosen == 0].test_auc.isna().all()
    assert PipelineModel.load(loan_model_dir(spark, sf001, "loan_selected")).stages


def test_model_selection_encodes_once_per_fold(spark, sf0001, monkeypatch):
    calls, stages = [], selection.feature_stages
    monkeypatch.setattr(selection, "feature_stages", lambda *a: calls.append(1) or stages(*a))
    selection.select_model(spark, sf0001)
    assert len(calls) == selection.FOLDS + 1  # the last for the chosen model


@pytest.mark.parametrize("mod,job,sql", [
    
    (compromise, "compromise_merchants_job", "COMPROMISE_MERCHANTS_SQL"),
    (retention, "customer_retention_job", "CUSTOMER_RETENTION_SQL"),
    (quality_audit, "audit_sources_job", "AUDIT_SOURCES_SQL"),
])
def test_reports_on_odd_rows(spark, data_root, mod, job, sql):
    base = os.path.join(data_root, "odd")
    if not os.path.exists(base):
        pytest.skip("no table with odd rows")
    assert_same_rows(getattr(mod, job)(spark, base).toPandas(), duck(base).execute(getattr(mod, sql)).df())
