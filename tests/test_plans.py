"""Physical plans: batch reports stay in the JVM, scans read only what they need."""

from __future__ import annotations

import re

import pytest

from finlytics.plans import branches, claims, fraud, loans, profiling, transactions
from finlytics.sources.tables import SOURCE_SCHEMAS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    transactions.channel_share_job, transactions.hourly_profile_job, transactions.region_spend_job,
    transactions.customer_monthly_spend_job, transactions.daily_rolling_spend_job,
    transactions.channel_month_spend_job, branches.staff_productivity_job,
    fraud.rule_confusion_job, fraud.hourly_label_report_job, claims.duplicates_job,
    claims.risk_review_queue_job, branches.performance_review_job, branches.month_over_month_job,
    loans.corr_matrix_job, loans.score_confusion_job,
])
def test_batch_reports_run_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(transactions.top_branches_job(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) <= {"branch_id:string", "amount:double"} for s in schemas)

    plan = _plan(claims.duplicates_job(spark, sf001))
    assert "IsNotNull(Claim_Date)" in plan and "IsNotNull(Claim_Amount)" in plan
    for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "Region" not in s and "Age" not in s


def test_one_row_moments_are_broadcast(spark, sf001):
    plan = _plan(claims.premium_anomalies_job(spark, sf001))
    assert "BroadcastExchange" in plan and "CartesianProduct" not in plan


def test_branch_grades_come_from_one_read(spark, sf001):
    job = branches.performance_review_job(spark, sf001)
    job.collect()
    assert _plan(job).split("== Initial Plan ==")[0].count("FileScan") == 1


def test_preview_and_schema_of_the_sources(spark, sf001):
    rows = transactions.preview_job(spark, sf001)
    assert 0 < rows.count() <= 5 and rows.columns == transactions._txns(spark, sf001).columns
    found = profiling.schema_job(spark, sf001).collect()
    assert {r.table_name for r in found} == set(SOURCE_SCHEMAS)
    for name, schema in SOURCE_SCHEMAS.items():
        columns = sorted((r.position, r.column_name, r.data_type) for r in found if r.table_name == name)
        assert columns == [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, 1)]


def test_claim_percentiles_are_near_the_exact_ones(spark, sf001):
    claims_of = claims._claims(spark, sf001).toPandas()
    for row in claims.amount_percentiles_job(spark, sf001).toPandas().itertuples():
        region = claims_of.Region.isna() if row.Region is None else claims_of.Region == row.Region
        status = claims_of.Claim_Status.isna() if row.Claim_Status is None else claims_of.Claim_Status == row.Claim_Status
        amounts = claims_of.Claim_Amount[region & status].dropna().sort_values().to_numpy()
        assert row.n_amounts == len(amounts)
        for share, value in ((0.5, row.p50), (0.95, row.p95)):
            if len(amounts):
                assert abs((amounts <= value).sum() - share * len(amounts)) <= 0.01 * len(amounts) + 1
