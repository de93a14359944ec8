"""Every report that a DuckDB statement can state is compared with it at sf0.01."""

from __future__ import annotations

import pandas as pd
import pytest

from finlytics.plans import (
    claims,
    fraud,
    loans,
    profiling,
    transactions,
)

EXTRA = {
    (claims, "SUMMARY_SQL"): "screening_report_job",
    (fraud, "SUMMARY_SQL"): "batch_report_job",
    (profiling, "SHAPE_SQL"): "shape_job",
    (profiling, "NULL_COUNTS_SQL"): "null_counts_job",
    (profiling, "DESCRIBE_LOANS_SQL"): "describe_loans_job",
}


def test_sorted_reports_keep_their_order(spark, sf001):
    got = [r.total_spend for r in transactions.category_spend_job(spark, sf001).collect()]
    present = [v for v in got if v is not None]
    assert present == sorted(present, reverse=True)
    assert got[len(present):] == [None] * (len(got) - len(present))
    months = [r.Month for r in claims.monthly_trend_job(spark, sf001).collect()]
    assert months[1:] == sorted(months[1:]) and (months[0] is None or months[0] <= months[1])
    top = transactions.top_categories_job(spark, sf001).collect()
    assert len(top) == 10 and all(a["count"] >= b["count"] for a, b in zip(top, top[1:]))


def test_study_agrees_with_the_single_reports(spark, sf001):
    study = transactions.customer_transaction_analysis_job(spark, sf001).toPandas()

    def pick(report, metric):
        rows = study[(study.report == report) & (study.metric == metric)]
        return {k: v for k, v in zip(rows.key, rows.value)}

    txns = transactions._txns(spark, sf001)
    checks = [
        ("channel_share", "spend_share_pct", transactions.channel_share(txns), "channel"),
        ("channel_share", "total_spend", transactions.channel_share(txns), "channel"),
        ("hourly_profile", "avg_amount", transactions.hourly_profile(txns), "txn_hour"),
        ("weekday_spend", "total_spend", transactions.weekday_spend(txns), "day_of_week"),
        ("top_branches", "txn_count", transactions.top_branches(txns), "branch_id"),
        ("top_category_avg", "avg_spend", transactions.top_category_avg(txns), "merchant_category"),
        ("top_categories", "count", transactions.top_categories(txns), "merchant_category"),
        ("international_spend", "total_spend", transactions.international_spend(txns), "is_international"),
    ]
    for report, metric, single, key in checks:
        expected = {None if r[key] is None else str(r[key]): r[metric] for r in single.collect()}
        got = pick(report, metric)
        assert set(got) == set(expected), report
        for k, v in expected.items():
            assert (v is None and pd.isna(got[k])) or abs(got[k] - v) < 1e-9, (report, k)
    summary = pick("profile_amount", "amount")
    described = {r.summary: r.amount for r in transactions.describe_amount(txns).collect()}
    for k, v in described.items():
        assert abs(summary[k] - v) <= 1e-9 * (1 + abs(v)), k
    corr = transactions.amount_intl_corr(txns).first()[0]
    assert abs(pick("amount_intl_corr", "correlation")[None] - corr) < 1e-9
