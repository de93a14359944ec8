"""Fraud incidents, the endless watch, lending decisions, churn and an analyst's own SQL."""

from __future__ import annotations

import os
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from finlytics.plans import adhoc, branches, churn, incidents, lending, models, scorecard
from finlytics.streaming import monitor
from tests.compare import assert_same_rows, duck

JOBS = [(adhoc.branch_overlap_job, adhoc.BRANCH_OVERLAP_SQL), (branches.profit_gaps_job, branches.PROFIT_GAPS_SQL),
        (incidents.fraud_incidents_job, incidents.FRAUD_INCIDENTS_SQL),
        (incidents.alert_merchants_job, incidents.ALERT_MERCHANTS_SQL),
        (monitor.fraud_monitor_job, monitor.FRAUD_MONITOR_SQL),
        (scorecard.monthly_scorecard_job, scorecard.MONTHLY_SCORECARD_SQL)]
SOURCES = ("customer_transactions", "card_payments", "payment_merchants", "insurance_claims", "branch_performance",
           "branch_directory")


@pytest.mark.parametrize("job,sql", JOBS)
def test_reports_on_odd_rows(spark, data_root, job, sql):
    base = os.path.join(data_root, "odd")
    if not os.path.exists(base):
        pytest.skip("no table with odd rows")
    assert_same_rows(job(spark, base).toPandas(), duck(base).execute(sql).df())


@pytest.mark.parametrize("job", [job for job, _ in JOBS] + [churn.customer_churn_job])
def test_no_rows(spark, sf0001, scratch_dir, job):
    for table in SOURCES:
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{scratch_dir}/{table}.parquet")
    assert job(spark, scratch_dir).count() == 0


def _deliver(folder: str, name: str, rows: pd.DataFrame) -> None:
    """Put a file into the feed at once, as a file that is still being written must not be read."""
    table = pa.Table.from_pandas(rows, preserve_index=False)
    for c in ("transaction_time", "received_at"):
        table = table.set_column(table.column_names.index(c), c, table[c].cast(pa.timestamp("us", "UTC")))
    pq.write_table(table, os.path.join(folder, f".{name}"))
    os.rename(os.path.join(folder, f".{name}"), os.path.join(folder, name))


def test_watch_takes_up_new_payments_until_stopped(spark, sf001, scratch_dir):
    """Files arrive while the watch runs, and it is stopped and started again in between."""
    payments = pd.read_parquet(f"{sf001}/card_payments.parquet").sort_values(["received_at", "payment_id"])
    parts = [payments.iloc[part] for part in np.array_split(np.arange(len(payments)), 4)]
    parts[2] = pd.concat([parts[1].tail(50), parts[2]])  # redelivered after the restart
    folder = os.path.join(scratch_dir, "card_payments.parquet")
    os.makedirs(folder)
    _deliver(folder, "0.parquet", parts[0])
    watch = monitor.watch_payments(spark, scratch_dir)
    watch.processAllAvailable()
    _deliver(folder, "1.parquet", parts[1])
    watch.processAllAvailable()
    assert watch.isActive
    watch.stop()
    _deliver(folder, "2.parquet", parts[2])
    watch = monitor.watch_payments(spark, scratch_dir)
    watch.processAllAvailable()
    before = monitor.fraud_alerts(spark, scratch_dir).count()
    _deliver(folder, "3.parquet", parts[3])
    deadline = time.time() + 60
    while monitor.fraud_alerts(spark, scratch_dir).count() == before and time.time() < deadline:
        time.sleep(0.2)
    watch.processAllAvailable()
    watch.stop()
    alerts = monitor.fraud_alerts(spark, scratch_dir).toPandas()
    assert_same_rows(alerts.drop(columns="delay_s"), duck(sf001).execute(monitor.FRAUD_MONITOR_SQL).df())
    assert alerts.delay_s.between(0, 600).all()
    last = alerts[alerts.payment_id.isin(set(parts[3].payment_id) - set(parts[2].payment_id))]
    print("delay of the last file's alerts in seconds:", last.delay_s.max())


def test_incident_of_made_up_payments(spark):
    """Exactly a day between two payments is one incident; a microsecond more makes two."""
    start = pd.Timestamp("2024-03-01", tz="UTC")
    day = pd.Timedelta(days=1)
    times = [start, start + day, start + 2 * day + pd.Timedelta(microseconds=1)]
    rows = [(i, 7, 1, t.to_pydatetime(), t.to_pydatetime(), amount) for i, (t, amount) in enumerate(zip(times, [1.5, None, 4.0]))]
    rows += [(3, 7, 1, times[0].to_pydatetime(), times[2].to_pydatetime(), 2.25), (4, 7, 0, times[0].to_pydatetime(), times[0].to_pydatetime(), 9.0)]
    payments = spark.createDataFrame(rows + rows[:1], "payment_id long, card_id long, is_fraud int, transaction_time timestamp, "
                                                      "received_at timestamp, transaction_amount double")
    alerts = spark.createDataFrame([(0,), (4,)], "payment_id long")
    found = incidents.fraud_incidents(payments, alerts).orderBy("incident_start").drop("card_id", "incident_start").collect()
    assert [tuple(r) for r in found] == [(3, 3.75, 1, 2.25), (1, 4.0, 0, 0.0)]


def test_query_leaves_the_sessions_views_alone(spark):
    spark.range(3).createOrReplaceTempView("t")
    found = adhoc.query(spark, "SELECT count(*) AS n FROM t JOIN u USING (id)", t=spark.range(10), u=spark.range(5, 20))
    assert found.first().n == 5 and spark.table("t").count() == 3 and not spark.catalog.tableExists("u")
    spark.catalog.dropTempView("t")


def test_expected_loss_and_cutoffs(spark, sf001):
    scores = models.scored_loans(spark, sf001).toPandas()
    loss = lending.expected_loss_job(spark, sf001).toPandas()
    known = scores[scores.default_probability.notna()]
    assert loss.loans.sum() == len(scores) and loss.scored_loans.sum() == len(known)
    assert abs(loss.expected_loss.sum() - (known.default_probability * known.loan_amount).sum()) < 0.1
    defaulted = known[known.loan_status == 1].loan_amount.sum()
    assert loss.defaulted_amount.sum() == defaulted and abs(loss.expected_loss.sum() / defaulted - 1) < 0.1
    found = lending.approval_cutoffs_job(spark, sf001).toPandas().sort_values("risk_group")
    parts = np.array_split(known.sort_values(["default_probability", "loan_id"]), 10)
    assert list(found.risk_group) == list(range(1, 11))
    for i, row in enumerate(found.itertuples()):
        approved, declined = pd.concat(parts[:i + 1]), pd.concat([*parts[i + 1:], known.head(0)])
        assert row.loans == len(parts[i]) and row.cutoff == parts[i].default_probability.max()
        assert abs(row.default_pct - parts[i].loan_status.mean() * 100) < 1e-9
        assert abs(row.approved_default_pct - approved.loan_status.mean() * 100) < 1e-9
        assert row.declined_defaults == declined.loan_status.sum()
        assert row.declined_repaid == (declined.loan_status == 0).sum()


def test_cutoffs_of_few_loans(spark):
    scored = spark.createDataFrame([(i, i / 10, i % 2) for i in range(4)] + [(9, None, 1)],
                                   "loan_id long, default_probability double, loan_status int")
    found = lending.approval_cutoffs(scored).orderBy("risk_group").collect()
    assert [(r.risk_group, r.loans, r.declined_defaults) for r in found] == [(1, 1, 2), (2, 1, 1), (3, 1, 1), (4, 1, 0)]


def test_churn_is_foreseen(spark, sf001):
    found = churn.customer_churn_job(spark, sf001).toPandas()
    assert found.customer_id.is_unique and found.churn_probability.between(0, 1).all()
    tested = found.dropna(subset=["went_silent"])
    assert (found.went_silent.isna() == found.test_probability.isna()).all()
    ranks = tested.test_probability.rank()
    silent = tested.went_silent == 1
    auc = (ranks[silent].sum() - silent.sum() * (silent.sum() + 1) / 2) / (silent.sum() * (~silent).sum())
    assert auc >= 0.65 and abs(tested.test_probability.mean() - silent.mean()) <= 0.1
