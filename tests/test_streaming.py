"""Stream jobs equal their batch definitions, also when the input arrives in several files
with a stop and restart in between and redelivered copies on both sides of the restart."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from finlytics.plans import ingest
from finlytics.streaming import payments as streams
from finlytics.streaming import transactions as txn_streams
from tests.compare import assert_same_rows, duck


def _split_feed(spark, src_base: str, table: str, dest_base: str, parts: int, order: str):
    """Cut the table into ``parts`` files in arrival order; each later file also carries a
    copy of the previous file's last row, as a redelivery would. Types stay as stored."""
    data = pq.read_table(f"{src_base}/{table}.parquet")
    data = data.take(pc.sort_indices(data, sort_keys=[(order, "ascending")]))
    n = data.num_rows
    chunks = [data.slice(n * i // parts, n * (i + 1) // parts - n * i // parts) for i in range(parts)]
    files = [chunks[0]] + [pa.concat_tables([chunks[i - 1].slice(chunks[i - 1].num_rows - 1, 1), chunks[i]])
                           for i in range(1, parts)]
    folder = os.path.join(dest_base, f"{table}.parquet")
    os.makedirs(folder)
    return folder, files


def _deliver(folder: str, files, start: int, stop: int) -> None:
    for i in range(start, stop):
        pq.write_table(files[i], os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("job,sql", [
    (streams.ingest_payments, streams.INGEST_PAYMENTS_SQL),
    (streams.high_value_alerts, streams.HIGH_VALUE_ALERTS_SQL),
    (streams.fraud_hourly_counts, streams.FRAUD_HOURLY_COUNTS_SQL),
    (streams.geo_inconsistent, streams.GEO_INCONSISTENT_SQL),
])
@pytest.mark.parametrize("order", ["received_at", "transaction_amount"])
def test_payment_streams_survive_restart(spark, sf001, scratch_dir, job, sql, order):
    """Every file is a run of its own. In order of amount, payments come months late or early."""
    folder, files = _split_feed(spark, sf001, "card_payments", scratch_dir, 4, order)
    for i in range(4):
        _deliver(folder, files, i, i + 1)
        got = job(spark, scratch_dir).toPandas()
    again = job(spark, scratch_dir).toPandas()
    exp = duck(sf001).execute(sql).df()
    assert_same_rows(got, exp)
    assert_same_rows(again, exp)


def test_high_frequency_cards_within_allowed_error(spark, sf001, scratch_dir):
    folder, files = _split_feed(spark, sf001, "card_payments", scratch_dir, 3, "received_at")
    _deliver(folder, files, 0, 1)
    streams.high_frequency_cards(spark, scratch_dir)
    _deliver(folder, files, 1, 3)
    got = streams.high_frequency_cards(spark, scratch_dir).toPandas()
    bounds = duck(sf001).execute("""
        WITH u AS (SELECT * FROM card_payments WHERE transaction_time IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY payment_id) = 1)
        SELECT card_id, date_trunc('hour', transaction_time AT TIME ZONE 'UTC') AS window_start,
               count(*) AS all_n,
               count(*) FILTER (WHERE received_at <= transaction_time + INTERVAL 0 HOUR
                   - (transaction_time - date_trunc('hour', transaction_time)) + INTERVAL 3 HOUR) AS ontime
        FROM u GROUP BY 1, 2""").df()
    got["window_start"] = pd.to_datetime(got.window_start).dt.tz_localize(None)
    merged = bounds.merge(got, on=["card_id", "window_start"], how="left")
    flagged = merged[merged.payments.notna()]
    assert (flagged.payments >= 3).all()
    assert ((flagged.ontime <= flagged.payments) & (flagged.payments <= flagged.all_n)).all()
    assert merged[merged.ontime >= 3].payments.notna().all()
    assert len(got) == len(flagged)


def test_burst_counts_payments_within_two_hours_of_the_hours_end(spark, scratch_dir):
    """Made-up payments: three belong to the hour from 10:00 and arrive when it is 12:55."""
    start = pd.Timestamp("2024-05-01 10:00", tz="UTC")
    minutes = [[5], [70], [130], [175], [30, 31, 32], [400]]
    folder = os.path.join(scratch_dir, "card_payments.parquet")
    os.makedirs(folder)
    number = 0
    for i, batch in enumerate(minutes):
        times = [start + pd.Timedelta(minutes=m) for m in batch]
        rows = pd.DataFrame({"payment_id": range(number, number + len(batch)), "card_id": 7 if len(batch) > 1 else 1,
                             "transaction_time": times, "received_at": start + pd.Timedelta(minutes=minutes[min(i, 3)][0])})
        number += len(batch)
        table = pa.Table.from_pandas(rows, preserve_index=False)
        stamps = [c for c in table.column_names if pa.types.is_timestamp(table[c].type)]
        for c in stamps:
            table = table.set_column(table.column_names.index(c), c, table[c].cast(pa.timestamp("us", "UTC")))
        pq.write_table(table, os.path.join(folder, f"part-{i}.parquet"))
        got = streams.high_frequency_cards(spark, scratch_dir)
    assert [(r.card_id, r.payments) for r in got.collect()] == [(7, 3)]


def test_channel_hourly_spend_survives_restart(spark, sf001, scratch_dir):
    folder, files = _split_feed(spark, sf001, "customer_transactions", scratch_dir, 3, "transaction_id")
    _deliver(folder, files, 0, 1)
    txn_streams.channel_hourly_spend(spark, scratch_dir)
    _deliver(folder, files, 1, 3)
    got = txn_streams.channel_hourly_spend(spark, scratch_dir).toPandas()
    exp = duck(sf001).execute(txn_streams.CHANNEL_HOURLY_SPEND_SQL).df()
    assert_same_rows(got, exp)


def test_curated_transactions_rerun_is_stable(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "curated")
    first = ingest.customer_transactions_job(spark, sf001, out).count()
    second = ingest.customer_transactions_job(spark, sf001, out).count()
    bad = spark.read.parquet(f"{out}/quarantined_transactions")
    assert first == second
    assert bad.filter("reason IS NULL").count() == 0
    raw = pd.read_parquet(f"{sf001}/customer_transactions.parquet")
    assert first + bad.count() == raw.transaction_id.nunique()
