"""Card histories in streaming state, and the fraud model applied to them."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pandas as pd

from finlytics.operators.metrics import exact_auc
from finlytics.streaming import payments as streams
from finlytics.streaming.history import DAY, HISTORY, NO_TIME, CardGroup, CardHistory
from tests.test_streaming import _deliver, _split_feed


class _State(dict):
    """Stands in for the state store: a value under no key, or values under keys."""

    def exists(self):
        return None in self

    def get(self):
        return self[None]

    def update(self, value):
        self[None] = value

    getValue, updateValue = dict.__getitem__, dict.__setitem__


class _Handle:
    def __init__(self):
        self.states = {}

    def getValueState(self, name, *schemas):
        return self.states.setdefault(name, _State())

    getMapState = getValueState


def _payments(seed: int) -> list[SimpleNamespace]:
    """Made-up payments of one card: late ones, equal times, copies, and missing values."""
    pick, payments = random.Random(seed), []
    for number in range(400):
        received = number * 400_000_000 * pick.randrange(1, 3)
        t = received - pick.choice([0, 0, 0, 3_000_000, 2 * DAY]) if pick.random() > 0.03 else None
        t = t and t - t % 60_000_000
        payments.append(SimpleNamespace(
            payment_id=number, received=received, t=t, transaction_amount=1.0, merchant_type="Fuel",
            latitude=pick.choice([None, 50.0, 51.0]), longitude=10.0))
        if pick.random() < 0.1:
            payments.append(SimpleNamespace(**vars(pick.choice(payments))))
    return sorted(payments, key=lambda p: (p.received, p.payment_id))


def test_history_equals_a_search_through_earlier_arrivals():
    payments, handle, found = _payments(1), _Handle(), []
    for start in range(0, len(payments), 90):  # every micro-batch has a processor of its own
        processor = CardHistory(judge_again=True)
        processor.init(handle)
        batch = payments[start:start + 90]
        random.Random(start).shuffle(batch)
        found += processor.handleInputRows((7,), iter(batch), None)
    once = {p.payment_id: p for p in payments}
    first = [row for row in found if not row.again]
    assert sorted(row.payment_id for row in first) == sorted(once)
    earlier = []
    for row in first:
        own = once[row.payment_id]
        timed = [p for p in earlier if p.t is not None and own.t is not None and (p.t, p.payment_id) < (own.t, own.payment_id)]
        before = max(timed, key=lambda p: (p.t, p.payment_id), default=None)
        assert row.prev_payment_id == (before and before.payment_id)
        assert row.prev_latitude == (before and before.latitude)
        assert row.recent_60min == sum(own.t - p.t <= 3_600_000_000 for p in timed)
        assert row.recent_10min == sum(own.t - p.t <= 600_000_000 for p in timed)
        assert (row.prior_payments, row.positions) == (len(earlier), sum(p.latitude is not None for p in earlier))
        earlier.append(own)
    last = {row.payment_id: row for row in sorted(found, key=lambda row: row.version)}
    order = sorted((p.t, p.payment_id) for p in once.values() if p.t is not None)
    assert all(last[b[1]].prev_payment_id == a[1] for a, b in zip(order, order[1:]))


def test_cards_of_a_group_share_stored_state_and_nothing_else():
    """Made-up payments of 30 cards: each card is judged as if alone, and weeks are stored once for all."""
    columns, cards = [column.split()[0] for column in HISTORY.split(", ")], {c: _payments(c)[:40] for c in range(30)}
    handle, alone, together = _Handle(), [], []
    for card, payments in cards.items():
        processor = CardHistory(judge_again=True)
        processor.init(_Handle())
        for part in (payments[:25], payments[25:]):
            alone += processor.handleInputRows((card,), iter(part), None)
    for part in (slice(0, 25), slice(25, None)):
        group = CardGroup(CardHistory(judge_again=True), columns)
        group.init(handle)
        frame = pd.DataFrame([{**vars(p), "card_id": c, "t": NO_TIME if p.t is None else p.t}
                              for c, payments in cards.items() for p in payments[part]])
        for found in group.handleInputRows((0,), iter([frame[:300], frame[300:]]), None):
            together += found.itertuples(index=False, name=None)
    assert sorted(map(str, together)) == sorted(str(tuple(row)) for row in alone)
    days = {p.t // DAY // 7 for payments in cards.values() for p in payments if p.t is not None}
    assert len(handle.states["weeks"]) <= len(days) + 1


def test_model_alerts_come_once_and_find_fraud(spark, sf001, scratch_dir):
    folder, files = _split_feed(spark, sf001, "card_payments", scratch_dir, 3, "received_at")
    _deliver(folder, files, 0, 2)
    early = streams.fraud_model_alerts(spark, scratch_dir).toPandas()
    _deliver(folder, files, 2, 3)
    scores = streams.fraud_model_alerts(spark, scratch_dir)
    found = scores.toPandas()
    payments = pd.read_parquet(f"{sf001}/card_payments.parquet").drop_duplicates("payment_id")
    assert sorted(found.payment_id) == sorted(payments.payment_id)
    assert found.fraud_probability.between(0, 1).all()
    assert early.merge(found).shape == early.shape
    known = found.merge(payments[payments.is_fraud.notna()], on="payment_id")
    alerts, fraud = known[known.is_alert == 1], known[known.is_fraud == 1]
    assert alerts.is_fraud.mean() >= 0.45 and fraud.is_alert.mean() >= 0.35
    assert exact_auc(spark.createDataFrame(known[["fraud_probability", "is_fraud"]]), "fraud_probability", "is_fraud") >= 0.88
