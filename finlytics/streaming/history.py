"""Each card's payments as streaming state, so that a new payment meets only its own card's past.

Cards are dealt to a fixed number of groups, and the state of a group is split by week of the payment.
A micro-batch reads and writes only the groups and weeks that its payments touch, however long the
history. Asking Spark for each card and day on its own takes far longer than the work on the payments.
A payment takes 32 bytes in the RocksDB state store, packed by card and day.
"""

from __future__ import annotations

import pickle
import sys
from bisect import bisect_left, insort
from collections import defaultdict, namedtuple
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Spark checks stateful processors in a process that may not find the application's modules, so
# this one is sent along with the processor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = 86_400_000_000
#: Holds the payments without a time; they are only remembered to recognise copies.
NO_DAY = -(1 << 31)
PAYMENT = np.dtype([("t", "i8"), ("payment_id", "i8"), ("latitude", "f8"), ("longitude", "f8")])
HISTORY = ("payment_id long, card_id long, transaction_amount double, merchant_type string, t long, "
           "latitude double, longitude double, prev_payment_id long, prev_t long, prev_latitude double, "
           "prev_longitude double, prior_payments long, positions long, sum_latitude double, "
           "sum_longitude double, recent_10min long, recent_60min long, version long, again boolean")
_Judged = Row(*[column.split()[0] for column in HISTORY.split(", ")])
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch saves its changes instead of whole files, and does not look up each key to count it.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
#: Stands for a missing time while payments are on their way to Python, where a column of whole
#: numbers with gaps would become floating-point numbers.
NO_TIME = -(1 << 63)
#: Groups of cards. Fixed, as stored state is found by it.
GROUPS = 4096
FRAME_ROWS = 10_000


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own settings are put back."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _number(value: float) -> float | None:
    return None if value != value else value


class _Days:
    """The days of one card that a micro-batch has touched so far."""

    def __init__(self, state: Any, known: list[int]):
        self.state, self.known = state, known
        self.loaded: dict[int, list[tuple]] = {}
        self.changed: set[int] = set()

    def payments(self, day: int) -> list[tuple]:
        """The day's payments in order of time, then number."""
        if day not in self.loaded:
            place = bisect_left(self.known, day)
            stored = place < len(self.known) and self.known[place] == day
            self.loaded[day] = np.frombuffer(
                self.state.getValue((day,))[0], PAYMENT).tolist() if stored else []
        return self.loaded[day]

    def add(self, day: int, payment: tuple) -> None:
        payments = self.payments(day)
        if not payments:
            insort(self.known, day)
        insort(payments, payment)
        self.changed.add(day)

    def beside(self, day: int, payment: tuple, step: int) -> tuple | None:
        """The payment right before (step -1) or right after (step 1) one that was added."""
        payments = self.payments(day)
        place = bisect_left(payments, payment[:2]) + step
        if 0 <= place < len(payments):
            return payments[place]
        place = bisect_left(self.known, day) + step
        if 0 <= place < len(self.known) and self.known[place] != NO_DAY:
            return self.payments(self.known[place])[-1 if step < 0 else 0]
        return None

    def since(self, day: int, payment: tuple, micros: int) -> int:
        """Payments before this one that are at most ``micros`` older (a day at most)."""
        earliest, payments = (payment[0] - micros,), self.payments(day)
        count = bisect_left(payments, payment[:2]) - bisect_left(payments, earliest)
        if earliest[0] // DAY < day:
            before = self.payments(day - 1)
            count += len(before) - bisect_left(before, earliest)
        return count

    def store(self) -> None:
        for day in self.changed:
            self.state.updateValue((day,), (np.array(self.loaded[day], PAYMENT).tobytes(),))


class CardHistory(StatefulProcessor):
    """Emits each new payment once, together with what its card's earlier arrivals tell.

    Payments are taken in order of arrival, so nothing that arrives later counts. The payment
    before is the latest one by time. With ``judge_again``, the payment that follows a late one is
    emitted again, as it now has another one before it; its ``version`` is higher then.
    """

    def __init__(self, judge_again: bool = False):
        self.judge_again = judge_again

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.card = handle.getValueState(
            "card", "days binary, payments long, positions long, latitude double, longitude double")
        self.days = handle.getMapState("days", "day long", "payments binary")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        known, count, positions, latitudes, longitudes = self.card.get() if self.card.exists() else (b"", 0, 0, 0.0, 0.0)
        days = _Days(self.days, np.frombuffer(known, np.int64).tolist())
        for row in sorted(rows, key=lambda r: (r.received, r.payment_id)):
            timed = row.t is not None
            t = row.t if timed else row.received
            day = t // DAY if timed else NO_DAY
            here = [float("nan") if x is None else x for x in (row.latitude, row.longitude)]
            payment = (t, row.payment_id, *here)
            held = days.payments(day)
            place = bisect_left(held, payment[:2])
            if place < len(held) and held[place][:2] == payment[:2]:
                continue  # a copy of a payment that has arrived before
            days.add(day, payment)
            before = days.beside(day, payment, -1) if timed else None
            recent = [days.since(day, payment, minutes * 60_000_000) if timed else 0 for minutes in (10, 60)]
            yield self._judged(key[0], row.transaction_amount, row.merchant_type, payment, before,
                               (count, positions, latitudes, longitudes, *recent), count, False)
            after = days.beside(day, payment, 1) if timed and self.judge_again else None
            if after:
                yield self._judged(key[0], None, None, after, payment, (None,) * 6, count, True)
            count += 1
            if here[0] == here[0] and here[1] == here[1]:
                positions, latitudes, longitudes = positions + 1, latitudes + here[0], longitudes + here[1]
        days.store()
        self.card.update((np.array(days.known, np.int64).tobytes(), count, positions, latitudes, longitudes))

    @staticmethod
    def _judged(card: int, amount: float | None, merchant: str | None, payment: tuple, before: tuple | None,
                past: tuple, version: int, again: bool) -> Row:
        t, number, latitude, longitude = payment
        before_t, before_number, before_latitude, before_longitude = before or (None,) * 4
        return _Judged(number, card, amount, merchant, t, _number(latitude), _number(longitude), before_number,
                       before_t, _number(before_latitude), _number(before_longitude), *past, version, again)

    def close(self) -> None:
        pass


class _CardValues:
    """A value for each card of a group, used like the value state of the card at hand."""

    def __init__(self) -> None:
        self.card, self.values = None, {}

    def exists(self) -> bool:
        return self.card in self.values

    def get(self) -> tuple:
        return self.values[self.card]

    def update(self, value: tuple) -> None:
        self.values[self.card] = value


class _CardDays:
    """The days of a group's cards, stored by week and used like the map state of the card at hand."""

    def __init__(self, stored: Any) -> None:
        self.stored, self.card = stored, None
        self.open(set())

    def open(self, weeks: set[int]) -> None:
        self.weeks, self.loaded, self.changed = weeks, {}, set()

    def _week(self, week: int) -> dict[tuple[int, int], tuple]:
        if week not in self.loaded:
            self.loaded[week] = pickle.loads(self.stored.getValue((week,))[0]) if week in self.weeks else {}
        return self.loaded[week]

    def getValue(self, key: tuple) -> tuple:
        return self._week(key[0] // 7)[self.card, key[0]]

    def updateValue(self, key: tuple, value: tuple) -> None:
        self._week(key[0] // 7)[self.card, key[0]] = value
        self.changed.add(key[0] // 7)

    def store(self) -> None:
        for week in self.changed:
            self.stored.updateValue((week,), (pickle.dumps(self.loaded[week]),))
        self.weeks |= self.changed


class CardGroup(StatefulProcessor):
    """Runs a processor of single cards for each card of a group, whose state is stored together.

    The processor may keep one value for a card, and one map by day. Payments arrive and leave as
    data frames, which takes a fraction of the time that single rows take. NaN counts as missing.
    """

    def __init__(self, processor: StatefulProcessor, columns: list[str]):
        self.processor, self.columns = processor, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.cards = handle.getValueState("cards", "packed binary")
        self.values = _CardValues()
        self.days = _CardDays(handle.getMapState("weeks", "week long", "packed binary"))
        self.processor.init(self)

    def getValueState(self, name: str, schema: str) -> _CardValues:
        return self.values

    def getMapState(self, name: str, key: str, value: str) -> _CardDays:
        return self.days

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        cards = defaultdict(list)
        for frame in rows:
            payment = namedtuple("payment", frame.columns)
            missing = frame.isna() | (frame == NO_TIME)
            values = [column.astype(object).where(~missing[name], None) for name, column in frame.items()]
            for row in map(payment, *values):
                cards[row.card_id].append(row)
        self.values.values, weeks = pickle.loads(self.cards.get()[0]) if self.cards.exists() else ({}, set())
        self.days.open(weeks)
        found = []
        for card, payments in cards.items():
            self.values.card = self.days.card = card
            found += self.processor.handleInputRows((card,), iter(payments), timerValues)
            if len(found) >= FRAME_ROWS:
                yield pd.DataFrame(found, columns=self.columns, dtype=object)
                found = []
        if found:
            yield pd.DataFrame(found, columns=self.columns, dtype=object)
        self.days.store()
        self.cards.update((pickle.dumps((self.values.values, self.days.weeks)),))

    def close(self) -> None:
        self.processor.close()


def by_card(payments: DataFrame, processor: StatefulProcessor, schema: str) -> DataFrame:
    """What a processor of single cards emits for a stream of payments with a ``card_id`` and a time ``t``."""
    group = F.pmod(F.xxhash64("card_id"), F.lit(GROUPS)).alias("card_group")
    columns = [column.split()[0] for column in schema.split(", ")]
    return payments.withColumn("t", F.coalesce("t", F.lit(NO_TIME))).select(group, "*").groupBy(
        "card_group").transformWithStateInPandas(CardGroup(processor, columns), schema, "Append", "None")


def with_card_history(payments: DataFrame, judge_again: bool = False) -> DataFrame:
    """A stream of payments, copies left out, with the columns of ``HISTORY``.

    Times are microseconds. A payment without a time takes its arrival for ``t`` and has no
    payment before it.
    """
    def micros(column: str) -> Column:
        return F.unix_micros(column)

    return by_card(payments.select(
        "payment_id", "card_id", "transaction_amount", "merchant_type", "latitude", "longitude",
        micros("transaction_time").alias("t"), micros("received_at").alias("received")), CardHistory(judge_again), HISTORY)
