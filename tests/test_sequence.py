"""Bucketed sequence operators equal plain whole-key windows, also with one very heavy key."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from finlytics.operators.sequence import with_prefix_totals, with_previous, with_trailing_counts


def _frame(spark):
    rng = np.random.default_rng(3)
    n = 3000
    key = np.where(rng.random(n) < 0.4, 1, rng.integers(2, 30, n))  # key 1 holds ~40% of rows
    secs = rng.integers(0, 20 * 3600, n)
    secs[:50] = 5000  # repeated timestamps
    val = np.round(rng.normal(0, 10, n), 2)
    val[::17] = np.nan
    pdf = pd.DataFrame({"k": key.astype("int64"), "id": np.arange(n, dtype="int64"),
                        "s": secs.astype("int64"), "v": val})
    return spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v")))


def test_previous_row_matches_plain_window(spark):
    df = _frame(spark)
    got = with_previous(df, ["k"], ["s", "id"], ["v", "id"], F.col("s"), bucket_seconds=3600)
    w = Window.partitionBy("k").orderBy("s", "id")
    exp = df.select("id", F.lag("v").over(w).alias("pv"), F.lag("id").over(w).alias("pid"))
    merged = got.join(exp, "id").toPandas()
    assert len(merged) == 3000
    assert ((merged.prev_v == merged.pv) | (merged.prev_v.isna() & merged.pv.isna())).all()
    assert ((merged.prev_id == merged.pid) | (merged.prev_id.isna() & merged.pid.isna())).all()


def test_prefix_totals_match_plain_window(spark):
    df = _frame(spark)
    got = with_prefix_totals(df, ["k"], ["s", "id"], {"sv": F.col("v")}, F.col("s"), 3600, "before")
    w = Window.partitionBy("k").orderBy("s", "id").rowsBetween(Window.unboundedPreceding, -1)
    exp = df.select("id", F.count(F.lit(1)).over(w).alias("c"), F.sum("v").over(w).alias("t"))
    m = got.join(exp, "id").toPandas()
    assert (m.before == m.c).all()
    assert (((m.sv - m.t).abs() < 1e-6) | (m.sv.isna() & m.t.isna())).all()


def test_trailing_counts_match_plain_window(spark):
    df = _frame(spark)
    got = with_trailing_counts(df, ["k"], "s", ["s", "id"], {"c10": 600, "c60": 3600}, bucket_seconds=3600)
    m = got.toPandas()
    assert len(m) == 3000
    for _, rows in m.groupby("k"):
        s, i = rows.s.to_numpy(), rows.id.to_numpy()
        earlier = (s[None, :] < s[:, None]) | (s[None, :] == s[:, None]) & (i[None, :] < i[:, None])
        for name, length in (("c10", 600), ("c60", 3600)):
            assert (rows[name] == (earlier & (s[None, :] >= s[:, None] - length)).sum(axis=1)).all()
