"""Per-key sequence operators that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to one task, so one
heavy card or policy becomes one huge sorted partition. These operators window within
(key, time bucket) instead, and repair the bucket boundaries from small per-bucket tables whose
size is the number of (key, bucket) pairs, never the rows of a key. Results are exactly those
of the plain window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(seconds: Column, bucket_seconds: int) -> Column:
    return F.floor(seconds / F.lit(bucket_seconds)).cast("long")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  seconds: Column, bucket_seconds: int = 86400, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>``: the values of the previous row of the same key in ``order``.

    ``order`` must be a total order within a key whose first column increases with
    ``seconds`` (an epoch-seconds expression). Rows with NULL ``seconds`` are not supported
    and should be filtered first.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    b = df.withColumn("_bkt", _bucket(seconds, bucket_seconds))
    w_in = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    tracked = list(dict.fromkeys(cols))
    inner = b.withColumn("_first", F.row_number().over(w_in) == 1)
    for c in tracked:
        inner = inner.withColumn(f"{prefix}{c}", F.lag(c).over(w_in))

    # Last row of every (key, bucket), then the last row of the key's previous non-empty bucket.
    last = b.groupBy(*keys, "_bkt").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in tracked]), F.struct(*order)).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_bkt")
    carried = last.select(*keys, "_bkt", F.lag("_last").over(w_b).alias("_carry"))

    firsts = inner.filter("_first").join(carried, [*keys, "_bkt"], "left")
    for c in tracked:
        firsts = firsts.withColumn(f"{prefix}{c}", F.col("_carry")[c])
    firsts = firsts.drop("_carry")
    return inner.filter(~F.col("_first")).unionByName(firsts).drop("_bkt", "_first")


def with_prefix_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       sums: dict[str, Column], seconds: Column, bucket_seconds: int = 86400,
                       count_name: str = "prior_rows") -> DataFrame:
    """Add, per row, the count and sums over all strictly earlier rows of the same key.

    ``sums`` maps output names to the expressions summed (NULLs skipped). Within a bucket a
    window supplies the running totals; earlier buckets contribute their totals through a small
    per-(key, bucket) table.
    """
    keys, order = list(keys), list(order)
    b = df.withColumn("_bkt", _bucket(seconds, bucket_seconds))
    for name, expr in sums.items():
        b = b.withColumn(f"_x_{name}", expr)
    w_in = Window.partitionBy(*keys, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("_n_in", F.count(F.lit(1)).over(w_in))
    for name in sums:
        inner = inner.withColumn(f"_s_in_{name}", F.sum(f"_x_{name}").over(w_in))
    per_bucket = b.groupBy(*keys, "_bkt").agg(
        F.count(F.lit(1)).alias("_n_b"), *[F.sum(f"_x_{name}").alias(f"_s_b_{name}") for name in sums])
    w_b = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, "_bkt", F.coalesce(F.sum("_n_b").over(w_b), F.lit(0)).alias("_n_off"),
        *[F.sum(f"_s_b_{name}").over(w_b).alias(f"_s_off_{name}") for name in sums])
    joined = inner.join(offsets, [*keys, "_bkt"], "left")
    out = joined.withColumn(count_name, (F.col("_n_in") + F.col("_n_off")).cast("long"))
    for name in sums:
        a, c = F.col(f"_s_in_{name}"), F.col(f"_s_off_{name}")
        out = out.withColumn(name, F.when(a.isNull(), c).when(c.isNull(), a).otherwise(a + c))
    helper = [c for c in out.columns if c.startswith("_x_") or c.startswith("_s_in_")
              or c.startswith("_s_off_") or c in ("_bkt", "_n_in", "_n_off")]
    return out.drop(*helper)


def with_trailing_counts(df: DataFrame, keys: Sequence[str], seconds: str, order: Sequence[str],
                         windows: dict[str, int], bucket_seconds: int = 86400) -> DataFrame:
    """Add, per row, the number of earlier rows of the same key within the trailing windows.

    ``windows`` maps output names to lengths in seconds (each at most ``bucket_seconds``); a
    row counts the rows whose ``seconds`` lie in [own - length, own] and that come before it in
    ``order``, a total order within a key. Of two rows in the same second, only the later one
    counts the other. Each
    bucket also receives copies of the previous calendar bucket's rows from its last
    ``max(windows)`` seconds, as context that is counted but not output.
    """
    keys = list(keys)
    reach = max(windows.values())
    if reach > bucket_seconds:
        raise ValueError("trailing windows must not be longer than a bucket")
    sec = F.col(seconds)
    own = df.withColumn("_bkt", _bucket(sec, bucket_seconds)).withColumn("_ctx", F.lit(False))
    halo = (df.withColumn("_bkt", _bucket(sec, bucket_seconds) + 1)
            .filter(sec >= F.col("_bkt") * bucket_seconds - reach)
            .withColumn("_ctx", F.lit(True)))
    both = own.unionByName(halo)
    # Rows of the same second that do not come before the row, itself included.
    same = Window.partitionBy(*keys, "_bkt", sec).orderBy(*[F.desc(c) for c in order])
    out = both.withColumn("_rest", F.row_number().over(same))
    for name, length in windows.items():
        w = Window.partitionBy(*keys, "_bkt").orderBy(sec).rangeBetween(-length, 0)
        out = out.withColumn(name, (F.count(F.lit(1)).over(w) - F.col("_rest")).cast("long"))
    return out.filter(~F.col("_ctx")).drop("_bkt", "_ctx", "_rest")
