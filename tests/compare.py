"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ["customer_transactions", "card_payments", "loan_applications", "insurance_claims",
          "branch_performance", "branch_directory", "claim_register", "claim_payouts", "payment_merchants"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _naive(s: pd.Series) -> pd.Series:
    s = pd.to_datetime(s)
    return s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, rel: float = 1e-9) -> None:
    cols = list(exp.columns)
    assert list(got.columns) == cols
    assert len(got) == len(exp)
    got, exp = got.copy(), exp.copy()
    for c in cols:
        if "datetime" in str(got[c].dtype) or "datetime" in str(exp[c].dtype):
            got[c], exp[c] = _naive(got[c]), _naive(exp[c])
    got = got.sort_values(cols, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        a, b = got[c], exp[c]
        assert (a.isna() == b.isna()).all(), f"NULLs differ in {c}"
        a, b = a[~a.isna()], b[~b.isna()]
        try:
            af, bf = a.astype(float), b.astype(float)
        except (TypeError, ValueError):
            assert (a.astype(str) == b.astype(str)).all(), f"values differ in {c}"
            continue
        assert ((af - bf).abs() <= rel * (1 + bf.abs())).all(), f"values differ in {c}"
