"""Fragments for the DuckDB statements that state what some reports return.

The statements are independent checks of the Spark jobs: they are run by DuckDB over the same
source tables registered as views under their own names.
"""

from __future__ import annotations


def dsum(expr: str) -> str:
    """Exact sum of 2-decimal values, as DOUBLE; NULL when there are none."""
    return f"round(sum(({expr})::DECIMAL(18,2)), 2)::DOUBLE"


def dmean(expr: str) -> str:
    """Mean of 2-decimal values rounded half away from zero, computed in whole cents."""
    s = f"(sum(({expr})::DECIMAL(18,2)) * 100)::HUGEINT"
    n = f"count({expr})"
    return (f"CASE WHEN {n} > 0 THEN (sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})))::DOUBLE"
            f" / 100 END")


def dquot(expr: str, divisor: str) -> str:
    """A 2-decimal value divided by a positive whole number, rounded half away from zero."""
    c = f"(({expr})::DECIMAL(18,2) * 100)::HUGEINT"
    return (f"(sign({c}) * ((2 * abs({c}) + {divisor}) // (2 * {divisor})))::DOUBLE / 100")


def dparse(text: str) -> str:
    """Strict dd-MM-yyyy HH:mm parse; NULL for anything else."""
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} "
            f"[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({text}, '%d-%m-%Y %H:%M') END")
