"""Rule chains, bands and guarded ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """CASE WHEN chain: the first rule whose condition is true gives the value.

    A condition that evaluates to NULL is not true, so a NULL input falls through to the next
    rule and finally to ``default``.
    """
    if not rules:
        return F.lit(default)
    expr = None
    for cond, value in rules:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value_col) if expr is None else expr.when(cond, value_col)
    default_col = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(default_col)


def band(
    value: Column,
    upper_edges: Sequence[float],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Label ``value`` by the first edge it lies below; the last label takes the rest.

    ``labels`` has one more entry than ``upper_edges``. A NULL value gets ``null_label`` when
    given, otherwise it falls through to the last label, as a plain CASE chain does.
    """
    if len(labels) != len(upper_edges) + 1:
        raise ValueError("labels must have one more entry than upper_edges")
    rules = [(value < F.lit(edge), label) for edge, label in zip(upper_edges, labels)]
    if null_label is not None:
        rules.insert(0, (value.isNull(), null_label))
    return first_match(rules, labels[-1])


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def canonical_label(value: Column, labels: Sequence[str]) -> Column:
    """``value`` spelled as the matching entry of ``labels``, ignoring case and outer spaces.

    Text that matches no label is returned trimmed; NULL stays NULL.
    """
    cleaned = F.trim(value)
    return first_match([(F.lower(cleaned) == label.lower(), label) for label in labels], cleaned)
