"""Business reports and jobs, one module per domain.

Each module holds DataFrame-level functions (taking source DataFrames) and, next to them,
jobs of the form ``job(spark, base)`` that read the source tables from folder ``base``.
"""
