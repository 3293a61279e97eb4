"""Cost per order (CPO), return on ad spend (ROAS) and supporting expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cost_or_default(default: float) -> Column:
    """Return the ``cost`` column with nulls replaced by ``default``."""
    return F.coalesce("cost", F.lit(default))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 when all values are null."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def amounts(*names: str) -> list[Column]:
    """Apply :func:`sum_or_zero` to each column, preserving its name."""
    return [sum_or_zero(name).alias(name) for name in names]


def cost_per_order() -> Column:
    """Return cost per attributed order, or null if credit is 0. Null credit defaults to 1."""
    return F.try_divide("cost", F.coalesce("credit", F.lit(1.0)))


def return_on_ad_spend() -> Column:
    """Return attributed revenue per unit of cost, or null if cost is 0. Null cost defaults to 1."""
    return F.try_divide("credit_revenue", cost_or_default(1.0))


def with_kpis(report: DataFrame) -> DataFrame:
    """Add ``cpo`` and ``roas`` to a DataFrame with cost, credit and credit_revenue columns."""
    return report.withColumns({"cpo": cost_per_order(), "roas": return_on_ad_spend()})
