"""General-purpose column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM in one call (``lit`` makes one per item)."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the precision loss of casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression to block predicate pushdown through it.

    Catalyst inlines a column's expression into every filter that references it, but cannot inline
    a generator's output. Filters on other columns are still pushed down and evaluated first.
    """
    return F.explode(F.array(expr))
