"""Evaluate expensive per-row expressions exactly once.

Catalyst pushes a filter below the projection that defines the filtered
column by inlining the column's expression, so a filter such as
``size(words) > 0`` would run a whole stemming pipeline a second time.
Columns produced by a generator cannot be inlined that way, so expensive
columns are emitted through ``inline`` of a one-element array of structs:
the rows are unchanged, but later filters stay above the computation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, keep: list[str], computed: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus ``computed`` columns, each evaluated once per row."""
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in computed.items()]))
    return df.select(*keep, F.inline(packed))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once per row.

    A lambda that names an expression works it out again for every element.
    """
    return F.get(F.transform(F.array(value), use), 0)
