"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(expr: Column) -> Column:
    """``expr`` as a generated column: evaluated once per row, never re-evaluated by a filter.

    Catalyst pushes a filter below the projection that computes a column and
    substitutes the expression, so a filter on an expensive column would
    compute it twice. A one-element generator stops the pushdown. Use in a
    ``select``; at most one generator per ``select``.
    """
    return F.explode(F.array(expr))


def given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
