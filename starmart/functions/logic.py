"""Predicates and conditional expressions built from collections."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def is_in(expression: str, values: Collection[int]) -> Column:
    """Check whether a column or SQL expression is in ``values``, which may be large or empty."""
    if not values:
        return F.lit(False)
    return F.expr(
        f"({expression}) IN ({', '.join(f'{value:d}' for value in sorted(values))})"
    )


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none match."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as an array, in the order given."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
