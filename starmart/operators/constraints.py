"""Column expressions that check a target table's declared constraints and apply its defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.json import is_json
from starmart.functions.logic import any_of
from starmart.table import RUN_TIME, Field, Table

# Row-level rejection reasons.
MISSING_VALUE = "Required value is null"
OUT_OF_DOMAIN_VALUE = "Value does not fit"
UNKNOWN_DAY = "Day is not in the calendar"

# Violation codes for individual values.
TOO_LONG = "TOO_LONG"
OVERFLOW = "OVERFLOW"
INVALID_JSON = "INVALID_JSON"


def is_missing_required(table: Table, columns: Iterable[str]) -> Column:
    """Check whether any of ``columns`` that ``table`` requires is null."""
    selected = set(columns)
    return any_of(
        F.isnull(field.name)
        for field in table.fields
        if field.required and field.name in selected
    )


def domain_violations(table: Table, columns: Iterable[str]) -> dict[str, Column]:
    """Map each of ``columns`` that ``table`` constrains to its violation code, which is null for valid values."""
    selected = set(columns)
    violations = {
        field.name: _field_violation(field)
        for field in table.fields
        if field.name in selected
    }
    return {
        name: violation
        for name, violation in violations.items()
        if violation is not None
    }


def violates_domain(table: Table, columns: Iterable[str]) -> Column:
    """Check whether any of ``columns`` violates a domain constraint of ``table``. Nulls are valid."""
    return F.coalesce(*domain_violations(table, columns).values()).isNotNull()


def _field_violation(field: Field) -> Column | None:
    name = f"`{field.name}`"
    if field.length:
        return F.when(F.expr(f"length({name}) > {field.length}"), TOO_LONG)
    if field.is_json:
        return F.when(F.isnotnull(name) & ~is_json(name), INVALID_JSON)
    if field.type == "int" or field.type.startswith("decimal"):
        return F.when(
            F.expr(f"{name} IS NOT NULL AND try_cast({name} AS {field.type}) IS NULL"),
            OVERFLOW,
        )
    return None


def with_defaults(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add the columns of ``table`` missing from ``df``, using their defaults. Existing nulls are preserved."""
    existing_columns = set(df.columns)
    missing_fields = [
        field
        for field in table.fields
        if field.name not in existing_columns and not field.derived
    ]
    return df.withColumns(
        {
            f.name: F.lit(now if f.default is RUN_TIME else f.default).cast(f.type)
            for f in missing_fields
        }
    )


def overwrite(
    df: DataFrame, updates: Mapping[str, Column], condition: Column, now: datetime
) -> DataFrame:
    """Apply ``updates`` to the rows matching ``condition``, and flag the modified rows as ``changed``.

    The comparison is exact and null-safe. ``updated_at`` is only refreshed when a value changes.
    """
    differs = any_of(~F.col(name).eqNullSafe(value) for name, value in updates.items())
    changed = F.col("changed")
    assignments = {**updates, "updated_at": F.lit(now)}
    return df.withColumn(
        "changed", F.coalesce(condition & differs, F.lit(False))
    ).withColumns(
        {
            name: F.when(changed, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )
