"""Small helpers for composing expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_text(value: str) -> str:
    """Escape and quote `value` as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_string_array(values: Iterable[str]) -> str:
    """Format `values` as a Spark SQL array of string literals."""
    return f"array({', '.join(map(sql_text, values))})"


def constant(value: Any, data_type: str) -> Column:
    """Build a large or nested literal from a single JSON string, which Spark constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def computed_once(*columns: Column | str) -> Column:
    """Project named columns so that each is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression at every reference in a filter. This repeats
    the work of a JSON parse or map lookup when dozens of rules reference it. Wrapping the columns
    in a generator prevents this, because filters on generator output are not pushed down.
    """
    return F.inline(F.array(F.struct(*columns)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sort_and_join(names: Column) -> Column:
    """Sort an array of names by code point and join them into a comma-separated string."""
    return F.array_join(F.sort_array(names), ",")
