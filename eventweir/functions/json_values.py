"""Strict type conversions for JSON values stored as variants. Each returns null on a type mismatch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweir.functions.times import parse_iso_time

DECIMAL_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def as_text(value: Column) -> Column:
    """Extract a JSON string. Unlike a cast, this does not coerce other types, such as numbers, to strings."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Convert a JSON number or a decimal string to a double."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    is_number = type_name.isin("BIGINT", "DECIMAL", "DOUBLE") | as_text(value).rlike(
        rf"^{DECIMAL_NUMBER}\z"
    )
    return F.when(is_number, value.try_cast("double"))


def as_time(value: Column) -> Column:
    """Parse an ISO 8601 string into a UTC timestamp. Invalid calendar dates yield null."""
    return parse_iso_time(value.cast("string"))


def as_target(value: Column) -> Column:
    """Convert a numeric value equal to 0 or 1 to a binary class label."""
    classes = F.expr("map(0D, 0S, 1D, 1S)")
    return F.try_element_at(classes, as_number(value))


def as_number_map(value: Column) -> Column:
    """Convert a JSON object to a map of doubles, with null for non-numeric values."""
    return F.transform_values(
        value.try_cast("map<string, variant>"), lambda _, v: as_number(v)
    )
