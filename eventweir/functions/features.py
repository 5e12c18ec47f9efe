"""Conversions between three feature representations: a map keyed by name, a vector, and one column per feature.

Tables store the map. Joins and shuffles use the vector, which omits the names and is much
smaller. Features are expanded into columns only when the output requires it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweir.functions.expressions import sql_string_array

# The features of a detector reading, in the column order of the source archives.
FEATURE_NAMES = (
    "lepton_pt",
    "lepton_eta",
    "lepton_phi",
    "missing_energy_magnitude",
    "missing_energy_phi",
    "jet1_pt",
    "jet1_eta",
    "jet1_phi",
    "jet1_b_tag",
    "jet2_pt",
    "jet2_eta",
    "jet2_phi",
    "jet2_b_tag",
    "jet3_pt",
    "jet3_eta",
    "jet3_phi",
    "jet3_b_tag",
    "jet4_pt",
    "jet4_eta",
    "jet4_phi",
    "jet4_b_tag",
    "m_jj",
    "m_jjj",
    "m_lv",
    "m_jlv",
    "m_bb",
    "m_wbb",
    "m_wwbb",
)

# Absolute tolerance for treating two feature values as equal.
VALUE_TOLERANCE = 1e-6


def feature_vector(
    map_col: str, names: Sequence[str] = FEATURE_NAMES, element: str = "double"
) -> Column:
    """Convert a feature map to an array ordered by `names`. Missing keys yield null; extra keys are ignored.

    Spark map lookups scan the keys linearly, so maps that are already in order skip the lookups.
    """
    expected_keys = sql_string_array(names)
    return F.expr(
        f"""CAST(IF(map_keys({map_col}) = {expected_keys}, map_values({map_col}),
            transform({expected_keys}, name -> {map_col}[name])) AS array<{element}>)"""
    )


def feature_columns(vector_col: str = "vector") -> list[Column]:
    """Expand a vector into one column per feature. A null vector yields null in every column."""
    return [
        F.expr(f"{vector_col}[{index}] AS {name}")
        for index, name in enumerate(FEATURE_NAMES)
    ]


def vector_from_columns() -> Column:
    """Assemble the individual feature columns into a vector."""
    return F.expr(f"array({', '.join(FEATURE_NAMES)})")


def feature_names_array() -> Column:
    """Return the feature names as an array column."""
    return F.expr(sql_string_array(FEATURE_NAMES))


def feature_map(vector: Column) -> Column:
    """Convert a vector to a map keyed by `FEATURE_NAMES`."""
    return F.map_from_arrays(feature_names_array(), vector.cast("array<double>"))


def is_complete(vector_col: str = "vector") -> Column:
    """Return whether the vector is non-null and contains no null or NaN values.

    `array_contains` returns false only if the array has no null elements, so one call checks both.
    """
    return F.expr(f"array_contains({vector_col}, float('NaN')) <=> false")


def count_differing(left_col: str, right_col: str) -> Column:
    """Count features that are null or non-finite in either vector, or differ by more than `VALUE_TOLERANCE`."""
    is_close = f"abs(double(a) - double(b)) <= {VALUE_TOLERANCE}D"
    return F.expr(
        f"aggregate(zip_with({left_col}, {right_col}, (a, b) -> IF({is_close}, 0, 1)), 0, (n, d) -> n + d)"
    )


def missing_names(names: Column | str) -> Column:
    """Return the expected feature names that are missing from `names`."""
    return F.array_except(feature_names_array(), names)


def unexpected_names(names: Column | str) -> Column:
    """Return the distinct entries of `names` that are not in `FEATURE_NAMES`."""
    return F.array_except(names, feature_names_array())
