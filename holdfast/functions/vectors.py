"""Conversions between feature columns and feature arrays in model input order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.lookups import typed_literal


def feature_array(feature_names: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles for model input."""
    return F.expr(f"cast(array({', '.join(feature_names)}) AS array<double>)")


def feature_name(feature_names: Sequence[str]) -> Column:
    """Map each row's ``feature_index`` to its ``feature`` name."""
    return F.get(
        typed_literal(list(feature_names), "array<string>"), "feature_index"
    ).alias("feature")
