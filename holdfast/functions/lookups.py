"""Lookups on small config mappings, inlined into the query plan as literals to avoid a join."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: object, sql_type: str) -> Column:
    """Convert a list or mapping to a single literal of the given SQL type."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def lookup(mapping: Mapping[str, object], key: Column | str, value_type: str) -> Column:
    """Look up a string key by exact match, returning null if it is missing."""
    return F.try_element_at(
        typed_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def encode_ordinal(
    mapping: Mapping[str, int], key: Column | str, default: int
) -> Column:
    """Encode a category as an integer, using ``default`` for unknown and null categories."""
    return F.coalesce(lookup(mapping, key, "int"), F.lit(default))
