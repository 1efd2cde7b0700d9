"""Lenient parsers for timestamp and numeric strings in raw exports.

Spark's casts are too permissive (``'2025'`` casts to a timestamp and ``'5d'`` to a number), so the
format is validated first. Malformed values become null instead of failing the job.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_OF_DAY = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?+(?:Z|[+-]\d\d:\d\d)?+"
_TIMESTAMP_PATTERN = rf"\A{_DATE}(?:{_TIME_OF_DAY})?+\z"
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

MICROS_PER_DAY = 86_400_000_000


def parse_timestamp(column: str) -> Column:
    """Parse an ISO 8601 string. A missing offset means UTC, regardless of the session time zone."""
    zoned_sql = f"""
        CASE WHEN contains({column}, '+') OR endswith({column}, 'Z') THEN {column}
             WHEN octet_length({column}) = 10 THEN concat({column}, ' 00:00:00Z')
             WHEN substring({column}, -6, 1) = '-' THEN {column}
             ELSE concat({column}, 'Z') END"""
    return F.expr(
        f"if({column} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({zoned_sql} AS timestamp), NULL)"
    )


def normalise_timestamp_text(column: str, formats: Sequence[str]) -> Column:
    """Normalise timestamp strings for ``parse_timestamp``, trying ``formats`` as fallbacks."""

    def parse_with_format(fmt: str) -> Column:
        if re.search("[VzOXxZ]", re.sub("'[^']*'", "", fmt)):
            return F.try_to_timestamp(column, F.lit(fmt))
        return F.try_to_timestamp(F.concat(column, F.lit(" Z")), F.lit(f"{fmt} X"))

    micros = F.unix_micros(
        F.coalesce(parse_timestamp(column), *map(parse_with_format, formats))
    )
    utc_ts = F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.coalesce(utc_ts.cast("string"), column)


def parse_number(column: str) -> Column:
    """Parse a decimal string as a finite double, allowing sign, exponent and surrounding spaces."""
    number = f"try_cast({column} AS double)"
    is_valid = (
        f"{column} RLIKE r'{_NUMBER_PATTERN}' AND abs({number}) < double('Infinity')"
    )
    return F.expr(f"if({is_valid}, {number}, NULL)")


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")


def utc_month(column: str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_day(column), "month")
