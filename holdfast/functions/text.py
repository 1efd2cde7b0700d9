"""Text normalisation, number formatting and message template rendering."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear-time on text with long runs of internal whitespace.
_WHITESPACE = r"\p{IsWhite_Space}"
_OUTER_WHITESPACE = rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z"


def normalise_text(column: str) -> Column:
    """Lowercase text and trim Unicode whitespace. Null becomes an empty string."""
    return F.expr(
        f"coalesce(lower(regexp_replace({column}, r'{_OUTER_WHITESPACE}', '')), '')"
    )


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a double to ``decimals`` places, rounding its exact binary value half to even.

    ``format_string`` and ``bround`` round the shortest decimal representation instead, which gives
    different results for values such as 0.285.
    """
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", value, F.lit(pattern))


def percent(fraction: Column, decimals: int = 0) -> Column:
    """Format a fraction as a percentage, such as ``73.4%``."""
    return F.concat(format_fixed_point(fraction * 100, decimals), F.lit("%"))


def render_template(template: str, **values: Column) -> Column:
    """Substitute each ``{name}`` placeholder. Substituted values are not expanded recursively."""
    placeholders = {f"{{{name}}}": value for name, value in values.items()}
    parts = re.split(r"(\{\w+\})", template)
    return F.concat(
        *(placeholders[part] if part in placeholders else F.lit(part) for part in parts)
    )
