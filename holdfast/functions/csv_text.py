"""Native Spark expressions that split a column of CSV text into records and fields.

``from_csv`` requires one record per row and a single schema, so it cannot parse a table of whole
files that each have their own header.

Fields are delimited by commas and records by LF or CRLF. A field that starts with a double quote
may contain commas, line breaks and doubled quotes. Whitespace is not trimmed, and backslash is not
an escape character.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values parsed as null, whether quoted or not. Lowercase 'none' is a valid value.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "None",
    "NULL",
    "null",
)

# Possessive quantifiers avoid backtracking and recursion, so fields can be arbitrarily long.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_QUOTED_CONTENT}"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_NEXT_RECORD = rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_RECORD = rf"\G{_NEXT_RECORD}"


def records(text: str) -> Column:
    """Split CSV text into records, skipping the byte order mark and empty lines."""
    return F.expr(f"regexp_extract_all({text}, r'{_RECORD}', 1)")


def split_record_blocks(text: str, block_size: int) -> Column:
    """Split CSV text into blocks of ``block_size`` records; the last block may be smaller."""
    return F.expr(
        rf"regexp_extract_all({text}, r'\G(?:{_NEXT_RECORD}){{1,{block_size}}}+', 0)"
    )


def first_record(text: str) -> Column:
    """Return the first CSV record, or an empty string if there is none."""
    return F.expr(f"regexp_extract({text}, r'{_RECORD}', 1)")


def strip_trailing_cr(line: str) -> Column:
    """Strip the single trailing CR left by a CRLF line ending."""
    return F.expr(
        rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def ends_inside_quotes(line: str) -> Column:
    """Check whether the first line of a record ends in an unterminated quoted field."""
    closed_field = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
    unterminated_pattern = rf'\A(?:{closed_field},)*+"{_QUOTED_CONTENT}\z'
    return F.expr(
        f"""contains({line}, '"') AND {line} RLIKE r'{unterminated_pattern}'"""
    )


def _unquote(field: Column) -> Column:
    content = F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT})', 1)
    suffix = F.regexp_replace(field, rf"\A{_QUOTED}", "")
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a one-row generator so predicate pushdown cannot duplicate it."""
    return F.explode_outer(F.array(expr))


def field_value_sql(field: str, extra_null_tokens: Sequence[str] = ()) -> str:
    """Build SQL that returns the field, mapping ``NULL_TOKENS`` and any extra tokens to null."""
    # Hex-encode user-supplied tokens to prevent SQL injection.
    extra_literals = (
        f"string(X'{token.encode().hex()}')" for token in extra_null_tokens
    )
    return f"if({field} IN ({', '.join([*map(repr, NULL_TOKENS), *extra_literals])}), NULL, {field})"
