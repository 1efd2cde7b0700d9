"""Parse the part files of one CSV export into a materialized table.

A single splittable scan parses every line as a record with the expected header, and collects
diagnostics to check that assumption for each part. Only parts with a different header or a line
break inside a quoted field are read again, each streamed sequentially by one task.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import csv_text
from holdfast.functions.lookups import typed_literal
from holdfast.functions.totals import named_columns
from holdfast.sources.roles import Role
from holdfast.sources.scratch import materialize
from holdfast.sources.small import broadcast_if_small

# Total line bytes (counting one line feed per line) minus file size, for a file with no trailing
# line feed. The second value accounts for Spark stripping a byte order mark.
_TRIM_FINAL_NEWLINE = (1, -2)

_RECORDS_SCHEMA = (
    "file string, part_no int, block long, line long, header_text string, text string"
)
_RECORDS_PER_BATCH = 2_000


class LoadResult(NamedTuple):
    """The parsed records of an export, excluding header rows.

    Attributes:
        records: The role's columns and ``row_seq`` as strings; the source ``file``; ``part_no``,
            ``block`` and ``line``, which sort in file order; and ``rejected``, the raw text of a
            record that has more fields than its header.
        missing: The required columns missing from at least one part.
    """

    records: DataFrame
    n_rejected: int
    missing: list[str]


def read_parts(
    spark: SparkSession,
    path: str,
    role: Role,
    header: Sequence[str],
    null_words: Sequence[str],
) -> LoadResult:
    """Read a file or all files under a folder, most of which are expected to have ``header``."""
    field_names = [*role.columns, "row_seq"]
    columns = ["file", "part_no", "block", "line", "rejected", *field_names]
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    lines = reader.text(re.sub(r"([\\*?\[\]{}])", r"\\\1", path)).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value AS text",
    )
    raw_records = lines.withColumns(
        {
            "record": csv_text.strip_trailing_cr("text"),
            "header": typed_literal(header, "array<string>"),
        }
    )
    diagnostics = {
        "bytes": F.octet_length("text") + 1,
        "is_blank": F.col("record") == "",
        "like_header": F.col("fields") == F.col("header"),
        "ends_in_cr": F.col("text").endswith("\r"),
        "is_open": csv_text.ends_inside_quotes("text"),
    }
    parsed = _bind_columns(raw_records, field_names, null_words).withColumns(
        diagnostics
    )
    parsed = materialize(parsed.drop("text", "record", "header", "fields"), role.table)

    part_stats = broadcast_if_small(_summarize_parts(parsed))
    n_rejected, n_irregular = part_stats.selectExpr(
        "coalesce(sum(if(is_regular, n_rejected, 0)), 0)", "count_if(NOT is_regular)"
    ).first()
    is_data_row = "is_regular AND NOT is_blank AND line != header_line"
    records = parsed.join(part_stats, "file").filter(is_data_row)
    if not n_irregular:
        return LoadResult(records.select(columns), n_rejected, [])

    reassembled = _reassemble_records(
        lines.join(part_stats, "file").filter("NOT is_regular"), n_irregular
    )
    missing_expr = F.array_except(
        typed_literal(role.required, "array<string>"), "header"
    )
    reparsed = _bind_columns(reassembled, field_names, null_words)
    reparsed = reparsed.select(
        *columns, F.when(F.col("line") == 0, missing_expr).alias("lacking")
    )
    reparsed = materialize(reparsed, role.table)
    n_reparse_rejected, missing = reparsed.agg(
        F.count("rejected"), F.flatten(F.collect_set("lacking"))
    ).first()
    records = records.select(columns).union(reparsed.filter("line > 0").select(columns))
    return LoadResult(records, n_rejected + n_reparse_rejected, sorted(set(missing)))


def _bind_columns(
    records: DataFrame, field_names: Sequence[str], null_words: Sequence[str]
) -> DataFrame:
    """Split each ``record`` into ``fields``, map them to columns by ``header``, add ``rejected``."""
    field_template = "get(fields, int(array_position(header, '{}')) - 1)"
    value_exprs = (
        f"{csv_text.field_value_sql(field_template.format(name), null_words)} AS {name}"
        for name in field_names
    )
    with_fields = records.withColumn(
        "fields", csv_text.evaluate_once(csv_text.fields(F.col("record")))
    )
    return with_fields.selectExpr(
        "*", *value_exprs, "if(size(fields) > size(header), record, NULL) rejected"
    )


def _summarize_parts(parsed: DataFrame) -> DataFrame:
    """Return each file's part number, header line and whether line-by-line parsing was valid.

    ``task_no`` numbers regular and irregular files separately, each starting at 0.
    """
    block_aggs = {
        "first_line": "min(line) FILTER (WHERE NOT is_blank)",
        "header_line": "min(line) FILTER (WHERE like_header)",
        "ends_in_cr": "max(line) <=> max(line) FILTER (WHERE ends_in_cr)",
        "bytes": "sum(bytes)",
        "is_open": "any(is_open)",
        "n_rejected": "count(rejected)",
    }
    nonblank_block = "if(first_line IS NULL, NULL, block)"
    file_aggs = {
        "header_line": f"min_by(header_line, {nonblank_block})",
        "is_regular": f"""
            coalesce(min_by(first_line <=> header_line, {nonblank_block}), true) AND NOT any(is_open)
            AND NOT (max_by(ends_in_cr, block) AND sum(bytes) - file_size IN {_TRIM_FINAL_NEWLINE})
        """,
        "n_rejected": "sum(n_rejected)",
    }
    # The window has one row per file, so it is no larger than Spark's file listing for the scan.
    part_no = "row_number() OVER (PARTITION BY file_size >= 0 ORDER BY file) AS part_no"
    task_no = "row_number() OVER (PARTITION BY is_regular ORDER BY file) - 1 AS task_no"
    return (
        parsed.groupBy("file", "file_size", "block")
        .agg(*named_columns(block_aggs))
        .groupBy("file", "file_size")
        .agg(*named_columns(file_aggs))
        .selectExpr("file", part_no, task_no, *file_aggs)
    )


def _reassemble_records(lines: DataFrame, n_files: int) -> DataFrame:
    """Reassemble each ``record`` and attach its file's ``header``. ``line`` 0 is the header row."""

    def iter_file_records(
        file: str, part_no: int, file_size: int, file_rows: Iterable[tuple]
    ) -> Iterator[tuple]:
        buffer = []
        in_quotes = False
        bytes_read = 0
        record_no = 0
        header = None
        for *_, text, n_bytes, opens_quote, quote_stays_open in file_rows:
            bytes_read += n_bytes
            if buffer and not in_quotes:
                if buffer not in ([""], ["\r"]):
                    record = "\n".join([*buffer, ""])
                    header = header or record
                    yield file, part_no, 0, record_no, header, record
                    record_no += 1
                buffer = []
            buffer.append(text)
            in_quotes = quote_stays_open if in_quotes else opens_quote
        record = "\n".join(
            buffer if bytes_read - file_size in _TRIM_FINAL_NEWLINE else [*buffer, ""]
        )
        if record not in ("\n", "\r\n"):
            yield file, part_no, 0, record_no, header or record, record

    def reassemble_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        rows_by_file = groupby(rows, lambda row: row[:3])
        records = (
            record
            for file_key, file_rows in rows_by_file
            for record in iter_file_records(*file_key, file_rows)
        )
        types = (
            pa.string(),
            pa.int32(),
            pa.int64(),
            pa.int64(),
            pa.string(),
            pa.string(),
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), types)), _RECORDS_SCHEMA.split()[::2]
            )

    # Hash partitioning could put several files in one task while other cores stay idle.
    sorted_lines = lines.repartitionById(n_files, "task_no").sortWithinPartitions(
        "block", "line"
    )
    reassembled = sorted_lines.select(
        "file",
        "part_no",
        "file_size",
        F.make_valid_utf8("text").alias("text"),
        (F.octet_length("text") + 1).alias("bytes"),
        csv_text.ends_inside_quotes("text").alias("opens"),
        csv_text.ends_inside_quotes("""concat('"', text)""").alias("stays_open"),
    ).mapInArrow(reassemble_partition, _RECORDS_SCHEMA)
    return (
        reassembled.withColumn(
            "header", csv_text.evaluate_once(csv_text.first_record("header_text"))
        )
        .withColumn("header", csv_text.evaluate_once(csv_text.fields(F.col("header"))))
        .withColumn("record", csv_text.first_record(r"concat('\n', text)"))
    )
