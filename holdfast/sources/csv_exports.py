"""Read a folder of CSV exports from a file system as the six source tables.

An export is a ``.csv`` file or a folder of part files. Its cohort is inferred from its name and its
role from the header of its first part, which is all that is read up front. As with deliveries,
fields are parsed by ``functions.csv_text``, regardless of file or cluster size.
"""

import csv
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.parsing import normalise_timestamp_text
from holdfast.schema import COHORTS
from holdfast.session import run_concurrently
from holdfast.sources import roles
from holdfast.sources.csv_parts import read_parts
from holdfast.sources.files import FileEntry, HadoopFiles
from holdfast.sources.outputs import Outputs
from holdfast.sources.roles import COHORT_MARKERS, OUTPUT_MARKERS, REQUIRED_INPUTS, Role
from holdfast.sources.small import create_small_table
from holdfast.sources.tables import SourceTables

log = logging.getLogger(__name__)

REJECTED_OUTPUT = "rejected_records"

_TIME_COLUMNS = ("created_at", "subscription_start_date")

Header = tuple[str, ...]


class IncompleteInputError(ValueError):
    """An export or column required to build the features is missing from the input."""


@dataclass(frozen=True)
class Dialect:
    """Sender-specific CSV parsing options that extend the defaults.

    Attributes:
        null_words: Additional field values to treat as null, such as ``-``.
        time_layouts: Spark datetime patterns for timestamps that are not ISO 8601, such as
            ``yyyy-MM-dd HH:mm``. Timestamps without a time zone are treated as UTC.
    """

    null_words: Sequence[str] = ()
    time_layouts: Sequence[str] = ()


@dataclass(frozen=True)
class Export:
    """The export for one role and cohort, with the header of its first part file."""

    name: str
    path: str
    cohort: str
    role: Role
    header: Header


def _iter_headers(files: HadoopFiles, entry: FileEntry) -> Iterator[Header]:
    """Lazily yield the header of a file, or of each file under a folder."""
    if entry.is_folder:
        for child in files.entries(entry.path):
            yield from _iter_headers(files, child)
        return
    with files.lines(entry.path) as lines:
        first_line = next(lines, "").removeprefix("\N{BYTE ORDER MARK}")
        try:
            header = next(filter(None, csv.reader(chain([first_line], lines))), None)
        except csv.Error as error:
            log.warning("%s has no readable header: %s", entry.path, error)
            return
    if header:
        yield tuple(header)


def find_exports(spark: SparkSession, folder: str) -> list[Export]:
    """Find the exports in a folder, keeping the first by name for each role and cohort."""
    files = HadoopFiles(spark)
    exports: dict[tuple[str, str], Export] = {}
    for entry in files.entries(folder):
        name = entry.name.lower()
        cohorts = [
            cohort for cohort, marker in COHORT_MARKERS.items() if marker in name
        ]
        is_output = any(marker in name for marker in OUTPUT_MARKERS)
        if (
            is_output
            or not cohorts
            or not (entry.is_folder or entry.name.endswith(".csv"))
        ):
            continue
        header = next(_iter_headers(files, entry), ())
        role = roles.detect_role(header)
        unassigned = [
            cohort for cohort in cohorts if role and (cohort, role.name) not in exports
        ]
        if unassigned:
            exports[unassigned[0], role.name] = Export(
                entry.name, entry.path, unassigned[0], role, header
            )
    return list(exports.values())


def _raise_if_incomplete(errors: Sequence[str], folder: str) -> None:
    if errors:
        raise IncompleteInputError(f"{folder} is incomplete: {'; '.join(errors)}")


def check_exports(
    exports: Sequence[Export], cohorts: Sequence[str], folder: str
) -> None:
    """Raise ``IncompleteInputError`` listing all missing roles and columns, if there are any."""
    found = {(export.cohort, export.role.name) for export in exports}
    errors = [
        f"no {cohort} {role} export"
        for cohort, role in REQUIRED_INPUTS
        if cohort in cohorts and (cohort, role) not in found
    ]
    for export in exports:
        if missing := [
            name for name in export.role.required if name not in export.header
        ]:
            errors.append(f"{export.name} lacks {', '.join(missing)}")
    _raise_if_incomplete(errors, folder)


def _to_source_table(export: Export, records: DataFrame, dialect: Dialect) -> DataFrame:
    """Convert an export's valid records to the schema of its role."""
    role = export.role
    # Order by the source's row_seq, falling back to file order for missing values and ties.
    row_seq_expr = f"coalesce(try_cast(row_seq AS bigint), {2**63 - 1}) AS stated"
    valid_df = records.filter("rejected IS NULL").selectExpr(
        f"'{export.cohort}' AS cohort",
        *role.columns,
        *(
            [f"struct({row_seq_expr}, part_no, block, line) AS row_seq"]
            if role.ordered
            else []
        ),
    )
    time_columns = (
        name for name in _TIME_COLUMNS if name in role.columns and dialect.time_layouts
    )
    return role.typed(valid_df).withColumns(
        {
            name: normalise_timestamp_text(name, dialect.time_layouts)
            for name in time_columns
        }
    )


def read_exports(
    spark: SparkSession,
    folder: str,
    cohorts: Sequence[str] = COHORTS,
    dialect: Dialect = Dialect(),
    outputs: Outputs | None = None,
) -> SourceTables:
    """Read the cohorts' source tables, matching columns by name and parsing null markers as null.

    Short records are padded with nulls. Records with more fields than their header are rejected and
    counted in a warning. If ``outputs`` is given, they are written to ``rejected_records`` with
    their source file path.

    Raises:
        IncompleteInputError: If a role or column is missing. Raised before any record is read or,
            if only a later part of an export lacks the column, before any output is written.
    """
    exports = [
        export for export in find_exports(spark, folder) if export.cohort in cohorts
    ]
    check_exports(exports, cohorts, folder)
    read_actions = (
        partial(
            read_parts,
            spark,
            export.path,
            export.role,
            export.header,
            dialect.null_words,
        )
        for export in exports
    )
    results = list(
        zip(exports, run_concurrently(spark, read_actions, len(exports)), strict=True)
    )
    missing = [
        (export.name, ", ".join(result.missing))
        for export, result in results
        if result.missing
    ]
    _raise_if_incomplete(
        [f"a part of {name} lacks {columns}" for name, columns in missing], folder
    )

    rejected_df = create_small_table(spark, [], "file string, record string")
    for export, result in results:
        log.info("%s %s: %s", export.cohort, export.role.name, export.name)
        if result.n_rejected:
            log.warning(
                "%s: set aside %d records as too long", export.name, result.n_rejected
            )
            rejected_df = rejected_df.union(
                result.records.select("file", "rejected").dropna()
            )
    if outputs:
        outputs.parquet(REJECTED_OUTPUT, rejected_df)

    def build_table(role: Role) -> DataFrame:
        dfs = [
            _to_source_table(export, result.records, dialect)
            for export, result in results
            if export.role == role
        ]
        return reduce(
            DataFrame.union, dfs or [create_small_table(spark, [], role.table_schema)]
        )

    return SourceTables.by_role(build_table)
