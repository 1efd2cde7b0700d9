"""Parse CSV deliveries from a table with one row per file.

Each folder is one self-contained delivery. Its files are classified by header and file name,
checked for completeness, and parsed into one table per role.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import csv_text
from holdfast.functions.lookups import lookup
from holdfast.functions.totals import named_columns
from holdfast.schema import DELIVERY_SCOPE, TEST, TRAIN
from holdfast.sources.roles import (
    COHORT_MARKERS,
    OUTPUT_MARKERS,
    REQUIRED_INPUTS,
    ROLES,
    Role,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.small import try_broadcast
from holdfast.sources.tables import SourceTables

DATASET_KEY = ("folder", "cohort", "role")

# Files above this size are split into blocks of records and repartitioned before parsing.
LARGE_FILE_BYTES = 4 * 2**20
_RECORDS_PER_BLOCK = 200

MAX_BROADCAST_PATHS = 500_000

_MAX_ROLE_COLUMNS = max(len(role.columns) for role in ROLES)

# A file's default cohort, which applies unless another file takes precedence in that cohort.
_COHORT_FROM_FILE_NAME_SQL = "CASE {} END".format(
    " ".join(
        f"WHEN contains(lower(file_name), '{marker}') THEN '{cohort}'"
        for cohort, marker in COHORT_MARKERS.items()
    )
)

_REQUIRED_DATASETS_SQL = "array({})".format(
    ", ".join(
        f"('{cohort}' AS cohort, '{role}' AS role)" for cohort, role in REQUIRED_INPUTS
    )
)


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of delivered files. ``content`` is null for unreadable files."""
    schema = "file_path string, folder string, file_name string, content string"
    return spark.read.schema(schema).parquet(f"{folder}/delivered_files.parquet")


def _lookup_role_columns(columns: Callable[[Role], Sequence[str]]) -> Column:
    return lookup(
        {role.name: list(columns(role)) for role in ROLES}, "role", "array<string>"
    )


def _header_index(name: Column) -> Column:
    return (F.array_position("header", name) - 1).cast("int")


def _field_at_sql(index_sql: str) -> str:
    """Build SQL for the value at an index of a record's ``fields``, or null if out of range."""
    return csv_text.field_value_sql(f"get(fields, {index_sql})")


def _filter_input_files(files: DataFrame) -> DataFrame:
    is_output = " OR ".join(
        f"contains(lower(file_name), '{marker}')" for marker in OUTPUT_MARKERS
    )
    is_csv = "endswith(file_name, '.csv') AND NOT startswith(file_name, '.')"
    return files.filter(
        f"{is_csv} AND NOT ({is_output}) AND {_COHORT_FROM_FILE_NAME_SQL} IS NOT NULL"
    )


def _detect_file_roles(files: DataFrame) -> DataFrame:
    """Return the input files whose header matches a role, with their header metadata."""
    role_cases = " ".join(
        "WHEN {} THEN '{}'".format(
            " AND ".join(
                f"array_contains(header, '{name}')" for name in role.signature
            ),
            role.name,
        )
        for role in ROLES
    )
    column_indices = F.transform(
        _lookup_role_columns(lambda role: role.columns), _header_index
    )
    header = csv_text.evaluate_once(csv_text.fields(csv_text.first_record("content")))
    return (
        _filter_input_files(files)
        .filter("content IS NOT NULL")
        .select("*", F.expr("octet_length(content) AS bytes"), header.alias("header"))
        .selectExpr("*", f"CASE {role_cases} END AS role")
        .filter("role IS NOT NULL")
        .select(
            "folder",
            "role",
            "file_name",
            "file_path",
            "bytes",
            F.expr("size(header) AS column_count"),
            _header_index(F.lit("user_id")).alias("user_place"),
            column_indices.alias("places"),
            F.array_except(
                _lookup_role_columns(lambda role: role.required), "header"
            ).alias("missing"),
            "content",
        )
    )


def catalog_files(files: DataFrame) -> DataFrame:
    """Select one file per ``DATASET_KEY``: the first by name that has the cohort's marker.

    A file with both markers is assigned to the train cohort if it ranks first there, and never to
    both cohorts. Each row has the file's name, path, ``bytes`` and ``column_count``, the header
    indices of its role's columns in ``places`` (zero-based, -1 if absent), and any absent required
    columns in ``missing``.
    """
    markers_sql = ", ".join(
        f"'{cohort}', '{marker}'" for cohort, marker in COHORT_MARKERS.items()
    )
    recognised = _detect_file_roles(files).drop("content")
    metadata_sql = ", ".join(
        column for column in recognised.columns if column not in DATASET_KEY
    )
    # Spark applies the top-2 limit before the shuffle, so a folder may hold any number of files.
    rank = f"row_number() OVER (PARTITION BY {', '.join(DATASET_KEY)} ORDER BY file_name, file_path)"
    candidate_aggs = {
        "train_file": f"min(file) FILTER (WHERE cohort = '{TRAIN}')",
        "test_file": f"min(file) FILTER (WHERE cohort = '{TEST}')",
        "runner_up": f"min(file) FILTER (WHERE cohort = '{TEST}' AND rank = 2)",
    }
    test_file = "if(test_file.file_path = train_file.file_path, runner_up, test_file)"
    selected_files_sql = (
        f"explode(map('{TRAIN}', train_file, '{TEST}', {test_file})) AS (cohort, file)"
    )
    return (
        recognised.selectExpr("*", f"explode(map({markers_sql})) AS (cohort, mark)")
        .filter("contains(lower(file_name), mark)")
        .selectExpr(*DATASET_KEY, f"struct({metadata_sql}) AS file", f"{rank} AS rank")
        .filter("rank <= 2")
        .groupBy("folder", "role")
        .agg(*named_columns(candidate_aggs))
        .selectExpr("folder", "role", selected_files_sql)
        .filter("file IS NOT NULL")
        .select(*DATASET_KEY, "file.*")
    )


def materialize_catalog(files: DataFrame) -> DataFrame:
    """Materialize the result of ``catalog_files`` for jobs that read it several times."""
    return materialize(catalog_files(files), "catalog")


def missing_datasets(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per folder and missing required input, with the folder's missing count."""
    present_sql = "collect_list(struct(cohort, role)) FILTER (WHERE role IS NOT NULL)"
    return (
        catalog.select(*DATASET_KEY)
        .unionByName(files.select("folder"), allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            F.expr(f"array_except({_REQUIRED_DATASETS_SQL}, {present_sql}) AS lacking")
        )
        .selectExpr(
            "folder", "inline(lacking)", "bigint(size(lacking)) AS missing_in_folder"
        )
    )


def missing_columns(catalog: DataFrame) -> DataFrame:
    """Return one row per catalogued file and required column missing from its header."""
    return catalog.selectExpr(
        *DATASET_KEY, "explode(missing) AS column_name", "file_name"
    )


def _find_cohort_overrides(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the few files not assigned to their default cohort, with their cohort ('' if none)."""
    default_cohorts = _filter_input_files(files).selectExpr(
        "file_path", f"{_COHORT_FROM_FILE_NAME_SQL} AS marked"
    )
    assigned_cohorts = catalog.select("file_path", "cohort").hint("merge")
    return (
        default_cohorts.join(assigned_cohorts, "file_path", "left")
        .filter("cohort IS DISTINCT FROM marked")
        .selectExpr("file_path", "coalesce(cohort, '') AS cohort")
    )


def _with_cohort(df: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add the ``cohort`` column and drop rows from files that the catalog did not select."""
    cohort = F.expr(f"coalesce(cohort, {_COHORT_FROM_FILE_NAME_SQL})")
    joined = df.join(overrides, "file_path", "left")
    return joined.withColumn("cohort", cohort).filter("cohort != ''")


def _split_records(recognised: DataFrame, large_file_bytes: int | None) -> DataFrame:
    """Explode files into numbered records, repartitioning files above ``large_file_bytes``."""
    metadata_columns = [column for column in recognised.columns if column != "content"]
    blocks = recognised.selectExpr(
        *metadata_columns, "0 AS block_no", "content AS block"
    )
    if large_file_bytes is not None:
        is_large = F.col("bytes") > large_file_bytes
        block_expr = F.posexplode(
            csv_text.split_record_blocks("content", _RECORDS_PER_BLOCK)
        )
        large_file_blocks = recognised.filter(is_large).select(
            *metadata_columns, block_expr.alias("block_no", "block")
        )
        blocks = blocks.filter(~is_large).union(
            large_file_blocks.repartition("file_path", "block_no")
        )
    record_expr = F.posexplode(csv_text.records("block")).alias("place", "record")
    return blocks.select("*", record_expr).selectExpr(
        *metadata_columns,
        f"block_no * {_RECORDS_PER_BLOCK}L + place AS record_no",
        "record",
    )


def parse_records(
    files: DataFrame,
    catalog: DataFrame,
    roles: Sequence[Role] = ROLES,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Parse catalogued files into one row per record, with its ``record_no`` and status (``fate``).

    Record 0 is the ``header``. A record with more fields than the header is ``rejected`` and keeps
    its raw text in ``record``. All others are ``loaded``: ``value_0`` onwards hold the role's
    columns in declared order, and ``null_fields`` counts nulls across all header columns.

    Role detection is repeated and files are split in the scan that reads them, which avoids joining
    file contents to the catalog. Only the cohort overrides (skipped or reassigned files) are joined:
    before splitting if they are small enough to broadcast, otherwise per record afterwards.
    """
    status_sql = """CASE WHEN record_no = 0 THEN 'header'
                   WHEN size(fields) > column_count THEN 'rejected'
                   ELSE 'loaded' END"""
    value_exprs = (
        f"{_field_at_sql(f'get(places, {index})')} AS value_{index}"
        for index in range(_MAX_ROLE_COLUMNS)
    )
    non_null_count = (
        f"size(filter(fields, it -> {csv_text.field_value_sql('it')} IS NOT NULL))"
    )
    fields = csv_text.evaluate_once(csv_text.fields(F.col("record")))
    role_filter = F.col("role").isin([role.name for role in roles])
    has_large_files = not catalog.filter(
        role_filter & (F.col("bytes") > large_file_bytes)
    ).isEmpty()
    split_records = partial(
        _split_records, large_file_bytes=large_file_bytes if has_large_files else None
    )
    recognised = _detect_file_roles(files).filter(role_filter)
    overrides = _find_cohort_overrides(files, catalog)
    if (broadcast_overrides := try_broadcast(overrides, MAX_BROADCAST_PATHS)) is None:
        records = _with_cohort(split_records(recognised), overrides)
    else:
        records = split_records(_with_cohort(recognised, broadcast_overrides))
    return (
        records.withColumn("fields", fields)
        .withColumn("fate", F.expr(status_sql))
        .selectExpr(
            *DATASET_KEY,
            "file_name",
            "record_no",
            "fate",
            "if(fate = 'rejected', record, NULL) AS record",
            f"{_field_at_sql('user_place')} AS user_id",
            f"column_count - {non_null_count} AS null_fields",
            *value_exprs,
        )
    )


def build_role_table(records: DataFrame, role: Role) -> DataFrame:
    """Return a role's loaded records in its declared schema, with folder, cohort and position."""
    columns = (f"value_{index} AS {name}" for index, name in enumerate(role.columns))
    loaded = records.filter(f"role = '{role.name}' AND fate = 'loaded'")
    return role.typed(loaded.selectExpr(*DELIVERY_SCOPE, "record_no", *columns))


def load_role(files: DataFrame, role: Role) -> DataFrame:
    """Build one role's table directly from the files, without parsing files of other roles."""
    return build_role_table(
        parse_records(files, materialize_catalog(files), [role]), role
    )


def build_source_tables(records: DataFrame) -> SourceTables:
    """Build source tables from the loaded records, scoped so that each folder is independent."""
    return SourceTables.by_role(
        lambda role: build_role_table(records, role).withColumnRenamed(
            "record_no", "row_seq"
        ),
        DELIVERY_SCOPE,
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw text, file and position of records that have too many fields."""
    return records.filter("fate = 'rejected'").select(
        *DATASET_KEY, "file_name", "record_no", "record"
    )


def compute_load_stats(records: DataFrame) -> DataFrame:
    """Count each file's loaded and rejected records, and the nulls and distinct users loaded."""
    aggregations = {
        "loaded_rows": "count_if(fate = 'loaded')",
        "rejected_rows": "count_if(fate = 'rejected')",
        "null_fields": "sum(if(fate = 'loaded', null_fields, 0))",
        "users": "count(DISTINCT if(fate = 'loaded', user_id, NULL))",
    }
    return records.groupBy(*DATASET_KEY).agg(*named_columns(aggregations))
