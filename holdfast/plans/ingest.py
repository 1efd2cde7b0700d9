"""Jobs that ingest raw CSV from an export folder or drop folders into tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.features import feature_table
from holdfast.session import run_concurrently
from holdfast.sources import deliveries
from holdfast.sources.csv_exports import Dialect, read_exports
from holdfast.sources.outputs import Outputs
from holdfast.sources.roles import ROLES
from holdfast.sources.scratch import materialize
from holdfast.sources.settings import Tiers
from holdfast.sources.small import try_broadcast

log = logging.getLogger(__name__)


def build_features_from_exports(
    spark: SparkSession,
    input_folder: str,
    tiers: Tiers,
    output_folder: str,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Write ``features`` and ``rejected_records`` for a folder of train and test exports.

    Nothing is written if a role or a column is missing.
    """
    outputs = Outputs(output_folder)
    tables = read_exports(spark, input_folder, dialect=dialect, outputs=outputs)
    return outputs.parquet("features", feature_table(tables, tiers))


def _materialize_by_role(records: DataFrame) -> DataFrame:
    """Materialize records partitioned by role, to avoid reparsing and allow partition pruning."""
    return materialize(records, "records", partition_by=("role",))


def load_deliveries(files: DataFrame, output_folder: str) -> DataFrame:
    """Write one table per role, the ``rejected`` records and per-file load statistics (``account``).

    Returns the statistics, which count every record of a recognised file as loaded or rejected.
    """
    outputs = Outputs(output_folder)
    records = _materialize_by_role(
        deliveries.parse_records(files, deliveries.materialize_catalog(files))
    )
    tables = {
        "account": deliveries.compute_load_stats(records),
        "rejected": deliveries.rejected_records(records),
        **{role.table: deliveries.build_role_table(records, role) for role in ROLES},
    }
    write_tasks = (partial(outputs.parquet, name, df) for name, df in tables.items())
    return run_concurrently(files.sparkSession, write_tasks)[0]


def build_features_from_deliveries(
    files: DataFrame, tiers: Tiers, output_folder: str
) -> DataFrame:
    """Build and write ``features`` for all complete folders in a single job.

    Incomplete folders are recorded in ``skipped``, with one row per missing dataset (null
    ``column_name``) and one per missing column.
    """
    outputs = Outputs(output_folder)
    catalog = deliveries.materialize_catalog(files)
    missing_datasets = deliveries.missing_datasets(files, catalog).drop(
        "missing_in_folder"
    )
    missing_inputs = deliveries.missing_columns(catalog).unionByName(
        missing_datasets, allowMissingColumns=True
    )
    skipped = outputs.parquet("skipped", missing_inputs).select("folder").distinct()
    log.info(
        "skipped %d incomplete folders; see %s",
        skipped.count(),
        outputs.path("skipped"),
    )

    # If the skipped list is too large to broadcast, anti-join last to shuffle users instead of files.
    broadcast_skipped = try_broadcast(skipped, deliveries.MAX_BROADCAST_PATHS)
    if broadcast_skipped is not None:
        files = files.join(broadcast_skipped, "folder", "left_anti")
    records = deliveries.parse_records(files, catalog)
    pruned_records = records.drop("file_name", "record", "user_id", "null_fields")
    features = feature_table(
        deliveries.build_source_tables(_materialize_by_role(pruned_records)), tiers
    )
    if broadcast_skipped is None:
        features = materialize(features, "features").join(
            skipped, "folder", "left_anti"
        )
    return outputs.parquet("features", features)
