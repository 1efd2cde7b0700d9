"""Queries that validate and ingest CSV files from drop folders."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import ingest
from holdfast.sources import deliveries, roles
from holdfast.sources.deliveries import read_delivered_files
from holdfast.sources.scratch import new_scratch_folder
from holdfast.sources.settings import Settings


def dataset_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the file matched to each dataset role and cohort in each drop folder."""
    catalog = deliveries.catalog_files(read_delivered_files(spark, folder))
    return catalog.select(*deliveries.DATASET_KEY, "file_name", "column_count")


def missing_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """List the required datasets missing from each drop folder."""
    files = read_delivered_files(spark, folder)
    return deliveries.missing_datasets(files, deliveries.catalog_files(files))


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the required columns missing from each recognised file."""
    return deliveries.missing_columns(
        deliveries.catalog_files(read_delivered_files(spark, folder))
    )


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load all recognised files into one table per role and return per-file record counts."""
    output_folder = new_scratch_folder(spark, "deliveries")
    return ingest.load_deliveries(read_delivered_files(spark, folder), output_folder)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return records with too many fields, including file and position, for the sender to fix."""
    files = read_delivered_files(spark, folder)
    records = deliveries.parse_records(files, deliveries.materialize_catalog(files))
    return deliveries.rejected_records(records)


def load_usage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load delivered usage records as the eight string columns needed to build features."""
    files = read_delivered_files(spark, folder)
    return deliveries.load_role(files, roles.GENERATIONS).drop("record_no")


def load_payment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load delivered payment attempts, normalising all file layouts to one typed schema."""
    return deliveries.load_role(read_delivered_files(spark, folder), roles.ATTEMPTS)


def delivery_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table independently for each complete drop folder."""
    return ingest.build_features_from_deliveries(
        read_delivered_files(spark, folder),
        Settings(spark, folder).tiers,
        new_scratch_folder(spark, "deliveries"),
    )
