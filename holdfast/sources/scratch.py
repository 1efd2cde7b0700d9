"""Materialize intermediate results in the cluster's shared checkpoint folder."""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import HadoopFiles


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name a shared one,
    because files on one machine are of no use to the others.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_folder = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary folder that is deleted when the application exits."""
    return HadoopFiles(spark).create_temporary_folder(
        get_checkpoint_folder(spark), purpose
    )


def materialize(
    rows: DataFrame, purpose: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write a DataFrame to a shared temporary Parquet table and read it back.

    Downstream steps get truncated lineage, column pruning and accurate size statistics, and the
    data survives executor loss.
    """
    spark = rows.sparkSession
    path = f"{new_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions and row order, until the application exits."""
    get_checkpoint_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    HadoopFiles(rows.sparkSession).remove_at_exit(checkpoint_path)
    return checkpointed_df
