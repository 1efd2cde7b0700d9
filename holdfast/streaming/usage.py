"""Streaming jobs over the usage log: per-user features and daily traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.parsing import parse_timestamp
from holdfast.functions.totals import named_columns
from holdfast.operators import usage
from holdfast.schema import user_join_key, user_key
from holdfast.session import run_concurrently
from holdfast.sources.batch_table import BatchTable, latest_per_key
from holdfast.sources.roles import GENERATIONS
from holdfast.streaming.job import StreamJob


def aggregate_running_usage(generations: DataFrame) -> DataFrame:
    """Compute per-user usage columns and ``first_gen_at`` in a single streaming aggregation.

    Per-user state consists of a fixed set of totals and the distinct model names used.
    """
    return (
        usage.clean_usage(generations.filter("user_id IS NOT NULL"))
        .groupBy(*user_join_key())
        .agg(
            *usage.USAGE_TOTALS.of_rows(),
            F.expr("size(collect_set(generation_type)) AS unique_models"),
        )
        .select(*user_key(), *named_columns(usage.USAGE_COLUMNS), "first_gen_at")
    )


class UsageFeatureStream(StreamJob):
    """Maintains per-user usage features by upserting the users updated in each micro-batch."""

    inputs = (GENERATIONS,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, latest_per_key(*user_join_key()))

    def changes(self, generations: DataFrame) -> DataFrame:
        return aggregate_running_usage(generations)


def _merge_daily_traffic(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cohort", "event_day", "model").agg(
        *usage.TRAFFIC_TOTALS.merged()
    )


class DailyUsageStream(StreamJob):
    """Maintains request, outcome and credit totals per cohort, event day and model.

    Each micro-batch appends partial aggregates, so late events update their day's totals without
    streaming state. Rows with a missing or invalid timestamp are written unchanged to ``untimed``.
    """

    inputs = (GENERATIONS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, _merge_daily_traffic)
        self.untimed = BatchTable(spark, f"{folder}/untimed")

    def changes(self, generations: DataFrame) -> DataFrame:
        return generations

    def store(self, batch_id: int, changes: DataFrame) -> None:
        write_tasks = [
            lambda: self.untimed.append(
                batch_id, changes.filter(parse_timestamp("created_at").isNull())
            ),
            lambda: self.table.append(
                batch_id, usage.aggregate_daily_traffic(usage.clean_usage(changes))
            ),
        ]
        run_concurrently(self.spark, write_tasks)
