"""Shared streaming infrastructure: explicit-schema sources, checkpoints and exactly-once sinks."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.sources.batch_table import BatchTable, MergeFn
from holdfast.sources.roles import Role

Trigger = Mapping[str, object]

# Process all available data and stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def read_stream(
    spark: SparkSession, folder: str, role: Role, **options: object
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the role's schema."""
    reader = spark.readStream.schema(role.table_schema)
    return reader.options(recursiveFileLookup=True, **options).parquet(folder)


def consume_and_append(table: BatchTable, batch_id: int, batch_df: DataFrame) -> None:
    """Append a micro-batch to a table, or write it to the noop sink if it is already committed.

    A replayed batch must still be computed to advance the state of a streaming aggregation.
    """
    if table.has(batch_id):
        batch_df.write.format("noop").mode("append").save()
    else:
        table.append(batch_id, batch_df)


class StreamJob(ABC):
    """Base class for streaming jobs that incrementally update a stored table.

    The job's folder holds the stream's checkpoint and the table. On restart, Spark replays the
    unfinished batch with the same ID, and the table commits each ID only once, so restarting from
    that folder neither loses nor duplicates rows. No job sets a watermark, so late data is never
    dropped.

    Attributes:
        inputs: The roles of the streams that ``start`` takes, in order.
        output_mode: ``update`` if ``changes`` is a stateful aggregation.
    """

    inputs: tuple[Role, ...]
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, merge_fn: MergeFn | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.table = BatchTable(spark, f"{folder}/table", merge_fn)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's input streams."""

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write one micro-batch to the job's tables. Called again if the batch is replayed."""
        consume_and_append(self.table, batch_id, batch_df)

    def read(self) -> DataFrame:
        """Read the job's result as of the last committed batch."""
        return self.table.read()

    def start(
        self, *streams: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        return (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(lambda batch_df, batch_id: self.store(batch_id, batch_df))
            .trigger(**trigger)
            .start()
        )
