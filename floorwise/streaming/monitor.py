"""Shared monitor infrastructure: file stream sources, query startup and exactly-once sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from floorwise.session import temporary_setting
from floorwise.sinks.folder import Folder
from floorwise.sinks.keyed_table import KeyedTable
from floorwise.sources.schemas import SCHEMAS
from floorwise.splits import read_with_small_splits


def read_file_stream(
    spark: SparkSession,
    table_name: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the schema of `table_name`."""

    def open_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(SCHEMAS[table_name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder)

    is_value_table = "param_value" in SCHEMAS[table_name].names
    return (
        read_with_small_splits(spark, open_stream)
        if is_value_table
        else open_stream(spark)
    )


class Monitor:
    """A streaming job that stores its checkpoint and result in one folder.

    Restarting with the same folder resumes from the checkpoint. Without a trigger `interval` such
    as '1 minute', it processes all available data and stops, which suits scheduled runs. The number
    of state `partitions` is fixed on the first run and defaults to `spark.sql.shuffle.partitions`.

    Each monitor implements `start`, whose parameters are named after the tables it streams, plus
    `source` if it also needs static tables, and `result`, which reads the stored output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._partitions = partitions

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint_path = (self.folder / "progress").path
        writer = writer.option("checkpointLocation", checkpoint_path).trigger(
            **self._trigger
        )
        # There is no per-query option for this; a query copies the session config when it starts.
        with temporary_setting(
            self.spark, "spark.sql.shuffle.partitions", self._partitions
        ):
            return writer.start()

    def _start_upserting(
        self, aggregated_df: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Upsert the groups updated by each micro-batch. Replaying a batch is idempotent."""
        writer = aggregated_df.writeStream.outputMode("update")
        return self._start(
            writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
        )

    def _start_appending(
        self, df: DataFrame, *partition_columns: str
    ) -> StreamingQuery:
        """Append via Spark's file sink, whose metadata log hides files from uncommitted batches."""
        writer = df.writeStream.format("parquet").partitionBy(*partition_columns)
        return self._start(writer.option("path", (self.folder / "table").path))

    def _appended(self, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet((self.folder / "table").path)
