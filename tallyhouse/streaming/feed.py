"""The file source and exactly-once commit logic shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.errors import PublishConflictError
from tallyhouse.sources.store import Transaction, Store


@dataclass(frozen=True)
class FileStreamSource:
    """An input directory and the trigger settings used to consume its files.

    With an ``interval`` such as "1 minute" the job keeps running. Without one it processes the
    available files and stops, and can be resumed later.

    A batch contains all pending files, or the oldest up to ``batch_bytes``. If row order matters,
    set that limit only if each file's rows come after those of the older files.
    """

    folder: str
    file_format: str = "parquet"
    interval: str | None = None
    batch_bytes: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the input directory as a streaming DataFrame with the given schema."""
        reader = spark.readStream.format(self.file_format).schema(schema)
        if self.batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        return reader.load(self.folder)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        store: Store,
        apply_batch: Callable[[Transaction, DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the job ``name``, applying each batch to ``store`` exactly once.

        Spark replays a batch if the job stops before checkpointing it. The batch ID is committed
        atomically with the batch's output, so that replays can be detected and skipped.
        """
        last_batch_key = f"{name}_last_batch"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = store.latest().notes.get(last_batch_key, -1)
            if batch_id < last_batch_id:
                raise PublishConflictError(
                    f"the checkpoint of {name} is older than {store.root}"
                )
            if batch_id == last_batch_id:
                # Upstream stateful operators must still process the replayed batch.
                batch_df.write.format("noop").mode("append").save()
                return
            with store.publish() as txn:
                apply_batch(txn, batch_df)
                txn.notes[last_batch_key] = batch_id

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the input directory, for example to backfill from a stored table."""
        df.write.save(self.folder, self.file_format, "append")
