"""Read feeds as streams and run streaming queries that write to a published folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderflow.schema import SCHEMAS
from orderflow.session import scratch_folder, scratch_scope
from orderflow.sources.files import Folder
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import Tables, load_published


@dataclass(frozen=True)
class StreamOptions:
    """Input location, trigger interval and batch size limits for a streaming job.

    `inbox` is the plain folder where feed files arrive, by default the job's source. Without
    `every_seconds`, the job processes all available data and returns; with it, the job polls at
    that interval until its query is stopped. Batch size is limited by `files_per_batch` if set,
    otherwise by `bytes_per_batch`.
    """

    inbox: str | None = None
    every_seconds: int | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 * 2**30

    def read(self, spark: SparkSession, source: str, name: str) -> DataFrame:
        """Read a feed as a streaming DataFrame with its declared schema."""
        folder = Folder(spark, self.inbox or source)
        if not folder.has(f"{name}.parquet"):
            raise FileNotFoundError(f"no {name} in {folder.uri}")
        if self.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.files_per_batch}
        else:
            rate_limit = {"maxBytesPerTrigger": self.bytes_per_batch}
        # By default Spark skips files that are a week older than the newest it has seen.
        reader = spark.readStream.schema(SCHEMAS[name]).options(
            maxFileAge="36500d", **rate_limit
        )
        # A brace glob lets the path match either a single file or a directory.
        return reader.parquet(f"{folder.uri}/{{{name}.parquet}}")


AVAILABLE_NOW = StreamOptions()


def run_stream(
    stream: DataFrame,
    output: str | None,
    intake: StreamOptions,
    initialize: Callable[[StagedVersion], None],
    process_batch: Callable[[StagedVersion, DataFrame], None],
) -> Tables:
    """Run the stream, publishing one version of `output` per micro-batch, and return the latest.

    `initialize` builds the first version when the folder is new. Spark may replay a batch after a
    restart, so `process_batch` must be idempotent, ignoring changes already applied to the draft.
    Intermediate data that it materializes is cleaned up after each batch.
    """
    spark = stream.sparkSession
    output = output or scratch_folder(spark, "stream")
    initial_draft = StagedVersion(spark, output)
    if initial_draft.version == 1:
        initialize(initial_draft)
        initial_draft.state["stream_columns"] = stream.columns
        initial_draft.publish()
    elif initial_draft.state.get("stream_columns") != stream.columns:
        raise ValueError(
            f"{output} holds another job's output; a stream needs a folder of its own"
        )

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        draft = StagedVersion(batch.sparkSession, output)
        with scratch_scope():
            process_batch(draft, batch)
        draft.publish()

    writer = stream.writeStream.foreachBatch(on_batch)
    writer = writer.option(
        "checkpointLocation", f"{initial_draft.folder.uri}/_progress"
    )
    if intake.every_seconds:
        writer = writer.trigger(processingTime=f"{intake.every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()
    return load_published(spark, output)
