"""Start streaming queries, read landing folders as streams, and replay historical tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from acerto import filesystem
from acerto.concurrency import run_concurrently
from acerto.errors import HistoryChangedError
from acerto.operators.frames import union_by_name
from acerto.sinks.keyed_table import KeyedTable
from acerto.sinks.versions import VersionedFolder
from acerto.workspace import checkpoint_eagerly

REPLAY_BATCHES = 3


def read_landing(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read Parquet files in the folder and its subfolders as a streaming DataFrame."""
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


def start_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[int, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each batch ID and its new or updated rows.

    The last micro-batch is reprocessed after a failure, so `process_batch` must be idempotent. With
    an `interval` such as `5 minutes`, the query runs until stopped. Without one, it processes the
    available data and terminates, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_id, batch_df))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def upsert_batch(table: KeyedTable, batch: int, changed: DataFrame) -> None:
    """Idempotently upsert a stateful stream's changed rows into a table."""
    if batch in table.applied_batches():
        # Already applied, but the batch must still be evaluated for the state store to advance.
        changed.count()
    else:
        table.merge(batch, changed)


def replay(
    tables: Mapping[str, DataFrame],
    folder: str,
    start_query: Callable[..., StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
    arrival: str = "received_at",
) -> None:
    """Backfill a stream from historical tables in arrival order.

    The history is split into batches covering equal time ranges. Each batch is moved into the
    landing folders in turn, and the query restarts from its checkpoint to process it. Rerunning an
    interrupted replay resumes at the next batch and also picks up rows added since the last run.

    Args:
        tables: Historical data for each input, keyed by its folder name in `<folder>/landing`.
        folder: The stream's working folder.
        start_query: Starts the query, given one streaming DataFrame per table and then the folder.
        num_batches: The number of batches to split the history into.
        arrival: The name of the arrival timestamp column.

    Raises:
        HistoryChangedError: If previously replayed rows are missing from their source table.
    """
    spark = next(iter(tables.values())).sparkSession
    history = VersionedFolder(spark, f"{folder}/history")
    landing_dir = f"{folder}/landing"
    for name in tables:
        filesystem.make_folder(spark, f"{landing_dir}/{name}")
    streams = [
        read_landing(spark, f"{landing_dir}/{name}", tables[name].schema)
        for name in tables
    ]

    def replay_pending_batches() -> None:
        staging_dir = history.current()
        pending = {
            name: filesystem.list_folder_names(spark, f"{staging_dir}/{name}")
            for name in tables
        }
        # Run the query even if nothing is pending, in case it was interrupted mid-batch.
        for batch_dir in sorted(set().union(*pending.values())) or [None]:
            for name in (name for name in tables if batch_dir in pending[name]):
                target = f"{landing_dir}/{name}/{max(history.published())}/{batch_dir}"
                filesystem.move(spark, f"{staging_dir}/{name}/{batch_dir}", target)
            start_query(*streams, folder).awaitTermination()

    new_data = tables
    if history.published():
        replay_pending_batches()
        new_data = {
            name: _find_undelivered_rows(df, f"{landing_dir}/{name}")
            for name, df in tables.items()
        }
    with history.publishing() as path:
        _write_replay_batches(new_data, path, num_batches, arrival)
    replay_pending_batches()


def _find_undelivered_rows(table: DataFrame, landing_dir: str) -> DataFrame:
    """Return the table's rows that are not yet in its landing folder, preserving duplicates."""
    reader = table.sparkSession.read.schema(table.schema)
    delivered_df = reader.parquet(
        filesystem.without_wildcards(landing_dir), recursiveFileLookup=True
    )
    if not delivered_df.exceptAll(table).isEmpty():
        raise HistoryChangedError(
            f"rows in {landing_dir} have left their table; use a new folder"
        )
    return checkpoint_eagerly(table.exceptAll(delivered_df))


def _write_replay_batches(
    tables: Mapping[str, DataFrame], path: str, num_batches: int, arrival: str
) -> None:
    day = F.unix_date(F.col(arrival).cast("date"))
    days_df = union_by_name(table.select(day.alias("day")) for table in tables.values())
    min_day, max_day = (
        bound or 0 for bound in days_df.agg(F.min("day"), F.max("day")).first()
    )
    batch_id = F.format_string(
        "%06d", F.floor((day - min_day) * num_batches / (max_day - min_day + 1))
    )

    def write_table(name: str) -> None:
        df = tables[name].withColumn("delivery", batch_id)
        df.write.partitionBy("delivery").parquet(f"{path}/{name}")

    run_concurrently(
        days_df.sparkSession, [partial(write_table, name) for name in tables]
    )
