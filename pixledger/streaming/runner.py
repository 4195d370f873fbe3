"""Set up and run streaming writers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pixledger.session import passing_work
from pixledger.sources.tables import BatchId


def foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, BatchId], None],
    checkpoint_path: str,
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch's new or updated rows and its ``BatchId``.

    After a restart, the last batch may be replayed with the same ``BatchId``. It includes the query id from the
    checkpoint, so it is unique across streams. A batch's temporary directories are removed when it finishes.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with passing_work(batch_df.sparkSession):
            handler(batch_df, BatchId(query_id or checkpoint_path, batch_number))

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )


def to_parquet(stream: DataFrame, path: str, checkpoint_path: str) -> DataStreamWriter:
    """Return a writer that appends every row exactly once to a Parquet directory."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_path
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the writers concurrently until they have processed all currently available input."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
