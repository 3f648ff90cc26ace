"""Helper for starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch. It must be idempotent per batch ID.

    With a trigger ``interval`` such as "10 seconds" the query keeps running; otherwise it stops
    after processing the available data. The checkpoint is stored in ``output_dir`` so that batch
    IDs stay in sync with the output written under them.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger)
        .start()
    )
