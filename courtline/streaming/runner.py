"""Helpers for writing a stream to the warehouse in micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtline.days import ALL_DAYS, DayRange
from courtline.operators.joins import having_keys
from courtline.operators.ranking import latest_per_key
from courtline.plans.league import League
from courtline.runtime.scratch import cached
from courtline.sources.inputs import stream_table
from courtline.sources.table import Table
from courtline.sources.warehouse import Warehouse

RESIZE_CACHED_CONF_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default the job processes all available files, in batches sized to the cluster, and then
    exits. With an ``interval`` such as ``"30 seconds"`` it keeps running until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, league: League, table_name: str) -> DataFrame:
        return stream_table(
            league.spark, league.data_dir, table_name, self.files_per_batch
        )

    def run(
        self,
        stream: DataFrame,
        store: Warehouse,
        stream_name: str,
        process_batch: Callable[[DataFrame], None],
    ) -> None:
        """Call ``process_batch`` on each micro-batch, resuming from the checkpoint for ``stream_name``."""

        def process_cached_batch(batch: DataFrame, _batch_id: int) -> None:
            # The batch has its own session, where small cached results need only a few partitions.
            batch.sparkSession.conf.set(RESIZE_CACHED_CONF_KEY, True)
            with cached(batch):
                process_batch(batch)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.foreachBatch(process_cached_batch)
            .option("checkpointLocation", store.checkpoint_path(stream_name))
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


CATCH_UP_TRIGGER = TriggerConfig()


def filter_newer_than_stored(
    table: Table, batch: DataFrame, order_by: Sequence[str], days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the batch's latest row per table key, if the key is new or the stored row is older."""
    sort_key = f"struct({', '.join(order_by)})"
    existing_df = having_keys(table.read(days, near=batch), batch, table.keys)
    return (
        latest_per_key(batch, table.keys, order_by)
        .join(
            existing_df.selectExpr(*table.keys, f"{sort_key} AS _stored"),
            list(table.keys),
            "left",
        )
        .filter(f"_stored IS NULL OR {sort_key} > _stored")
        .select(batch.columns)
    )
