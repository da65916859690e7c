"""Helpers for running streaming queries with exactly-once writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.skew import will_be_broadcast
from playmart.storage.tables import (
    get_partition_values,
    read_partitions,
    read_table,
    overwrite_partitions,
)


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    poll_seconds: int | None = None,
) -> None:
    """Pass each micro-batch and its id to `process_batch`. The last batch may be replayed after a restart."""
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _filter_new_rows(
    df: DataFrame, existing_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return rows whose key is not in `existing_df`. Small batches are broadcast to avoid shuffling existing rows."""
    batch_keys = df.select(*key_columns)
    existing_keys = existing_df.select(*key_columns)
    if will_be_broadcast(batch_keys):
        existing_keys = existing_keys.join(batch_keys, key_columns, "left_semi")
    return df.join(existing_keys, key_columns, "left_anti")


def quarantine(
    rejected_df: DataFrame, path: str, key_column: str, batch_id: int
) -> None:
    """Write rejected rows to the batch's own partition, skipping keys quarantined by an earlier batch."""
    batch_df = rejected_df.distinct().withColumn("batch_id", F.lit(batch_id))
    existing_df = read_table(rejected_df.sparkSession, path, batch_df.schema).where(
        F.col("batch_id") < batch_id
    )
    overwrite_partitions(
        _filter_new_rows(batch_df, existing_df, [key_column]),
        path,
        "batch_id",
        rebalance=False,
    )


class PartitionedEventLog:
    """An event log partitioned by `stat_date`, then by `batch_id`.

    A duplicate has the same date as its original, so deduplication reads only that date's keys, however
    late it arrives. A replayed batch checks only earlier batches and overwrites its own partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key_columns: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = f"{schema}, stat_date date, batch_id bigint"
        self._identity = list(key_columns)

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return read_table(self.spark, self.path, self._schema).drop("batch_id")

    def unseen(self, df: DataFrame, dates: list, batch_id: int) -> DataFrame:
        """Return the rows not written by an earlier batch. `dates` must cover every row in `df`."""
        return _filter_new_rows(
            df, self._days(dates).where(F.col("batch_id") < batch_id), self._identity
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows to the given batch's partitions."""
        overwrite_partitions(
            df.withColumn("batch_id", F.lit(batch_id)),
            self.path,
            "stat_date",
            "batch_id",
        )

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch, then write and return its new rows. A replay returns the same rows."""
        dates = get_partition_values(df, "stat_date")
        self.store(self.unseen(df.distinct(), dates, batch_id), batch_id)
        return self._days(dates).where(F.col("batch_id") == batch_id).drop("batch_id")

    def _days(self, dates: list) -> DataFrame:
        return read_partitions(self.spark, self.path, self._schema, "stat_date", dates)
