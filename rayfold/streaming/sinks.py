"""Helpers for starting streaming queries, managing keyed state and writing micro-batches idempotently."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rayfold.operators.ordered import latest_per_key
from rayfold.operators.sums import cached
from rayfold.runtime import ship_package, create_local_df
from rayfold.sources.versions import Versions


def start(
    writer: DataStreamWriter, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `output`.

    `every` is the trigger interval, e.g. "1 minute". If omitted, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def foreach_updated_keys(
    df: DataFrame, keys: Sequence[str], batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call `batch_fn` with the full history of the keys updated by each micro-batch; `is_new` marks the new rows.

    Rows are kept by key in Spark's state store, so the application holds no state and a trigger's cost depends only
    on the updated keys, regardless of arrival order. Rows within a micro-batch are deduplicated before the shuffle.
    """
    # In a streaming query, current_timestamp() is the micro-batch timestamp and is unchanged on replay.
    batch_timestamp = current_timestamp()
    entries = collect_set(
        struct(*(name for name in df.columns if name not in keys), "arrived_at")
    )
    grouped_df = (
        df.withColumn("arrived_at", batch_timestamp)
        .groupBy(*keys)
        .agg(entries.alias("entries"))
    )
    history_df = grouped_df.select(*keys, inline("entries"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_fn(batch_df, batch_id)

    # A streaming query clones the session, so ship the package before the query starts.
    ship_package(df.sparkSession)
    flagged_df = history_df.select(
        *df.columns, (col("arrived_at") == batch_timestamp).alias("is_new")
    )
    return flagged_df.writeStream.outputMode("update").foreachBatch(process_batch)


class SummaryTable:
    """A small table of current metrics. Each micro-batch publishes a full snapshot, so no merge is needed on read."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._versions = Versions(spark, path, for_stream=True)
        self._columns = schema
        self._keys = keys

    def read(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame before the first micro-batch."""
        if version_dir := self._versions.latest():
            return self._spark.read.schema(self._columns).parquet(version_dir)
        return create_local_df(self._spark, [], self._columns)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's rows by key. Replaying a committed micro-batch leaves the table unchanged."""
        if batch_id in self._versions.folders:
            # A replayed micro-batch must still be evaluated so that its stateful operators commit their state.
            df.write.format("noop").mode("append").save()
            return
        if self._versions.folders:
            updates_df = df.withColumn("_is_new", lit(True))
            existing_df = self.read().withColumn("_is_new", lit(False))
            df = latest_per_key(
                updates_df.unionByName(existing_df), self._keys, "_is_new"
            ).drop("_is_new")
        with self._versions.publish(batch_id) as version_dir:
            df.write.parquet(version_dir)
