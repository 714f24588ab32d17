"""Run streaming queries that write to stored tables through ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapcast.operators.skew import prepare_join_side, prefilter_by_keys
from lapcast.runtime import ROCKSDB_STATE_SETTINGS, session_settings
from lapcast.schemas import SESSION_KEY
from lapcast.sources.table import Table


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``store`` callback that writes each micro-batch's new or updated rows.

    Spark replays the unfinished batch after a restart, so ``store`` must be idempotent.
    Each job needs its own ``checkpoint_dir`` on shared storage, from which it resumes.

    Spark's default state store keeps every aggregation key on the executor heap, so new jobs use RocksDB unless the
    session configures a provider. A resumed job keeps the provider that it started with.
    """

    rows: DataFrame
    store: Callable[[DataFrame], None]

    def start(self, checkpoint_dir: str, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval`` until it is stopped."""
        return self._start(checkpoint_dir, processingTime=interval)

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(checkpoint_dir, availableNow=True).awaitTermination()

    def _start(self, checkpoint_dir: str, **trigger: str | bool) -> StreamingQuery:
        spark = self.rows.sparkSession
        writer = self.rows.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint_dir
        )
        with session_settings(
            spark,
            {
                key: spark.conf.get(key, value)
                for key, value in ROCKSDB_STATE_SETTINGS.items()
            },
        ):
            return (
                writer.foreachBatch(lambda batch_df, _: self.store(batch_df))
                .trigger(**trigger)
                .start()
            )


def read_rows_matching_batch(
    batch_df: DataFrame, time_column: str, *tables: Table
) -> DataFrame:
    """Return the rows of ``tables`` that match a row of ``batch_df`` on the session key and ``time_column``.

    Only the buckets of the batch's sessions are read, and predicate pushdown skips row groups outside its time range.
    Late data can widen that range to the full history, so most non-matching rows are filtered out before the shuffle.
    """
    if not any(table.exists() for table in tables):
        return tables[0].read()
    join_key = [*SESSION_KEY, time_column]
    keys_df = prepare_join_side(
        batch_df.select(
            *(F.col(c).cast(tables[0].schema[c].dataType) for c in join_key)
        ).distinct()
    )
    micros = F.unix_micros(time_column)
    start, end = keys_df.agg(F.min(micros), F.max(micros)).first()
    in_range = F.col(time_column).between(
        *(F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in (start, end))
    )
    stored_df = reduce(
        DataFrame.union,
        [table.read_around(keys_df).select(*table.schema.names) for table in tables],
    )
    return prefilter_by_keys(stored_df.filter(in_range), keys_df, join_key).join(
        keys_df, join_key, "left_semi"
    )
