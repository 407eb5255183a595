"""Helpers for reading and deduplicating Parquet streams and starting streaming queries."""

import functools
import re
import threading
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from foldwise.frames import require_columns
from foldwise.runtime import run_in_parallel, local_table
from foldwise.sources.storage import has_data_files, is_file
from foldwise.streaming.batch_table import BatchTable

BATCH_BYTES_PER_CORE = 512 * 2**20

_STATE_STORE = "spark.sql.streaming.stateStore"
# State grows with the stream, so use RocksDB to keep it on executor disks instead of the heap.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` with a declared schema, in batches of bounded size.

    The default batch size is a few input splits per core. The Parquet reader treats a missing
    column as all NULL, so existing files are first checked for the declared columns.
    """
    declared_schema = StructType.fromDDL(schema)
    if has_data_files(spark, path):
        require_columns(spark.read.parquet(path), declared_schema.names, "declared")
    if is_file(spark, path):
        # The file source requires a directory or a glob, so convert the file path to a glob.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # The default maxFileAge would skip late files whose modification time is over a week behind.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(declared_schema).parquet(path)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, emitted in the batch where the key first arrives.

    Duplicates can arrive arbitrarily late, so there is no watermark and every key (but no other
    column) stays in state. A burst of duplicates would all be shuffled to a single task, so each
    Arrow batch is deduplicated before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(key_codes, return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def start_table_updates(
    stream_df: DataFrame,
    transforms: Mapping[BatchTable, Callable[[DataFrame], DataFrame]],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """:func:`start` a query that updates each table by applying its transform to every batch."""
    for table, transform in transforms.items():
        table.create(
            transform(local_table(stream_df.sparkSession, [], stream_df.schema))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = [
            functools.partial(t.update, transforms[t](batch_df), batch_id)
            for t in transforms
        ]
        run_in_parallel(batch_df.sparkSession, updates)

    return start(stream_df, process_batch, folder, interval)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch.

    The query triggers every ``interval``. Without one, it processes the available data and stops.
    """
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # A query copies the session config on start, so these settings can be reverted afterwards.
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
