"""Runtime helpers for intermediate storage, small driver-side results and concurrent actions."""

import atexit
import functools
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_ACTIONS = 8
BALANCING_SPLITS_PER_CORE = 3

T = TypeVar("T")


@functools.cache
def _local_scratch_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="foldwise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_scratch_folder()


def unique_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/foldwise/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write ``frame`` to Parquet in the shared directory and read it back to avoid recomputation."""
    spark = frame.sparkSession
    path = unique_shared_path(spark, prefix)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_bucketed(frame: DataFrame, key: str, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so joins on it do not shuffle this table."""
    spark = frame.sparkSession
    table_name = f"foldwise_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = frame.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    writer.saveAsTable(
        table_name, format="parquet", path=unique_shared_path(spark, prefix)
    )
    return spark.table(table_name)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate the lineage of ``frame`` with a reliable checkpoint in the shared directory."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input evenly across cores. ``keys`` should be unique to avoid skew.

    Large inputs with several partitions per core are already balanced and are not shuffled.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() >= BALANCING_SPLITS_PER_CORE * n_cores:
        return frame
    return frame.repartition(n_cores, *keys)


def collect_via_arrow(frame: DataFrame) -> list[tuple]:
    """Collect a bounded-size result to the driver via Arrow, which is fast for thousands of rows."""
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small local DataFrame, e.g. of coefficients, that needs no Spark job to read."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and scheduler pool.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_once(action: Callable[[], T]) -> Callable[[], T]:
    """Return a lazy, thread-safe wrapper that caches the result or ``ValueError`` of ``action``."""
    lock, future = threading.Lock(), Future()

    def wrapper() -> T:
        with lock:
            if not future.done():
                try:
                    future.set_result(action())
                except ValueError as error:
                    future.set_exception(error)
        return future.result()

    return wrapper
