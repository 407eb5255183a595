"""Uniformly shuffle rows into shards of exact sizes (Gustedt 2003) using the DataFrame API.

In a uniform permutation, the row counts sent from each sender partition to each receiver partition
follow a multivariate hypergeometric distribution. This communication matrix is sampled first, using
only the partition sizes. Each sender then permutes its rows and splits them according to its row of
the matrix, and each receiver permutes the rows it receives. A large shard has several receivers,
each covering a range of its slots, so the number of shards does not limit parallelism.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.rows import column, unpack_struct
from foldwise.runtime import materialize, unique_shared_path
from foldwise.sources.storage import write_text

MIN_PARTITION_ROWS = 1024
MAX_PARTITIONS = 2048
MAX_MATRIX_CELLS = 1 << 24
MAX_IMBALANCE = 2


def shuffle_into_shards(
    rows: DataFrame, n_shards: int, keys: Sequence[str] = ("doc_id",), seed: int = 42
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based index in its shard.

    Shard sizes differ by at most one row, with the larger shards first. The order is deterministic
    for the given rows and seed, regardless of input partitioning or task retries. Rows are
    hash-partitioned into senders by ``keys``. If key skew would overload a sender, rows are
    partitioned by position instead and materialized first.

    Null keys, duplicate keys and duplicate rows are shuffled like any others. All other columns,
    including texts of any length, are preserved; existing ``shard`` and ``slot`` columns are
    replaced. Empty input returns no rows.
    """
    if not 1 <= n_shards <= MAX_MATRIX_CELLS:
        raise ValueError(
            f"There must be between 1 and {MAX_MATRIX_CELLS} shards, not {n_shards}"
        )
    n_rows = rows.count()
    max_senders = min(MAX_PARTITIONS, MAX_MATRIX_CELLS // n_shards)
    n_senders = max(1, min(n_rows // MIN_PARTITION_ROWS, max_senders))
    receivers_per_shard = -(-n_senders // n_shards)
    slots_per_receiver = max(1, -(-n_rows // (n_shards * receivers_per_shard)))

    assigned, sender_sizes = _assign_senders(rows, keys, n_senders)
    shard_sizes = (n_rows - np.arange(n_shards) + n_shards - 1) // n_shards
    receiver_sizes = (
        shard_sizes[:, None] - slots_per_receiver * np.arange(receivers_per_shard)
    ).clip(0, slots_per_receiver)
    matrix = sample_communication_matrix(
        sender_sizes, receiver_sizes.ravel(), np.random.default_rng(seed)
    )

    routed = _assign_receivers(_permute_locally(assigned, seed), matrix)
    routed = routed.withColumn("draw", F.xxhash64(F.lit(seed), "sender", "place"))
    local_index = (
        F.row_number().over(Window.partitionBy("receiver").orderBy("draw")) - 1
    )
    first_slot = (F.col("receiver") % receivers_per_shard).cast(
        "long"
    ) * slots_per_receiver
    shard = F.expr(f"int(receiver DIV {receivers_per_shard})")
    sharded = routed.select(
        "row", shard.alias("shard"), (first_slot + local_index).alias("slot")
    )
    return unpack_struct(sharded, "row", "shard", "slot")


def sample_communication_matrix(
    sender_sizes: np.ndarray, receiver_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a uniform permutation's sender-by-receiver counts, given the row and column sums."""
    matrix = np.zeros((len(sender_sizes), len(receiver_sizes)), np.int64)
    capacity = receiver_sizes.copy()
    for row, count in zip(matrix, sender_sizes):
        row[:] = _sample_hypergeometric(capacity, count, rng)
        capacity -= row
    return matrix


def _sample_hypergeometric(
    population: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample without replacement from a population of any size; NumPy's limit is one billion.

    Items are added or removed by independent Bernoulli trials until the sample has ``n_draws``
    items. Every step treats all items symmetrically, so all subsets of that size are equally likely.
    """
    sample = np.zeros_like(population)
    while delta := n_draws - sample.sum():
        pool = population - sample if delta > 0 else sample
        sample = sample + np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return sample


def _assign_senders(
    rows: DataFrame, keys: Sequence[str], n_senders: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each ``row`` with its assigned ``sender``, and the row count per sender."""

    def assign_by_hash(*columns: Column) -> DataFrame:
        sender = F.pmod(F.xxhash64(*columns), F.lit(n_senders))
        return rows.select(F.struct("*").alias("row"), sender.alias("sender"))

    def count_by_sender(df: DataFrame) -> np.ndarray:
        counts = dict(df.groupBy("sender").count().collect())
        return np.array([counts.get(sender, 0) for sender in range(n_senders)])

    assigned = assign_by_hash(*map(column, keys))
    if (
        sender_sizes := count_by_sender(assigned)
    ).max() <= MAX_IMBALANCE * sender_sizes.mean():
        return assigned, sender_sizes
    assigned = materialize(assign_by_hash(F.monotonically_increasing_id()), "senders")
    return assigned, count_by_sender(assigned)


def _permute_locally(df: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, a random position within the sender.

    Duplicate rows are numbered so that they hash differently and are shuffled independently.
    """
    by_sender = Window.partitionBy("sender")
    by_content = by_sender.orderBy("content")
    duplicate_index = F.row_number().over(by_content) - F.rank().over(by_content)
    return (
        df.withColumn("content", F.xxhash64(F.to_json("row")))
        .withColumn("draw", F.xxhash64(F.lit(seed), "content", duplicate_index))
        .withColumn("place", F.row_number().over(by_sender.orderBy("draw")) - 1)
    )


def _assign_receivers(df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Add ``receiver`` by binary search for the row's position in its sender's receiver offsets."""
    routed = df.join(_receiver_offsets(df.sparkSession, matrix), "sender")
    routed = routed.withColumn("receiver", F.lit(0))
    for power in reversed(range((matrix.shape[1] - 1).bit_length())):
        candidate = F.col("receiver") + (1 << power)
        next_receiver = F.when(F.get("cuts", candidate) <= F.col("place"), candidate)
        routed = routed.withColumn("receiver", F.coalesce(next_receiver, "receiver"))
    return routed


def _receiver_offsets(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return, per sender, the offset of the first row sent to each receiver."""
    lines = (
        json.dumps({"sender": sender, "cuts": (counts.cumsum() - counts).tolist()})
        for sender, counts in enumerate(matrix)
    )
    path = f"{unique_shared_path(spark, 'shard-matrix')}/cuts.json"
    write_text(spark, path, "\n".join(lines))
    return spark.read.schema("sender long, cuts array<long>").json(path)
