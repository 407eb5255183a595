"""Lookup joins that handle large lookup tables and skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from foldwise.frames import select
from foldwise.functions.sql import literals, quote

HOT_KEY_SHARE = 0.002
MAX_SALTS = 512
STREAM_SALTS = 16

_SALT = "__salt"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` with ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if its measured size is within the session's broadcast threshold.
    If only the keys of ``df`` fit, they are broadcast to prefilter the lookup table with a semi
    join. Otherwise both sides are shuffled, and hot keys, including NULL, are salted. A stream's
    hot keys cannot be known in advance, so all its keys are spread over a few salt buckets.
    """
    join_keys = list(join_keys)
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, "left")
    if df.isStreaming:
        return _salted_join(df, lookup_df, join_keys, "true", STREAM_SALTS)
    keys_df = select(df, join_keys)
    if _fits_broadcast(keys_df):
        return df.join(
            lookup_df.join(F.broadcast(keys_df), join_keys, "left_semi").hint("merge"),
            join_keys,
            "left",
        )
    hash_sql = f"xxhash64({', '.join(map(quote, join_keys))})"
    hot_keys = (
        df.selectExpr(f"{hash_sql} AS key").freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    if not hot_keys:
        return df.join(lookup_df.hint("merge"), join_keys, "left")
    return _salted_join(
        df, lookup_df, join_keys, f"{hash_sql} IN ({literals(hot_keys)})", MAX_SALTS
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = _broadcast_threshold(df.sparkSession)
    if threshold <= 0:
        return False
    size_exprs = [f"count(*) * {8 * (len(df.columns) + 1)}"]
    size_exprs += [
        f"sum(octet_length({quote(c)}))" for c, dtype in df.dtypes if dtype == "string"
    ]
    nested_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    size_exprs += [f"sum(octet_length(to_json({quote(name)})))" for name in nested_cols]
    return sum(size or 0 for size in df.selectExpr(*size_exprs).first()) <= threshold


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    is_hot_sql: str,
    max_salts: int,
) -> DataFrame:
    n_salts = min(
        max_salts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Salting by partition ID also spreads duplicate rows and is stable across task retries.
    salted_df = df.selectExpr(
        "*", f"IF({is_hot_sql}, spark_partition_id() % {n_salts}, 0) AS {_SALT}"
    )
    salts_sql = f"sequence(0, IF({is_hot_sql}, {n_salts - 1}, 0))"
    replicated_df = lookup_df.selectExpr("*", f"explode({salts_sql}) AS {_SALT}")
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, _SALT], "left"
    ).drop(_SALT)
