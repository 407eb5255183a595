"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.sql import quote
from foldwise.workers import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to workers and lower the Arrow batch size unless it is already configured.

    Spark's default suits narrow rows. With text columns, each task would hold several copies of a
    64 MB batch off-heap.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, str(BATCH_BYTES))


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quote(name))


def encode_utf8(text: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(text).cast("string"), F.lit("")).cast("binary")


def word_count(text: str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(column(text), F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def row_key(id_column: str, text: str) -> Column:
    """Build an (id, text hash) join key that distinguishes documents with null or duplicate ids."""
    # Keep the digest nullable to match a written table's schema; a cast would cause a shuffle.
    digest = F.when(column(text).isNotNull(), F.xxhash64(column(text)))
    return F.struct(column(id_column).alias("id"), digest.alias("digest"))


def uniform(seed: int, *keys: Column) -> Column:
    """Hash the seed and keys to a uniform value in (0, 1), deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / 2.0**52


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def unpack_struct(df: DataFrame, struct_col: str, *extra_cols: str) -> DataFrame:
    """Select the fields of ``struct_col``, then ``extra_cols``, which replace same-named fields.

    Operators pack the caller's columns into a struct to avoid collisions with internal columns.
    """
    fields = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col(struct_col)[name].alias(name) for name in fields), *extra_cols
    )


def group_by_partition_id(
    df: DataFrame, name: str, partition_id: Column, n_partitions: int
) -> GroupedData:
    """Group rows by a partition id below ``n_partitions``, with one group per partition.

    Hash partitioning would assign several groups to some tasks.
    """
    return (
        df.withColumn(name, partition_id)
        .repartitionById(n_partitions, name)
        .groupBy(name)
    )
