"""Count keys over a corpus and score texts against count tables too large for a single machine.

Texts are hash-partitioned into chunks of bounded size. Each chunk's distinct keys are joined to the
count table, and the chunk is cogrouped with the matching rows for scoring. The texts are shuffled
once, a hot key adds only one row per chunk, and nothing is broadcast or collected.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from foldwise.llm.rows import (
    column,
    prepare_workers,
    group_by_partition_id,
    encode_utf8,
)
from foldwise.llm.texts import iter_slices
from foldwise.runtime import materialize

CHUNK_BYTES = 24 << 20
ROW_BYTES = 64
SLICE_BYTES = 1 << 20
MAX_BUFFERED_KEYS = 1 << 20

KeyExtractor = Callable[[list[bytes]], pa.Array]
Scorer = Callable[[list[bytes]], dict]


def count_keys(
    documents: DataFrame, text: str, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Return each ``key`` and its ``count`` over all texts, pre-aggregating before the shuffle."""
    prepare_workers(documents.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_partial_counts(map(extract_keys, _iter_text_slices(batches)))

    partial_counts = documents.select(encode_utf8(text).alias("text")).mapInArrow(
        count_partition, f"key {key_type}, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def score_in_chunks(
    documents: DataFrame,
    id_column: str,
    text: str,
    table: DataFrame,
    extract_keys: KeyExtractor,
    scorer_factory: Callable[[pa.Table], Scorer],
    schema: str,
) -> DataFrame:
    """Score each document, returning its id and the columns defined by ``schema``.

    ``table`` must be unique on ``key``. ``extract_keys`` returns the lookup keys for a batch of
    texts. ``scorer_factory`` takes the matching table rows and returns a scoring function.
    """

    def emit_lookup_keys(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for counts in _iter_partial_counts(
            map(extract_keys, _iter_text_slices(batches)), max_rows=None
        ):
            yield pa.record_batch(
                [pa.repeat(group_key[0], len(counts)), counts["key"]], ["asker", "key"]
            )

    def score_chunk(rows: pa.Table, lookup_table: pa.Table) -> pa.Table:
        score_texts = scorer_factory(lookup_table.combine_chunks())
        scores = [
            pa.table(score_texts(texts))
            for texts in _iter_text_slices(rows.to_batches())
        ]
        return (
            pa.concat_tables(scores).add_column(0, "id", rows["id"]).cast(arrow_schema)
        )

    prepare_workers(documents.sparkSession)
    id_field = StructField("id", documents.schema[id_column].dataType)
    output_schema = StructType([id_field, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)
    key_type = dict(table.dtypes)["key"]
    rows = documents.select(
        column(id_column).alias("id"), encode_utf8(text).alias("text")
    )
    rows, n_chunks = _salt_duplicate_rows(rows)
    chunk_id = F.pmod(F.xxhash64("*"), F.lit(n_chunks)).cast("int")
    chunks = group_by_partition_id(rows, "chunk", chunk_id, n_chunks)
    lookup_keys = chunks.applyInArrow(emit_lookup_keys, f"asker int, key {key_type}")
    matches = group_by_partition_id(
        lookup_keys.join(table, "key"), "asker", F.col("asker"), n_chunks
    )
    scores = chunks.cogroup(matches).applyInArrow(score_chunk, output_schema)
    return scores.withColumnRenamed("id", id_column)


def _salt_duplicate_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """Salt rows if one row's duplicates would overflow a chunk. Return the rows and chunk count."""
    row_size = F.max(F.octet_length("text")).cast("long") + ROW_BYTES
    row_hash = F.xxhash64("id", "text")
    row_stats = rows.groupBy(row_hash).agg(
        F.count("*").alias("n"), row_size.alias("size")
    )
    n_bytes, max_duplicate_bytes = row_stats.selectExpr(
        "sum(n * size)", "max((n - 1) * size)"
    ).first()
    if max_duplicate_bytes and max_duplicate_bytes > CHUNK_BYTES:
        rows = materialize(
            rows.withColumn("number", F.monotonically_increasing_id()), "numbered"
        )
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows, max(-(-(n_bytes or 0) // CHUNK_BYTES), n_cores)


def _iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    for batch in batches:
        yield from iter_slices(batch["text"], SLICE_BYTES)


def _iter_partial_counts(
    key_arrays: Iterable[pa.Array], max_rows: int | None = MAX_BUFFERED_KEYS
) -> Iterator[pa.RecordBatch]:
    """Yield partial key counts, flushing whenever the merged buffer exceeds ``max_rows`` keys."""
    buffer, n_added = [], 0
    for keys in key_arrays:
        buffer.append(pa.table(pc.value_counts(keys).flatten(), ["key", "count"]))
        n_added += len(buffer[-1])
        if n_added > MAX_BUFFERED_KEYS:
            buffer, n_added = [_merge_counts(buffer)], 0
            if max_rows is not None and len(buffer[0]) > max_rows:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _merge_counts(buffer).to_batches()


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("key", use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns(["key", "count"])
