"""Sums of column products (Gram matrices), computed per Arrow batch and merged in a shuffle."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.frames import aggregate

MAX_HELD_SUMS = 2**24

Expander = Callable[[list[np.ndarray]], np.ndarray]


def sum_products(
    rows: DataFrame,
    input_exprs: Sequence[str],
    expand_batch: Expander,
    width: int,
    group_expr: str = "0",
    n_groups: int = 1,
) -> np.ndarray:
    """Return a ``width`` by ``width`` matrix of sums of products for each zero-indexed group.

    ``expand_batch`` runs on the executors. It converts a batch of ``input_exprs`` values, with NULL
    as NaN, into an array with one row per matrix column. Define it locally so that executors need
    only NumPy and Arrow. Each task accumulates one matrix per group, flushing early if its buffer
    fills up. The partial sums are merged in a shuffle, so the size of the collected result does
    not depend on the number of rows or tasks.
    """
    shape = (n_groups, width, width)
    max_buffered = max(1, MAX_HELD_SUMS // width**2)

    def flush(buffer: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while buffer:
            group_id, sums = buffer.popitem()
            upper = np.triu(sums).ravel()
            cells = np.flatnonzero(upper)
            yield pa.record_batch(
                {"cell": group_id * width**2 + cells, "total": upper[cells]}
            )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = {}
        for batch in batches:
            groups, *columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            order = np.argsort(groups, kind="stable")
            matrix = expand_batch([column[order] for column in columns])
            group_ids, starts = np.unique(groups[order], return_index=True)
            for group_id, block in zip(
                group_ids.tolist(), np.split(matrix, starts[1:], axis=1)
            ):
                if group_id not in buffer and len(buffer) >= max_buffered:
                    yield from flush(buffer)
                buffer[group_id] = buffer.get(group_id, 0.0) + block @ block.T
        yield from flush(buffer)

    input_df = rows.selectExpr(
        *[f"{sql} AS c{i}" for i, sql in enumerate([group_expr, *input_exprs])]
    )
    return assemble_symmetric_matrices(
        input_df.mapInArrow(sum_partition, "cell bigint, total double"), shape
    )


def assemble_symmetric_matrices(
    partial_sums: DataFrame, shape: tuple[int, int, int]
) -> np.ndarray:
    """Build symmetric matrices from partial sums of upper-triangle entries, keyed by flat index."""
    totals = aggregate(partial_sums, ["cell"], "sum(total)").toArrow()
    cells, values = (column.to_numpy() for column in totals.columns)
    upper = np.zeros(shape)
    upper.flat[cells] = values
    return upper + np.triu(upper, 1).transpose(0, 2, 1)
