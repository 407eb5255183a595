"""Cluster near-duplicates with SimHash (Charikar 2002) and an exact, tiled Hamming distance search.

The Hamming distance between two fingerprints is at least the difference in their population counts.
This lower bound also holds for each segment of the 64 bits, and the per-segment bounds add up.
Distinct fingerprints are therefore grouped into cells with equal counts, and cells are split into
tiles. Tile pairs whose bound exceeds the radius are pruned, and the rest are compared exhaustively
with XOR. Larger corpora use more segments, which does not change the matches but keeps the work per
fingerprint nearly constant.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components, spanning_edges
from foldwise.llm.rows import (
    column,
    prepare_workers,
    row_key,
    unpack_struct,
    encode_utf8,
)
from foldwise.llm.texts import (
    NOT_SPACE,
    lengths_to_offsets,
    ranges,
    iter_slices,
    split_words,
)
from foldwise.operators.lookup import lookup_join
from foldwise.runtime import materialize

HASH_SEED = 42
TILE_ROWS = 512
MIN_CELL_ROWS = 256
MAX_SEGMENTS = 16
MAX_NEIGHBOUR_CELLS = 512

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, hexadecimal ``fingerprint`` and ``component_id`` of each document.

    Fingerprints within Hamming distance ``radius`` are connected, and each connected component is
    labelled with its smallest id. A fingerprint bit is set if it is set in more than half of the
    XXH64 hashes of the text's shingles, so ties give 0. Words are split on ASCII whitespace, with
    ASCII letters lowercased. A text with fewer than ``shingle_words`` words is a single shingle.

    Null texts and texts with no words have fingerprint zero and are clustered normally. Long texts
    are not truncated. Duplicate rows are preserved. ``component_id`` is null only if every id in
    the cluster is null. Other columns are ignored. Empty input returns no rows.
    """
    fingerprints, representatives = _cluster_documents(
        documents, shingle_words, radius, id_column, text
    )
    clusters = representatives.selectExpr("fingerprint", "leader.id AS component_id")
    return lookup_join(fingerprints, clusters, ["fingerprint"]).select(
        F.col("key.id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`cluster_near_duplicates` cluster.

    The row with the smallest id is kept. Ties are broken by row content.
    """
    _, representatives = _cluster_documents(
        documents, shingle_words, radius, id_column, text
    )
    representative_keys = representatives.filter("key = leader").select("key")
    rows = documents.select(
        F.struct("*").alias("row"), row_key(id_column, text).alias("key")
    )
    tiebreakers = [
        F.col("row")[name].cast("string") for name in documents.columns if name != text
    ]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*tiebreakers))
    return unpack_struct(
        rows.join(representative_keys, "key")
        .withColumn("n", row_number)
        .filter("n = 1"),
        "row",
    )


def compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Compute the 64-bit SimHash fingerprint of each text."""
    words = split_words(texts)
    codes = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = np.frombuffer(words.data.translate(NOT_SPACE), bool).copy()
    codes[words.ends], keep_mask[words.ends] = ord(" "), True
    joined = codes[keep_mask].tobytes()
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)

    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    first_word = ranges(words.offsets[:-1], n_shingles)
    starts = word_starts[first_word]
    ends = word_starts[first_word + np.repeat(shingle_sizes, n_shingles)] - 1
    digest = xxhash.xxh64_intdigest
    hashes = [
        digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())
    ]

    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        .reshape(-1, 256)
        .astype(float)
        @ _BITS_OF_BYTE
        for byte in np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def build_fingerprint_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must have a deduplicated ``fingerprint`` column and is scanned several times.
    """
    prepare_workers(fingerprints.sparkSession)
    n_segments = _choose_segment_count(fingerprints.count(), radius)
    cells = fingerprints.select(
        "fingerprint", _population_counts(n_segments).alias("cell")
    )
    tile_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("n_tiles")
    )
    tiles = materialize(
        cells.join(tile_counts, "cell")
        .groupBy(
            "cell",
            "n_tiles",
            F.pmod(F.xxhash64("fingerprint"), "n_tiles").alias("tile"),
        )
        .agg(F.collect_list("fingerprint").alias("members")),
        "tiles",
    )
    offsets = F.from_json(
        F.lit(str(_neighbour_cell_offsets(n_segments, radius))), "array<array<int>>"
    )
    tile_pairs = (
        tiles.select("*", F.explode(offsets).alias("step"))
        .selectExpr(
            "cell AS own_cell",
            "tile AS own_tile",
            "members AS own_members",
            "zip_with(cell, step, (count, change) -> count + change) AS cell",
        )
        .join(tiles.select("cell", "n_tiles").distinct(), "cell")
        .selectExpr(
            "own_members",
            "cell",
            "explode(sequence(IF(cell = own_cell, own_tile, 0), n_tiles - 1)) AS tile",
        )
        .join(tiles, ["cell", "tile"])
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return spanning_edges(
            _pairs_within_radius(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            for batch in batches
            for left, right in zip(*batch.columns)
        )

    return tile_pairs.select("own_members", "members").mapInArrow(
        compare_tiles, "a long, b long"
    )


def _cluster_documents(
    documents: DataFrame, shingle_words: int, radius: int, id_column: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint and cluster the documents, returning two DataFrames.

    The first has each row's key and fingerprint. The second has, per distinct fingerprint, its
    minimum ``key`` and the minimum key of its cluster (``leader``).
    """
    if shingle_words < 1 or not 0 <= radius <= 64:
        raise ValueError(
            "A shingle needs a word, and the radius must lie between 0 and 64"
        )
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = [
            compute_fingerprints(batch, shingle_words) for batch in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.int64()).combine_chunks()

    fingerprints = documents.select(
        row_key(id_column, text).alias("key"),
        fingerprint(encode_utf8(text)).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    vertices = fingerprints.groupBy("fingerprint").agg(_min_key().alias("key"))
    vertices = materialize(vertices, "distinct-fingerprints")
    roots = connected_components(build_fingerprint_edges(vertices, radius)).toDF(
        "fingerprint", "root"
    )
    clustered = vertices.join(roots, "fingerprint")
    labels = roots.join(
        clustered.groupBy("root").agg(_min_key().alias("leader")), "root"
    )
    representatives = vertices.join(labels, "fingerprint", "left").selectExpr(
        "fingerprint", "key", "coalesce(leader, key) AS leader"
    )
    return fingerprints, materialize(representatives, "leaders")


def _min_key() -> Column:
    return F.min(F.struct(F.isnull("key.id").alias("is_unnamed"), "key"))["key"]


def _pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
    return np.stack([left[rows], right[columns]])


def _population_counts(n_segments: int) -> Column:
    masks = [
        sum(1 << bit for bit in range(first, 64, n_segments))
        for first in range(n_segments)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    return F.array(
        *(F.bit_count(column("fingerprint").bitwiseAND(mask)) for mask in signed_masks)
    )


def _neighbour_cell_offsets(n_segments: int, radius: int) -> list[list[int]]:
    """Return the popcount offsets with L1 norm at most ``radius``, one of each opposite pair."""
    offsets = [[]]
    for _ in range(n_segments):
        candidates = itertools.product(offsets, range(-radius, radius + 1))
        offsets = [
            [*offset, delta]
            for offset, delta in candidates
            if sum(map(abs, offset)) + abs(delta) <= radius
        ]
    return [offset for offset in offsets if offset >= [0] * n_segments]


def _choose_segment_count(n_fingerprints: int, radius: int) -> int:
    """Return the largest segment count within the cell size and neighbour count limits.

    Cell sizes are estimated assuming uniformly random fingerprint bits.
    """
    for n_segments in range(2, MAX_SEGMENTS + 1):
        n_cells = (math.pi * 64 / n_segments) ** (n_segments / 2)
        too_sparse = n_fingerprints < MIN_CELL_ROWS * n_cells
        if (
            too_sparse
            or len(_neighbour_cell_offsets(n_segments, radius)) > MAX_NEIGHBOUR_CELLS
        ):
            return n_segments - 1
    return MAX_SEGMENTS
