"""Find benchmark passages in training documents by winnowing (Schleimer et al. 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each word window.
A shared window has the same minimum on both sides, so joining on fingerprints produces no false
negatives. Each seed match is then extended word by word, so hash collisions cannot affect results.

The corpus is scanned once and never shuffled. Tasks prefilter fingerprints with a bounded-size
bitmap of benchmark hashes and emit only the candidates, each with a few words of context.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.rows import (
    column,
    prepare_workers,
    row_key,
    unique_column_name,
    encode_utf8,
)
from foldwise.llm.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    list_array,
    ranges,
    iter_slices,
    split_words,
)
from foldwise.runtime import materialize

FILTER_BITS_PER_HASH = 4096
MAX_FILTER_BITS = 1 << 28

# Odd multiplier for Fibonacci hashing: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WINNOWED_SCHEMA = (
    "n_words long, seeds array<struct<"
    "hash: long, span: long, position: long, before: array<binary>, onward: array<binary>>>"
)


def compute_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Compute each document's overlap with the benchmark, using n-grams of ``window`` words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than the window must match in full. Every word covered by a match counts as a hit.

    Output columns: the id; ``n_words``; ``n_hit``; ``items``, the sorted ids of matched items;
    ``spans``, the runs of matched words as zero-based, end-exclusive ``(start, end)`` ranges; and
    ``contaminated``, true if at least one word and at least ``min_percent`` percent of words match.

    Null and empty texts have no words in either input. Long texts are not truncated. Each input
    row produces one output row, even if its id is null or duplicated. Duplicate items count once,
    and items with a null id contribute hits but are not listed. Other columns are ignored. An empty
    corpus produces no rows, and an empty benchmark produces no hits.
    """
    overlap = _compute_overlap(
        documents, benchmark, window, min_percent, id_column, text, item_id, item_text
    )
    return overlap.select(F.col("key.id").alias(id_column), *overlap.columns[1:])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Drop rows flagged by :func:`compute_benchmark_overlap`, leaving the rest unchanged."""
    overlap = _compute_overlap(
        documents, benchmark, window, min_percent, id_column, text, item_id, item_text
    )
    join_key = unique_column_name(documents, "key")
    contaminated = materialize(
        overlap.filter("contaminated").select(F.col("key").alias(join_key)), "dropped"
    )
    return documents.join(
        contaminated, row_key(id_column, text) == F.col(join_key), "left_anti"
    )


def winnow(
    hashes: np.ndarray, n_remaining: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and hashes of the minimum-hash k-grams in each window of ``span`` words.

    ``hashes`` has one entry per word, and ``n_remaining`` counts the words from that position to
    the end of its text. The k-gram size is ``span // 2 + 1``. All tied minima are selected.
    """
    k = span // 2 + 1
    n_kgrams = len(hashes) - k + 1
    n_windows = len(hashes) - span + 1
    if n_windows < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    kgram_hashes = np.full(n_kgrams, span, np.uint64)
    for shift in range(k):
        kgram_hashes *= _HASH_MULTIPLIER
        kgram_hashes += hashes[shift : shift + n_kgrams]
    kgram_hashes = _mix_hashes(kgram_hashes) | np.uint64(1)
    min_hashes = kgram_hashes[:n_windows].copy()
    for shift in range(1, span - k + 1):
        np.minimum(min_hashes, kgram_hashes[shift : shift + n_windows], out=min_hashes)
    min_hashes[n_remaining[:n_windows] < span] = 0
    selected = np.zeros(n_kgrams, bool)
    for shift in range(span - k + 1):
        selected[shift : shift + n_windows] |= (
            kgram_hashes[shift : shift + n_windows] == min_hashes
        )
    indices = np.flatnonzero(selected)
    return indices, kgram_hashes[indices]


def _compute_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: float,
    id_column: str,
    text: str,
    item_id: str,
    item_text: str,
) -> DataFrame:
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    prepare_workers(documents.sparkSession)
    item_seeds = materialize(
        _extract_item_seeds(benchmark, window, item_id, item_text), "item-seeds"
    )
    n_seeds, spans = item_seeds.agg(F.count("*"), F.collect_set("span")).first()
    winnowed = _winnow_column(
        encode_utf8(text),
        window,
        spans or [window],
        _build_hash_filter(item_seeds, n_seeds),
    )
    doc_seeds = documents.select(
        row_key(id_column, text).alias("key"), winnowed.alias("found")
    )
    doc_seeds = materialize(doc_seeds.select("key", "found.*"), "document-seeds")

    n_left = _common_prefix_length("before", "item_before")
    n_right = _common_prefix_length("onward", "item_onward")
    matches = (
        doc_seeds.select("key", F.inline("seeds"))
        .join(item_seeds, ["hash", "span"])
        .withColumns(
            {
                "first": F.col("position") - n_left,
                "last": F.col("position") + n_right - 1,
            }
        )
        .filter("last - first + 1 >= needed")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item")).alias("items"),
            F.flatten(F.collect_set(F.sequence("first", "last"))).alias("hit"),
        )
        .withColumn("hit", F.sort_array(F.array_distinct("hit")))
    )
    spans_expr = """zip_with(
        filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
        filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
        (first, last) -> named_struct('start', first, 'end', last + 1))"""
    meets_threshold = 100 * F.col("n_hit") >= min_percent * F.col("n_words")
    return (
        doc_seeds.select("key", "n_words")
        .join(matches, "key", "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in ("items", "hit")})
        .selectExpr(
            "key",
            "n_words",
            "bigint(size(hit)) AS n_hit",
            "items",
            f"{spans_expr} AS spans",
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)
    )


def _extract_item_seeds(
    benchmark: DataFrame, window: int, item_id: str, item_text: str
) -> DataFrame:
    """Extract each item's seeds using the longest span that fits: ``window`` or a power of two."""
    spans = [window, *(1 << power for power in range((window - 1).bit_length()))]
    winnowed = _winnow_column(encode_utf8(item_text), window, spans, None)
    return (
        benchmark.select(column(item_id).alias("item"), winnowed.alias("found"))
        .selectExpr(
            "item",
            f"least(found.n_words, {window}) AS needed",
            "array_max(found.seeds.span) AS longest",
            "inline(found.seeds)",
        )
        .filter("span = longest")
        .selectExpr(
            "hash",
            "span",
            "item",
            "needed",
            "before AS item_before",
            "onward AS item_onward",
        )
        .distinct()
    )


def _build_hash_filter(item_seeds: DataFrame, n_seeds: int) -> Broadcast:
    """Broadcast a bitmap of the items' hash prefixes. Saturation only adds false positives."""
    n_bits = min(FILTER_BITS_PER_HASH << n_seeds.bit_length(), MAX_FILTER_BITS)
    nonzero_blocks = (
        item_seeds.selectExpr(
            f"shiftrightunsigned(hash, {65 - n_bits.bit_length()}) AS bit"
        )
        .groupBy(F.expr("bit DIV 64").alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _winnow_column(
    text: Column, window: int, spans: Sequence[int], hash_filter: Broadcast | None
) -> Column:
    @F.arrow_udf(_WINNOWED_SCHEMA)
    def winnow_texts(texts: pa.Array) -> pa.Array:
        bitmap = None if hash_filter is None else hash_filter.value
        tokenized = (
            split_words(text_slice, ALPHANUMERIC) for text_slice in iter_slices(texts)
        )
        return pa.concat_arrays(
            [_extract_seeds(words, window, spans, bitmap) for words in tokenized]
        )

    # Prevent Catalyst from evaluating the UDF again, in a second worker, for inferred filters.
    return winnow_texts.asNondeterministic()(text)


def _extract_seeds(
    words: TokenizedTexts, window: int, spans: Sequence[int], bitmap: np.ndarray | None
) -> pa.Array:
    """Return each text's word count and selected k-grams, with context for extending matches."""
    word_hashes = _hash_words(words)
    n_remaining = words.following()
    candidates = []
    for span in spans:
        indices, hashes = winnow(word_hashes, n_remaining, span)
        if bitmap is not None:
            bit_indices = hashes >> 65 - (64 * len(bitmap)).bit_length()
            matched = np.flatnonzero(bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1)
            indices = indices[matched]
            hashes = hashes[matched]
        candidates.append(
            np.stack([indices, hashes.view(np.int64), np.full(len(indices), span)])
        )
    candidates = np.hstack(candidates)
    indices, hashes, seed_spans = np.ascontiguousarray(
        candidates[:, np.argsort(candidates[0])]
    )
    text_indices = np.searchsorted(words.offsets, indices, "right") - 1
    positions = indices - words.offsets[text_indices]
    n_left = np.minimum(positions, window - seed_spans // 2 - 1)
    n_right = np.minimum(n_remaining[indices], window)
    seeds = pa.StructArray.from_arrays(
        [
            hashes,
            seed_spans,
            positions,
            list_array(words.take(-ranges(1 - indices, n_left)), n_left),
            list_array(words.take(ranges(indices, n_right)), n_right),
        ],
        ["hash", "span", "position", "before", "onward"],
    )
    seeds_by_text = list_array(
        seeds, np.bincount(text_indices, minlength=len(words.counts))
    )
    return pa.StructArray.from_arrays(
        [words.counts, seeds_by_text], ["n_words", "seeds"]
    )


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    """Hash each word using its length and its first and last eight bytes."""
    padded = words.data + bytes(8)
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=1)
    lengths = words.ends - words.starts
    n_bytes = np.minimum(lengths, 8)
    prefixes = uint64_view[words.starts] & _LOW_BYTE_MASKS[n_bytes]
    suffixes = uint64_view[words.ends - n_bytes] & _LOW_BYTE_MASKS[n_bytes]
    return _mix_hashes(_mix_hashes(prefixes) + suffixes + lengths.view(np.uint64))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
    return mixed ^ mixed >> np.uint64(29)


def _common_prefix_length(first: str, second: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = F.zip_with(first, second, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(is_equal, False), False) - 1
