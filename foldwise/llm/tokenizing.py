"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

import functools
import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from foldwise.llm.rows import prepare_workers
from foldwise.llm.texts import (
    binary_array,
    text_lengths,
    lengths_to_offsets,
    iter_slices,
)
from foldwise.sources.storage import read_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ENCODING_SLICE_BYTES = 1 << 21
MAX_CACHE_BYTES = 32 << 20
MIN_BATCH_BYTES = 1 << 17
PIECES_PER_CALL = 4096

# The code points with Unicode's White_Space property, and the four ASCII separators.
WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_WHITESPACE_LAST_BYTES = {
    chr(code_point).encode()[-1] for code_point in WHITESPACE_CODE_POINTS
}
_IS_NON_WHITESPACE_END = np.array(
    [byte not in _WHITESPACE_LAST_BYTES for byte in range(256)]
)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_MAY_START_PIECE = bytes(byte in b" \n.," for byte in range(256))


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors, defaulting to the one in ``$TOKENIZER_DIR``."""
    prepare_workers(spark)
    path = str(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    return spark.sparkContext.broadcast(read_text(spark, uri))


def encode(
    vocabulary: Broadcast, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened token ids and per-text token counts for each slice of a binary column.

    No special tokens, padding or truncation are applied. Invalid UTF-8 is replaced with U+FFFD.
    """
    encoder = _get_encoder(vocabulary.value)
    return map(encoder.encode, iter_slices(texts, ENCODING_SLICE_BYTES))


def _find_piece_starts(data: bytes) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer splits regardless of context.

    It always splits at a space or line feed after a non-whitespace character, and at a period or
    comma after an ASCII letter or digit.
    """
    byte_values = np.frombuffer(data, np.uint8)
    offsets = (
        np.flatnonzero(np.frombuffer(data.translate(_MAY_START_PIECE), bool)[2:]) + 2
    )
    prev = byte_values[offsets - 1]
    after_non_ws = _IS_NON_WHITESPACE_END[prev] | (byte_values[offsets - 2] > 0xC2) & (
        prev > 0x7F
    )
    return offsets[
        np.where(byte_values[offsets] <= 0x20, after_non_ws, _IS_ALPHANUMERIC[prev])
    ]


def _supports_piecewise_encoding(config: dict) -> bool:
    """Return whether splitting at :func:`_find_piece_starts` leaves the token ids unchanged."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(token["content"].encode().translate(_MAY_START_PIECE))
            for token in config.get("added_tokens", ())
        )
    )


class Encoder:
    """A tokenizer that caches token ids per distinct word when this cannot change the output."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._piecewise = _supports_piecewise_encoding(json.loads(vocabulary))
        self._cache: list[pa.RecordBatch] = []

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each text."""
        if not self._piecewise:
            ids = self._ids(texts)
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        data = b"".join(texts)
        text_offsets = lengths_to_offsets(text_lengths(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_find_piece_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, boundaries).dictionary_encode()
        ids = self._cached_ids(pieces.dictionary).take(pieces.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return ids.flatten().to_numpy(), np.diff(id_offsets)

    def _cached_ids(self, pieces: pa.Array) -> pa.Array:
        """Encode distinct pieces via an Arrow cache, which uses far less memory than a dict."""
        cached_pieces = pa.chunked_array(
            [batch["piece"] for batch in self._cache], pieces.type
        )
        matches = pc.index_in(cached_pieces, pieces).fill_null(-1).to_numpy()
        hit_masks = np.split(matches >= 0, np.cumsum(text_lengths(self._cache)))
        id_arrays = [
            batch["ids"].filter(mask) for batch, mask in zip(self._cache, hit_masks)
        ]
        hits = matches[matches >= 0]
        misses = np.delete(np.arange(len(pieces)), hits)
        id_arrays.append(self._ids(pieces.take(misses).to_numpy(zero_copy_only=False)))
        if len(misses):
            self._remember(
                pa.record_batch({"piece": pieces.take(misses), "ids": id_arrays[-1]})
            )
        return pa.concat_arrays(id_arrays).take(np.argsort(np.append(hits, misses)))

    def _remember(self, batch: pa.RecordBatch) -> None:
        self._cache.append(batch)
        while (
            sum(max(cached.nbytes, MIN_BATCH_BYTES) for cached in self._cache)
            > MAX_CACHE_BYTES
        ):
            # Evict from the middle: the oldest pieces are the most frequent, and the newest are
            # likely to recur in the current texts.
            del self._cache[len(self._cache) // 2]

    def _ids(self, texts: Sequence[bytes]) -> pa.Array:
        encoded = []
        for start in range(0, len(texts), PIECES_PER_CALL):
            batch = texts[start : start + PIECES_PER_CALL]
            batch = [text.decode(errors="replace") for text in batch]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.chunked_array(encoded, _TOKEN_IDS_TYPE).combine_chunks()


@functools.lru_cache(maxsize=1)
def _get_encoder(vocabulary: str) -> Encoder:
    # Spark allocates one core per task, which the tokenizers thread pool would oversubscribe.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)
