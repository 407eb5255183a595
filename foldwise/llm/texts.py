"""NumPy views of Arrow text columns for vectorized batch processing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# Translation tables that map word bytes to 1 and separators to 0.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow array of lists with the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``.

    ``edges`` holds the interleaved start and end byte offsets of each word in ``data``.
    """

    data: bytes
    edges: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def starts(self) -> np.ndarray:
        return self.edges[::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def following(self) -> np.ndarray:
        """For each word, count the words remaining in its text, including the word itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def take(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices``, or all words by default."""
        indices = np.arange(len(self)) if indices is None else indices
        words_and_separators = binary_array(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_separators.take(2 * indices).cast(pa.binary())


def split_words(texts: list[bytes], word_bytes: bytes = NOT_SPACE) -> TokenizedTexts:
    """Tokenize each text into runs of ``word_bytes``, lowercasing ASCII letters."""
    data = b" ".join([b"", *texts, b""]).lower()
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    text_starts = lengths_to_offsets(text_lengths(texts) + 1) + 1
    return TokenizedTexts(data, edges, np.searchsorted(edges, text_starts) // 2)


def text_lengths(texts: list) -> np.ndarray:
    """Return the length of each text."""
    return np.fromiter(map(len, texts), np.int64, len(texts))


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive batches of complete texts from a binary column with no nulls.

    Each batch holds at most ``max_bytes``, or a single oversized text. This bounds a task's working
    memory and keeps its arrays in the CPU cache.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:end].to_pylist()
        start = end
