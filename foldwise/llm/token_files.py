"""Store a tokenized corpus as compressed binary files with random access to token ranges.

A corpus folder contains ``*.pfor`` files and a Parquet ``manifest`` listing each file with the
corpus offset of its first token. Files are little-endian and contain, in order: the
:mod:`foldwise.llm.pfor` blocks, each block's start offset plus the final end offset, one
``DOCUMENT_DTYPE`` record per document, and a ``FOOTER_DTYPE`` record.

Each task attempt writes to unique file names, and the manifest lists only the files of committed
attempts. A lost executor can therefore leave orphaned files, but cannot corrupt the corpus.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.pfor import BLOCK_VALUES, decode_blocks, encode_blocks
from foldwise.llm.rows import column, encode_utf8
from foldwise.llm.texts import list_array, lengths_to_offsets
from foldwise.llm.tokenizing import broadcast_vocabulary, encode
from foldwise.operators.ranking import with_running_total
from foldwise.runtime import materialize
from foldwise.sources.storage import exists, qualify_path
from foldwise.workers import ship_package

MAGIC = b"PFORIDS1"
DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
FOOTER_DTYPE = np.dtype([("n_tokens", "<i8"), ("n_documents", "<i8"), ("magic", "S8")])
TOKENS_PER_FILE = 1 << 26
TOKENS_PER_READ = 1 << 19

_OFFSET_DTYPE = np.dtype("<i8")
_WRITE_RESULT_SCHEMA = (
    "place long, file string, n_documents long, n_tokens long, n_bytes long"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    vocabulary_path: str | None = None,
    percentile: float = 90.0,
    tokens_per_file: int = TOKENS_PER_FILE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, write them sorted by integer document id, and return the manifest.

    Each text is encoded without truncation and terminated with ``end_id``. Blocks are packed at
    the bit width that fits ``percentile`` percent of their token ids. A task rolls over to a new
    file once the current one reaches ``tokens_per_file`` tokens; documents never span files.

    A null or empty text produces only ``end_id``. Null ids sort last. Rows with duplicate ids are
    all written, ordered by the CRC-32 of their text. Other columns are ignored. Empty input
    produces an empty manifest. Raises ``FileExistsError`` if the folder already contains a corpus.
    """
    if not 0 < percentile <= 100 or not 0 <= end_id < 2**32:
        raise ValueError(
            "The percentile must lie in (0, 100] and the end id must fit 32 bits"
        )
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a tokenized corpus")
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for ids, lengths in encode(vocabulary, batch["text"]):
                terminated_ids = np.insert(ids, np.cumsum(lengths), end_id)
                yield doc_ids[: len(lengths)], terminated_ids, lengths + 1
                doc_ids = doc_ids[len(lengths) :]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_file_system(folder)
        sort_key = TaskContext.get().partitionId() << 32
        chunks = encode_batches(batches)
        for first_chunk in chunks:
            name = f"{sort_key:016x}-{uuid.uuid4().hex}.pfor"
            file_system.create_dir(root)
            with file_system.open_output_stream(f"{root}/{name}") as stream:
                writer = _FileWriter(stream, percentile)
                writer.add(*first_chunk)
                while writer.n_tokens < tokens_per_file and (
                    chunk := next(chunks, None)
                ):
                    writer.add(*chunk)
                entry = {"place": sort_key, "file": name, **writer.finish()}
            yield pa.RecordBatch.from_pylist([entry])
            sort_key += 1

    # To limit skew, the digest lets a hot id span partitions, and origin lets identical rows do so.
    sort_columns = F.asc_nulls_last("doc_id"), "digest"
    written = (
        documents.select(
            column(id_column).cast("long").alias("doc_id"),
            encode_utf8(text).alias("text"),
        )
        .withColumns({"digest": F.crc32("text"), "origin": F.spark_partition_id()})
        .repartitionByRange(*sort_columns, "origin")
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
    )
    files = with_running_total(
        materialize(written, "token-files"), "place", "n_tokens", "end"
    )
    files.selectExpr(
        "file", "`end` - n_tokens AS start", "n_documents", "n_tokens", "n_bytes"
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a corpus into one row per document.

    Columns: ``doc_id``; ``start``, the document's token offset in the corpus; ``n_tokens``;
    ``ids_crc32``, the checksum of the decoded ids as little-endian 32-bit integers; and, if
    ``with_ids`` is true, the token ``ids``.
    """
    ship_package(spark)
    folder = qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_token_file(f"{folder}/{entry['file']}") as file:
                    yield from _read_document_batches(file, entry["start"], with_ids)

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return manifest.repartitionByRange(max(manifest.count(), 1), "start").mapInArrow(
        read_files, f"{schema}, ids array<long>" if with_ids else schema
    )


class TokenFile:
    """Random-access reader for a token file. ``documents`` holds its ``DOCUMENT_DTYPE`` records."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - FOOTER_DTYPE.itemsize
        self.n_tokens, n_documents, magic = self._array(
            footer_offset, FOOTER_DTYPE, 1
        ).item()
        if magic != MAGIC:
            raise ValueError("Not a token file, or one that was cut short")
        docs_offset = footer_offset - n_documents * DOCUMENT_DTYPE.itemsize
        self.documents = self._array(docs_offset, DOCUMENT_DTYPE, n_documents)
        self._index_at = (
            docs_offset - (_block_count(self.n_tokens) + 1) * _OFFSET_DTYPE.itemsize
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, fetching only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"Ids {start} to {stop} are not within the file's {self.n_tokens}"
            )
        first_block, n_skip = divmod(start, BLOCK_VALUES)
        index_offset = self._index_at + first_block * _OFFSET_DTYPE.itemsize
        offsets = self._array(
            index_offset, _OFFSET_DTYPE, _block_count(stop) - first_block + 1
        )
        data = self._array(offsets[0], np.dtype("u1"), offsets[-1] - offsets[0])
        return decode_blocks(data, offsets[:-1] - offsets[0])[
            n_skip : n_skip + stop - start
        ]

    def _array(self, offset: int, dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, offset), dtype
        )


@contextmanager
def open_token_file(path: str) -> Iterator[TokenFile]:
    """Open a token file by absolute path or URI, e.g. from a training data loader."""
    file_system, location = _resolve_file_system(path)
    with file_system.open_input_file(location) as source:
        yield TokenFile(source)


def to_arrow_uri(path: str) -> str:
    """Convert a Hadoop path for Arrow, percent-encoding URIs and mapping s3a and s3n to s3."""
    return (
        path
        if path.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )


class _FileWriter:
    """Writes blocks as they fill, deferring only the block and document indexes to ``finish``."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.n_tokens = 0
        self._stream = stream
        self._percentile = percentile
        self._unwritten = np.empty(0, np.uint32)
        self._block_starts, self._documents = [], []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        records = np.empty(len(lengths), DOCUMENT_DTYPE)
        records["id"], records["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        records["n_tokens"] = lengths
        self._documents.append(records)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._unwritten, ids])
        full_blocks, self._unwritten = np.split(
            ids, [len(ids) - len(ids) % BLOCK_VALUES]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> dict[str, int]:
        self._write_blocks(self._unwritten)
        index = np.concatenate([*self._block_starts, [self._stream.tell()]]).astype(
            _OFFSET_DTYPE
        )
        documents = np.concatenate(self._documents)
        footer = np.array([(self.n_tokens, len(documents), MAGIC)], FOOTER_DTYPE)
        for section in (index, documents, footer):
            self._stream.write(section.tobytes())
        n_bytes = self._stream.tell()
        return {
            "n_documents": len(documents),
            "n_tokens": self.n_tokens,
            "n_bytes": n_bytes,
        }

    def _write_blocks(self, ids: np.ndarray) -> None:
        data, offsets = encode_blocks(ids, self._percentile)
        self._block_starts.append(offsets[:-1] + self._stream.tell())
        self._stream.write(data.tobytes())


def _read_document_batches(
    file: TokenFile, file_start: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(file.documents["n_tokens"])
    batch_starts = np.unique(offsets[:-1] // TOKENS_PER_READ, return_index=True)[
        1
    ].tolist()
    for start, stop in zip(batch_starts, [*batch_starts[1:], len(file.documents)]):
        records, bounds = file.documents[start:stop], offsets[start : stop + 1]
        ids = file.read(bounds[0], bounds[-1]).astype("<u4", copy=False)
        columns = {
            "doc_id": pa.array(records["id"].copy(), mask=~records["has_id"]),
            "start": file_start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids_crc32": [
                zlib.crc32(tokens) for tokens in np.split(ids, bounds[1:-1] - bounds[0])
            ],
        }
        if with_ids:
            columns["ids"] = list_array(ids.astype(np.int64), np.diff(bounds))
        yield pa.record_batch(columns)


def _block_count(n_tokens: int) -> int:
    return -(-n_tokens // BLOCK_VALUES)


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(path))
