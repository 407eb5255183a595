"""Exact corpus token statistics, computed from a histogram of tokenized document lengths.

The corpus is tokenized once. A corpus of ``T`` tokens has at most ``sqrt(2 T) + 1`` distinct
lengths, so the histogram stays small, and all other statistics derive from its suffix sums.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.rows import encode_utf8
from foldwise.llm.tokenizing import broadcast_vocabulary, encode
from foldwise.runtime import materialize

LENGTHS_PER_BAND = 4096


def length_histogram(
    documents: DataFrame, vocabulary_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Return a histogram with one row per distinct document length, in tokens.

    Columns: ``n_tokens``, the length; ``n_docs``, the number of documents of that length;
    ``docs_at_least`` and ``tokens_at_least``, the count and total tokens of documents at least
    that long; ``truncated_total``, the corpus token count after truncating to that length; and
    ``quantile``, the fraction of documents at most that long.

    Null and empty texts have length 0, long texts are not truncated, and rows are not
    deduplicated. Other columns are ignored. Empty input returns no rows.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, vocabulary_path)

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, lengths in encode(vocabulary, batch["text"]):
                yield pa.record_batch(
                    [*np.unique_counts(lengths)], ["n_tokens", "n_docs"]
                )

    counts = (
        documents.select(encode_utf8(text).alias("text"))
        .mapInArrow(count_lengths, "n_tokens long, n_docs long")
        .groupBy("n_tokens")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    return _with_suffix_sums(materialize(counts, "lengths"))


def corpus_totals(histogram: DataFrame) -> tuple[int, int]:
    """Return the total document and token counts."""
    n_docs, n_tokens = histogram.selectExpr(
        "sum(n_docs)", "sum(n_docs * n_tokens)"
    ).first()
    return n_docs or 0, n_tokens or 0


def length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> list[int | None]:
    """Return the nearest-rank length quantile for each probability (None for an empty corpus)."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"Shares must lie between 0 and 1, not {list(probabilities)}")
    n_docs, _ = corpus_totals(histogram)
    docs_at_most = n_docs - F.col("docs_at_least") + F.col("n_docs")
    ranks = [math.ceil(Fraction(str(p)) * n_docs) for p in probabilities]
    lengths = [F.min(F.when(docs_at_most >= rank, F.col("n_tokens"))) for rank in ranks]
    return histogram.agg(F.array(*lengths)).first()[0]


def truncated_token_counts(histogram: DataFrame, limits: Sequence[int]) -> list[int]:
    """Return the total token count after truncating documents to each context limit."""
    if any(limit < 0 for limit in limits):
        raise ValueError(f"Limits cannot be negative: {list(limits)}")
    _, total = corpus_totals(histogram)
    # The excess token count peaks at the shortest length above the limit.
    excess = [
        F.max(F.col("tokens_at_least") - limit * F.col("docs_at_least"))
        for limit in limits
    ]
    return [
        total - max(dropped or 0, 0)
        for dropped in histogram.agg(F.array(*excess)).first()[0]
    ]


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Compute suffix sums within each length band, then add the totals of all higher bands."""
    n_docs, n_tokens = corpus_totals(counts)
    banded = counts.selectExpr(
        "*", "n_docs * n_tokens AS mass", f"n_tokens DIV {LENGTHS_PER_BAND} AS band"
    )
    higher_bands = Window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = banded.groupBy("band").agg(
        F.sum("n_docs").alias("docs"), F.sum("mass").alias("mass")
    )
    band_offsets = totals.select(
        "band",
        F.zeroifnull(F.sum("docs").over(higher_bands)).alias("docs_beyond"),
        F.zeroifnull(F.sum("mass").over(higher_bands)).alias("tokens_beyond"),
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    docs_at_least = F.sum("n_docs").over(band_window) + F.col("docs_beyond")
    tokens_at_least = F.sum("mass").over(band_window) + F.col("tokens_beyond")
    return banded.join(band_offsets, "band").select(
        "n_tokens",
        "n_docs",
        docs_at_least.alias("docs_at_least"),
        tokens_at_least.alias("tokens_at_least"),
        (n_tokens - tokens_at_least + F.col("n_tokens") * docs_at_least).alias(
            "truncated_total"
        ),
        ((n_docs - docs_at_least + F.col("n_docs")) / max(n_docs, 1)).alias("quantile"),
    )
