"""Score texts with byte-level prediction by partial matching (PPM; Cleary and Witten 1984).

Each byte is predicted from the longest context seen in training. If it never followed that context,
the coder emits an escape and backs off to the next shorter context, excluding the bytes that the
longer one ruled out. After the empty context, it falls back to a uniform distribution over the
remaining symbols. :class:`PpmModel` is trained on a corpus, while :func:`compute_adaptive_scores`
learns from each text as it encodes it.

The trie is stored as a table with one row per context. Each key packs the path from the root at
nine bits per symbol, with the most recent byte in the lowest bits. Symbols are 1 to 256 for bytes
and ``BOUNDARY`` for start padding and end of text. No symbol is 0, so dropping the most significant
symbol gives the parent's key.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.count_tables import count_keys, score_in_chunks
from foldwise.llm.rows import column, prepare_workers, encode_utf8
from foldwise.llm.texts import text_lengths, lengths_to_offsets, ranges, iter_slices
from foldwise.runtime import materialize

SYMBOL_BITS = 9
BOUNDARY = N_SYMBOLS = 257
MAX_ORDER = 6
ADAPTIVE_SLICE_BYTES = 1 << 15

# (count discount, escape weight), applied once per distinct symbol in a context.
# Method C is from Moffat (1990) and method D from Howard (1993).
ESCAPE_METHODS = {"C": (0.0, 1.0), "D": (0.5, 0.5)}


@dataclass(frozen=True)
class PpmModel:
    """A PPM model. ``trie`` maps each context ``key`` to ``followers`` as ``(symbol, count)``."""

    trie: DataFrame
    order: int
    fold_case: bool

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 4,
        fold_case: bool = False,
        text: str = "text",
    ) -> "PpmModel":
        """Train a model by counting each byte in all its contexts of up to ``order`` bytes.

        ``fold_case`` lowercases ASCII letters in both training and scoring. Null texts are treated
        as empty, and duplicates are counted each time. Empty input produces a uniform model.
        """
        _validate_order(order)
        encode_ngrams = functools.partial(
            _encode_ngrams, order=order, fold_case=fold_case
        )
        context = F.shiftright("key", SYMBOL_BITS)
        path = F.array(
            *(context.bitwiseAND(_symbol_mask(depth)) for depth in range(order + 1))
        )
        symbol = F.col("key").bitwiseAND(_symbol_mask(1)).cast("short")
        trie = (
            count_keys(documents, text, encode_ngrams, "long")
            .select(symbol.alias("symbol"), "count", F.explode(path).alias("key"))
            .groupBy("key", "symbol")
            .agg(F.sum("count").alias("count"))
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_list(F.struct("symbol", "count"))).alias(
                    "followers"
                )
            )
        )
        return cls(materialize(trie, "context-trie"), order, fold_case)

    def score(
        self,
        documents: DataFrame,
        escape: str = "D",
        id_column: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return the id, ``n_bytes``, ``code_bits`` and ``score`` of each document.

        ``code_bits`` is the code length of the full text plus the end-of-text symbol, and ``score``
        is the equivalent log10 probability. Null and empty texts encode only the end-of-text
        symbol. The output has one row per input row, even for null or duplicate ids. Other columns
        are ignored. Empty input returns no rows.
        """
        _validate_escape(escape)
        settings = {"order": self.order, "fold_case": self.fold_case}
        scores = score_in_chunks(
            documents,
            id_column,
            text,
            self.trie.select("key", "followers.symbol", "followers.count"),
            functools.partial(_context_keys, **settings),
            functools.partial(_PpmCoder, escape=escape, **settings),
            "n_bytes long, code_bits double",
        )
        return _with_score(scores)


def compute_adaptive_scores(
    documents: DataFrame,
    order: int = 4,
    escape: str = "D",
    fold_case: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score like :meth:`PpmModel.score`, using a trie built from each text's own preceding bytes.

    This measures how repetitive a text is, in any language, without training or a shuffle.
    Long texts are not truncated, and null or empty texts encode only the end-of-text symbol. The
    output has one row per input row, even for null or duplicate ids. Other columns are ignored.
    Empty input returns no rows.
    """
    _validate_order(order)
    _validate_escape(escape)
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("double")
    def code_bits(texts: pa.Array) -> pa.Array:
        batches = iter_slices(texts, ADAPTIVE_SLICE_BYTES)
        bits = [
            _adaptive_code_lengths(batch, order, fold_case, escape) for batch in batches
        ]
        return pa.chunked_array(bits, pa.float64()).combine_chunks()

    scores = documents.select(
        column(id_column),
        F.octet_length(encode_utf8(text)).cast("long").alias("n_bytes"),
        code_bits(encode_utf8(text)).alias("code_bits"),
    )
    return _with_score(scores)


def _validate_order(order: int) -> None:
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}, not {order}")


def _validate_escape(escape: str) -> None:
    if escape not in ESCAPE_METHODS:
        raise ValueError(
            f"The escape method is one of {list(ESCAPE_METHODS)}, not {escape!r}"
        )


def _with_score(scores: DataFrame) -> DataFrame:
    return scores.withColumn("score", -math.log10(2) * F.col("code_bits"))


def _step_probabilities(
    counts: np.ndarray,
    candidate_total: np.ndarray,
    n_candidates: np.ndarray,
    escape: str,
) -> np.ndarray:
    """Return each symbol's probability in one context, or the escape probability if its count is 0.

    Candidates are the followers not excluded by a longer context. With no candidates, the escape
    probability is 1.
    """
    discount, escape_weight = ESCAPE_METHODS[escape]
    mass = candidate_total + (escape_weight - discount) * n_candidates
    weight = np.where(counts > 0, counts - discount, escape_weight * n_candidates)
    return np.divide(weight, mass, np.ones(len(mass)), where=n_candidates > 0)


def _symbol_mask(n_symbols: int) -> int:
    return (1 << SYMBOL_BITS * n_symbols) - 1


def _encode_ngrams(texts: list[bytes], order: int, fold_case: bool) -> pa.Array:
    """Pack each byte or end-of-text symbol (low bits) with its longest context (high bits)."""
    padding = bytes(order + 1)
    data = padding.join([b"", *texts, b""])
    symbols = (
        np.frombuffer(data.lower() if fold_case else data, np.uint8).astype(np.int16)
        + 1
    )
    padding_starts = lengths_to_offsets(text_lengths(texts) + len(padding))
    symbols[ranges(padding_starts, np.full(len(padding_starts), len(padding)))] = (
        BOUNDARY
    )
    ngram_count = padding_starts[-1]
    ngrams = np.zeros(ngram_count, np.int64)
    for shift in range(1, order + 2):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[shift : shift + ngram_count]
    is_target = np.ones(ngram_count, bool)
    is_target[ranges(padding_starts[1:] - order, np.full(len(texts), order))] = False
    return pa.array(ngrams[is_target])


def _context_keys(texts: list[bytes], order: int, fold_case: bool) -> pa.Array:
    """Return the keys of all trie nodes that may be visited when encoding these texts."""
    levels = [
        pa.array(
            _encode_ngrams(texts, order, fold_case).to_numpy() >> SYMBOL_BITS
        ).unique()
    ]
    for depth in reversed(range(order)):
        levels.append(pa.array(levels[-1].to_numpy() & _symbol_mask(depth)).unique())
    return pa.concat_arrays(levels)


class _PpmCoder:
    """Compute code lengths from a subset of the trie that includes every node's parent.

    A context's followers are a subset of its parent's. An escape therefore excludes exactly the
    followers of the child node, so their total count in the parent can be precomputed.
    """

    def __init__(self, nodes: pa.Table, order: int, fold_case: bool, escape: str):
        self._order = order
        self._fold_case = fold_case
        self._escape = escape
        nodes = nodes.sort_by("key")
        contexts = nodes["key"].to_numpy()
        symbols = nodes["symbol"].combine_chunks()
        counts = nodes["count"].combine_chunks().flatten().to_numpy()
        node_ids = symbols.value_parent_indices().to_numpy()
        edges = contexts[node_ids] << SYMBOL_BITS | symbols.flatten().to_numpy()
        self._counts = _SortedMap(edges, counts)
        masks = np.array([_symbol_mask(depth) for depth in range(order + 1)])
        parent_counts = self._counts[
            edges & masks[np.searchsorted(masks, contexts)][node_ids]
        ]
        sums = [
            np.bincount(node_ids, w, len(contexts))
            for w in (counts, None, parent_counts)
        ]
        self._nodes = _SortedMap(contexts, np.stack(sums, axis=1))

    def __call__(self, texts: list[bytes]) -> dict:
        ngrams = _encode_ngrams(texts, self._order, self._fold_case).dictionary_encode()
        unique_ngrams = ngrams.dictionary.to_numpy()
        sort_indices = np.argsort(unique_ngrams)
        bits = np.empty(len(unique_ngrams))
        bits[sort_indices] = -np.log2(self._probabilities(unique_ngrams[sort_indices]))
        lengths = text_lengths(texts)
        totals = np.add.reduceat(
            bits[ngrams.indices.to_numpy()], lengths_to_offsets(lengths + 1)[:-1]
        )
        return {"n_bytes": lengths, "code_bits": totals}

    def _probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        probabilities = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        n_excluded, excluded_total = np.zeros((2, len(ngrams)))
        for depth in range(self._order, -1, -1):
            edges = ngrams[pending] & _symbol_mask(depth + 1)
            counts = self._counts[edges]
            total, n_followers, total_in_parent = self._nodes[edges >> SYMBOL_BITS].T
            probabilities[pending] *= _step_probabilities(
                counts, total - excluded_total, n_followers - n_excluded, self._escape
            )
            escaped = counts == 0
            pending = pending[escaped]
            n_excluded = n_followers[escaped]
            excluded_total = total_in_parent[escaped]
        probabilities[pending] /= N_SYMBOLS - n_excluded
        return probabilities


class _SortedMap:
    """A vectorized lookup over sorted integer keys that returns zeros for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._values = np.concatenate([values, np.zeros((1, *values.shape[1:]))])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return self._values.take(
            np.where(self._keys[indices] == keys, indices, -1), axis=0
        )


def _adaptive_code_lengths(
    texts: list[bytes], order: int, fold_case: bool, escape: str
) -> np.ndarray:
    """Return each text's code length, backing off one context order at a time for all symbols."""
    ngrams = _encode_ngrams(texts, order, fold_case).to_numpy()
    n_symbols = text_lengths(texts) + 1
    text_ids = np.repeat(np.arange(len(texts)), n_symbols)
    probabilities = np.ones(len(ngrams))
    pending = np.arange(len(ngrams))
    child_level = None
    for depth in range(order, -1, -1):
        level = _AdaptiveTrieLevel(ngrams & _symbol_mask(depth + 1), text_ids)
        counts, total, n_candidates = level.before(pending)
        if child_level:
            for rows, followers in child_level.earlier_followers(pending):
                total[rows] -= level.occurrences(followers, before=pending[rows])
                n_candidates[rows] -= 1
        probabilities[pending] *= _step_probabilities(
            counts, total, n_candidates, escape
        )
        pending, child_level = pending[counts == 0], level
    *_, n_excluded = child_level.before(pending)
    probabilities[pending] /= N_SYMBOLS - n_excluded
    return np.add.reduceat(-np.log2(probabilities), lengths_to_offsets(n_symbols)[:-1])


class _AdaptiveTrieLevel:
    """One level of each text's trie, with its state just before any position in that text.

    ``edges`` holds the context and symbol at each position. A stable sort keeps equal edges in text
    order, so an edge's running count is its rank within that run.
    """

    def __init__(self, edges: np.ndarray, text_ids: np.ndarray):
        by_edge, self._edge_starts, self._counts = _group_into_runs(edges, text_ids)
        self._timeline = self._edge_starts[by_edge] * len(edges) + by_edge
        by_context, context_starts, self._totals = _group_into_runs(
            edges >> SYMBOL_BITS, text_ids
        )
        is_new_edge = self._counts[by_context] == 0
        n_new_edges = lengths_to_offsets(is_new_edge)
        self._debuts = by_context[is_new_edge]
        self._first_debut = n_new_edges[context_starts]
        self._n_followers = (
            n_new_edges[context_starts + self._totals] - self._first_debut
        )

    def before(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the edge, context and distinct follower counts before each position."""
        return (
            self._counts[positions],
            self._totals[positions],
            self._n_followers[positions],
        )

    def earlier_followers(
        self, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the followers already seen in each position's context.

        Step ``n`` yields the indices into ``positions`` that have an ``n``th follower, and the
        position of that follower's first occurrence.
        """
        rows = np.arange(len(positions))
        n_followers = self._n_followers[positions]
        for rank in range(n_followers.max(initial=0)):
            rows = rows[n_followers[rows] > rank]
            yield rows, self._debuts[self._first_debut[positions[rows]] + rank]

    def occurrences(self, positions: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Count occurrences of the edge at ``positions[i]`` prior to position ``before[i]``."""
        starts = self._edge_starts[positions]
        return (
            np.searchsorted(self._timeline, starts * len(self._timeline) + before)
            - starts
        )


def _group_into_runs(
    keys: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by key and text; return the sort order and each position's run start and rank."""
    order = np.argsort(keys, kind="stable")
    indices = np.arange(len(keys))
    is_first = (np.diff(keys[order], prepend=-1) != 0) | (
        np.diff(text_ids[order], prepend=-1) != 0
    )
    sorted_starts = np.maximum.accumulate(indices * is_first)
    starts, ranks = np.empty((2, len(keys)), np.int64)
    starts[order], ranks[order] = sorted_starts, indices - sorted_starts
    return order, starts, ranks
