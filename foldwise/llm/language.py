"""Nearest-centroid language identification on TF-IDF character n-gram vectors.

Each language has several centroids, fitted with spherical k-means (Dhillon and Modha 2001), so it
can cover dissimilar scripts and registers.

Short texts have low similarity to every centroid simply because they contain few n-grams: for a
text with ``m`` n-grams, the cosine similarity to its own language is about
``sqrt(m / (m + spread))``, where ``spread`` is fitted with the centroids. Distance is the relative
shortfall from this expected similarity, so a single threshold works for all text lengths.
"""

import functools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.rows import (
    column,
    prepare_workers,
    uniform,
    unpack_struct,
    encode_utf8,
)
from foldwise.llm.texts import text_lengths, list_array, iter_slices
from foldwise.runtime import materialize

UNDETERMINED = "und"
MAX_NGRAM = 3
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 8

# Fibonacci hashing constant: 2^32 divided by the golden ratio. It is odd and mixes bits well.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_SORT = 1 << 32 - FEATURE_BITS
_OTHER, _MARK, _LETTER = range(3)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "distance": pa.float64()}
)

Sparse = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``centroids[:, i]`` maps to ``languages[i]`` and ``spreads[i]``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    spreads: np.ndarray

    def identify(
        self, documents: DataFrame, max_distance: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``distance`` and ``rejected``, using only the full text.

        ``lang_pred`` is the language of the nearest centroid, with ties broken alphabetically, and
        ``score`` is the cosine similarity to it. Texts beyond ``max_distance`` are rejected. Null,
        empty and letterless texts get ``und``, score 0 and distance 1, and are rejected. A model
        with no languages labels all other texts ``und`` with a null distance and accepts them.

        All rows and columns are preserved, except that the new columns replace any with the same
        names.
        """
        prediction = self._verdict(documents.sparkSession, text)
        scored = documents.select(
            F.struct("*").alias("row"), prediction.alias("verdict")
        )
        scored = scored.select("row", "verdict.*")
        scored = scored.withColumn(
            "rejected", _is_rejected(F.col("distance"), max_distance)
        )
        return unpack_struct(scored, "row", *_PREDICTION_TYPE.names, "rejected")

    def drop_rejected(
        self, documents: DataFrame, max_distance: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Filter out rows that :meth:`identify` rejects, without adding columns or a shuffle."""
        distance = self._verdict(documents.sparkSession, text)["distance"]
        return documents.filter(~_is_rejected(distance, max_distance))

    def _verdict(self, spark: SparkSession, text: str) -> Column:
        prepare_workers(spark)
        model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double, distance double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.array(
                [model.value._nearest(*ngrams) for ngrams in _count_ngrams(texts)],
                _PREDICTION_TYPE,
            )

        return predict_language(encode_utf8(text))

    def _nearest(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[str, float, float | None]:
        if not len(features):
            return UNDETERMINED, 0.0, 1.0
        if not self.languages:
            return UNDETERMINED, 0.0, None
        similarities = _normalized_tfidf(
            features, counts, self.idf
        ) @ self.centroids.take(features, axis=0)
        best = similarities.argmax()
        ngram_count = counts.sum()
        similarity = min(float(similarities[best]), 1.0)
        expected = (ngram_count / (ngram_count + self.spreads[best])) ** 0.5
        return self.languages[best], similarity, max(1 - similarity / expected, 0.0)


def fit_language_model(
    labelled: DataFrame,
    max_texts_per_language: int = 1000,
    centroids_per_language: int = 4,
    seed: int = 42,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on up to ``max_texts_per_language`` distinct, untruncated texts per language.

    Sampling depends on the texts and the seed, not on row order or partitioning. Duplicate texts
    count once. Rows with a null label or no letters are ignored, as are all other columns. Empty
    input produces a model with no languages. Each centroid takes 256 KB, so a model that could
    exceed ``MAX_CENTROIDS`` raises ``ValueError``.
    """
    if min(max_texts_per_language, centroids_per_language) < 1:
        raise ValueError("Each language needs at least one text and one centroid")
    prepare_workers(labelled.sparkSession)
    valid_rows = labelled.filter(
        column(label).isNotNull() & column(text).rlike(r"\p{L}")
    ).select(
        column(label).cast("string").alias("language"), encode_utf8(text).alias("text")
    )
    sample = _sample_per_language(
        valid_rows,
        max_texts_per_language,
        MAX_CENTROIDS // centroids_per_language,
        seed,
    )

    @F.arrow_udf("features array<int>, counts array<int>")
    def count_ngrams(texts: pa.Array) -> pa.Array:
        fields = [
            list_array(np.concatenate(arrays).astype(np.int32), text_lengths(arrays))
            for arrays in zip(*_count_ngrams(texts))
        ]
        return pa.StructArray.from_arrays(fields, ["features", "counts"])

    ngram_counts = sample.select("language", count_ngrams("text").alias("ngrams"))
    ngram_counts = materialize(
        ngram_counts.select("language", "ngrams.*"), "language-sample"
    )
    ngram_counts = ngram_counts.filter("size(features) > 0")
    idf = _inverse_document_frequencies(ngram_counts)

    def fit_centroids(group: pa.Table) -> pa.Table:
        count_vectors = [
            (features.values.to_numpy(), counts.values.to_numpy())
            for features, counts in zip(group["features"], group["counts"])
        ]
        count_vectors.sort(key=lambda vector: [array.tobytes() for array in vector])
        vectors = [
            (features, _normalized_tfidf(features, counts, idf))
            for features, counts in count_vectors
        ]
        centroids = _spherical_kmeans(vectors, centroids_per_language, seed)
        similarities = (
            _cosine_similarities(vectors, centroids).max(axis=1).clip(1e-6, 1)
        )
        spread = np.median(
            [counts.sum() for _, counts in count_vectors] * (similarities**-2 - 1)
        )
        metadata = {"language": group["language"][0].as_py(), "spread": float(spread)}
        return pa.Table.from_pylist(
            [{**metadata, "centroid": centroid.copy()} for centroid in centroids.T]
        )

    schema = "language string, spread double, centroid array<float>"
    fitted = (
        ngram_counts.groupBy("language")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
        .sort_by("language")
    )
    centroids = (
        fitted["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    languages = tuple(fitted["language"].to_pylist())
    return LanguageModel(
        idf, centroids.T.copy(), languages, fitted["spread"].to_numpy()
    )


def _is_rejected(distance: Column, max_distance: float) -> Column:
    if not 0 <= max_distance < 1:
        raise ValueError(
            f"The greatest distance must lie in [0, 1), not {max_distance}"
        )
    return F.coalesce(distance > max_distance, F.lit(False))


def _sample_per_language(
    df: DataFrame, max_texts: int, max_languages: int, seed: int
) -> DataFrame:
    """Downsample each language to about ``2 * max_texts`` map-side, then apply the exact limit."""
    counts = df.groupBy("language").agg(F.approx_count_distinct("text"))
    counts = counts.limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages; use fewer centroids for each"
        )
    fractions = [
        F.lit(value)
        for language, count in counts
        for value in (language, 2 * max_texts / count)
    ]
    fraction = F.create_map(*fractions).cast("map<string, double>")[F.col("language")]
    sample_key = uniform(seed, F.col("text"))
    return (
        df.filter(sample_key < fraction)
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("language").orderBy(sample_key)),
        )
        .filter(F.col("place") <= max_texts)
    )


def _inverse_document_frequencies(ngram_counts: DataFrame) -> np.ndarray:
    doc_counts = (
        ngram_counts.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    doc_counts = doc_counts.toArrow()
    frequencies = np.zeros(N_FEATURES)
    frequencies[doc_counts["feature"].to_numpy()] = doc_counts["count"].to_numpy()
    return (1 + np.log((1 + ngram_counts.count()) / (1 + frequencies))).astype(
        np.float32
    )


def _spherical_kmeans(vectors: list[Sparse], k: int, seed: int) -> np.ndarray:
    """Return unit centroids as columns. Clusters are initialized randomly and dropped if empty."""
    assignments = np.random.default_rng(seed).permutation(len(vectors)) % k
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((k, N_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[np.unique(assignments)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T.copy()
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
    return centroids


def _cosine_similarities(vectors: list[Sparse], centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _count_ngrams(texts: pa.Array) -> Iterator[Sparse]:
    """Yield each text's hashed n-grams and their counts, or empty arrays if it has no letters."""
    for batch in iter_slices(texts):
        for start in range(0, len(batch), _TEXTS_PER_SORT):
            yield from _count_ngrams_batch(batch[start : start + _TEXTS_PER_SORT])


def _count_ngrams_batch(texts: list[bytes]) -> Iterator[Sparse]:
    """Normalize a batch of texts and count their n-grams.

    Letters and marks are lowercased, and each run of other characters collapses to one space.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), text_lengths(padded))
    categories = _character_categories().take(code_points)
    text_starts = np.searchsorted(text_ids, np.arange(len(texts), dtype=np.uint32))
    has_letter = np.maximum.reduceat(categories, text_starts) == _LETTER
    in_word = categories != _OTHER
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[text_starts] = True
    code_points = np.where(in_word, code_points, ord(" "))[keep_mask]
    text_ids = text_ids[keep_mask] << FEATURE_BITS

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        within_text = text_ids[offset:] == text_ids[: len(hashes)]
        keys.append((text_ids[offset:] | hashes >> 32 - FEATURE_BITS)[within_text])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    bounds = np.searchsorted(
        keys >> FEATURE_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    features = (keys & N_FEATURES - 1).astype(np.intp)
    for start, stop in zip(
        bounds.tolist(), np.where(has_letter, bounds[1:], 0).tolist()
    ):
        yield features[start:stop], counts[start:stop]


@functools.cache
def _character_categories() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    major_classes = np.frombuffer("".join(categories).encode(), "S1")[::2]
    return np.select(
        [major_classes == b"L", major_classes == b"M"], [_LETTER, _MARK], _OTHER
    ).astype(np.uint8)
