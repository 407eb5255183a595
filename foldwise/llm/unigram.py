"""A word-level unigram model with additive smoothing, used as a language modeling baseline."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.count_tables import Scorer, count_keys, score_in_chunks
from foldwise.llm.texts import split_words
from foldwise.runtime import materialize


@dataclass(frozen=True)
class UnigramModel:
    """Unigram counts of ASCII-lowercased words split on ASCII whitespace, plus an EOS token."""

    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, documents: DataFrame, text: str = "text") -> "UnigramModel":
        """Count token frequencies. Null texts are treated as empty and duplicates are included."""
        counts = count_keys(documents, text, _extract_words, "binary")
        counts = materialize(counts, "word-counts")
        n_texts = documents.count()
        n_words, n_distinct = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        return cls(counts, n_texts, n_words + n_texts, n_distinct + (n_texts > 0))

    def score(
        self,
        documents: DataFrame,
        smoothing: float = 1.0,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known`` and log10 probability ``score``.

        Out-of-vocabulary tokens share one extra vocabulary entry. A null or empty text contains
        only the EOS token. Each input row produces one output row, regardless of its id. Other
        columns are ignored.
        """
        n_eos = self.n_texts
        total = self.n_tokens + smoothing * (self.n_distinct + 1)

        def make_scorer(entries: pa.Table) -> Scorer:
            count_by_word = dict(
                zip(entries["key"].to_numpy(), entries["count"].to_numpy().tolist())
            )

            def score_texts(texts: list[bytes]) -> dict:
                words = split_words(texts)
                encoded = words.take().dictionary_encode()
                distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
                counts = np.array(
                    [count_by_word.get(word, 0) for word in distinct] + [n_eos]
                )
                tokens = np.insert(
                    encoded.indices.to_numpy(), words.offsets[1:], len(distinct)
                )
                starts = words.offsets[:-1] + np.arange(len(texts))
                return {
                    "n_tokens": words.counts + 1,
                    "n_known": np.add.reduceat(np.sign(counts)[tokens], starts),
                    "score": np.add.reduceat(
                        np.log10((counts + smoothing) / total)[tokens], starts
                    ),
                }

            return score_texts

        schema = "n_tokens long, n_known long, score double"
        return score_in_chunks(
            documents,
            id_column,
            text,
            self.word_counts,
            _extract_words,
            make_scorer,
            schema,
        )


def _extract_words(texts: list[bytes]) -> pa.Array:
    return split_words(texts).take()
