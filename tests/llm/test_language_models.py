import math
from collections import Counter, defaultdict

import pytest

from foldwise.llm import count_tables
from foldwise.llm.ppm import PpmModel, compute_adaptive_scores
from foldwise.llm.unigram import UnigramModel
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

END = 256
SHORT_ROWS = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 1000]


def iter_ngram_contexts(text, order):
    symbols = (*[END] * order, *(text or "").encode(), END)
    for pos in range(order, len(symbols)):
        yield [symbols[pos - depth : pos] for depth in range(order, -1, -1)], symbols[
            pos
        ]


def reference_code_bits(train_texts, text, order, escape, adaptive=False):
    trie, bits = defaultdict(Counter), 0.0
    for contexts, symbol in (
        event
        for train_text in train_texts
        for event in iter_ngram_contexts(train_text, order)
    ):
        for context in contexts:
            trie[context][symbol] += 1
    for contexts, symbol in iter_ngram_contexts(text, order):
        excluded = set()
        for context in contexts:
            counts = {s: n for s, n in trie[context].items() if s not in excluded}
            weights = {s: n if escape == "C" else 2 * n - 1 for s, n in counts.items()}
            if weights:
                total_weight = sum(weights.values()) + len(weights)
                bits -= math.log2(weights.get(symbol, len(weights)) / total_weight)
            if symbol in weights:
                break
            excluded |= weights.keys()
        else:
            bits += math.log2(257 - len(excluded))
        if adaptive:
            for context in contexts:
                trie[context][symbol] += 1
    return bits


@pytest.mark.parametrize(("order", "escape"), [(0, "C"), (2, "C"), (4, "D"), (6, "D")])
def test_code_lengths_match_reference(table, monkeypatch, order, escape):
    monkeypatch.setattr(count_tables, "CHUNK_BYTES", 200)
    train_rows = SHORT_ROWS[:6]
    model = PpmModel.fit(table(train_rows, DOCUMENT_SCHEMA), order)
    expected = [
        (doc_id, len((text or "").encode()), bits, -bits * math.log10(2))
        for doc_id, text, *_ in SHORT_ROWS
        for bits in [
            reference_code_bits([row[1] for row in train_rows], text, order, escape)
        ]
    ]
    assert_rows_equal(
        model.score(
            with_conflicting_columns(table(SHORT_ROWS, DOCUMENT_SCHEMA)), escape
        ),
        expected,
    )


@pytest.mark.parametrize(("order", "escape"), [(0, "C"), (2, "C"), (4, "D"), (6, "D")])
def test_adaptive_code_lengths_match_reference(table, order, escape):
    rows = [
        *SHORT_ROWS,
        (70, generate_text(5, 6000), None, None),
        (71, "\0a\0a\0\0", None, None),
    ]
    expected = [
        (doc_id, len((text or "").encode()), bits, -bits * math.log10(2))
        for doc_id, text, *_ in rows
        for bits in [reference_code_bits([], text, order, escape, adaptive=True)]
    ]
    documents = with_conflicting_columns(table(rows, DOCUMENT_SCHEMA)).coalesce(1)
    assert_rows_equal(compute_adaptive_scores(documents, order, escape), expected)


def test_repetitive_text_has_fewer_adaptive_bits_per_byte(table):
    rows = [
        (1, generate_text(3, 2000), None, None),
        (2, generate_text(3, 20) * 3000, None, None),
    ]
    varied, repetitive = sorted(
        compute_adaptive_scores(table(rows, DOCUMENT_SCHEMA)).collect()
    )
    assert (
        repetitive.code_bits / repetitive.n_bytes
        < varied.code_bits / varied.n_bytes / 5
    )


def test_symbol_exclusion_matches_hand_computed_example(table):
    model = PpmModel.fit(table([(1, "aab", None, None)], DOCUMENT_SCHEMA), order=1)
    # P(escape from start) = 1/2; P("b") with "a" excluded = 1/(2 + 2); P(END | "b") = 1/2.
    (scored,) = model.score(
        table([(1, "b", None, None)], DOCUMENT_SCHEMA), "C"
    ).collect()
    assert scored.code_bits == pytest.approx(4)


def test_long_texts_are_not_truncated_and_noise_needs_more_bits(table, odd_documents):
    model = PpmModel.fit(odd_documents, fold_case=True)
    text = generate_text(77, 400)
    variants = [text, text.upper(), text[::-1], " ".join([text] * 1000)]
    df = table(
        [(n, variant, None, None) for n, variant in enumerate(variants)],
        DOCUMENT_SCHEMA,
    )
    original_bits, upper_bits, reversed_bits, long_bits = (
        row.code_bits for row in sorted(model.score(df).collect())
    )
    assert original_bits == upper_bits < reversed_bits / 3
    assert long_bits == pytest.approx(1000 * original_bits, rel=0.02)


def test_unigram_scores_match_reference(table, odd_documents):
    counts = Counter(
        token
        for row in EDGE_CASE_ROWS[:6]
        for token in [*split_on_whitespace(row[1]), END]
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((n + 1) / smoothed_total) for n in token_counts),
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for token_counts in [
            [counts[token] for token in [*split_on_whitespace(text), END]]
        ]
    ]
    assert_rows_equal(
        UnigramModel.fit(table(EDGE_CASE_ROWS[:6], DOCUMENT_SCHEMA)).score(
            odd_documents
        ),
        expected,
    )


def test_empty_tables(table, no_documents):
    df = table([(1, "ab", None, None)], DOCUMENT_SCHEMA)
    assert PpmModel.fit(no_documents).score(df).first().score == pytest.approx(
        -7.2297994
    )
    assert_rows_equal(UnigramModel.fit(no_documents).score(df), [(1, 2, 0, 0.0)])
    assert PpmModel.fit(df).score(no_documents).count() == 0
    assert compute_adaptive_scores(no_documents).collect() == []
