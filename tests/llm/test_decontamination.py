import random
import re

import numpy as np
import pytest

from foldwise.llm import decontamination
from foldwise.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    winnow,
)
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    to_lowercase_bytes,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", to_lowercase_bytes(text))
    )


def reference_overlap(rows, items, window):
    ngram_index = {}
    for item_id, words in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ):
        for pos in range(max(len(words) - window, 0) + 1):
            ngram_index.setdefault(words[pos : pos + window], set()).add(item_id)
    for doc_id, text, *_ in rows:
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for length in set(map(len, ngram_index)):
            for pos in range(len(words) - length + 1):
                if words[pos : pos + length] in ngram_index:
                    hit_positions.update(range(pos, pos + length))
                    matched_ids |= ngram_index[words[pos : pos + length]] - {None}
        starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
        ends = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids
        ), spans, contaminated


@pytest.mark.parametrize("span", [1, 2, 8, 13])
def test_winnowing_selects_a_fingerprint_in_every_window(span):
    hashes = np.random.default_rng(span).integers(0, 2**63, 5000, dtype=np.uint64)
    positions, _ = winnow(hashes, np.arange(5000, 0, -1), span)
    ngrams_per_window = span - span // 2
    assert np.diff(positions, prepend=-1).max() <= ngrams_per_window
    assert len(positions) / 5000 == pytest.approx(2 / (ngrams_per_window + 1), rel=0.05)


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(13, "ab"), (5, "abcd"), (1, "abcdefghij")]
)
def test_overlap_matches_reference_on_repetitive_texts(table, window, vocabulary):
    rng = random.Random(window)
    items = [
        (n, " ".join(rng.choices(vocabulary[:4], k=n))) for n in range(window // 2, 24)
    ]
    rows = [
        (n, ", ".join(rng.choices(vocabulary, k=n)), None, None) for n in range(150)
    ]
    actual = compute_benchmark_overlap(
        table(rows, DOCUMENT_SCHEMA), table(items, ITEM_SCHEMA), window
    )
    assert_rows_equal(actual, reference_overlap(rows, items, window))


def test_partial_matches_and_hash_collisions_are_not_hits(table, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    passage = [f"same0start{letter}same0ending" for letter in "abcdefghijklm"]
    texts = [
        passage,
        passage[:12],
        passage[1:],
        [*passage[:6], passage[0], *passage[7:]],
    ]
    texts += [[*passage, *["x"] * 247], [*passage, *["x"] * 248]]
    df = table(
        [(n, " ".join(words), None, None) for n, words in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    benchmark_df = table([(1, "-".join(passage).upper())], ITEM_SCHEMA)
    overlaps = sorted(compute_benchmark_overlap(df, benchmark_df).collect())
    assert [row.n_hit for row in overlaps] == [13, 0, 0, 0, 13, 13]
    assert [row.doc_id for row in overlaps if row.contaminated] == [0, 4]


def test_handles_edge_cases_in_documents_and_benchmark(table, odd_documents):
    suffix = " ".join(generate_text(2, 150_000).split()[-15:])
    items = [
        (1, None),
        (2, "?!"),
        (3, "one"),
        (4, suffix),
        (4, suffix),
        (None, generate_text(3, 40)),
    ]
    items += [(10, "a " * 13), (9, generate_text(5, 25)), (11, "ÄÖ"), (12, "äö")]
    benchmark_df = with_conflicting_columns(table(items, ITEM_SCHEMA))
    expected = list(reference_overlap(EDGE_CASE_ROWS, items, 13))
    assert_rows_equal(compute_benchmark_overlap(odd_documents, benchmark_df), expected)
    clean_df = drop_contaminated(odd_documents, benchmark_df)
    assert clean_df.columns == odd_documents.columns
    expected_clean = [
        row for row, overlap in zip(EDGE_CASE_ROWS, expected) if not overlap[-1]
    ]
    assert_rows_equal(clean_df.select(clean_df.columns[:4]), expected_clean)


def test_empty_tables(table, odd_documents, no_documents):
    assert_rows_equal(
        compute_benchmark_overlap(odd_documents, table([], ITEM_SCHEMA)),
        reference_overlap(EDGE_CASE_ROWS, [], 13),
    )
    assert (
        compute_benchmark_overlap(
            no_documents, table([(1, "a b")], ITEM_SCHEMA)
        ).count()
        == 0
    )
