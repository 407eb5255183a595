import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm import pfor, token_counts, tokenizing
from foldwise.llm.token_files import (
    to_arrow_uri,
    open_token_file,
    read_token_files,
    write_token_files,
)
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZ9éàß語 \u0085 　\x1c\x00\U0001f600",
    *("'s", "  ", "\n\n", "...", "<|endoftext|>"),
]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return tokenizing.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
    )
)
def test_cached_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, reference = encoders
    ids, lengths = encoder.encode([text.encode() for text in texts])
    expected = [encode_token_ids(reference, text) for text in texts]
    assert lengths.tolist() == list(map(len, expected))
    assert ids.tolist() == sum(expected, [])


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 2000)
    encoder, reference = encoders
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert encoder.encode([text.encode()])[0].tolist() == encode_token_ids(
            reference, text
        )


def test_histogram_gives_totals_quantiles_and_truncated_counts(
    odd_documents, tokenizer, monkeypatch
):
    monkeypatch.setattr(token_counts, "LENGTHS_PER_BAND", 32)
    lengths = np.array(
        [len(encode_token_ids(tokenizer, text)) for _, text, *_ in EDGE_CASE_ROWS]
    )
    histogram_df = token_counts.length_histogram(odd_documents)
    expected = [
        (
            n,
            count,
            len(tail),
            tail.sum(),
            lengths.clip(max=n).sum(),
            (lengths <= n).mean(),
        )
        for n, count in Counter(lengths.tolist()).items()
        for tail in [lengths[lengths >= n]]
    ]
    assert_rows_equal(histogram_df, expected)
    assert token_counts.corpus_totals(histogram_df) == (len(lengths), lengths.sum())
    probabilities = [0, 0.2, 0.5, 0.9, 1]
    limits = [0, 1, 7, 50, 2048, 10**9]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf").tolist()
    assert token_counts.length_quantiles(histogram_df, probabilities) == quantiles
    totals = [lengths.clip(max=limit).sum() for limit in limits]
    assert token_counts.truncated_token_counts(histogram_df, limits) == totals


def test_empty_corpus_has_empty_histogram(no_documents):
    histogram_df = token_counts.length_histogram(no_documents)
    assert histogram_df.count() == 0
    assert token_counts.length_quantiles(histogram_df, [0.5]) == [None]
    assert token_counts.truncated_token_counts(histogram_df, [8]) == [0]


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 700), st.integers(0, 32), st.floats(0.1, 100), st.integers(0, 99))
def test_pfor_blocks_round_trip(n_values, bits, percentile, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**bits, n_values, dtype=np.uint32)
    values[rng.random(n_values) < 0.03] = rng.integers(0, 2**32)
    data, offsets = pfor.encode_blocks(values, percentile)
    assert pfor.decode_blocks(data, offsets[:-1])[:n_values].tolist() == values.tolist()


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 50_000 + np.arange(128, dtype=np.uint32) % 8
    values[[5, 77]] = 2**32 - 1
    data, offsets = pfor.encode_blocks(values, 90)
    assert data[:7].view(pfor.HEADER).item() == (50_000, 3, 2, 4)
    assert offsets.tolist() == [0, 7 + 3 * 16 + 2 + 2 * 4]
    assert data[55:57].tolist() == [5, 77]


def test_token_files_store_all_rows_in_id_order(
    spark, odd_documents, tokenizer, tmp_path
):
    output_dir = str(tmp_path / "a corpus")
    write_token_files(odd_documents, output_dir, end_id=2)
    expected, start = [], 0
    sorted_by_crc = sorted(
        EDGE_CASE_ROWS, key=lambda row: zlib.crc32((row[1] or "").encode())
    )
    for doc_id, text, *_ in sorted(
        sorted_by_crc, key=lambda row: (row[0] is None, row[0])
    ):
        ids = [*encode_token_ids(tokenizer, text), 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        start += len(ids)
    assert_rows_equal(read_token_files(spark, output_dir), expected)
    with pytest.raises(FileExistsError):
        write_token_files(odd_documents, output_dir, end_id=2)


def test_full_files_roll_over_and_support_range_reads(
    spark, table, tokenizer, tmp_path
):
    text = generate_text(0, 230_000)
    df = table([(1, text, None, None)] * 3, DOCUMENT_SCHEMA)
    manifest = write_token_files(
        df, str(tmp_path), 50_256, tokens_per_file=1000
    ).collect()
    ids = [*encode_token_ids(tokenizer, text), 50_256]
    assert sorted(entry.start for entry in manifest) == [0, len(ids), 2 * len(ids)]
    with open_token_file(str(tmp_path / manifest[0].file)) as file:
        for start, stop in [(0, 0), (127, 129), (5000, 9000), (len(ids) - 3, len(ids))]:
            assert file.read(start, stop).tolist() == ids[start:stop]
        with pytest.raises(IndexError):
            file.read(0, len(ids) + 1)


def test_failed_task_attempt_does_not_corrupt_corpus(spark, table, tmp_path):
    (entry,) = write_token_files(
        table(EDGE_CASE_ROWS[:1], DOCUMENT_SCHEMA), str(tmp_path), 2
    ).collect()
    # Simulate a partially written file left by a lost executor.
    (tmp_path / "stray.pfor").write_bytes((tmp_path / entry.file).read_bytes()[:-9])
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(ValueError, match="cut short"), open_token_file(
        f"{tmp_path}/stray.pfor"
    ):
        pass


def test_empty_corpus_round_trips(spark, no_documents, tmp_path):
    assert write_token_files(no_documents, str(tmp_path), 2).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_converts_hadoop_paths_to_arrow_uris():
    # The bucket and host names are placeholders.
    assert to_arrow_uri("s3a://corpus/s3a:v 1/x.pfor") == "s3://corpus/s3a:v%201/x.pfor"
    assert to_arrow_uri("hdfs://names:8020/100%") == "hdfs://names:8020/100%25"
    assert to_arrow_uri("/data/v 1") == "/data/v 1"
