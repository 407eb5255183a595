"""End-to-end tests for the queries and the corpus pipeline on the provided tables."""

import zlib

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from foldwise.llm import queries, queries_sql
from foldwise.runtime import materialize
from tests.llm.samples import split_on_whitespace
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_simhash import reference_near_duplicates
from tests.llm.test_tokens import encode_token_ids
from tests.support import as_rows, assert_rows_equal, column, read, run_sql


@pytest.fixture(scope="module")
def documents(given_dir):
    return read(given_dir, "documents").sort_values("doc_id")


def is_held_out(doc_ids, n_folds):
    return [zlib.crc32(str(doc_id).encode()) % n_folds == 2 for doc_id in doc_ids]


def collect_sorted_by_id(df):
    return df.toPandas().sort_values("doc_id")


def test_token_counts_and_files(spark, given_dir, documents, tokenizer):
    encoded = [
        np.array([*encode_token_ids(tokenizer, text), 2], "<u4")
        for text in documents.text
    ]
    lengths = np.array(list(map(len, encoded)))
    offsets = lengths.cumsum() - lengths
    checksums = map(zlib.crc32, encoded)
    expected = zip(documents.doc_id, offsets, lengths, checksums)
    assert_rows_equal(queries.token_ids(spark, given_dir), expected)
    histogram = queries.token_counts(spark, given_dir).select("n_tokens", "n_docs")
    assert_rows_equal(histogram, zip(*np.unique_counts(lengths - 1)))


def test_language_id_on_held_out_documents(spark, given_dir, documents):
    result = collect_sorted_by_id(queries.language_id(spark, given_dir))
    assert result.held_out.tolist() == is_held_out(documents.doc_id, 4)
    holdout_df = result[result.held_out].merge(documents.dropna())
    assert (holdout_df.lang_pred == holdout_df.lang).mean() >= 0.95


def test_shuffled_shards(spark, given_dir, documents):
    result = collect_sorted_by_id(queries.shuffled_shards(spark, given_dir))
    texts = [(text or "").encode() for text in documents.text]
    assert result["size"].tolist() == [len(text) + 16 for text in texts]
    assert result.text_crc32.tolist() == list(map(zlib.crc32, texts))
    assert sorted(40 * result.slot + result.shard) == list(range(len(documents)))


def test_nearest_neighbours_against_brute_force(spark, given_dir):
    expected = set(run_sql(given_dir, queries_sql.EXACT_NEAREST_NEIGHBOURS)[1])
    actual = set(
        as_rows(
            queries.nearest_neighbours(spark, given_dir).select("query_id", "vec_id")
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_language_model_scores(spark, given_dir, documents):
    connection = duckdb.connect()
    connection.register(
        "documents", documents.assign(held_out=is_held_out(documents.doc_id, 7))
    )
    expected = connection.sql(queries_sql.UNIGRAM_BASELINE)
    result = queries.language_model_scores(spark, given_dir).toPandas()
    assert_rows_equal(result[expected.columns], expected.fetchall())
    assert (result.score < 0).all() and result[
        result.held_out
    ].bits_per_symbol.median() < 3


def test_benchmark_contamination(spark, given_dir):
    expected_columns, expected = run_sql(given_dir, queries_sql.BENCHMARK_CONTAMINATION)
    result = queries.benchmark_contamination(spark, given_dir)
    assert result.columns == expected_columns and any(row[-1] for row in expected)
    assert_rows_equal(result, expected)


def test_source_mix(spark, given_dir, documents):
    result = collect_sorted_by_id(queries.source_mix(spark, given_dir))
    assert result["size"].tolist() == [
        len(split_on_whitespace(text)) for text in documents.text
    ]
    assert result.taken.between(0, 2 * result["size"]).all()
    sources = result.groupby("source", dropna=False)
    assert sources.target.first().sum() == pytest.approx(1.5 * result["size"].sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()


def run_stages(spark, docs, data_dir):
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize(stage(spark, outputs[-1] if outputs else docs, data_dir), name)
        )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return outputs


@pytest.mark.parametrize("source", ["given", "odd_documents", "no_documents"])
def test_each_stage_processes_previous_stage_output(spark, given_dir, request, source):
    docs = queries.read(spark, given_dir, "documents")
    docs = docs if source == "given" else request.getfixturevalue(source)
    outputs = run_stages(spark, docs, given_dir)
    lang_filtered, deduplicated, decontaminated, mixed, _ = map(as_rows, outputs)
    assert all(any(map(str.isalpha, row[1])) for row in lang_filtered)
    canonical_ids = {
        canonical_id for _, _, canonical_id in reference_near_duplicates(lang_filtered)
    }
    assert {row[0] for row in deduplicated} == canonical_ids
    overlaps = reference_overlap(
        deduplicated, as_rows(read(given_dir, "benchmark")), 13
    )
    assert_rows_equal(
        decontaminated,
        [row for row, overlap in zip(deduplicated, overlaps) if not overlap[-1]],
    )
    assert set(mixed) <= set(decontaminated)
    assert_rows_equal(zip(column(outputs[-1], "doc_id")), [row[:1] for row in mixed])
    if source == "given":
        assert (
            0.95 * docs.count()
            <= len(lang_filtered)
            > len(deduplicated)
            > len(decontaminated)
        )
        words_before, words_after = (
            sum(len(split_on_whitespace(row[1])) for row in rows)
            for rows in (decontaminated, mixed)
        )
        assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
        assert_rows_equal(corpus_pipeline.run(spark, given_dir), outputs[-1])
