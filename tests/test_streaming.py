"""Tests that streaming jobs produce the same result regardless of batching, restarts and replays."""

import os
import shutil
from pathlib import Path

import pytest

from foldwise import Preprocessor, Regressor, TrainingSet
from foldwise.exams import streams
from foldwise.exams.tables import load_or_fit_baseline
from foldwise.frames import aggregate
from foldwise.operators.lookup import lookup_join
from foldwise.runtime import materialize_bucketed
from foldwise.streaming.batch_table import BatchTable
from foldwise.streaming.feeds import deduplicate_stream, read_parquet_stream, start
from foldwise.streaming.monitoring import lookup_batch_labels
from foldwise.streaming.refit import (
    IncrementalFit,
    load_current_model,
    start_incremental_refit,
)
from tests.support import assert_rows_equal, get_physical_plan, setting

OLD_TIMESTAMP = 1_000_000_000
SOURCE_TABLE_BY_QUERY = {
    streams.stream_score_job: "score_requests",
    streams.stream_score_upsert: "score_requests",
    streams.stream_input_quality: "score_requests",
    streams.stream_prediction_stats: "score_requests",
    streams.stream_evaluate: "outside_forecasts",
    streams.stream_refit_ridge: "exam_train",
}


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_QUERY, ids=lambda job: job.__name__)
def test_job_resumes_after_crash(spark, odd_dir, tmp_path, job):
    source_name = f"{SOURCE_TABLE_BY_QUERY[job]}.parquet"
    output_dir = tmp_path / "output"
    late_files = ["part-0.parquet", "part-1.parquet"]
    input_dir = shutil.copytree(
        odd_dir,
        tmp_path / "tables",
        ignore=lambda path, _: late_files if path.endswith(source_name) else [],
    )
    job(spark, str(input_dir), str(output_dir))

    # Clear the commit log to simulate a crash after the batch wrote its output but before it committed.
    for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    for name in late_files:
        os.utime(
            shutil.copy(Path(odd_dir, source_name, name), input_dir / source_name),
            (OLD_TIMESTAMP, OLD_TIMESTAMP),
        )
    assert_rows_equal(job(spark, str(input_dir), str(output_dir)), job(spark, odd_dir))


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_QUERY, ids=lambda job: job.__name__)
def test_empty_source_directory_produces_no_rows(spark, odd_dir, tmp_path, job):
    source_name = f"{SOURCE_TABLE_BY_QUERY[job]}.parquet"
    input_dir = shutil.copytree(
        odd_dir,
        tmp_path / "in",
        ignore=lambda path, names: names if path.endswith(source_name) else [],
    )
    assert job(spark, str(input_dir)).collect() == []


def test_restart_reuses_saved_model(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    streams.stream_score_job(spark, odd_dir, output_dir)
    saved_json = Path(output_dir, "model", "model.json").read_text()
    assert (
        load_or_fit_baseline(spark, str(tmp_path / "no tables"), output_dir).metadata[
            "n_samples"
        ]
        > 0
    )
    assert Path(output_dir, "model", "model.json").read_text() == saved_json


def test_batch_lookup_does_not_shuffle_bucketed_labels(spark):
    labels_df = materialize_bucketed(
        spark.range(1000).selectExpr("id", "id / 2 AS truth"), "id", "labels"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        matched_df = lookup_batch_labels(
            spark.range(300).selectExpr("id % 3 * 600 AS id"), labels_df
        )
        plan = get_physical_plan(matched_df)
        assert (
            plan.count("Exchange") == 1
            and "Bucketed: true" in plan
            and "Sort" not in plan
        )
        assert_rows_equal(matched_df, [(0, 0.0), (600, 300.0)])


def test_stream_static_join_spreads_skewed_key_across_partitions(spark, tmp_path):
    spark.range(0, 800, numPartitions=8).selectExpr("7L AS k").write.parquet(
        str(tmp_path / "feed")
    )
    stream_df = read_parquet_stream(spark, str(tmp_path / "feed"), "k bigint")
    sink = BatchTable(str(tmp_path))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            joined_df = lookup_join(
                stream_df, spark.range(10).selectExpr("id AS k", "-id AS v"), ["k"]
            )
            tasks_df = joined_df.selectExpr("v", "spark_partition_id() AS task")
            start(tasks_df, sink.update, str(tmp_path), None).awaitTermination()
    assert_rows_equal(sink.read(spark).groupBy("v").count(), [(-7, 800)])
    assert sink.read(spark).distinct().count() > 1


def test_compaction_limits_directory_count(spark, table, tmp_path):
    totals = BatchTable(
        str(tmp_path), lambda df: aggregate(df, ["k"], "sum(n) AS n"), 1
    )
    for batch_id in range(10):
        totals.update(table([("all", 1)], "k string, n bigint"), batch_id)
    assert_rows_equal(totals.read(spark), [("all", 10)])
    assert len(list((tmp_path / "parts").iterdir())) == 3


def test_deduplicates_stream_across_micro_batches(spark, tmp_path):
    duplicates_df = spark.range(0, 3000, numPartitions=3).selectExpr(
        "IF(id % 500 = 1, id, 0) AS key"
    )
    duplicates_df.write.parquet(str(tmp_path / "feed"))
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "feed"), "key bigint", batch_bytes=1
    )
    sink = BatchTable(str(tmp_path / "delivered"))
    start(
        deduplicate_stream(stream_df, "key"), sink.update, str(tmp_path), None
    ).awaitTermination()
    assert_rows_equal(sink.read(spark), duplicates_df.distinct())
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_batch_table_compacts_and_ignores_replays(spark, table, tmp_path):
    totals = BatchTable(
        str(tmp_path), lambda df: aggregate(df, ["k"], "sum(n) AS n"), 2
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        totals.update(
            table([("all", 1), (str(batch_id), 1)], "k string, n bigint"), batch_id
        )
    assert_rows_equal(
        totals.read(spark), [("all", 4), *((str(batch_id), 1) for batch_id in range(4))]
    )
    batch_dirs = {
        Path(path).parent.name[:7] for path in totals.read(spark).inputFiles()
    }
    assert batch_dirs == {"batch-2", "batch-3"}


def test_incremental_fit_matches_batch_fit(spark, sample_rows, tmp_path):
    preprocessor = Preprocessor(["hours", "level"], ["kind"], impute_strategy="mean")
    incremental_fit = IncrementalFit(
        preprocessor, Regressor("ridge"), "y", str(tmp_path)
    )
    batches = [
        sample_rows.filter("hours IS NULL"),
        sample_rows.limit(0),
        sample_rows.filter("kind = 'd e'"),
        sample_rows.replace("a", "first seen last"),
    ]
    incremental_fit.update(batches[0], 0)
    incremental_fit.update(batches[1], 1)
    with pytest.raises(FileNotFoundError):
        load_current_model(spark, str(tmp_path))

    cumulative_df = batches[0]
    for batch_id in (2, 3):
        incremental_fit.update(batches[batch_id], batch_id)
        cumulative_df = cumulative_df.union(batches[batch_id])
        expected = Regressor("ridge").fit(
            TrainingSet(cumulative_df, preprocessor.fit(cumulative_df), "y")
        )
        model = load_current_model(spark, str(tmp_path))
        assert_rows_equal(model.coefficients(spark), expected.coefficients(spark))
        assert_rows_equal(
            model.features.catalog(spark), expected.features.catalog(spark)
        )


@pytest.mark.parametrize("columns", ["hours double", "kind string"])
def test_refit_limits_batch_size_and_supports_single_feature_type(
    spark, sample_rows, tmp_path, columns
):
    source_dir = sample_rows.inputFiles()[0].rpartition("/")[0]
    stream_df = read_parquet_stream(
        spark, source_dir, f"{columns}, y double", batch_bytes=1
    )
    preprocessor = Preprocessor(impute_strategy="mean")
    query = start_incremental_refit(
        stream_df, preprocessor, Regressor("lr"), "y", str(tmp_path)
    )
    query.awaitTermination()
    assert len(query.recentProgress) == len(sample_rows.inputFiles()) > 1
    assert load_current_model(spark, str(tmp_path)).metadata["n_samples"] == 900


def test_rejects_source_missing_schema_column(spark, odd_dir):
    with pytest.raises(ValueError, match="shoe_size"):
        read_parquet_stream(
            spark,
            f"{odd_dir}/score_requests.parquet",
            "request_id bigint, shoe_size int",
        )


def test_incremental_fit_rejects_impute_strategy_requiring_full_dataset(tmp_path):
    with pytest.raises(ValueError, match="impute strategy"):
        IncrementalFit(Preprocessor(["x"]), Regressor("ridge"), "y", str(tmp_path))
