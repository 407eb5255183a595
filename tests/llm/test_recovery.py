"""Results are unchanged when shuffle outputs are lost mid-job, as on executor failure."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from foldwise.llm import queries, sharding
from tests.support import as_rows, assert_rows_equal, setting


def lose_outputs(context, finished):
    """Unregister all shuffle outputs once per running job and return the stage retry count."""
    tracker = context.statusTracker()
    spark_env = context._jsc.sc().env()

    def get_stages(job_id):
        job_info = tracker.getJobInfo(job_id)
        return filter(
            None, map(tracker.getStageInfo, job_info.stageIds if job_info else ())
        )

    affected_jobs = set()
    while not finished.wait(0.002):
        for job_id in set(tracker.getActiveJobsIds()) - affected_jobs:
            if any(stage.numActiveTasks for stage in get_stages(job_id)):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_jobs.add(job_id)
    return sum(
        stage.currentAttemptId
        for job_id in affected_jobs
        for stage in get_stages(job_id)
    )


def assert_recovers(spark, query):
    expected = as_rows(query())
    finished = threading.Event()
    shuffle_partitions = str(2 * spark.sparkContext.defaultParallelism)
    with (
        setting(spark, "spark.sql.shuffle.partitions", shuffle_partitions),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        ThreadPoolExecutor(1) as pool,
    ):
        retries_future = pool.submit(lose_outputs, spark.sparkContext, finished)
        try:
            actual = as_rows(query())
        finally:
            finished.set()
    assert_rows_equal(actual, expected)
    if not retries_future.result():
        pytest.skip("Every stage ended before its input was lost")


@pytest.mark.parametrize(
    "query",
    [
        queries.token_ids,
        queries.nearest_neighbours,
        queries.near_duplicates,
        queries.source_mix,
        queries.language_model_scores,
    ],
)
def test_query_recovers_from_lost_shuffle_outputs(spark, given_dir, query):
    assert_recovers(spark, lambda: query(spark, given_dir))


def test_sharding_with_skewed_key_recovers_from_lost_shuffle_outputs(spark):
    skewed_df = spark.range(40_000).withColumn("key", F.expr("IF(id % 3 = 0, 0, id)"))
    assert_recovers(spark, lambda: sharding.shuffle_into_shards(skewed_df, 7, ["key"]))
