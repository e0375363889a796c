"""Tests for the number of Spark tasks used to list the files in a batch folder."""

from tabloop.sources.batch_folder import read_batch_folder, write_batch_folder
from tests.support import collect_sorted_tuples


def test_listing_task_count_scales_with_cores_not_batches(spark, work_dir):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    input_df = spark.range(40 + 3 * sc.defaultParallelism).selectExpr(
        "concat('b', id) as batch_id", "id as x"
    )
    write_batch_folder(input_df, work_dir)
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        result_df = read_batch_folder(spark, work_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(input_df)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        <= 2 * sc.defaultParallelism
    )
