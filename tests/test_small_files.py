"""Listing and reading many small landing files uses few tasks, regardless of the caller's session configuration."""

from tests.support import write_files
from tillhouse.sources.landing import stream_lines

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_task_count_scales_with_cores_not_files(spark, tmp_path, configure):
    configure({LISTING_PARALLELISM_KEY: "10000"})
    num_cores = spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    files = {f"orders/orders_{i}.csv": "header\nrow\n" for i in range(100 * num_cores)}
    lines = stream_lines(spark, write_files(tmp_path / "landing", files))
    writer = lines.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()

    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        files
    )
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(query.runId)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        <= 2 * num_cores
    )
    assert (
        lines.sparkSession is spark
        and spark.conf.get(LISTING_PARALLELISM_KEY) == "10000"
    )
