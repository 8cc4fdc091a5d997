"""A lost executor takes its shuffle output with it. Operators must give the same rows when that is computed again."""

import threading
from collections import Counter
from contextlib import contextmanager
from functools import partial

from tests.llm.corpus import edge_case_rows, generate_text, write_corpus
from tillhouse.concurrency import run_concurrently
from tillhouse.llm import queries

SHUFFLE_QUERIES = (
    queries.source_mix,
    queries.personal_data_spans,
    queries.stored_token_ids,
    queries.packed_sequences,
    queries.near_duplicate_groups,
    queries.shard_placement,
)


@contextmanager
def losing_shuffles(spark):
    """Tell Spark every so often that all map output of the one local executor is gone."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    done = threading.Event()

    def lose():
        while not done.wait(0.4):
            tracker.removeOutputsOnExecutor("driver")

    thread = threading.Thread(target=lose)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()


def collect_rows_and_task_count(spark, folder, name):
    """The rows of all queries, and how many tasks they took."""
    status = spark.sparkContext.statusTracker()

    def rows_from(query):
        spark.sparkContext.setJobGroup(name, query.__name__)
        return Counter(query(spark, folder).collect())

    rows = run_concurrently(
        spark, [partial(rows_from, query) for query in SHUFFLE_QUERIES]
    )
    stages = {
        stage
        for job in status.getJobIdsForGroup(name)
        for stage in status.getJobInfo(job).stageIds
    }
    return rows, sum(
        stage.numCompletedTasks for stage in map(status.getStageInfo, stages) if stage
    )


def test_results_survive_the_loss_of_shuffle_output(spark, tmp_path):
    # Made up for the test: near copies that each carry an address.
    rows = [
        (n, f"{generate_text(n % 150, 120)} user{n}@example.org", "abc"[n % 3])
        for n in range(200)
    ] + edge_case_rows()
    folder = write_corpus(tmp_path, rows)
    wanted, usual_tasks = collect_rows_and_task_count(spark, folder, "undisturbed")
    with losing_shuffles(spark):
        found, tasks = collect_rows_and_task_count(spark, folder, "disturbed")
    assert found == wanted
    assert tasks > usual_tasks
