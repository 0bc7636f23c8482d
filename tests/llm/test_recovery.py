"""Test that every job returns the same rows when its tasks fail partway through and are retried."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import TaskContext

import corpus_pipeline
from corpuslake.llm import jobs
from tests.support import collect_sorted, settings_changed

JOBS = {"corpus_pipeline": corpus_pipeline.run, **jobs.JOBS}


def run_all(spark, data_dir: str) -> dict[str, Future]:
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: collect_sorted(job(spark, data_dir)), job)
            for name, job in JOBS.items()
        }


@pytest.fixture(scope="module")
def outcomes(spark, small_dir, tmp_path_factory):
    original_read_table = jobs.read_table
    failures_dir = tmp_path_factory.mktemp("failures")

    # Inject a failure: each task's first attempt yields half a batch and then raises.
    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            if task_context.attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                (failures_dir / str(task_context.taskAttemptId())).touch()
                raise OSError("the executor is gone")
            yield batch

    def read_table_with_failures(*args):
        df = original_read_table(*args)
        return df.mapInArrow(fail_first_attempt, df.schema)

    baseline = run_all(spark, small_dir)
    # The second run also changes the partition count and batch size to simulate a cluster of a different size.
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
    }
    with pytest.MonkeyPatch.context() as patch, settings_changed(spark, conf_overrides):
        patch.setattr(jobs, "read_table", read_table_with_failures)
        retried = run_all(spark, small_dir)
    assert len(list(failures_dir.iterdir())) >= len(JOBS)
    return baseline, retried


@pytest.mark.parametrize("name", JOBS)
def test_task_retries_do_not_change_results(outcomes, name):
    baseline, retried = (futures[name].result() for futures in outcomes)
    assert baseline and retried == baseline
