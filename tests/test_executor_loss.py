"""Test that job results are unchanged when simulated executor loss repeatedly drops shuffle output."""

import threading

import pytest

from forecourt.plans import jobs as loads
from forecourt.plans import sql as load_sql
from forecourt.reports import jobs as reports
from forecourt.reports import sql as report_sql
from forecourt.schema import BRANCH
from forecourt.streaming import jobs as streams
from forecourt.streaming import sql as stream_sql
from tests.support import (
    assert_keys_stable_and_increasing,
    assert_matches_sql,
    job_name,
)

SECONDS_BETWEEN_LOSSES = 0.7

# Together, these jobs cover salted joins, surrogate key generation, range partitioning and streaming state.
JOBS = {
    loads.mart_incremental_run: load_sql.STAR_AFTER_DELIVERIES,
    loads.dense_member_keys: load_sql.DENSE_MEMBER_KEYS,
    reports.sales_restatement_log: report_sql.RESTATEMENTS,
    streams.stream_drop_resent_sales: stream_sql.DISTINCT_SALES,
}


@pytest.fixture(autouse=True)
def losing_executors(spark, as_if_large):
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output_periodically():
        while not stop_event.wait(SECONDS_BETWEEN_LOSSES):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_output_periodically)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.mark.parametrize("job", JOBS, ids=job_name)
def test_result_matches_sql_after_executor_loss(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, JOBS[job])


def test_surrogate_keys_are_unique_after_executor_loss(spark, awkward_dir):
    branches_df = loads.dim_branch_incremental_load(spark, awkward_dir)
    assert_matches_sql(
        branches_df.drop(BRANCH.key), awkward_dir, load_sql.MERGED_BRANCHES
    )
    assert_keys_stable_and_increasing(branches_df, BRANCH.key)
