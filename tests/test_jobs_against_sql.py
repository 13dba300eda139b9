"""Test every job that produces an exact result against its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.plans import jobs as loads
from forecourt.plans import sql as load_sql
from forecourt.quality import jobs as checks
from forecourt.quality import sql as check_sql
from forecourt.reports import jobs as reports
from forecourt.reports import sql as report_sql
from forecourt.schema import BRANCH, DATE, DEALER, MODEL
from forecourt.streaming import jobs as streams
from forecourt.streaming import sql as stream_sql
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_keys_stable_and_increasing,
    assert_matches_sql,
    job_name,
    collect_rows,
    run_sql,
    settings,
)

MAX_CONCURRENT_JOBS = 5

EXACT_MATCH_QUERIES = {
    loads.landing_csv_to_bronze: load_sql.LANDED_SALES,
    loads.landing_csv_rejects: load_sql.REJECTED_LINES,
    loads.silver_load: load_sql.SILVER_SALES,
    loads.model_prefix: load_sql.SALES_WITH_MODEL_PREFIX,
    loads.year_as_text: load_sql.SALES_WITH_STRING_YEAR,
    loads.dense_member_keys: load_sql.DENSE_MEMBER_KEYS,
    loads.date_calendar_build: load_sql.DATE_CALENDAR,
    loads.fact_initial_load: load_sql.INITIAL_FACT,
    loads.fact_incremental_load: load_sql.MERGED_FACT,
    loads.fact_merge_conflicts: load_sql.AMBIGUOUS_FACTS,
    loads.ambiguous_offer_resolution: load_sql.FACT_WITH_AMBIGUITIES_RESOLVED,
    loads.fact_summed_grain_merge: load_sql.AGGREGATED_FACT,
    loads.fact_one_per_sale_load: load_sql.ONE_FACT_PER_SALE,
    loads.fact_parked_sales_retry: load_sql.DELIVERED_SALES_WITH_ALL_IDS,
    loads.gold_catalog_setup: load_sql.STORED_TABLE_SIZES,
    loads.mart_initial_run: load_sql.STAR_AFTER_INITIAL_LOAD,
    loads.mart_incremental_run: load_sql.STAR_AFTER_DELIVERIES,
    loads.mart_initial_then_incremental: load_sql.STAR_AFTER_TWO_LOADS,
    loads.mart_step_log: load_sql.STEP_LOG_AFTER_TWO_LOADS,
    loads.landing_to_gold_run: load_sql.STAR_AFTER_LANDED_FILES,
    loads.mart_restart_after_stop: load_sql.TABLE_SIZES_AFTER_FULL_EXTRACT,
    loads.mart_batch_catch_up: load_sql.STAR_AFTER_SIX_BATCHES,
    loads.dealer_duplicate_collapse: load_sql.FACT_WITH_DEDUPLICATED_DEALERS,
    loads.fact_null_key_cleanup: load_sql.FACT_WITHOUT_NULL_KEY_DUPLICATES,
    loads.fact_unit_price_backfill: load_sql.FACT_WITH_EXACT_PRICES,
    loads.fact_cancelled_sales_purge: load_sql.FACT_WITHOUT_CANCELLED_SALES,
    loads.star_placeholder_members: load_sql.MEMBERS_WITH_PLACEHOLDERS,
    checks.bronze_validation: check_sql.QUARANTINED_SALES,
    checks.missing_id_recovery: check_sql.SALES_WITH_RECOVERED_IDS,
    checks.delivery_rule_drift: check_sql.RULE_FAILURE_DRIFT,
    checks.landing_resent_files: check_sql.DUPLICATE_FILES,
    checks.bronze_column_profile: check_sql.COLUMN_PROFILE,
    checks.member_name_conflicts: check_sql.NAME_CONFLICTS,
    checks.member_id_variants: check_sql.ID_VARIANTS,
    checks.repeated_grain_report: check_sql.DUPLICATE_GRAINS,
    checks.date_id_calendar_conflicts: check_sql.CALENDAR_CONFLICTS,
    checks.member_change_preview: check_sql.MEMBER_CHANGES,
    checks.fact_merge_preview: check_sql.FACT_MERGE_ACTIONS,
    checks.fact_fanout_impact: check_sql.FANOUT_BY_YEAR,
    checks.star_key_integrity: check_sql.KEY_INTEGRITY,
    checks.source_gold_reconciliation: check_sql.SOURCE_GOLD_DIFFERENCES,
    checks.dealer_identity_groups: check_sql.DEALER_GROUPS,
    reports.sales_on_date: report_sql.SALES_FOR_DATE,
    reports.revenue_calendar_rollup: report_sql.CALENDAR_ROLLUP,
    reports.monthly_make_share_growth: report_sql.MAKE_SHARE_AND_GROWTH,
    reports.branch_lookup: report_sql.NAMES_FOR_BRANCH,
    reports.units_by_branch_year: report_sql.UNITS_BY_BRANCH_YEAR,
    reports.top_branches_per_year: report_sql.TOP_BRANCHES,
    reports.branch_cohort_activity: report_sql.BRANCH_COHORTS,
    reports.dealer_running_revenue: report_sql.DEALER_RUNNING_REVENUE,
    reports.dealer_revenue_bridge: report_sql.DEALER_REVENUE_BRIDGE,
    reports.dealer_revenue_concentration: report_sql.DEALER_CONCENTRATION,
    reports.unit_price_outliers: report_sql.PRICE_OUTLIERS,
    reports.monthly_price_index: report_sql.PRICE_INDEX,
    reports.late_sales_by_batch: report_sql.LATENESS_BY_BATCH,
    reports.dealer_name_history: report_sql.DEALER_NAME_HISTORY,
    reports.sales_restatement_log: report_sql.RESTATEMENTS,
    reports.star_flat_export: report_sql.FLAT_STAR,
    reports.star_revenue_cube: report_sql.REVENUE_CUBE,
    reports.star_quarterly_sales: report_sql.QUARTERLY_SALES,
    reports.star_top_models_per_dealer: report_sql.TOP_MODELS_PER_DEALER,
    streams.stream_landing_ingest: stream_sql.RECORDS_PER_FILE,
    streams.stream_silver_append: stream_sql.SILVER_DELIVERIES,
    streams.stream_drop_resent_sales: stream_sql.DISTINCT_SALES,
    streams.stream_mart_upsert: stream_sql.STAR_WITH_LATEST_VERSIONS,
    streams.stream_units_by_branch_year: stream_sql.DELIVERED_UNITS_BY_BRANCH_YEAR,
    streams.stream_daily_lookup_misses: stream_sql.DAILY_LOOKUP_MISSES,
}
INITIAL_LOAD_CASES = {
    loads.dim_branch_initial_load: (BRANCH, load_sql.INITIAL_BRANCHES),
    loads.dim_dealer_initial_load: (DEALER, load_sql.INITIAL_DEALERS),
    loads.dim_model_initial_load: (MODEL, load_sql.INITIAL_MODELS),
    loads.dim_date_initial_load: (DATE, load_sql.INITIAL_DATES),
}
INCREMENTAL_LOAD_CASES = {
    loads.dim_branch_incremental_load: (BRANCH, load_sql.MERGED_BRANCHES),
    loads.dim_dealer_incremental_load: (DEALER, load_sql.MERGED_DEALERS),
    loads.dim_model_incremental_load: (MODEL, load_sql.MERGED_MODELS),
    loads.dim_date_incremental_load: (DATE, load_sql.MERGED_DATES),
    loads.dim_branch_null_safe_merge: (BRANCH, load_sql.NULL_SAFE_MERGED_BRANCHES),
    streams.stream_dim_dealer_upsert: (DEALER, stream_sql.CURRENT_DEALERS),
}


@pytest.fixture(scope="module")
def running_jobs(request, spark, sample_dir, awkward_dir, empty_dir):
    """Start the selected tests' jobs up front and concurrently, since a single job leaves most cores idle."""
    input_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    cases = [
        (test.callspec.params["job"], input_dirs[test.callspec.params["data_dir"]])
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_job(job, input_dir):
        session = spark.newSession()
        with settings(session, LARGE_DATA_SETTINGS if input_dir == awkward_dir else {}):
            result_df = job(session, input_dir)
            return result_df.toArrow(), result_df.schema

    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(spark, running_jobs, job, data_dir):
    return spark.createDataFrame(*running_jobs[job, data_dir].result())


@pytest.mark.parametrize("job", EXACT_MATCH_QUERIES, ids=job_name)
def test_result_matches_sql(data_dir, job, result):
    assert_matches_sql(result, data_dir, EXACT_MATCH_QUERIES[job])


@pytest.mark.parametrize("job", INITIAL_LOAD_CASES, ids=job_name)
def test_initial_load_assigns_unique_surrogate_keys(data_dir, job, result):
    dimension, query = INITIAL_LOAD_CASES[job]
    assert_matches_sql(result.drop(dimension.key), data_dir, query)
    keys = [key for (key,) in collect_rows(result.select(dimension.key))]
    assert len(set(keys)) == len(keys)
    assert all(key >= 1 for key in keys)


@pytest.mark.parametrize("job", INCREMENTAL_LOAD_CASES, ids=job_name)
def test_merge_preserves_existing_keys_and_assigns_higher_keys_to_new_rows(
    data_dir, job, result
):
    dimension, query = INCREMENTAL_LOAD_CASES[job]
    assert_matches_sql(result.drop(dimension.key), data_dir, query)
    assert_keys_stable_and_increasing(result, dimension.key)


def test_units_report_is_sorted_by_year_then_units_descending(spark, data_dir):
    _, expected = run_sql(data_dir, report_sql.UNITS_BY_BRANCH_YEAR)
    actual = reports.units_by_branch_year(spark, data_dir).collect()
    assert [row[1:] for row in actual] == [row[1:] for row in expected]
