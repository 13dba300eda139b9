"""Tests on small datasets with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from forecourt.plans import jobs as loads
from forecourt.plans.cancellations import drop_cancelled_facts
from forecourt.quality import jobs as checks
from forecourt.reports import jobs as reports
from forecourt.schema import FACT_TABLE, GOLD_TABLES
from forecourt.sources.data_folder import DataFolder
from tests.support import collect_multiset, collect_rows, make_sale, write_data_folder

MEMBERS = {
    "stored_dim_branch": [(f"B{key}", "North", key) for key in range(1, 30)],
    "stored_dim_dealer": [("D1", "Motors", 1)],
    "stored_dim_date": [("T1", 1), ("T2", 2), ("T3", 3)],
    "stored_dim_model": [("Axo-M1", "Axo-M1", 1)],
}


def fact(branch_key=1, day=1, revenue=100, units=1, price=None):
    return (revenue, units, price, branch_key, 1, day, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(
        spark, write_data_folder(tmp_path, **MEMBERS | tables)
    )


def test_drops_only_unambiguously_cancelled_facts(spark, tmp_path):
    dirty_sales = [
        make_sale(branch_id=" B1 "),
        make_sale(branch_id="b2"),
        make_sale(branch_id="B3", date_id=None),
        make_sale(branch_id="B4", dealer_id=""),
        make_sale(branch_id="B5", dealer_id=None, model_id=" "),
    ]
    unmatched_sale = make_sale(branch_id="B6", dealer_id=None, model_id=None, revenue=1)
    clean_sales = [make_sale(branch_id=f"B{key}") for key in range(10, 20)]
    low_coverage_facts = [fact(branch_key, day=2) for branch_key in range(20, 25)]
    stored_facts = [
        *(fact(key) for key in (*range(1, 8), *range(10, 20), None, 99)),
        *low_coverage_facts,
    ]
    extract = [
        *dirty_sales,
        unmatched_sale,
        *clean_sales,
        make_sale(branch_id="B20", date_id="T2"),
    ]
    data_dir = write_data_folder(
        tmp_path, **MEMBERS, stored_fact_sales=stored_facts, bronze_car_sales=extract
    )

    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.warehouse(*GOLD_TABLES)
    assert drop_cancelled_facts(
        data_folder.bronze().limit(0), warehouse
    ).count() == len(stored_facts)
    for _ in range(2):
        remaining_df = drop_cancelled_facts(data_folder.bronze(), warehouse)
    assert set(collect_rows(remaining_df)) == set(stored_facts) - {fact(6), fact(7)}
    assert sorted(collect_rows(warehouse.side_output(FACT_TABLE, "cancelled"))) == [
        fact(6),
        fact(7),
    ]
    assert warehouse.version(FACT_TABLE).number == 2


def test_flags_batch_with_high_zero_units_rate(run):
    baseline_sales = [make_sale()] * 98 + [make_sale(units_sold=0)] * 2
    anomalous_sales = [make_sale(batch_no=2)] * 70 + [
        make_sale(batch_no=2, units_sold=0)
    ] * 30
    drift_df = run(
        checks.delivery_rule_drift,
        bronze_car_sales=baseline_sales * 5,
        incremental_car_sales=baseline_sales + anomalous_sales,
    )
    anomalies_df = drift_df.filter("is_unusual").select(
        "batch_no", "rule", "failed_rows"
    )
    assert collect_rows(anomalies_df) == [(2, "zero_units", 30)]


def test_reports_merge_conflicts_only_for_stored_facts(run):
    conflicting_sales = [make_sale(revenue=90), make_sale(revenue=120, units_sold=2)]
    other_sales = [
        make_sale(branch_id="B2"),
        make_sale(branch_id="B3"),
        make_sale(branch_id="B3"),
    ]
    conflicts_df = run(
        loads.fact_merge_conflicts,
        stored_fact_sales=[fact(1), fact(2)],
        incremental_car_sales=conflicting_sales + other_sales,
    )
    assert collect_rows(conflicts_df) == [
        (1, 1, 1, 1, "B1", "D1", "T1", "Axo-M1", 2, 90, 120, 1, 2)
    ]


def test_flags_later_duplicate_file_as_resent(run):
    earlier_ts = datetime(2025, 4, 1)
    later_ts = datetime(2025, 4, 2)
    files = [
        ("z", earlier_ts, "h\na\nb"),
        ("a", later_ts, "h\na\nb"),
        ("b", later_ts, "h\na\nc"),
    ]
    files += [("header", earlier_ts, "h\n"), ("header again", later_ts, "h\n")]
    assert collect_rows(run(checks.landing_resent_files, landing_files=files)) == [
        ("a", later_ts, "z", 2)
    ]


def test_reports_less_frequent_id_spellings_as_variants(run):
    sales = [
        make_sale(branch_id=branch_id)
        for branch_id in ["B1"] * 3 + ["b1", "b1", " B1", "B2", "", " "]
    ]
    assert sorted(
        collect_rows(run(checks.member_id_variants, bronze_car_sales=sales))
    ) == [
        ("branch", " B1", 1, "B1", 3),
        ("branch", "b1", 2, "B1", 3),
    ]


DATED_SALES = [make_sale(sale_month=month) for month in (3, 3, 3, 4)] + [
    make_sale(date_id="T2", sale_month=10)
]


def test_maps_date_key_to_most_frequent_sale_date(run):
    assert sorted(
        collect_rows(run(loads.date_calendar_build, bronze_car_sales=DATED_SALES))
    ) == [
        (1, "T1", date(2024, 3, 1), 2024, 1, 3, 5, 0.75),
        (2, "T2", date(2024, 10, 1), 2024, 4, 10, 2, 1.0),
        (3, "T3", *[None] * 6),
    ]


def test_aggregates_facts_by_calendar_quarter(run):
    stored_facts = [
        fact(),
        fact(revenue=50, units=2),
        fact(day=2, revenue=7),
        fact(day=3, revenue=1),
    ]
    quarterly_df = run(
        reports.star_quarterly_sales,
        bronze_car_sales=DATED_SALES,
        stored_fact_sales=stored_facts,
    )
    totals_df = quarterly_df.select(
        "calendar_year", "calendar_quarter", "revenue", "units_sold"
    )
    assert collect_multiset(totals_df) == {
        (2024, 1, 150, 3): 1,
        (2024, 4, 7, 1): 1,
        (None, None, 1, 1): 1,
    }


def test_backfill_recomputes_unit_prices(run):
    stored_facts = [
        fact(revenue=250, units=2, price=100.0),
        fact(units=0, price=5.0),
        fact(),
    ]
    prices_df = run(
        loads.fact_unit_price_backfill, stored_fact_sales=stored_facts
    ).select("rev_per_unit")
    assert collect_multiset(prices_df) == {(125.0,): 1, (None,): 1, (100.0,): 1}


def test_creates_one_placeholder_member_per_orphaned_key(run):
    stored_facts = [fact(77), fact(77), fact(None), fact(1)]
    members_df = run(loads.star_placeholder_members, stored_fact_sales=stored_facts)
    assert collect_rows(members_df.filter("member_id IS NULL")) == [
        ("branch", 77, None)
    ]


def test_retry_loads_sale_with_late_arriving_dimension_member(run):
    sales = [
        make_sale(),
        make_sale(branch_id="new", revenue=8, units_sold=2),
        make_sale(branch_id=None),
    ]
    assert sorted(
        collect_rows(run(loads.fact_parked_sales_retry, incremental_car_sales=sales))
    ) == [
        ("B1", "D1", "T1", "Axo-M1", 100, 1, 100.0),
        ("new", "D1", "T1", "Axo-M1", 8, 2, 4.0),
    ]


def test_missing_id_recovery_requires_strict_majority(run):
    complete_sales = [
        make_sale(),
        make_sale(),
        make_sale(branch_id="B2", dealer_id="D2"),
        make_sale(dealer_id="D2"),
    ]
    incomplete_sale = make_sale(
        branch_id=" ", dealer_id=None, date_id="", model_id=None, revenue=1
    )
    recovered_df = run(
        checks.missing_id_recovery, bronze_car_sales=[*complete_sales, incomplete_sale]
    )
    ids_df = recovered_df.filter("revenue = 1").select(
        "branch_id", "dealer_id", "date_id", "recovered"
    )
    assert collect_rows(ids_df) == [("B1", None, "T1", "branch_id,date_id")]


def test_revenue_bridge_decomposes_year_over_year_change(run):
    prior_by_model = {"dropped": (50, 1), "cheap": (200, 2), "dear": (400, 1)}
    current_by_model = {"cheap": (110, 1), "dear": (2100, 5), "new": (70, 1)}
    sales = [
        make_sale(sale_year=year, model_id=model, revenue=revenue, units_sold=units)
        for year, models in {
            2020: prior_by_model,
            2023: prior_by_model,
            2024: current_by_model,
        }.items()
        for model, (revenue, units) in models.items()
    ]
    bridge_df = run(reports.dealer_revenue_bridge, bronze_car_sales=sales)
    assert collect_rows(bridge_df) == [
        ("D1", 2024, 650, 600, 1200.0, 2100.0, 2210, 2280)
    ]
