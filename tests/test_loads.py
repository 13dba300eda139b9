"""Tests for load side outputs, idempotency and crash recovery."""

from collections import Counter
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from forecourt import (
    AmbiguousMergeError,
    LoadOptions,
    SchemaMismatchError,
    Warehouse,
    catch_up,
    load_landed_files,
    load_mart,
)
from forecourt.operators.star import with_dimension_keys
from forecourt.plans import sql
from forecourt.plans.bronze import ingest_files
from forecourt.plans.dimensions import load_dimension
from forecourt.plans.facts import (
    load_fact,
    load_one_fact_per_sale,
    load_aggregated_fact,
    retry_pending_sales,
)
from forecourt.plans.repairs import (
    merge_duplicate_members,
    drop_null_key_duplicates,
    repair_star,
)
from forecourt.plans.set_aside import resolve_ambiguous_matches
from forecourt.plans.silver import load_silver, to_silver
from forecourt.plans.status import get_facts_with_business_ids, summarize_side_outputs
from forecourt.quality.audits import check_key_integrity
from forecourt.quality.validation import validate_sales
from forecourt.schema import (
    BRANCH,
    DEALER,
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_TABLE,
    GOLD_TABLES,
    SALES_SCHEMA,
)
from forecourt.sources import catalog
from forecourt.sources.data_folder import DELIVERIES, DataFolder
from forecourt.sources.parquet import query_path, read_bronze
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    make_deliveries_df,
    make_df,
    get_physical_plan,
    collect_rows,
    make_sale,
    make_sales_df,
    settings,
    write_table,
)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def awkward(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def crash_before_publish(monkeypatch, warehouse, table):
    publish = warehouse.publish

    def publish_or_crash(name, *args, **kwargs):
        if name == table:
            raise SimulatedCrash
        return publish(name, *args, **kwargs)

    monkeypatch.setattr(warehouse, "publish", publish_or_crash)


def get_gold_versions(warehouse):
    return [warehouse.version(table).number for table in GOLD_TABLES]


def build_silver_df(spark, *rows):
    return to_silver(make_sales_df(spark, *rows))


def snapshot_star_schema(warehouse):
    members = [
        collect_multiset(df.drop(dim.key)) for dim, df in warehouse.dimensions().items()
    ]
    return [*members, collect_multiset(get_facts_with_business_ids(warehouse))]


def test_load_silver_overwrites_and_handles_zero_units(spark, warehouse):
    load_silver(make_sales_df(spark, make_sale(), make_sale()), warehouse)
    reloaded = load_silver(
        make_sales_df(spark, make_sale(units_sold=0), make_sale(units_sold=-8)),
        warehouse,
    )
    derived = reloaded.select("model_category", "rev_per_unit")
    assert collect_multiset(derived) == Counter([("Axo-M1", None), ("Axo-M1", -12.5)])


def test_read_bronze_accepts_source_system_headers(spark, tmp_path):
    source_schema = (
        "Branch_ID string, Dealer_ID string, Model_ID string, Revenue int, Units_Sold int, "
        "Date_ID string, Day int, Month int, Year int, BranchName string, DealerName string, "
        "Product_Name string"
    )
    expected = make_sales_df(spark, make_sale())
    make_df(spark, source_schema, collect_rows(expected)).write.parquet(
        str(tmp_path / "raw")
    )
    actual = read_bronze(spark, str(tmp_path / "raw"))
    assert (actual.dtypes, collect_rows(actual)) == (
        expected.dtypes,
        collect_rows(expected),
    )


def test_schema_mismatch_fails_before_any_write(spark, warehouse, tmp_path):
    invalid_df = (
        make_sales_df(spark, make_sale())
        .drop("date_id")
        .withColumn("revenue", lit("100"))
    )
    invalid_df.write.parquet(str(tmp_path / "raw"))
    with pytest.raises(
        SchemaMismatchError, match="revenue should be bigint.*date_id.*missing"
    ):
        load_mart(str(tmp_path / "raw"), warehouse)
    with pytest.raises(SchemaMismatchError):
        validate_sales(invalid_df, warehouse)
    assert get_gold_versions(warehouse) == [0] * 5


def test_validation_passes_or_quarantines_every_row(spark, awkward, warehouse):
    folders = validate_sales(awkward.bronze(), warehouse)
    passed = query_path(spark, folders.passed)
    quarantined = query_path(spark, folders.quarantine)
    assert collect_multiset(passed) + collect_multiset(
        quarantined.drop("reasons")
    ) == collect_multiset(awkward.bronze())


def test_ingest_quarantines_rejected_lines(spark, awkward, warehouse):
    ingest = ingest_files(awkward.landing_files(), warehouse)
    assert_matches_sql(
        query_path(spark, ingest.quarantine), awkward.folder, sql.REJECTED_LINES
    )


def test_rename_preserves_key_and_conflicting_names_go_to_side_output(spark, warehouse):
    initial = build_silver_df(
        spark, make_sale(), make_sale(branch_id="B2"), make_sale(branch_id="B3")
    )
    keys = {
        row[0]: row[2]
        for row in collect_rows(load_dimension(initial, warehouse, BRANCH))
    }
    conflicts = [
        make_sale(branch_id="B2", branch_name=name) for name in ("East", "West")
    ]
    merged = load_dimension(
        build_silver_df(spark, make_sale(branch_name=None), *conflicts),
        warehouse,
        BRANCH,
    )
    assert collect_multiset(merged) == Counter(
        [
            ("B1", None, keys["B1"]),
            ("B2", "North", keys["B2"]),
            ("B3", "North", keys["B3"]),
        ]
    )
    ambiguous = warehouse.side_output(BRANCH.table, "ambiguous").select(
        *BRANCH.member_columns
    )
    assert collect_multiset(ambiguous) == Counter([("B2", "East"), ("B2", "West")])


@pytest.mark.parametrize(("null_safe", "members"), [(False, 3), (True, 1)])
def test_reruns_duplicate_null_ids_unless_null_safe(
    spark, warehouse, null_safe, members
):
    for _ in range(3):
        options = LoadOptions(null_safe=null_safe)
        table = load_dimension(
            build_silver_df(spark, make_sale(branch_id=None)),
            warehouse,
            BRANCH,
            options,
        )
    assert table.select(BRANCH.key).distinct().count() == table.count() == members


def test_null_safe_merge_is_idempotent(awkward):
    warehouse = awkward.warehouse(BRANCH.table)
    sales = to_silver(awkward.deliveries())
    options = LoadOptions(null_safe=True)
    first_run, second_run = (
        load_dimension(sales, warehouse, BRANCH, options) for _ in "12"
    )
    assert collect_multiset(first_run) == collect_multiset(second_run)


def test_dense_keys_are_contiguous_across_loads(spark, warehouse):
    for ids in (["b", "a"], ["d", "a", "c"]):
        sales = build_silver_df(
            spark, *(make_sale(branch_id=branch_id) for branch_id in ids)
        )
        table = load_dimension(sales, warehouse, BRANCH, LoadOptions(dense_keys=True))
    assert dict(collect_rows(table.drop("branch_name"))) == {
        "a": 1,
        "b": 2,
        "c": 3,
        "d": 4,
    }


def test_new_member_does_not_reuse_orphaned_fact_key(spark, warehouse, monkeypatch):
    warehouse.publish(FACT_TABLE, make_df(spark, FACT_SCHEMA, [{BRANCH.key: 90}]))
    warehouse.publish(BRANCH.table, make_df(spark, BRANCH.schema, [("B1", "North", 5)]))
    load_dimension(build_silver_df(spark, make_sale()), warehouse, BRANCH)

    read, tables_read = warehouse.read, []
    monkeypatch.setattr(
        warehouse, "read", lambda table: tables_read.append(table) or read(table)
    )
    table = load_dimension(
        build_silver_df(spark, make_sale(branch_id="B2")), warehouse, BRANCH
    )
    assert dict(collect_rows(table.drop("branch_name"))) == {"B1": 5, "B2": 91}
    assert FACT_TABLE not in tables_read


def test_small_delivery_into_large_tables_matches_broadcast_result(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    corrected = (
        data.bronze().filter("sale_year = 2024").withColumn("revenue", lit(7)).head(12)
    )
    delivery = build_silver_df(
        spark,
        *(row.asDict() for row in corrected),
        make_sale(),
        make_sale(branch_id=None),
    )
    expected = collect_multiset(load_fact(delivery, data.warehouse(*GOLD_TABLES)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4kb"}):
        assert "LeftSemi" in get_physical_plan(
            with_dimension_keys(delivery, data.dimensions())
        )
        assert (
            collect_multiset(load_fact(delivery, data.warehouse(*GOLD_TABLES)))
            == expected
        )


def test_ambiguous_matches_go_to_side_output_or_fail_in_strict_mode(
    spark, warehouse, tmp_path
):
    load_mart(write_table(tmp_path / "raw", SALES_SCHEMA, [make_sale()]), warehouse)
    conflicts = build_silver_df(
        spark, make_sale(revenue=1), make_sale(revenue=2, branch_name="South")
    )
    with pytest.raises(AmbiguousMergeError):
        load_fact(conflicts, warehouse, LoadOptions(strict=True))
    with pytest.raises(AmbiguousMergeError):
        load_dimension(conflicts, warehouse, BRANCH, LoadOptions(strict=True))
    assert get_gold_versions(warehouse) == [1] * 5
    assert collect_rows(load_fact(conflicts, warehouse).select("revenue")) == [(100,)]
    ambiguous = warehouse.side_output(FACT_TABLE, "ambiguous")
    assert sorted(collect_rows(ambiguous.select("revenue"))) == [(1,), (2,)]


@pytest.mark.parametrize("table", [DEALER.table, FACT_TABLE])
def test_restart_loads_only_unpublished_tables(spark, awkward, monkeypatch, table):
    warehouse = awkward.warehouse(*GOLD_TABLES)
    path = awkward.path(DELIVERIES)
    crash_before_publish(monkeypatch, warehouse, table)
    with pytest.raises(SimulatedCrash):
        load_mart(path, warehouse, load_id="march")

    reopened = Warehouse(spark.newSession(), warehouse.root)
    assert all(reopened.read(name).count() for name in GOLD_TABLES)
    published = collect_multiset(reopened.read(BRANCH.table))
    for _ in range(2):
        load_mart(path, reopened, load_id="march")
        assert get_gold_versions(reopened) == [2] * 5
    assert collect_multiset(reopened.read(BRANCH.table)) == published
    assert_matches_sql(
        get_facts_with_business_ids(reopened), awkward.folder, sql.STAR_AFTER_DELIVERIES
    )


def test_stop_after_limits_published_tables(awkward):
    warehouse = awkward.warehouse(*GOLD_TABLES)
    load_mart(awkward.path(DELIVERIES), warehouse, load_id="drill", stop_after=2)
    assert get_gold_versions(warehouse) == [2, 2, 1, 1, 1]


def test_landed_files_are_loaded_once_per_load_id(awkward, warehouse):
    for _ in range(2):
        load_landed_files(awkward.landing_files(), warehouse, load_id="april")
    assert get_gold_versions(warehouse) == [1] * 5


def test_restarted_csv_load_does_not_duplicate_bronze_rows(
    spark, awkward, warehouse, monkeypatch
):
    crash_before_publish(monkeypatch, warehouse, FACT_TABLE)
    with pytest.raises(SimulatedCrash):
        load_landed_files(awkward.landing_files(), warehouse, load_id="april")
    load_landed_files(
        awkward.landing_files(), Warehouse(spark, warehouse.root), load_id="april"
    )
    assert get_gold_versions(warehouse) == [1] * 5
    bronze = spark.read.parquet(warehouse.path("bronze", "*"))
    assert_matches_sql(bronze, awkward.folder, sql.LANDED_SALES)


def test_side_output_summary_counts_rows_per_load(spark, warehouse, tmp_path):
    load_mart(write_table(tmp_path / "first", SALES_SCHEMA, [make_sale()]), warehouse)
    assert summarize_side_outputs(warehouse).isEmpty()
    conflicts = [make_sale(branch_name=name) for name in ("East", "West", "West")]
    load_mart(
        write_table(tmp_path / "second", SALES_SCHEMA, conflicts),
        warehouse,
        load_id="rivals",
    )
    load_mart(
        write_table(tmp_path / "third", SALES_SCHEMA, [make_sale(date_id="T2")]),
        warehouse,
    )
    assert sorted(collect_rows(summarize_side_outputs(warehouse))) == [
        ("dim_branch", "ambiguous", "rivals", 2),
        ("fact_sales", "ambiguous", "rivals", 3),
    ]


def test_ambiguous_matches_persist_across_loads_until_resolved(
    spark, warehouse, tmp_path, monkeypatch
):
    load_mart(
        write_table(tmp_path / "raw", SALES_SCHEMA, [make_sale(), make_sale()]),
        warehouse,
    )
    latest = make_sale(revenue=None, landed_at=datetime(2025, 2, 1))
    load_fact(
        to_silver(make_deliveries_df(spark, latest, latest)), warehouse, loads=["dated"]
    )
    load_fact(
        build_silver_df(spark, make_sale(revenue=7), make_sale(revenue=8)),
        warehouse,
        loads=["undated"],
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(catalog, "move_table", Mock(side_effect=SimulatedCrash))
        resolve_ambiguous_matches(warehouse)
    assert collect_rows(warehouse.read(FACT_TABLE).select("revenue")) == [(100,)] * 2
    assert warehouse.side_output(FACT_TABLE, "ambiguous").count() == 4

    for _ in range(2):
        assert (
            collect_rows(resolve_ambiguous_matches(warehouse).select("revenue"))
            == [(None,)] * 2
        )
    assert warehouse.version(FACT_TABLE).number == 4
    assert warehouse.version(FACT_TABLE).side_outputs.keys() == {"resolved"}
    outcomes = collect_multiset(
        warehouse.side_output(FACT_TABLE, "resolved").select("load_id", "outcome")
    )
    assert outcomes == {
        ("dated", "won"): 1,
        ("dated", "lost"): 1,
        ("undated", "lost"): 2,
    }


def test_out_of_order_batch_is_applied_with_warning(spark, warehouse, caplog):
    deliveries = make_deliveries_df(
        spark, make_sale(batch_no=1, date_id="T0"), make_sale(batch_no=2)
    )
    catch_up(deliveries.filter("batch_no = 2"), warehouse)
    assert "comes after" not in caplog.text
    assert catch_up(deliveries, warehouse) == [1]
    assert "batch 1 comes after [2]" in caplog.text
    assert warehouse.read(FACT_TABLE).count() == 2


@pytest.mark.parametrize("stored", [GOLD_TABLES, []], ids=["stored star", "no star"])
def test_catch_up_matches_sequential_batch_loads(spark, awkward, tmp_path, stored):
    deliveries = awkward.deliveries().withColumn("batch_no", col("batch_no") % 3)
    sequential = awkward.warehouse(*stored)
    ambiguous_counts = Counter()
    for batch_no in range(3):
        deliveries.filter(col("batch_no") == batch_no).write.parquet(
            str(tmp_path / str(batch_no))
        )
        load_mart(str(tmp_path / str(batch_no)), sequential, load_id=str(batch_no))
        for table in (BRANCH.table, FACT_TABLE) if stored or batch_no else ():
            ambiguous = sequential.side_output(table, "ambiguous")
            ambiguous_counts[table, batch_no] = ambiguous.filter(
                ambiguous.load_id == str(batch_no)
            ).count()

    caught_up = awkward.warehouse(*stored)
    assert catch_up(deliveries, caught_up) == [0, 1, 2]
    assert snapshot_star_schema(caught_up) == snapshot_star_schema(sequential)
    assert +ambiguous_counts == Counter(
        (table, batch_no)
        for table in (BRANCH.table, FACT_TABLE)
        for (batch_no,) in collect_rows(
            caught_up.side_output(table, "ambiguous").select("batch_no")
        )
    )


def test_catch_up_applies_each_batch_once_per_table(spark, awkward, monkeypatch):
    warehouse = awkward.warehouse(*GOLD_TABLES)
    deliveries = awkward.deliveries()
    assert catch_up(deliveries.filter("batch_no <= 2"), warehouse) == [1, 2]
    crash_before_publish(monkeypatch, warehouse, FACT_TABLE)
    with pytest.raises(SimulatedCrash):
        catch_up(deliveries.filter("batch_no <= 4"), warehouse)

    reopened = Warehouse(spark, warehouse.root)
    assert catch_up(deliveries, reopened) == [3, 4, 5, 6]
    assert catch_up(deliveries, reopened) == []
    uninterrupted = awkward.warehouse(*GOLD_TABLES)
    catch_up(deliveries, uninterrupted)
    assert snapshot_star_schema(reopened) == snapshot_star_schema(uninterrupted)


def test_aggregated_load_is_idempotent_and_records_unresolved_sales_once(awkward):
    warehouse = awkward.warehouse(*GOLD_TABLES)
    first_run, second_run = (
        load_aggregated_fact(awkward.bronze(), warehouse) for _ in "12"
    )
    assert collect_multiset(first_run) == collect_multiset(second_run)
    all_ids_match = " AND ".join(
        f"{dim.id} IN (SELECT {dim.id} FROM stored_{dim.table})" for dim in DIMENSIONS
    )
    unresolved_query = f"FROM bronze_car_sales WHERE ({all_ids_match}) IS NOT TRUE"
    assert_matches_sql(
        warehouse.side_output(FACT_TABLE, "held_back"), awkward.folder, unresolved_query
    )


def test_pending_sales_load_after_dimension_members_arrive(awkward):
    warehouse = awkward.warehouse(*DIMENSION_TABLES)
    sales = awkward.bronze()

    def reconcile_and_count_pending(fact):
        pending = collect_multiset(
            warehouse.side_output(FACT_TABLE, "parked").select("revenue")
        )
        assert pending + collect_multiset(fact.select("revenue")) == collect_multiset(
            sales.select("revenue")
        )
        return pending.total()

    initial_pending_count = reconcile_and_count_pending(
        load_one_fact_per_sale(sales, warehouse)
    )
    for dimension in DIMENSIONS:
        load_dimension(to_silver(sales), warehouse, dimension)
    null_id_count = (
        sales.count() - sales.dropna(subset=[dim.id for dim in DIMENSIONS]).count()
    )
    assert (
        reconcile_and_count_pending(retry_pending_sales(warehouse))
        == null_id_count
        < initial_pending_count
    )


def test_repeated_load_id_does_not_duplicate_facts_or_pending_sales(awkward):
    warehouse = awkward.warehouse(*DIMENSION_TABLES)
    sales = awkward.bronze()
    for _ in range(2):
        fact = load_one_fact_per_sale(sales, warehouse, load_id="may")
    assert (
        fact.count() + warehouse.side_output(FACT_TABLE, "parked").count()
        == sales.count()
    )


def test_interrupted_member_deduplication_resumes_without_orphaning_facts(
    spark, awkward, monkeypatch
):
    warehouse = awkward.warehouse(DEALER.table, FACT_TABLE)

    def collect_orphaned_facts():
        fact = warehouse.read(FACT_TABLE)
        members = warehouse.read(DEALER.table)
        return collect_multiset(fact.join(members, DEALER.key, "left_anti"))

    initial_orphans = collect_orphaned_facts()
    crash_before_publish(monkeypatch, warehouse, DEALER.table)
    with pytest.raises(SimulatedCrash):
        merge_duplicate_members(warehouse, DEALER)
    assert collect_orphaned_facts() == initial_orphans
    [(dealer_id, dropped_key, surviving_key)] = collect_rows(
        warehouse.side_output(FACT_TABLE, "dealer_key_map")
    )
    assert dealer_id == "D2" and surviving_key < dropped_key

    for _ in range(2):
        fact = merge_duplicate_members(Warehouse(spark, warehouse.root), DEALER)
        assert_matches_sql(fact, awkward.folder, sql.FACT_WITH_DEDUPLICATED_DEALERS)
    stored = awkward.dimension(DEALER)
    assert collect_multiset(warehouse.read(DEALER.table)) == collect_multiset(
        stored.filter(col(DEALER.key) != dropped_key)
    )
    assert collect_orphaned_facts() == initial_orphans


def test_repeated_member_deduplication_is_noop_and_dropped_key_is_not_reused(
    spark, warehouse
):
    warehouse.publish(
        DEALER.table, make_df(spark, DEALER.schema, [("D1", "A", 1), ("D1", "B", 2)])
    )
    warehouse.publish(FACT_TABLE, make_df(spark, FACT_SCHEMA, [{DEALER.key: 2}]))
    for _ in range(2):
        merge_duplicate_members(warehouse, DEALER)
    assert get_gold_versions(warehouse) == [0, 2, 0, 0, 2]
    assert collect_rows(warehouse.side_output(FACT_TABLE, "dealer_key_map")) == [
        ("D1", 2, 1)
    ]
    new_dealer_sales = build_silver_df(spark, make_sale(dealer_id="D9"))
    options = LoadOptions(dense_keys=True)
    dealers = load_dimension(new_dealer_sales, warehouse, DEALER, options)
    assert dict(collect_rows(dealers.drop("dealer_name"))) == {"D1": 1, "D9": 3}


def test_drop_null_key_duplicates_is_idempotent(awkward):
    warehouse = awkward.warehouse(FACT_TABLE)
    first_run = drop_null_key_duplicates(warehouse)
    second_run = drop_null_key_duplicates(warehouse)
    assert (
        collect_multiset(first_run)
        == collect_multiset(second_run)
        != collect_multiset(awkward.fact())
    )


def test_repair_star_restores_key_integrity_and_is_idempotent(awkward):
    warehouse = awkward.warehouse(*GOLD_TABLES)
    repair_star(warehouse)
    audit = check_key_integrity(warehouse.read(FACT_TABLE), warehouse.dimensions())
    assert collect_multiset(audit.select("dangling_facts", "repeated_ids")) == {
        (0, 0): 4
    }

    repaired = snapshot_star_schema(warehouse)
    version = warehouse.version(FACT_TABLE).number
    repair_star(warehouse)
    assert snapshot_star_schema(warehouse) == repaired
    assert warehouse.version(FACT_TABLE).number == version + 1
