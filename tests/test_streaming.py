"""Test that streams reach the same final state regardless of batching, input order and restarts."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.plans.dimensions import with_stored_key
from forecourt.plans.sql import ALL_IDS_NOT_NULL, LANDED_SALES, REJECTED_LINES
from forecourt.plans.status import get_facts_with_business_ids
from forecourt.schema import (
    DEALER,
    DELIVERY_SCHEMA,
    FACT_TABLE,
    GOLD_TABLES,
    SchemaMismatchError,
)
from forecourt.sources.data_folder import DELIVERIES, LANDING, SCHEMAS, DataFolder
from forecourt.sources.landing import read_csv_folder
from forecourt.sources.parquet import stream_parquet
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import ingest, monitors, restatements, sql, upserts
from forecourt.streaming.runner import STATE_STORE_SETTINGS, await_all, read_batches
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_keys_stable_and_increasing,
    assert_matches_sql,
    make_deliveries_df,
    collect_rows,
    make_sale,
    make_sales_df,
    write_table,
)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Provide a function that streams a table in three runs and returns the warehouse.

    Deliveries arrive newest first. The second run's checkpoint commit is deleted to simulate a
    crash between applying and committing its last batch, so the third run replays that batch.
    """

    def run(start_stream, table=DELIVERIES, after_each=lambda warehouse: None):
        root = DataFolder(spark, awkward_dir).warehouse(*GOLD_TABLES).root
        rows = generate_edge_case_tables()[table]
        if table == DELIVERIES:
            rows.sort(key=lambda row: row["landed_at"], reverse=True)
        boundaries = [0, len(rows) // 8, len(rows) * 5 // 8, len(rows)]
        for run_index in range(3):
            batch_rows = rows[boundaries[run_index] : boundaries[run_index + 1]]
            write_table(
                tmp_path / f"{table}.parquet" / f"{run_index}.parquet",
                SCHEMAS[table],
                batch_rows,
            )
            warehouse = Warehouse(spark, root)
            await_queries(
                start_stream(DataFolder(spark, tmp_path).stream(table), warehouse)
            )
            after_each(warehouse)
            if run_index == 1:
                delete_checkpoint_commit(root, batch=1)
        return warehouse

    return run


def await_queries(queries):
    await_all(queries if isinstance(queries, list) else [queries])


def delete_checkpoint_commit(root, batch):
    commits = list(Path(urlparse(root).path).glob(f"checkpoints/*/commits/*{batch}*"))
    assert commits
    for file in commits:
        file.unlink()


def test_landed_files_are_ingested_once(spark, feed, awkward_dir):
    warehouse = feed(ingest.ingest_landing, LANDING)
    assert_matches_sql(
        ingest.summarize_ingested_files(warehouse), awkward_dir, sql.RECORDS_PER_FILE
    )
    folders = {ingest.LANDED_SALES: LANDED_SALES, ingest.LANDED_REJECTS: REJECTED_LINES}
    for folder, statement in folders.items():
        assert_matches_sql(
            read_batches(spark, warehouse.path(folder)), awkward_dir, statement
        )


def test_silver_rows_are_appended_once(spark, feed, awkward_dir):
    silver = spark.read.parquet(feed(ingest.append_silver).path(ingest.STREAMED_SILVER))
    assert_matches_sql(silver, awkward_dir, sql.SILVER_DELIVERIES)


def test_deduplicates_across_restarts(spark, feed, awkward_dir):
    deduplicated = read_batches(
        spark, feed(ingest.drop_resent).path(ingest.DEDUPLICATED_SALES)
    )
    assert_matches_sql(deduplicated, awkward_dir, sql.DISTINCT_SALES)


def test_units_are_counted_once(feed, awkward_dir):
    totals = feed(monitors.track_units).read(monitors.UNITS_TABLE)
    assert_matches_sql(totals, awkward_dir, sql.DELIVERED_UNITS_BY_BRANCH_YEAR)


def test_lookup_misses_are_counted_once(feed, awkward_dir):
    daily_misses = feed(monitors.track_lookup_misses).read(monitors.MISSES_TABLE)
    assert_matches_sql(
        daily_misses.drop("through_batch"), awkward_dir, sql.DAILY_LOOKUP_MISSES
    )


def test_upsert_dimension_keeps_latest_name_and_preserves_keys(
    spark, feed, awkward_dir
):
    key_snapshots = []
    warehouse = feed(
        lambda sales, target: upserts.upsert_dimension(sales, target, DEALER),
        after_each=lambda target: key_snapshots.append(get_surrogate_keys(target)),
    )
    assert key_snapshots[0] <= key_snapshots[1] <= key_snapshots[2]
    stored = DataFolder(spark, awkward_dir).dimension(DEALER)
    dealers = with_stored_key(warehouse.read(DEALER.table), stored, DEALER)
    assert_matches_sql(dealers.drop(DEALER.key), awkward_dir, sql.CURRENT_DEALERS)
    assert_keys_stable_and_increasing(dealers, DEALER.key)


def test_upsert_mart_keeps_latest_sale_version_and_preserves_keys(
    spark, feed, awkward_dir
):
    key_snapshots = []
    warehouse = feed(
        upserts.upsert_mart,
        after_each=lambda mart: key_snapshots.append(get_surrogate_keys(mart)),
    )
    assert key_snapshots[0] < key_snapshots[1] <= key_snapshots[2]
    assert_matches_sql(
        get_facts_with_business_ids(warehouse),
        awkward_dir,
        sql.STAR_WITH_LATEST_VERSIONS,
    )
    null_id_query = f"FROM incremental_car_sales WHERE NOT ({ALL_IDS_NOT_NULL})"
    null_id_sales = spark.read.parquet(warehouse.path(upserts.NULL_ID_SALES))
    assert_matches_sql(null_id_sales, awkward_dir, null_id_query)


def get_surrogate_keys(warehouse):
    return {
        (dim.name, *pair)
        for dim, df in warehouse.dimensions().items()
        for pair in collect_rows(df.select(dim.id, dim.key))
    }


def test_running_stream_builds_star_schema_in_empty_warehouse(
    spark, warehouse, tmp_path
):
    def write_delivery(name, revenue):
        path = tmp_path / f"{DELIVERIES}.parquet" / name
        staging_path = path.with_name(f"_{name}")
        write_table(staging_path, SCHEMAS[DELIVERIES], [make_sale(revenue=revenue)])
        staging_path.rename(path)

    write_delivery("first", 100)
    sales = DataFolder(spark, tmp_path).stream(DELIVERIES)
    queries = upserts.upsert_mart(sales, warehouse, every="1 second")
    try:
        queries[0].processAllAvailable()
        write_delivery("correction", 150)
        queries[0].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_rows(get_facts_with_business_ids(warehouse)) == [
        ("B1", "D1", "T1", "Axo-M1", 150, 1, 150.0)
    ]
    assert [warehouse.version(table).number for table in GOLD_TABLES] == [1, 1, 1, 1, 2]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_await_all_stops_other_queries_on_failure(spark, warehouse, awkward_dir):
    sales = DataFolder(spark, awkward_dir).stream(DELIVERIES)
    healthy = sales.writeStream.format("noop").start(
        checkpointLocation=warehouse.path("healthy")
    )
    failing = ingest.append_silver(
        sales.filter("revenue / units_sold > 0"), warehouse, "1 second"
    )
    with pytest.raises(StreamingQueryException, match="DIVIDE_BY_ZERO"):
        await_all([healthy, failing])
    assert not healthy.isActive


def test_real_csv_files_can_be_streamed(spark, warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(
        "head\nB,D,M,9,3,T,1,2,2024,b,d,p\nbroken\n"
    )
    (tmp_path / "landing" / "empty.csv").touch()
    files = read_csv_folder(spark.readStream, str(tmp_path / "landing"))
    await_queries(ingest.ingest_landing(files, warehouse))
    summary = ingest.summarize_ingested_files(warehouse, str(tmp_path / "landing"))
    assert sorted(collect_rows(summary)) == [("a.csv", 1, 1, 9), ("empty.csv", 0, 0, 0)]


@pytest.mark.parametrize(("batch_bytes", "publishes"), [(None, 1), (1, 3)])
def test_backlog_is_published_once_unless_batch_size_is_limited(
    spark, warehouse, tmp_path, batch_bytes, publishes
):
    for name in "abc":
        write_table(
            tmp_path / "inbox" / name, DELIVERY_SCHEMA, [make_sale(revenue=ord(name))]
        )
    sales = stream_parquet(
        spark, str(tmp_path / "inbox"), DELIVERY_SCHEMA, batch_bytes=batch_bytes
    )
    await_queries(upserts.upsert_mart(sales, warehouse))
    assert warehouse.version(FACT_TABLE).number == publishes
    assert collect_rows(warehouse.read(FACT_TABLE).select("revenue")) == [(ord("c"),)]


def test_stream_accepts_mixed_header_styles_but_rejects_missing_columns(
    spark, warehouse, tmp_path
):
    def write_and_stream(folder, *dfs):
        for df in dfs:
            df.write.parquet(str(tmp_path / folder), mode="append")
        return stream_parquet(spark, str(tmp_path / folder), DELIVERY_SCHEMA)

    canonical_df = make_deliveries_df(spark, make_sale(sale_day=None, dealer_name=None))
    headers = {
        "dealer_id": "Dealer_ID",
        "sale_year": "Year",
        "branch_name": "BranchName",
    }
    source_system_df = canonical_df.withColumn(
        "revenue", canonical_df.revenue.cast("int")
    ).withColumnsRenamed(headers)
    stream_df = write_and_stream("inbox", canonical_df, source_system_df)
    await_queries(ingest.append_silver(stream_df, warehouse))
    silver = spark.read.parquet(warehouse.path(ingest.STREAMED_SILVER))
    assert (
        collect_rows(silver.select(*canonical_df.columns))
        == collect_rows(canonical_df) * 2
    )

    source_system_df.drop("Year").write.parquet(str(tmp_path / "inbox"), mode="append")
    with pytest.raises(
        StreamingQueryException, match="inbox/part.* lacks the column sale_year"
    ):
        await_queries(ingest.append_silver(stream_df, warehouse))
    with pytest.raises(SchemaMismatchError, match="sale_year"):
        write_and_stream("other", source_system_df.drop("Year"))


def test_correction_retracts_previous_version_exactly_once(spark, warehouse, tmp_path):
    history = make_sales_df(
        spark,
        make_sale(),
        make_sale(),
        make_sale(date_id="T2", revenue=5),
        make_sale(model_id=None),
    )

    def process_delivery(name, *rows):
        write_table(tmp_path / "inbox" / name, DELIVERY_SCHEMA, rows)
        stream_df = stream_parquet(spark, str(tmp_path / "inbox"), DELIVERY_SCHEMA)
        await_queries(restatements.track_monthly_sales(history, stream_df, warehouse))
        return sorted(
            row[2:] for row in collect_rows(warehouse.read(restatements.MONTHLY_TABLE))
        )

    def make_sale_version(day, **overrides):
        return make_sale(landed_at=datetime(2025, 1, day), **overrides)

    restated_totals = [(1, 1, 5, 1), (2, 1, 70, 0)]
    assert (
        process_delivery(
            "a", make_sale_version(5, sale_month=2, revenue=70, units_sold=None)
        )
        == restated_totals
    )
    delete_checkpoint_commit(warehouse.root, batch=0)
    assert (
        process_delivery(
            "b", make_sale_version(4, revenue=999), make_sale(branch_id=None)
        )
        == restated_totals
    )
    assert process_delivery(
        "c", make_sale_version(6, revenue=-1), make_sale_version(6, revenue=None)
    ) == [(1, 2, 4, 2)]
    assert warehouse.side_output(restatements.MONTHLY_TABLE, "null_id").count() == 1
    assert (
        read_batches(spark, warehouse.path(restatements.NULL_ID_ARRIVALS)).count() == 1
    )
