"""Tests that gold tables are updated atomically and persist independently of the session catalog."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from forecourt.schema import SchemaMismatchError
from forecourt.sources import catalog
from forecourt.sources.scratch import ScratchSpace, get_checkpoint_dir
from forecourt.sources.warehouse import Warehouse
from tests.support import make_df, collect_rows, settings


def ids(df):
    return sorted(row[0] for row in collect_rows(df))


def to_local_path(location):
    return Path(urlparse(location).path)


def test_table_can_be_rebuilt_from_itself(spark, warehouse):
    assert not warehouse.exists("t")
    warehouse.publish("t", spark.range(3))
    original_df = warehouse.read("t")
    warehouse.publish("t", original_df.withColumn("id", col("id") + 10))
    assert ids(spark.sql(f"SELECT * FROM {warehouse.name}_gold.t")) == [10, 11, 12]
    assert ids(original_df) == [0, 1, 2]


def test_reading_missing_table_raises_or_returns_empty(spark, warehouse):
    with pytest.raises(LookupError):
        warehouse.read("t")
    empty_df = warehouse.read_or_empty("t", spark.range(1).schema)
    assert (empty_df.dtypes, empty_df.count()) == ([("id", "bigint")], 0)


@pytest.mark.parametrize("broken", ["rows", "side output"])
def test_failed_publish_leaves_table_unchanged(spark, warehouse, broken):
    warehouse.publish(
        "t", spark.range(3), loads=["first"], side_outputs={"odd": spark.range(1)}
    )
    version_before = warehouse.version("t")
    valid_df = spark.range(0, 100, numPartitions=4)
    failing_df = valid_df.filter(assert_true(col("id") != 99).isNull())
    table_df, side_output_df = (
        (failing_df, valid_df) if broken == "rows" else (valid_df, failing_df)
    )
    with pytest.raises(PySparkException):
        warehouse.publish(
            "t", table_df, loads=["second"], side_outputs={"odd": side_output_df}
        )
    assert warehouse.version("t") == version_before
    assert ids(warehouse.read("t")) == [0, 1, 2]
    assert ids(warehouse.side_output("t", "odd")) == [0]


def test_catalog_is_rebuilt_from_storage(spark, warehouse):
    warehouse.publish("t", spark.range(2), loads=["a"])
    warehouse.publish("t", spark.range(4), loads=["b"])
    for layer in ("silver", "gold"):
        assert spark.catalog.databaseExists(f"{warehouse.name}_{layer}")
    spark.sql(f"DROP TABLE {warehouse.catalog_name('t')}")
    reopened = Warehouse(spark.newSession(), warehouse.root)
    assert ids(reopened.read("t")) == [0, 1, 2, 3]
    assert reopened.version("t").loads == ["a", "b"]


def test_new_version_can_widen_column_type(spark, warehouse):
    warehouse.publish("t", spark.range(2).select(col("id").cast("int")))
    warehouse.publish("t", spark.range(2**40, 2**40 + 1))
    assert ids(warehouse.read("t")) == [2**40]
    assert to_local_path(warehouse.version("t", 1).location).exists()


def test_adopt_registers_data_in_place_without_modifying_it(spark, warehouse, tmp_path):
    source_dir = tmp_path / "it's stored"
    spark.range(3).write.parquet(str(source_dir))
    files_before = sorted(source_dir.iterdir())
    warehouse.adopt("t", str(source_dir), spark.range(1).schema)
    assert to_local_path(warehouse.version("t").location) == source_dir
    for _ in range(4):
        warehouse.publish("t", warehouse.read("t").filter("id > 0"))
    warehouse.adopt("t", str(source_dir), spark.range(1).schema)
    warehouse.discard_superseded(keep=1)
    assert ids(warehouse.read("t")) == [1, 2]
    assert sorted(source_dir.iterdir()) == files_before


def test_discards_only_versions_written_by_same_instance(spark, warehouse):
    warehouse.publish("t", spark.range(1))
    reopened = Warehouse(spark, warehouse.root)
    for row_count in (2, 3, 4):
        reopened.publish("t", spark.range(row_count))
    reopened.discard_superseded(keep=2)
    version_exists = [
        to_local_path(reopened.version("t", number).location).exists()
        for number in (1, 2, 3, 4)
    ]
    assert version_exists == [True, False, True, True]


def test_superseded_locations_exclude_external_data(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "stored"))
    warehouse.adopt("t", str(tmp_path / "stored"), spark.range(1).schema)
    for row_count in range(6):
        warehouse.publish("t", spark.range(row_count))
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.version("t").number == 7
    assert reopened.superseded("t", keep=4) == [
        reopened.version("t", n).location for n in (2, 3)
    ]


def test_stale_catalog_is_resynced_after_crash(spark, warehouse, monkeypatch):
    warehouse.publish("t", spark.range(4))
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "move_table", lambda *_: None)
        warehouse.publish("t", spark.range(1))
    assert ids(spark.table(warehouse.catalog_name("t"))) == [0, 1, 2, 3]
    assert ids(Warehouse(spark, warehouse.root).read("t")) == [0]


@pytest.mark.parametrize("has_effect", [False, True])
@pytest.mark.parametrize("statement", ["widen_table", "move_table"])
def test_publish_is_atomic_for_sql_readers_when_ddl_fails(
    spark, warehouse, monkeypatch, statement, has_effect
):
    def fail_statement(*args):
        if has_effect:
            original_fn(*args)
        raise ConnectionError

    original_fn = getattr(catalog, statement)
    widened_df = spark.range(2**40, 2**40 + 2)
    warehouse.publish("t", spark.range(3).select(col("id").cast("int")))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(catalog, statement, fail_statement)
        warehouse.publish("t", widened_df)

    expected = (
        ids(widened_df) if has_effect and statement == "move_table" else [0, 1, 2]
    )
    assert ids(spark.sql(f"SELECT * FROM {warehouse.catalog_name('t')}")) == expected
    assert ids(Warehouse(spark, warehouse.root).read("t")) == expected
    assert ids(warehouse.publish("t", widened_df)) == ids(widened_df)


def test_publish_enforces_schema_and_preserves_column_order(spark, warehouse):
    warehouse.publish("t", make_df(spark, "a bigint, b string", [(1, "x")]))
    republished_df = warehouse.publish(
        "t", make_df(spark, "b string, a int", [("y", 2)])
    )
    assert (republished_df.dtypes, collect_rows(republished_df)) == (
        [("a", "bigint"), ("b", "string")],
        [(2, "y")],
    )
    for invalid_schema in (
        "a bigint",
        "a string, b string",
        "a bigint, b string, c int",
    ):
        with pytest.raises(SchemaMismatchError):
            warehouse.publish("t", make_df(spark, invalid_schema, []))


def test_side_outputs_accumulate_until_reset(spark, warehouse):
    for row_count in (1, 2):
        warehouse.publish(
            "t", spark.range(1), side_outputs={"odd": spark.range(row_count)}
        )
    assert ids(warehouse.side_output("t", "odd")) == [0, 0, 1]
    warehouse.publish(
        "t", spark.range(1), side_outputs={"odd": spark.range(1)}, settled=["odd"]
    )
    assert ids(warehouse.side_output("t", "odd")) == [0]


def test_publish_rejects_externally_relocated_table(spark, warehouse, tmp_path):
    warehouse.publish("t", spark.range(1))
    spark.range(5).write.parquet(str(tmp_path / "theirs"))
    catalog.move_table(
        spark,
        warehouse.catalog_name("t"),
        catalog.CatalogEntry(str(tmp_path / "theirs")),
    )
    with pytest.raises(ValueError, match="someone else"):
        warehouse.publish("t", spark.range(2))
    assert spark.table(warehouse.catalog_name("t")).count() == 5


def test_publish_does_not_drop_existing_managed_table(spark, warehouse):
    spark.range(2).write.saveAsTable(warehouse.catalog_name("t"))
    with pytest.raises(ValueError, match="managed"):
        warehouse.publish("t", spark.range(5))
    assert spark.catalog.getTable(warehouse.catalog_name("t")).tableType == "MANAGED"


def test_rejects_duplicate_warehouse_name(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.name)


def test_version_record_cannot_be_overwritten(warehouse):
    record_path = warehouse.path("record.json")
    warehouse.files.create_text(record_path, "first")
    with pytest.raises(FileExistsError):
        warehouse.files.create_text(record_path, "second")
    assert warehouse.files.read_text(record_path) == "first"


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "not ours").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert get_checkpoint_dir(spark) == str(tmp_path)
            with ScratchSpace(spark) as scratch:
                staged_df = scratch.stage(spark.range(3))
                assert all(
                    to_local_path(file).is_relative_to(tmp_path)
                    for file in staged_df.inputFiles()
                )
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]
