"""Tests for merging into externally created tables that use the sales system's column names."""

import pytest

from forecourt import SchemaMismatchError, Warehouse, load_mart
from forecourt.plans.dimensions import load_dimension
from forecourt.plans.silver import to_silver
from forecourt.plans.status import summarize_members
from forecourt.schema import BRANCH, SALES_SCHEMA
from forecourt.sources.files import unique_name
from tests.support import make_df, collect_rows, make_sale, make_sales_df, write_table

SURROGATE_KEY_SCHEMA = "dim_branch_key bigint, dim_dealer_key bigint, dim_model_key bigint, dim_date_key bigint"
STAR_TABLES = {
    "dim_branch": (
        "dim_branch_key int, Branch_ID string, BranchName string",
        [(1, "B7", "Old")],
    ),
    "dim_dealer": (
        "dealer_id string, DealerName string, dim_dealer_key bigint, Region string",
        [("D1", "Before", 2, "West")],
    ),
    "dim_date": ("Date_ID string, dim_date_key bigint", [("T1", 3)]),
    "dim_model": ("Model_ID string, model_category string, dim_model_key bigint", []),
    "fact_sales": (
        f"Revenue int, Units_Sold int, RevPerUnit double, {SURROGATE_KEY_SCHEMA}",
        [(50, 1, 50.0, 1, 2, 4, 3)],
    ),
}


@pytest.fixture
def register(spark, tmp_path):
    def register_tables(tables):
        schema = unique_name("theirs")
        spark.sql(f"CREATE SCHEMA {schema} LOCATION '{tmp_path / 'theirs'}'")
        for table, schema_and_rows in tables.items():
            path = str(tmp_path / "theirs" / table)
            make_df(spark, *schema_and_rows).write.saveAsTable(
                f"{schema}.{table}", path=path
            )
        return Warehouse(
            spark, str(tmp_path / unique_name("mart")), schemas={"gold": schema}
        )

    return register_tables


def test_existing_star_schema_preserves_keys_names_and_column_order(
    spark, register, tmp_path
):
    warehouse = register(STAR_TABLES)
    dimensions_before = warehouse.dimensions()
    external_files = sorted((tmp_path / "theirs").rglob("*"))
    load_mart(
        write_table(tmp_path / "raw", SALES_SCHEMA, [make_sale(revenue=2**40)]),
        warehouse,
    )

    table_dfs = {
        table: spark.table(warehouse.catalog_name(table)) for table in STAR_TABLES
    }
    for table, schema_and_rows in STAR_TABLES.items():
        assert table_dfs[table].columns == make_df(spark, *schema_and_rows).columns
    assert sorted(collect_rows(table_dfs["dim_branch"])) == [
        (1, "B7", "Old"),
        (2, "B1", "North"),
    ]
    assert collect_rows(table_dfs["dim_dealer"]) == [("D1", "Motors", 2, "West")]
    new_fact = (2**40, 1, 2.0**40, 2, 2, 5, 3)
    assert sorted(collect_rows(table_dfs["fact_sales"])) == [
        *STAR_TABLES["fact_sales"][1],
        new_fact,
    ]
    assert sorted((tmp_path / "theirs").rglob("*")) == external_files

    reopened = Warehouse(spark, warehouse.root, schemas=warehouse.schemas)
    assert set(collect_rows(summarize_members(reopened, dimensions_before))) == {
        ("branch", "B7", "Old", 1, 1, 50),
        ("branch", "B1", "North", None, 1, 2**40),
        ("dealer", "D1", "Motors", 2, 2, 2**40 + 50),
        ("date", "T1", None, 3, 2, 2**40 + 50),
        ("model", "Axo-M1", "Axo-M1", None, 1, 2**40),
    }


def test_rejects_table_with_missing_column_before_writing(register, tmp_path):
    warehouse = register(
        STAR_TABLES
        | {"fact_sales": (f"Revenue int, Units_Sold int, {SURROGATE_KEY_SCHEMA}", [])}
    )
    raw_path = write_table(tmp_path / "raw", SALES_SCHEMA, [make_sale()])
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(SchemaMismatchError, match="rev_per_unit"):
        load_mart(raw_path, warehouse)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_rejects_partitioned_table(spark, warehouse, tmp_path):
    members_df = make_df(spark, *STAR_TABLES["dim_date"])
    table_name = warehouse.catalog_name("dim_date")
    members_df.write.saveAsTable(
        table_name, path=str(tmp_path / "dates"), partitionBy="Date_ID"
    )
    with pytest.raises(ValueError, match="without partitions"):
        warehouse.exists("dim_date")


def test_adopt_validates_schema_and_preserves_values(spark, warehouse, tmp_path):
    members_df = make_df(spark, *STAR_TABLES["dim_branch"])
    members_df.drop("BranchName").write.parquet(str(tmp_path / "nameless"))
    with pytest.raises(SchemaMismatchError, match="branch_name"):
        warehouse.adopt(BRANCH.table, str(tmp_path / "nameless"), BRANCH.schema)

    members_df.write.parquet(str(tmp_path / "named"))
    warehouse.adopt(BRANCH.table, str(tmp_path / "named"), BRANCH.schema)
    merged_df = load_dimension(
        to_silver(make_sales_df(spark, make_sale())), warehouse, BRANCH
    )
    assert dict(collect_rows(merged_df.select(*BRANCH.member_columns))) == {
        "B7": "Old",
        "B1": "North",
    }
