from pathlib import Path

import pytest

from forecourt.cli import main, discover_jobs
from forecourt.plans.date_calendar import CALENDAR_TABLE
from forecourt.plans.status import get_facts_with_business_ids
from forecourt.plans.steps import MissingInputError, read_step_log
from forecourt.schema import (
    DEALER,
    DELIVERY_SCHEMA,
    DIMENSION_TABLES,
    FACT_TABLE,
    SALES_SCHEMA,
)
from forecourt.sources.files import unique_name
from forecourt.sources.warehouse import Warehouse
from tests.support import collect_multiset, collect_rows, make_sale, write_table


def test_cli_builds_and_maintains_star_schema(warehouse, tmp_path, capsys):
    duplicate_dealers = [("D1", "Old", 4), ("D1", "Older", 9)]
    dealers_path = write_table(tmp_path / "dealers", DEALER.schema, duplicate_dealers)
    bronze_path = write_table(tmp_path / "bronze", SALES_SCHEMA, [make_sale()])
    write_table(
        tmp_path / "batches" / "a",
        DELIVERY_SCHEMA,
        [make_sale(date_id="T3", batch_no=7)],
    )
    write_table(tmp_path / "live" / "a", DELIVERY_SCHEMA, [make_sale(revenue=120)])
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "head\nB1,D1,Axo-M1,9,3,T2,1,2,2024,b,d,p\n"
    )

    main(["adopt", dealers_path, warehouse.root, DEALER.table])
    main(
        [
            "load",
            bronze_path,
            warehouse.root,
            "--load-id",
            "first",
            "--dense-keys",
            "--strict",
        ]
    )
    main(["load-csv", str(tmp_path / "csv"), warehouse.root])
    main(["catch-up", str(tmp_path / "batches"), warehouse.root])
    main(["stream", str(tmp_path / "live"), warehouse.root])
    sales = [("T1", 120), ("T2", 9), ("T3", 100)]
    assert collect_multiset(
        get_facts_with_business_ids(warehouse).select("date_id", "revenue")
    ) == dict.fromkeys(sales, 2)
    main(["repair", warehouse.root])
    assert collect_multiset(
        get_facts_with_business_ids(warehouse).select("date_id", "revenue")
    ) == dict.fromkeys(sales, 1)

    extract_path = write_table(
        tmp_path / "extract", SALES_SCHEMA, [make_sale(dealer_id="D2")]
    )
    main(["load", extract_path, warehouse.root])
    main(["purge", extract_path, warehouse.root, "--min-coverage", "0.9"])
    assert warehouse.read(FACT_TABLE).count() == 4
    main(["purge", extract_path, warehouse.root])
    remaining_sales = [("T1", 100), *sales[1:]]
    assert collect_multiset(
        get_facts_with_business_ids(warehouse).select("date_id", "revenue")
    ) == dict.fromkeys(remaining_sales, 1)
    main(["calendar", extract_path, warehouse.root])
    years_df = warehouse.read(CALENDAR_TABLE).select("date_id", "calendar_year")
    assert collect_multiset(years_df).keys() == {
        ("T1", 2024),
        ("T2", None),
        ("T3", None),
    }

    main(["status", warehouse.root])
    main(["superseded", warehouse.root])
    stdout = capsys.readouterr().out
    assert "applied batches: [7]" in stdout and "|fact_sales" in stdout
    assert (
        warehouse.version(FACT_TABLE, 1).location in stdout
        and dealers_path not in stdout
    )


def test_validates_sales_before_load_and_audits_star_schema_after(
    spark, warehouse, tmp_path, capsys
):
    raw_path = write_table(
        tmp_path / "raw", SALES_SCHEMA, [make_sale(), make_sale(units_sold=0)]
    )
    main(["validate", raw_path, warehouse.root])
    valid_path = capsys.readouterr().out.splitlines()[0].removeprefix("passed: ")
    main(["load", valid_path, warehouse.root])

    updates_path = write_table(
        tmp_path / "later", SALES_SCHEMA, [make_sale(revenue=130, dealer_name="New")]
    )
    main(["preview", updates_path, warehouse.root])
    main(["audit", warehouse.root])
    stdout_lines = capsys.readouterr().out.replace(" ", "").splitlines()
    assert {"|dealer|changed|1|", "|update|1|30|", "|branch|1|0|0|1|0|0|0|"} <= set(
        stdout_lines
    )

    main(["export", warehouse.root])
    exported_df = spark.read.parquet(warehouse.path("exports", "flat_sales"))
    assert collect_multiset(exported_df.select("dealer_name", "revenue")) == {
        ("Motors", 100): 1
    }


def test_load_runs_step_by_step_with_custom_paths_and_schemas(spark, tmp_path):
    silver_schema = unique_name("clean")
    gold_schema = unique_name("star")
    location_args = [
        "--silver",
        str(tmp_path / "lake"),
        "--gold",
        str(tmp_path / "vault"),
    ]
    location_args += ["--silver-schema", silver_schema, "--gold-schema", gold_schema]

    def run_step(run_no, name, *extra_args):
        main(
            [
                "step",
                str(tmp_path / "root"),
                str(run_no),
                name,
                *location_args,
                *extra_args,
            ]
        )

    def assert_step_rejected(*args):
        files_before = sorted(tmp_path.rglob("*.*"))
        with pytest.raises(MissingInputError):
            run_step(*args)
        assert sorted(tmp_path.rglob("*.*")) == files_before

    first_batch = [make_sale(), make_sale(date_id="T2")]
    second_batch = [
        make_sale(revenue=7),
        make_sale(date_id="T2"),
        make_sale(date_id="T2"),
        make_sale(date_id="T3"),
    ]
    assert_step_rejected(1, "silver", "--bronze", str(tmp_path / "nowhere"))
    for run_no, sales in enumerate((first_batch, second_batch), 1):
        assert_step_rejected(run_no, "dim_date")
        bronze_path = write_table(tmp_path / f"raw{run_no}", SALES_SCHEMA, sales)
        run_step(run_no, "silver", "--bronze", bronze_path)
        assert_step_rejected(run_no, FACT_TABLE)
        for name in (*reversed(DIMENSION_TABLES), FACT_TABLE):
            run_step(run_no, name)
    run_step(2, FACT_TABLE)

    step_log = {
        row[:2]: row[2:]
        for row in collect_rows(read_step_log(Warehouse(spark, str(tmp_path / "root"))))
    }
    assert len(step_log) == 12
    assert step_log[1, FACT_TABLE] == (2, 2, 0, 0, 2) and step_log[2, FACT_TABLE] == (
        4,
        1,
        1,
        2,
        3,
    )
    assert step_log[2, "silver"] == (4, 4, 0, 0, 4) and step_log[2, "dim_date"] == (
        3,
        1,
        2,
        0,
        3,
    )
    expected_tables = {
        f"{silver_schema}.car_sales": ("lake", 4),
        f"{gold_schema}.fact_sales": ("vault", 3),
    }
    for table, (folder, row_count) in expected_tables.items():
        assert spark.table(table).count() == row_count
        assert all(
            f"{tmp_path / folder}/" in file for file in spark.table(table).inputFiles()
        )


def test_run_passes_job_parameters_and_rejects_unknown_ones(
    spark, awkward_dir, tmp_path
):
    output_path = str(tmp_path / "out")
    main(
        [
            "run",
            "sales_on_date",
            awkward_dir,
            "--set",
            "date_id=T2",
            "--output",
            output_path,
        ]
    )
    assert collect_multiset(
        spark.read.parquet(output_path).select("date_id")
    ).keys() == {("T2",)}
    with pytest.raises(SystemExit, match="no parameter day"):
        main(["run", "sales_on_date", awkward_dir, "--set", "day=2"])


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in discover_jobs() if f"| `{name}` |" not in job_docs] == []


def test_jobs_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    stdout_lines = capsys.readouterr().out.splitlines()
    assert len(stdout_lines) == len(discover_jobs()) and not any(
        "None" in line for line in stdout_lines
    )
    main(["run", "star_key_integrity", awkward_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", awkward_dir])
