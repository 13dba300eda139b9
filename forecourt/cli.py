"""Load car sales into a star schema, maintain it, or run a built-in job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.measures import sum_columns
from forecourt.learning import jobs as learning_jobs
from forecourt.plans import (
    cancellations,
    date_calendar,
    mart,
    repairs,
    set_aside,
    status,
    steps,
)
from forecourt.plans import jobs as load_jobs
from forecourt.plans.options import LoadOptions
from forecourt.plans.silver import to_silver
from forecourt.quality import audits, previews, recovery, validation
from forecourt.quality import jobs as quality_jobs
from forecourt.reports import jobs as report_jobs
from forecourt.reports.star import export_flat
from forecourt.schema import DELIVERY_SCHEMA, FACT_TABLE, GOLD_SCHEMAS, GOLD_TABLES
from forecourt.sources.landing import read_csv_folder
from forecourt.sources.parquet import read_bronze, stream_parquet
from forecourt.sources.warehouse import CATALOGUED_LAYERS, LAYERS, Warehouse
from forecourt.streaming import jobs as streaming_jobs
from forecourt.streaming.restatements import track_monthly_sales
from forecourt.streaming.runner import await_all
from forecourt.streaming.upserts import upsert_mart


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    args.command(args)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `jobs` modules, keyed by name."""
    return {
        name: job
        for module in (
            load_jobs,
            quality_jobs,
            report_jobs,
            streaming_jobs,
            learning_jobs,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(args: argparse.Namespace) -> None:
    """Load a bronze Parquet directory into the star schema."""
    warehouse = _build_warehouse(args)
    mart.load_mart(
        args.source, warehouse, _build_load_options(args), load_id=args.load_id
    )
    _show(status.summarize_side_outputs(warehouse))


def _step(args: argparse.Namespace) -> None:
    """Run one step of a numbered load: silver, then the four dimensions, then the fact table."""
    warehouse = _build_warehouse(args)
    steps.run_step(
        args.step,
        args.run_no,
        warehouse,
        _build_load_options(args),
        bronze_path=args.bronze,
    )
    _show(steps.read_step_log(warehouse).filter(f"run_no = {args.run_no}"))


def _resolve(args: argparse.Namespace) -> None:
    """Resolve fact rows quarantined as ambiguous matches, keeping the most recently ingested."""
    warehouse = _build_warehouse(args)
    set_aside.resolve_ambiguous_matches(warehouse)
    _show(status.summarize_side_outputs(warehouse))


def _load_csv(args: argparse.Namespace) -> None:
    """Load a directory of CSV exports into the star schema, quarantining malformed lines."""
    files_df = read_csv_folder(_get_spark().read, args.source)
    warehouse = _build_warehouse(args)
    mart.load_landed_files(
        files_df, warehouse, _build_load_options(args), load_id=args.load_id
    )
    _show(status.summarize_side_outputs(warehouse))


def _catch_up(args: argparse.Namespace) -> None:
    """Apply pending numbered delivery batches from a Parquet directory to the star schema."""
    warehouse = _build_warehouse(args)
    applied_batches = mart.catch_up(
        read_bronze(_get_spark(), args.source), warehouse, _build_load_options(args)
    )
    print(f"applied batches: {applied_batches}")
    _show(status.summarize_side_outputs(warehouse))


def _stream(args: argparse.Namespace) -> None:
    """Stream delivery batches from a Parquet directory and upsert them into the star schema."""
    await_all(
        upsert_mart(_read_delivery_stream(args), _build_warehouse(args), args.every)
    )


def _stream_totals(args: argparse.Namespace) -> None:
    """Maintain monthly dealer totals from historical sales and streamed inserts and corrections."""
    history_df = read_bronze(_get_spark(), args.history)
    await_all(
        [
            track_monthly_sales(
                history_df,
                _read_delivery_stream(args),
                _build_warehouse(args),
                args.every,
            )
        ]
    )


def _recover_ids(args: argparse.Namespace) -> None:
    """Copy a bronze directory into the warehouse, backfilling missing ids where possible."""
    repaired_df = recovery.recover_ids(
        read_bronze(_get_spark(), args.source), _build_warehouse(args)
    )
    _show(repaired_df.groupBy("recovered").count())


def _validate(args: argparse.Namespace) -> None:
    """Split the sales in a bronze directory into valid and quarantined rows."""
    output_paths = validation.validate_sales(
        read_bronze(_get_spark(), args.source), _build_warehouse(args)
    )
    print(f"passed: {output_paths.passed}\nquarantine: {output_paths.quarantine}")


def _preview(args: argparse.Namespace) -> None:
    """Compare a bronze directory with the current dimension and fact tables (dry run)."""
    silver_df = to_silver(read_bronze(_get_spark(), args.source))
    warehouse = _build_warehouse(args)
    dimensions = warehouse.dimensions()
    member_changes_df = previews.preview_member_changes(silver_df, dimensions)
    fact_changes_df = previews.preview_fact_merge(
        silver_df, dimensions, warehouse.read(FACT_TABLE)
    )
    _show(member_changes_df.groupBy("dimension", "status").count())
    _show(
        fact_changes_df.groupBy("merge_action").agg(
            *sum_columns("offers", "revenue_change")
        )
    )


def _audit(args: argparse.Namespace) -> None:
    """Check referential integrity between the fact table and each dimension."""
    warehouse = _build_warehouse(args)
    _show(
        audits.check_key_integrity(warehouse.read(FACT_TABLE), warehouse.dimensions())
    )


def _export(args: argparse.Namespace) -> None:
    """Export the star schema as one denormalized table to exports/flat_sales in the warehouse."""
    export_flat(_build_warehouse(args))


def _adopt(args: argparse.Namespace) -> None:
    """Initialize a gold table from existing Parquet data without copying it."""
    _build_warehouse(args).adopt(args.table, args.source, GOLD_SCHEMAS[args.table])


def _repair(args: argparse.Namespace) -> None:
    """Repair duplicate or missing dimension members, duplicate null-key facts, and stale prices."""
    warehouse = _build_warehouse(args)
    repairs.repair_star(warehouse)
    warehouse.discard_superseded(keep=1)


def _purge(args: argparse.Namespace) -> None:
    """Move fact rows whose sales are missing from a full extract to a side output."""
    extract_df = read_bronze(_get_spark(), args.source)
    cancellations.drop_cancelled_facts(
        extract_df, _build_warehouse(args), args.min_coverage
    )


def _calendar(args: argparse.Namespace) -> None:
    """Build the date dimension's calendar from the dates in a bronze directory."""
    date_calendar.build_calendar(
        read_bronze(_get_spark(), args.source), _build_warehouse(args)
    )


def _status(args: argparse.Namespace) -> None:
    """Show the size of each gold table and the side output row counts for each load."""
    warehouse = _build_warehouse(args)
    _show(status.summarize_tables(warehouse))
    _show(status.summarize_side_outputs(warehouse))


def _superseded(args: argparse.Namespace) -> None:
    """List the directories of superseded table versions, which can be deleted to free space."""
    warehouse = _build_warehouse(args)
    for table in GOLD_TABLES:
        for version_dir in warehouse.superseded(table, args.keep):
            print(version_dir)


def _run(args: argparse.Namespace) -> None:
    """Run a built-in job on a data directory, and show or save its result."""
    job = discover_jobs()[args.job]
    defaults = _get_parameter_defaults(job)
    overrides = dict(pair.partition("=")[::2] for pair in args.set)
    if unknown_params := overrides.keys() - defaults.keys():
        raise SystemExit(
            f"{args.job} has no parameter {', '.join(sorted(unknown_params))}"
        )
    job_kwargs = {
        name: type(defaults[name])(value) for name, value in overrides.items()
    }
    result_df = job(_get_spark(), args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _list(_: argparse.Namespace) -> None:
    """List the built-in jobs with their parameters and defaults."""
    for name, job in discover_jobs().items():
        parameters = "".join(
            f" [{key}={value}]" for key, value in _get_parameter_defaults(job).items()
        )
        print(f"{name}{parameters}: {job.__doc__}")


def _get_parameter_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _read_delivery_stream(args: argparse.Namespace) -> DataFrame:
    return stream_parquet(
        _get_spark(), args.source, DELIVERY_SCHEMA, batch_bytes=args.batch_bytes
    )


def _show(summary_df: DataFrame) -> None:
    summary_df.orderBy(*summary_df.columns).show(1000, truncate=False)


def _get_spark() -> SparkSession:
    return SparkSession.builder.appName("forecourt").getOrCreate()


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    options = vars(args)
    locations = {layer: options[layer] for layer in LAYERS if options[layer]}
    schemas = {
        layer: name
        for layer in CATALOGUED_LAYERS
        if (name := options[f"{layer}_schema"])
    }
    return Warehouse(
        _get_spark(), args.warehouse, args.name, locations=locations, schemas=schemas
    )


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        strict=args.strict, null_safe=args.null_safe, dense_keys=args.dense_keys
    )


def _build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument("source", help="where the input lies")
    target_parser = argparse.ArgumentParser(add_help=False)
    target_parser.add_argument("warehouse", help="root folder of the warehouse")
    target_parser.add_argument(
        "--name", help="prefix of its catalog schemas, if not the folder's name"
    )
    for layer in LAYERS:
        target_parser.add_argument(
            f"--{layer}", help=f"folder of {layer}, if not under the root"
        )
    for layer in CATALOGUED_LAYERS:
        target_parser.add_argument(
            f"--{layer}-schema", help=f"catalog schema of {layer}, new or existing"
        )
    streaming_parser = argparse.ArgumentParser(add_help=False)
    streaming_parser.add_argument(
        "--every", help="keep running, at an interval such as '1 hour'"
    )
    streaming_parser.add_argument(
        "--batch-bytes", type=int, help="cut a backlog into batches this large"
    )
    merge_parser = argparse.ArgumentParser(add_help=False)
    merge_parser.add_argument(
        "--strict", action="store_true", help="fail on ambiguous rows"
    )
    merge_parser.add_argument(
        "--null-safe", action="store_true", help="let null ids match each other"
    )
    merge_parser.add_argument(
        "--dense-keys", action="store_true", help="give keys without gaps"
    )
    resume_parser = argparse.ArgumentParser(add_help=False)
    resume_parser.add_argument(
        "--load-id", help="repeat this id to finish a load that failed"
    )

    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command(
        "load", _load, source_parser, target_parser, merge_parser, resume_parser
    )
    add_command(
        "load-csv", _load_csv, source_parser, target_parser, merge_parser, resume_parser
    )
    add_command("catch-up", _catch_up, source_parser, target_parser, merge_parser)
    step_parser = add_command("step", _step, target_parser, merge_parser)
    step_parser.add_argument(
        "run_no", type=int, help="number of the load that the step belongs to"
    )
    step_parser.add_argument(
        "step", choices=steps.STEPS, help="silver reads the folder --bronze"
    )
    add_command("resolve", _resolve, target_parser)
    add_command("stream", _stream, source_parser, target_parser, streaming_parser)
    totals_parser = add_command(
        "stream-totals", _stream_totals, source_parser, target_parser, streaming_parser
    )
    totals_parser.add_argument(
        "history", help="bronze folder of the sales before the deliveries"
    )
    add_command("recover-ids", _recover_ids, source_parser, target_parser)
    add_command("validate", _validate, source_parser, target_parser)
    add_command("preview", _preview, source_parser, target_parser)
    add_command("audit", _audit, target_parser)
    add_command("export", _export, target_parser)
    add_command("adopt", _adopt, source_parser, target_parser).add_argument(
        "table", choices=GOLD_SCHEMAS
    )
    add_command("repair", _repair, target_parser)
    add_command("purge", _purge, source_parser, target_parser).add_argument(
        "--min-coverage",
        type=float,
        default=cancellations.MIN_COVERAGE,
        help="leave a date alone if the extract holds less than this share of its facts",
    )
    add_command("calendar", _calendar, source_parser, target_parser)
    add_command("status", _status, target_parser)
    superseded_parser = add_command("superseded", _superseded, target_parser)
    superseded_parser.add_argument(
        "--keep", type=int, default=3, help="newest versions to leave out"
    )
    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="folder of input tables")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    add_command("list", _list)
    return parser
