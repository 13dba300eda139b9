"""Ingest CSV exports from the landing zone into the bronze layer."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forecourt.session import run_in_parallel
from forecourt.sources.files import unique_name
from forecourt.sources.landing import (
    get_rejected_records,
    parse_valid_records,
    extract_record_lines,
)
from forecourt.sources.parquet import query_path
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The output paths of one ingestion run."""

    bronze: str
    quarantine: str


def ingest_files(files: DataFrame, warehouse: Warehouse) -> IngestResult:
    """Write valid records to bronze and rejected lines to quarantine.

    Bronze is the append-only raw history, so each run writes to its own directories.
    """
    lines = extract_record_lines(files)
    run_name = unique_name("ingest")
    result = IngestResult(
        warehouse.path("bronze", run_name), warehouse.path("quarantine", run_name)
    )
    run_in_parallel(
        warehouse.spark,
        [
            lambda: parse_valid_records(lines).write.parquet(result.bronze),
            lambda: get_rejected_records(lines).write.parquet(result.quarantine),
        ],
    )
    log.info("sales are in %s, refused lines in %s", result.bronze, result.quarantine)
    return result


def quarantine_rejects(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine and return only the lines that ingestion would reject, for the sender to fix."""
    path = warehouse.path("quarantine", unique_name("rejects"))
    get_rejected_records(extract_record_lines(files)).write.parquet(path)
    return query_path(warehouse.spark, path)
