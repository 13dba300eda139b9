"""Streaming queries that append to the bronze and silver layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.measures import sum_columns
from forecourt.operators.stacking import union_by_name
from forecourt.plans.silver import to_silver
from forecourt.schema import SALES_COLUMNS
from forecourt.session import run_in_parallel
from forecourt.sources.landing import (
    get_rejected_records,
    list_empty_csv_files,
    parse_valid_records,
    extract_record_lines,
)
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import (
    append_batch,
    read_batches,
    start,
    create_parquet_writer,
)

LANDED_SALES = "bronze/landed_sales"
LANDED_FILES = "bronze/landed_files"
LANDED_REJECTS = "quarantine/landed_rejects"
DEDUPLICATED_SALES = "bronze/unique_sales"
STREAMED_SILVER = "silver/streamed_sales"


def ingest_landing(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest each landed file once: write sales to bronze, quarantine bad lines and log the file."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append(df: DataFrame, path: str) -> None:
            append_batch(df, warehouse.path(path), batch_id)

        lines = extract_record_lines(batch_df)
        outputs = [
            (parse_valid_records(lines), LANDED_SALES),
            (get_rejected_records(lines), LANDED_REJECTS),
        ]
        run_in_parallel(
            batch_df.sparkSession, [partial(append, *output) for output in outputs]
        )
        append(batch_df.select("file_name", "landed_at"), LANDED_FILES)

    return start(
        files.writeStream.foreachBatch(process_batch), warehouse, "landing", every
    )


def summarize_ingested_files(
    warehouse: Warehouse, csv_dir: str | None = None
) -> DataFrame:
    """Return valid and rejected record counts and revenue per ingested file, including empty files.

    The streaming file source skips zero-byte files. Pass its directory as `csv_dir` to include them.
    """
    files, sales, rejects = (
        read_batches(warehouse.spark, warehouse.path(path))
        for path in (LANDED_FILES, LANDED_SALES, LANDED_REJECTS)
    )
    if csv_dir:
        files = union_by_name(files, list_empty_csv_files(warehouse.spark, csv_dir))
    valid_df = sales.select("file_name", lit(1).alias("good_records"), "revenue")
    rejected_df = rejects.select("file_name", lit(1).alias("bad_records"))
    records = union_by_name(files.select("file_name"), valid_df, rejected_df)
    return records.groupBy("file_name").agg(
        *sum_columns("good_records", "bad_records", "revenue")
    )


def append_silver(
    sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Transform incoming sales and append them to the silver layer exactly once."""
    writer = create_parquet_writer(to_silver(sales), warehouse.path(STREAMED_SILVER))
    return start(writer, warehouse, "silver", every)


def drop_resent(
    sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate sales without a watermark, appending each one the first time it arrives.

    `dropDuplicates` would shuffle all duplicates of a sale to one task, whereas partial aggregation
    combines them before the shuffle. A sale is new if it has appeared in only one micro-batch,
    identified by the batch timestamp, which Spark preserves when it replays a batch.
    """
    new_sales = (
        sales.withColumn("batch_time", current_timestamp())
        .groupBy(*SALES_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*SALES_COLUMNS)
    )
    writer = new_sales.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: append_batch(
            batch_df, warehouse.path(DEDUPLICATED_SALES), batch_id
        )
    )
    return start(writer, warehouse, "unique_sales", every)
