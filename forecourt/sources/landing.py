"""Parse CSV exports from the landing zone into typed sales records and rejected lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    explode,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    sequence,
    size,
    split,
    timestamp_millis,
)
from pyspark.sql.streaming import DataStreamReader

from forecourt.functions.csv_records import (
    is_valid_record,
    reject_reason,
    split_record,
    cast_fields,
)
from forecourt.schema import SALES_SCHEMA
from forecourt.session import get_shuffle_partitions
from forecourt.sources.files import FileStore

LARGE_FILE_BYTES = 2**18
LINES_PER_BLOCK = 1024


def read_csv_folder(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read one row per CSV file, in the landing schema, using `spark.read` or `readStream`.

    Streaming reads skip zero-byte files; use `list_empty_csv_files` to list them.
    """
    files = reader.text(path, wholetext=True).select(
        col("_metadata.file_name").alias("file_name"),
        _to_utc(col("_metadata.file_modification_time")).alias("landed_at"),
        col("value").alias("csv_text"),
    )
    return (
        files
        if files.isStreaming
        else files.union(list_empty_csv_files(files.sparkSession, path))
    )


def list_empty_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the directory's zero-byte files, which Spark's readers skip, in the landing schema."""
    empty_files = spark.createDataFrame(
        FileStore(spark).empty_files(path), "file_name string, at bigint"
    )
    landed_at = _to_utc(timestamp_millis("at")).alias("landed_at")
    return empty_files.select("file_name", landed_at, lit("").alias("csv_text"))


def extract_record_lines(files: DataFrame) -> DataFrame:
    """Return each data line with its file name and line number, skipping headers and empty lines."""
    # Small files are parsed without a shuffle. Large files are repartitioned across tasks in blocks
    # of lines, because Spark would push a per-line filter down below the shuffle.
    is_large = octet_length("csv_text") > LARGE_FILE_BYTES
    num_partitions = get_shuffle_partitions(files.sparkSession)
    large_file_blocks = _blocks(files.filter(is_large)).repartition(
        num_partitions, "file_name", "first_no"
    )
    blocks = _blocks(files.filter(~is_large)).union(large_file_blocks)
    return (
        blocks.select(
            "file_name", "first_no", posexplode("lines").alias("at", "raw_line")
        )
        .filter(col("raw_line") != "")
        .select("file_name", (col("first_no") + col("at")).alias("line_no"), "raw_line")
    )


def count_record_lines(text_column: str) -> Column:
    """Count a file's `extract_record_lines` rows, i.e. newlines followed by a non-empty line."""
    return regexp_count(text_column, lit(r"\n(?!\r?\n|\z)"))


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse lines that match the sales schema into `file_name` and the twelve typed columns."""
    line = col("raw_line")
    return (
        lines.filter(is_valid_record(line, SALES_SCHEMA))
        .select("file_name", split_record(line).alias("fields"))
        .select("file_name", *cast_fields(col("fields"), SALES_SCHEMA))
    )


def get_rejected_records(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, unchanged, with a rejection `reason` column."""
    line = col("raw_line")
    rejected_df = lines.filter(~is_valid_record(line, SALES_SCHEMA))
    return rejected_df.withColumn("reason", reject_reason(line, SALES_SCHEMA))


def _blocks(files: DataFrame) -> DataFrame:
    first_line_no = explode(sequence(lit(2), size("lines") + 1, lit(LINES_PER_BLOCK)))
    return (
        files.select("file_name", split("csv_text", r"\r?\n").alias("lines"))
        .withColumn("first_no", first_line_no)
        .withColumn("lines", F.slice("lines", "first_no", LINES_PER_BLOCK))
    )


def _to_utc(timestamp: Column) -> Column:
    return convert_timezone(None, lit("UTC"), timestamp.cast("timestamp_ntz"))
