"""Read and write plain Parquet directories: bronze input and fully overwritten job output."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from forecourt.schema import SALES_SCHEMA
from forecourt.sources.files import FileStore
from forecourt.sources.headers import SOURCE_HEADERS, conform_to_schema

# Per-type sentinels that a stream reads when a file lacks a column. They never occur in sales data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<the file lacks this column>'",
    "bigint": "-9223372036854775783L",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-02-03 04:05:06.000007'",
}


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read raw sales from a Parquet directory, validating the schema before any processing.

    Extracts that still use the source system's headers or 32-bit revenue are also accepted.
    """
    return conform_to_schema(spark.read.parquet(path), SALES_SCHEMA)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or file as a stream that processes each file once.

    Each file may use canonical or source system column names. A missing column fails instead of
    reading as null: with SchemaMismatchError if schema inference samples the file, else on read.

    All pending files form one micro-batch, so a backlog costs only one table rewrite. Setting
    `batch_bytes` splits it into batches of that size, so a failure loses only one batch of work.
    """
    try:
        conform_to_schema(spark.read.parquet(path), schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if not FileStore(spark).is_folder(path):
        # The file source requires a directory or glob, so wrap a single file name in a glob.
        path = posixpath.join(
            posixpath.dirname(path), f"{{{posixpath.basename(path)}}}"
        )
    read_schema = StructType(
        [alias_field for field in schema for alias_field in _get_alias_fields(field)]
    )
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    reader = spark.readStream.schema(read_schema).options(**options)
    return reader.parquet(path).select(*map(_resolve_column_alias, schema))


def query_path(spark: SparkSession, path: str) -> DataFrame:
    """Query a Parquet directory by path with SQL, without a catalog entry."""
    return spark.sql(f"SELECT * FROM parquet.`{path.replace('`', '``')}`")


def overwrite_folder(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory with `df` and read it back.

    `df` must not read from that directory; use `Warehouse.publish` for self-referencing updates.
    """
    df.write.mode("overwrite").parquet(path)
    return query_path(df.sparkSession, path)


def _get_alias_fields(field: StructField) -> list[StructField]:
    """Return a field for each alias of a column, with a sentinel default for files that lack it."""
    dtype = LongType() if field.dataType == IntegerType() else field.dataType
    names = [
        field.name,
        *(header for header, name in SOURCE_HEADERS.items() if name == field.name),
    ]
    metadata = dict.fromkeys(
        ["EXISTS_DEFAULT", "CURRENT_DEFAULT"],
        _MISSING_COLUMN_SENTINELS[dtype.simpleString()],
    )
    return [StructField(name, dtype, metadata=metadata) for name in names]


def _resolve_column_alias(field: StructField) -> Column:
    value = raise_error(
        concat("_metadata.file_path", lit(f" lacks the column {field.name}"))
    )
    for alias_field in _get_alias_fields(field):
        is_missing = col(alias_field.name).eqNullSafe(
            expr(alias_field.metadata["EXISTS_DEFAULT"])
        )
        value = when(is_missing, value).otherwise(col(alias_field.name))
    return value.cast(field.dataType).alias(field.name)
