"""Spark session configuration for operators that run on Python workers."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22
ALLOCATOR_VARIABLE = "ARROW_DEFAULT_MEMORY_POOL"


def configure_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size, memory allocator and `PYTHONPATH` for Python workers.

    Batches are kept small because several copies of each are held off-heap, and the operators
    process only a few megabytes at a time anyway. The system allocator is used because Arrow's
    default would retain one stage's freed buffers during the next. An explicitly configured batch
    size or allocator is not overridden. Adding this library to the path lets a checkout run without
    being installed.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    project_root = str(Path(__file__).parents[2])
    environment.setdefault(ALLOCATOR_VARIABLE, "system")
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*existing_paths, project_root])
    )
