"""Stage intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import run_in_parallel
from forecourt.sources.files import FileStore, unique_name


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


class ScratchSpace:
    """A private subdirectory of the checkpoint directory for one job's intermediate results.

    Jobs that write their output elsewhere use it as a context manager, which deletes it on exit.
    Reports that return a lazy DataFrame leave it in place, since the DataFrame still reads from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = FileStore(spark).new_folder(get_checkpoint_dir(spark), "scratch")

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and read it back, truncating lineage and giving Spark its actual size."""
        path = f"{self._folder.path}/{unique_name('stage')}"
        # Disable dictionary encoding for a faster write and a file size closer to the in-memory size.
        df.write.option("parquet.enable.dictionary", False).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Stage several independent DataFrames in parallel."""
        return run_in_parallel(self.spark, [partial(self.stage, df) for df in dfs])

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()
