import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def few_tasks(spark):
    """Use three tasks to cover cross-partition logic without starting a Python worker per core."""
    config_keys = "spark.sql.leafNodeDefaultParallelism", "spark.sql.shuffle.partitions"
    with settings(spark, dict.fromkeys(config_keys, "3")):
        yield
