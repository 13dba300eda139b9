import pyarrow as pa

from forecourt.llm.workers import ALLOCATOR_VARIABLE, configure_workers


def test_workers_use_the_system_allocator(spark):
    def report_allocator(batches):
        for _ in batches:
            yield pa.record_batch({"name": [pa.default_memory_pool().backend_name]})

    configure_workers(spark)
    assert (
        spark.range(1).mapInArrow(report_allocator, "name string").first().name
        == "system"
    )


def test_preserves_explicitly_configured_allocator(spark, monkeypatch):
    monkeypatch.setitem(spark.sparkContext.environment, ALLOCATOR_VARIABLE, "mimalloc")
    configure_workers(spark)
    assert spark.sparkContext.environment[ALLOCATOR_VARIABLE] == "mimalloc"
