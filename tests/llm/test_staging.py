from millpond.llm import staging as staging_module


def test_save_triggers_full_gc_when_heap_exceeds_threshold(spark, staging, monkeypatch):
    monkeypatch.setattr(staging_module, "is_local", lambda _: False, raising=False)
    monkeypatch.setattr(staging_module, "_IDLE_HEAP_SHARE", 0, raising=False)
    collectors = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )
    (full_gc,) = (
        collector for collector in collectors if collector.getName() == "PS MarkSweep"
    )
    initial_gc_count = full_gc.getCollectionCount()
    assert [staging.save(spark.range(size)).count() for size in range(3)] == [0, 1, 2]
    assert full_gc.getCollectionCount() >= initial_gc_count + 3
