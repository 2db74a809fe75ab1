"""Tests for cluster-scale behaviour: skew handling, scan pruning and scratch files on shared storage."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from millpond import session
from millpond.files import Files
from millpond.lake.folders import WriteFolders
from millpond.lake.publishing import CatalogName, Database
from millpond.lake.table import Table
from millpond.operators import (
    allow_list,
    compaction,
    enrichment,
    links,
    narrowing,
    notices,
)
from millpond.plans import feed, streams
from millpond.scratch import Scratch
from millpond.sources.inputs import Inputs
from millpond.streaming.form_case_match import FormCaseMatcher
from tests.made_up import make_dataframe, collect_sorted_rows

ROW_COUNT = 120_000
# One third of the rows share a hot key and another third have a null key.
SKEWED_KEY_EXPR = (
    "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN NULL ELSE string(id % 500) END"
)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def make_large_df(spark, *columns: str) -> DataFrame:
    return spark.range(ROW_COUNT, numPartitions=12).selectExpr(
        "string(id) AS _id", *columns
    )


def test_enrichment_splits_skewed_author_across_tasks(unbroadcast):
    levels_expr = (
        "map('supervisor', struct(0L AS distance, string(id) AS id)) AS levels"
    )
    authors_df = unbroadcast.range(500).selectExpr(
        "string(id) AS author_id", levels_expr
    )
    enriched_df = enrichment.with_levels(
        make_large_df(unbroadcast, f"{SKEWED_KEY_EXPR} AS author_id"), authors_df
    )
    result = (
        enriched_df.selectExpr("*", "spark_partition_id() AS task")
        .drop("levels")
        .toArrow()
    )
    assert result["supervisor_id"] == result["author_id"]
    assert result.num_rows == ROW_COUNT
    assert (
        max(result["task"].value_counts().field("counts").to_pylist()) < ROW_COUNT / 8
    )


def test_link_traversal_splits_skewed_parent_across_tasks(unbroadcast):
    nodes_df = make_large_df(
        unbroadcast,
        f"IF(id < 500, NULL, {SKEWED_KEY_EXPR}) AS link",
        "array(id) AS trail",
    )
    with Scratch(unbroadcast) as scratch:
        saved_df = scratch.save(nodes_df.withColumnRenamed("_id", "node"))
        traversed_df = links.traverse_links(
            saved_df, "concat(trail, next_trail)", "size(trail)", scratch
        )
        partition_ids = traversed_df.selectExpr(
            "spark_partition_id() AS task", "steps"
        ).toArrow()["task"]
    assert len(partition_ids) == ROW_COUNT
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < ROW_COUNT / 8


def test_write_splits_skewed_partition_across_tasks(unbroadcast, tmp_path):
    Table(unbroadcast, str(tmp_path)).create(
        make_large_df(unbroadcast, f"left({SKEWED_KEY_EXPR}, 1) AS owner"), ["owner"]
    )
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(file_row_counts) == ROW_COUNT
    assert max(file_row_counts) < ROW_COUNT / 8


def test_compaction_splits_large_partition_into_multiple_files(
    unbroadcast, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "ROWS_PER_FILE", ROW_COUNT // 10)
    table = Table(unbroadcast, str(tmp_path))
    table.create(make_large_df(unbroadcast, "'red' AS owner"), ["owner"])
    table.compact(max_files=3)
    assert 1 < len(table.read().inputFiles()) <= 3
    assert collect_sorted_rows(table.read(), "count(*)", "count(DISTINCT _id)") == [
        (ROW_COUNT, ROW_COUNT)
    ]


def test_table_scan_prunes_partitions_and_columns(spark, tmp_path, capsys):
    table = Table(spark, str(tmp_path))
    table.create(
        make_dataframe(spark, [("a", "red", 1)], "_id string, owner string, size int"),
        ["owner"],
    )
    plan = get_query_plan(table.read().filter("owner = 'red'").select("_id"), capsys)
    assert "PartitionFilters: [isnotnull(owner" in plan
    assert "ReadSchema: struct<_id:string>" in plan


@pytest.mark.parametrize(
    ("count", "sign", "kept"),
    [
        (2, "PushedFilters: [In(_id", 2),
        (narrowing.MAX_PUSHDOWN_IDS + 1, "BroadcastHashJoin LeftSemi", 2),
        (narrowing.MAX_BLOOM_FILTER_IDS + 1, "Scan parquet", 100),
    ],
)
def test_pushdown_strategy_depends_on_batch_size(
    spark, scratch, capsys, count, sign, kept
):
    store_df = scratch.save(
        spark.range(100, numPartitions=1).selectExpr("string(id) AS _id")
    )
    filtered_df = narrowing.build_pushdown_filter(
        make_dataframe(spark, [("7",), ("42",), ("it's",)], "_id string"), count
    )(store_df)
    assert sign in get_query_plan(filtered_df, capsys)
    assert len(collect_sorted_rows(filtered_df)) == kept


def test_requested_document_ids_are_pushed_down_to_scan(
    unbroadcast, awkward_dir, tmp_path, capsys
):
    assert (
        get_query_plan(feed.current_records(unbroadcast, awkward_dir), capsys).count(
            "PushedFilters: [In("
        )
        == 2
    )

    inputs = Inputs(unbroadcast, awkward_dir)
    batch_df = notices.parse_valid_notices(inputs.messages()).selectExpr(
        "*", "0L AS micros"
    )
    forms_df = FormCaseMatcher(
        inputs, inputs.allow_list(), str(tmp_path)
    ).announced_forms(batch_df)
    assert "PushedFilters: [In(form_id" in get_query_plan(forms_df, capsys)


@pytest.mark.parametrize(
    "job",
    [feed.accepted_notices, feed.dropped_types, feed.table_routes, feed.reconciliation],
)
def test_large_allow_lists_are_joined_without_broadcast(
    unbroadcast, awkward_dir, monkeypatch, capsys, job
):
    monkeypatch.setattr(allow_list, "MAX_WRITTEN_ENTRIES", 0)
    assert "Broadcast" not in get_query_plan(job(unbroadcast, awkward_dir), capsys)


def test_notices_are_parsed_once_with_topic_filter_pushed_down(
    spark, awkward_dir, capsys
):
    inputs = Inputs(spark, awkward_dir)
    plan = get_query_plan(
        notices.accepted(inputs.messages("case-sql"), inputs.allow_list()), capsys
    )
    assert plan.count("parseJson") == 1
    assert "EqualTo(topic,case-sql)" in plan
    assert "Exchange" not in plan


def test_offset_audit_does_not_read_payload_column(spark, awkward_dir, capsys):
    assert "msg_value" not in get_query_plan(
        feed.offset_audit(spark, awkward_dir), capsys
    )


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_close(spark):
    with Scratch(spark) as scratch:
        (uri,) = scratch.save(spark.range(1, numPartitions=1)).inputFiles()
        scratch_file = Path.from_uri(uri)
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert scratch_file.exists()
    assert not scratch_file.exists()


def test_remove_own_deletes_only_library_created_paths(spark, tmp_path):
    files = Files(spark, str(tmp_path))
    owned_dir = files.new_folder(str(tmp_path))
    files.make_folder(owned_dir)
    assert [
        files.remove_own(path) for path in (str(tmp_path), f"{owned_dir}/..", owned_dir)
    ] == [False, False, True]
    assert list(tmp_path.iterdir()) == []


def test_reads_do_not_broadcast_large_outdated_id_sets(spark, tmp_path, capsys):
    table = Table(
        spark, str(tmp_path), CatalogName(Database(spark, "many_outdated"), "rows")
    )
    table.create(make_large_df(spark))
    table.delete(make_large_df(spark).filter("_id LIKE '%0'"))
    for df in (table.read(), spark.newSession().table(str(table.name))):
        assert "SortMergeJoin LeftAnti" in get_query_plan(df, capsys)
        assert df.count() == ROW_COUNT - ROW_COUNT // 10


def test_compaction_checks_fragmentation_once_per_version(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path))
    checked_versions = []
    monkeypatch.setattr(
        compaction,
        "is_fragmented",
        lambda *_: checked_versions.append(table.version().number),
    )
    for _ in range(2):
        table.create(make_dataframe(spark, [("a",)], "_id string"))
        table.compact()
        table.compact()
    assert checked_versions == [1, 2]


def test_partition_discovery_does_not_launch_one_task_per_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    sc = spark.sparkContext
    num_partition_dirs = 20 * max(8, spark.sparkContext.defaultParallelism)
    for owner in range(num_partition_dirs):
        (tmp_path / f"owner={owner}").mkdir()
    mounted_fs_session = spark.newSession()
    remote_fs_session = spark.newSession()
    remote_fs_session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.threshold", "32"
    )

    def count_listing_tasks(reader_session, job_group: str) -> int:
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        session.apply_defaults(reader_session).read.schema("_id string").parquet(
            str(tmp_path)
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        return sum(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )

    assert count_listing_tasks(mounted_fs_session, "mounted") == 0
    assert count_listing_tasks(remote_fs_session, "remote") == num_partition_dirs // 20


def test_large_upsert_does_not_broadcast_existing_values_or_ids(
    spark, tmp_path, monkeypatch, capsys
):
    table = Table(spark, str(tmp_path))
    plans = []
    original_write = WriteFolders.write
    table.create(make_large_df(spark, "1 AS old"))

    def write_spy(
        folders: WriteFolders, version, df: DataFrame, outdated_df: DataFrame | None
    ):
        plans.append(get_query_plan(df, capsys))
        return original_write(folders, version, df, outdated_df)

    monkeypatch.setattr(WriteFolders, "write", write_spy)
    table.upsert(make_large_df(spark, "1 AS new").filter(f"_id < {ROW_COUNT // 2}"))
    (plan,) = plans
    assert "SortMergeJoin LeftOuter" in plan and "SortMergeJoin LeftAnti" in plan
    assert collect_sorted_rows(table.read(), "count(*)", "sum(old)", "sum(new)") == [
        (ROW_COUNT, ROW_COUNT, ROW_COUNT // 2)
    ]


def test_bloom_filter_reduces_broadcast_size_without_false_negatives(
    spark, monkeypatch
):
    broadcast_row_counts = []
    monkeypatch.setattr(
        narrowing.F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or df,
    )
    filtered_df = narrowing.build_pushdown_filter(
        make_large_df(spark).filter("_id LIKE '%0'"), ROW_COUNT // 10
    )(make_large_df(spark))
    ((true_positives, false_positives),) = collect_sorted_rows(
        filtered_df, "count_if(_id LIKE '%0')", "count_if(_id NOT LIKE '%0')"
    )
    assert true_positives == ROW_COUNT // 10
    assert false_positives < ROW_COUNT / 20
    assert 0 < sum(broadcast_row_counts) < true_positives / 7
