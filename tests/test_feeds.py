from millpond.sources.feeds import ReplayFeed


def test_batch_skewed_to_one_file_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    n_files = spark.sparkContext.defaultParallelism
    partition_sizes = []
    session.conf.set("spark.sql.files.maxPartitionBytes", "2m")
    skewed_df = session.range(0, 60_000, 1, 1).union(
        session.range(-n_files, 0, 1, n_files)
    )
    skewed_df.selectExpr("id", "sha2(string(id), 512) AS value").write.parquet(
        input_dir := str(tmp_path / "rows")
    )

    def record_partition_sizes(batch_df, _) -> None:
        counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(count for _, count in counts_df.collect())

    feed = ReplayFeed(session.read.parquet(input_dir), ["id"], "'all'")
    feed.run(
        lambda stream_df: stream_df.writeStream.foreachBatch(record_partition_sizes),
        str(tmp_path / "checkpoint"),
    )
    assert sum(partition_sizes) == 60_000 + n_files
    assert max(partition_sizes) < 30_000
