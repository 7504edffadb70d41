from types import SimpleNamespace

import pytest

from creditloom.operators.summaries import SummaryTooLargeError, collect_summary
from creditloom.session import (
    METHOD_LIMIT_SETTING,
    checkpoint_table,
    run_concurrently,
    get_checkpoint_dir,
    apply_wide_table_defaults,
)


def mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_local_checkpoint_dir_uses_env_var_or_falls_back_to_warehouse(monkeypatch):
    def mock_local_session():
        dirs = [None]
        context = SimpleNamespace(
            master="local[2]",
            getCheckpointDir=lambda: dirs[-1],
            setCheckpointDir=dirs.append,
        )
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "file:/warehouse"}, sparkContext=context
        )

    monkeypatch.setenv("CREDITLOOM_LOCAL_FOLDER", "/scratch")
    assert get_checkpoint_dir(mock_local_session()) == "/scratch"
    with pytest.raises(RuntimeError):
        get_checkpoint_dir(mock_cluster_session({}))
    monkeypatch.delenv("CREDITLOOM_LOCAL_FOLDER")
    assert get_checkpoint_dir(mock_local_session()) == "file:/warehouse/_checkpoints"


def test_checkpoint_table_uses_shared_checkpoint_dir(spark):
    assert checkpoint_table(spark.range(5)).count() == 5
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_wide_table_defaults_apply_only_to_unset_config(spark):
    session = spark.newSession()
    session.conf.set(METHOD_LIMIT_SETTING, "1234")
    apply_wide_table_defaults(session)
    assert session.conf.get(METHOD_LIMIT_SETTING) == "1234"
    session.conf.unset(METHOD_LIMIT_SETTING)
    apply_wide_table_defaults(session)
    assert session.conf.get(METHOD_LIMIT_SETTING) == "8000"


def test_wide_table_defaults_limit_scan_and_shuffle_partition_size_in_external_session(
    spark, tmp_path
):
    session = spark.newSession()
    path = str(tmp_path / "values")
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    session.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    # Make the partition count depend only on data size, as it would for a table far larger than the cluster.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.range(0, 3_000_000, 1, 3).selectExpr("xxhash64(id) AS value").write.parquet(
        path
    )
    apply_wide_table_defaults(session)
    df = session.read.parquet(path)
    assert df.rdd.getNumPartitions() > 1
    assert df.repartition("value").rdd.getNumPartitions() > 1


def test_concurrent_jobs_inherit_local_properties_and_propagate_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "risk")
    try:
        assert run_concurrently(
            spark, [lambda: context.getLocalProperty("owner"), spark.range(3).count]
        ) == ["risk", 3]
    finally:
        context.setLocalProperty("owner", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_collect_summary_returns_all_rows_or_raises_above_limit(spark):
    assert len(collect_summary(spark.range(5), "ids", limit=5)) == 5
    with pytest.raises(SummaryTooLargeError, match="more than 4 ids"):
        collect_summary(spark.range(5), "ids", limit=4)
