from creditloom.llm.tables import join_group_attributes, bounded_sample, uniform
from creditloom.operators import summaries
from tests.comparison import get_physical_plan, collect_sorted_rows

TINY_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def test_join_group_attributes_broadcasts_small_tables_and_falls_back_to_skew_join(
    spark, monkeypatch
):
    session = spark.newSession()
    for name, value in TINY_THRESHOLDS.items():
        session.conf.set(name, value)
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS row", "IF(id % 3 = 0, 0, id) AS id"
    )
    attributes_df = session.range(100).selectExpr("id", "-id AS fact")
    broadcast_join_df = join_group_attributes(skewed_df, attributes_df, ["id"])
    monkeypatch.setattr(summaries, "MAX_BROADCAST_ROWS", 99)
    skew_join_df = join_group_attributes(skewed_df, attributes_df, ["id"])
    assert collect_sorted_rows(broadcast_join_df) == collect_sorted_rows(skew_join_df)
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert "SortMergeJoin(skew=true)" in get_physical_plan(skew_join_df)


def test_bounded_sample_has_exact_size_regardless_of_partitioning(spark):
    df = spark.range(5000)
    sample_key = uniform("test", "id")
    sample = collect_sorted_rows(bounded_sample(df, 50, sample_key))
    assert (
        sample
        == collect_sorted_rows(df.orderBy(sample_key).limit(50))
        == collect_sorted_rows(bounded_sample(df.repartition(3), 50, sample_key))
    )
    assert bounded_sample(df, 9000, sample_key).count() == 5000
