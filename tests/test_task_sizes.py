"""Test that sorts and aggregations scale to larger tables by increasing task count rather than task size."""

import pytest
from pyspark.sql import functions as F

from creditloom import session as sessions
from creditloom.operators.ordering import with_rank
from creditloom.operators.statistics import value_counts
from creditloom.plans.feature_store import FeatureStore
from creditloom.queries.screening import abt_iv_ranking
from creditloom.queries.workspace import OUTPUT_SETTING
from creditloom.sources.files import Location
from creditloom.sources.registry import ModelVersion
from creditloom.sources.schemas import CUSTOMER_KEY, RAW_SCHEMAS

ROWS_PER_TASK = 100
PAYMENTS = "installments_payments"


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session that targets 100 rows per shuffle task, with partition coalescing disabled."""
    monkeypatch.setattr(sessions, "MAX_ROWS_PER_SHUFFLE_TASK", ROWS_PER_TASK)
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return isolated_session


@pytest.fixture
def keys(session):
    """Return enough keys to require eight times the session's parallelism."""
    return session.range(
        8 * ROWS_PER_TASK * sessions.get_parallelism(session), numPartitions=2
    )


def count_rows_per_partition(df):
    return (
        df.withColumn("task", F.spark_partition_id()).toPandas()["task"].value_counts()
    )


def test_score_ranking_keeps_partition_size_bounded(session, keys, tmp_path):
    version = ModelVersion(Location(session, str(tmp_path)))
    initial_parallelism = sessions.get_parallelism(session)
    (version.location / "scores").write_table(
        keys.selectExpr("id AS sk_id_curr", "id % 7 / 7 AS score")
    )
    ranked_df = with_rank(version.scores, ["score", CUSTOMER_KEY])
    assert count_rows_per_partition(ranked_df).max() < 5 * ROWS_PER_TASK
    assert ranked_df.toPandas().sort_values(["score", CUSTOMER_KEY])[
        "rank"
    ].tolist() == list(range(keys.count()))
    assert sessions.get_parallelism(session) == initial_parallelism


def test_small_table_reuses_existing_session(spark):
    assert sessions.get_session_for_size(spark, rows=1000, columns=300) is spark


def test_payment_aggregation_keeps_partition_size_bounded(session, keys, tmp_path):
    store = FeatureStore(session, str(tmp_path / "raw"), str(tmp_path / "store"))
    payments_df = keys.select(
        *(
            F.col("id").cast(dtype).alias(name)
            for name, dtype in RAW_SCHEMAS[PAYMENTS].items()
        )
    )
    (store.raw.folder / f"{PAYMENTS}.parquet").write_table(payments_df)
    rows_per_file = (
        store.table("book_installments")
        .groupBy(F.input_file_name())
        .count()
        .toPandas()["count"]
    )
    assert (
        rows_per_file.sum()
        == store.receipt("book_installments")["rows"]
        == keys.count()
    )
    assert rows_per_file.max() < 2 * ROWS_PER_TASK


@pytest.fixture
def store(session, keys, tmp_path, monkeypatch):
    """Return a feature store containing only a synthetic base table with a unique employer per applicant."""
    session.conf.set(OUTPUT_SETTING, str(tmp_path))
    feature_store = FeatureStore(session, str(tmp_path), str(tmp_path))
    abt_df = keys.selectExpr(
        "id AS sk_id_curr",
        "int(id % 5 = 0) AS target",
        "id / 3 AS income",
        "string(id) employer",
    )
    (feature_store.location / "abt_train").write_table(abt_df)
    monkeypatch.setattr(
        FeatureStore, "table", lambda self, name: (self.location / name).read_table()
    )
    monkeypatch.setattr(FeatureStore, "stamp", lambda self, name: name)
    return feature_store


def test_iv_ranking_scales_parallelism_with_row_count(session, keys, store):
    ranking_df = abt_iv_ranking(session, store.raw.folder.path)
    assert (
        sessions.get_parallelism(ranking_df.sparkSession)
        == keys.count() / ROWS_PER_TASK
    )
    assert ranking_df.toPandas()["volume"].tolist() == [keys.count()] * 2
