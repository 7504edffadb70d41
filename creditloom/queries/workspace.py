"""Input readers and output locations shared across queries."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.keys import TEST, TRAIN
from creditloom.operators.columns import numeric_columns, columns_except
from creditloom.operators.summaries import union_with_label
from creditloom.plans.feature_store import FeatureStore
from creditloom.sources.files import (
    Location,
    application_location,
    digest,
    scratch_location,
)
from creditloom.sources.raw import read_raw
from creditloom.sources.schemas import CUSTOMER_KEY, NON_FEATURES

log = logging.getLogger(__name__)

OUTPUT_SETTING = "spark.creditloom.output"


def get_shared_store(spark: SparkSession, folder: str) -> FeatureStore:
    """Return the feature store at the configured output path, defaulting to one per Spark application and input folder."""
    default_location = (
        application_location(spark) / f"store-{digest(folder.rstrip('/'))}"
    )
    return FeatureStore(
        spark, folder, spark.conf.get(OUTPUT_SETTING, default_location.path)
    )


def get_output_location(spark: SparkSession, name: str) -> Location:
    """Return the location for a query's tables and fitted state, under the configured output or a new scratch folder."""
    output_root = spark.conf.get(OUTPUT_SETTING, None)
    output = (
        Location(spark, output_root) / "saved"
        if output_root
        else scratch_location(spark)
    ) / name
    log.info("Saving to %s", output.path)
    return output


def read_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled training applications."""
    return read_raw(spark, folder, "application_train")


def read_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Read the new, unlabelled applications."""
    return read_raw(spark, folder, "application_test")


def union_new_applicants(
    train: DataFrame, folder: str, columns: Collection[str]
) -> DataFrame:
    """Union the key and ``columns`` of labelled and new applications, recording the source in ``dataset``."""
    datasets = {TRAIN: train, TEST: read_unlabelled(train.sparkSession, folder)}
    return union_with_label(
        {name: df.select(CUSTOMER_KEY, *columns) for name, df in datasets.items()},
        "dataset",
    )


def features(df: DataFrame) -> list[str]:
    """Return the names of the feature columns."""
    return columns_except(df, NON_FEATURES)


def numeric_features(df: DataFrame) -> list[str]:
    """Return the names of the numeric feature columns."""
    return numeric_columns(df, features(df))
