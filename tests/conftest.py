import os
from pathlib import Path

import pytest

from creditloom.session import CHECKPOINT_DIR_SETTING, build_session
from creditloom.sources.files import Location
from tests.odd_delivery import write_edge_case_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session(
        "local[*]",
        settings | {CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_delivery():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def delivery():
    """Return the path to a data delivery with enough loan defaults to train a model."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_delivery(small_delivery, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_copy(Path(small_delivery), output_dir)
    return str(output_dir)


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, str(tmp_path))
