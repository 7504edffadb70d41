"""Test text operators when executors lose shuffle output or do not have this package installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from creditloom.llm import queries
from creditloom.llm.fm_index import FmIndex
from tests import test_recovery
from tests.comparison import assert_same_table

losing_shuffle_output = test_recovery.losing_shuffle_output


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.near_duplicates, queries.source_mix]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, delivery, request, query
):
    expected = query(spark, delivery).toArrow()
    request.getfixturevalue("losing_shuffle_output")
    assert_same_table(query(spark, delivery).toArrow(), expected)


def test_task_code_runs_without_importing_creditloom(tmp_path):
    script = "import pickle, sys, numpy; pickle.load(sys.stdin.buffer)(numpy.arange(9)); print(*sys.modules)"
    imported_modules = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(FmIndex), cwd=tmp_path
    )
    assert b"creditloom" not in imported_modules
