import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.llm.resuming import run_with_checkpoints
from tests.comparison import collect_sorted_rows


def test_reruns_only_incomplete_corrupted_or_stale_stages(spark, tmp_path):
    checkpoint_dir = tmp_path / "stages"
    executed_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, folder):
            executed_stages.append(doc_id)
            return docs.filter(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    def failing_stage(spark, docs, folder):
        return docs.selectExpr(
            "IF(doc_id < 0, doc_id, raise_error('stopped')) AS doc_id"
        )

    def run_stages(*stages):
        executed_stages.clear()
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                run_with_checkpoints(spark, stages, str(tmp_path), str(checkpoint_dir))
            )
        ], executed_stages

    pq.write_table(pa.table({"doc_id": [1, 2, 3]}), tmp_path / "documents.parquet")
    with pytest.raises(Exception, match="stopped"):
        run_stages(make_drop_stage(1), ("without_2", failing_stage))
    assert run_stages(make_drop_stage(1), make_drop_stage(2)) == ([3], [2])
    assert run_stages(make_drop_stage(1), make_drop_stage(2)) == ([3], [])
    assert (
        json.loads((checkpoint_dir / "receipts" / "without_1.json").read_text())["rows"]
        == 2
    )

    next(checkpoint_dir.glob("without_1/*.parquet")).write_bytes(b"")
    assert run_stages(make_drop_stage(1), make_drop_stage(2)) == ([3], [1, 2])

    pq.write_table(
        pa.table({"doc_id": [1], "quality": [0]}), tmp_path / "labels.parquet"
    )
    assert run_stages(make_drop_stage(1), make_drop_stage(2)) == ([3], [1, 2])
    assert run_stages(make_drop_stage(2)) == ([1, 3], [2])


def test_rejects_duplicate_stage_names(spark, tmp_path):
    with pytest.raises(ValueError, match="name of its own"):
        run_with_checkpoints(
            spark,
            [("twice", lambda spark, docs, folder: docs)] * 2,
            str(tmp_path),
            str(tmp_path),
        )
