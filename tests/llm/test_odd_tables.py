"""Test all document operators and stages on nulls, duplicates, long texts, column name conflicts and empty input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditloom.llm.decontamination import find_contamination
from creditloom.llm.exact_dedup import find_exact_duplicates
from creditloom.llm.licenses import scan_licenses
from creditloom.llm.lm_scoring import LanguageModel
from creditloom.llm.mixing import allocate_copies
from creditloom.llm.quality import classify_quality
from creditloom.llm.queries import SOURCE_MIX, document_site, read_table
from creditloom.llm.simhash import find_near_duplicates
from creditloom.llm.substring_dedup import remove_repeated_passages
from creditloom.llm.toxicity import ToxicityModel
from creditloom.operators import summaries
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_text, table

LONG_TEXT_LENGTH = 150_000
ROWS = [
    (None, generate_text(0, 40), None, None),
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, generate_text(3, 50), "en", None),
    (3, generate_text(3, 50), "en", None),
    (4, f"{generate_text(4, LONG_TEXT_LENGTH - 3)} All rights reserved.", "en", "b"),
    (5, "first text", "en", "b"),
    (5, "same id, other text", "en", "b"),
]
IDS = [row[0] for row in ROWS]
CONFLICTING_COLUMNS = "text_hash kept score size hash content order fingerprint spans host path row rows count rate target".split()

# Operator name -> (callable, SQL expression evaluated on its output, expected values for ROWS).
OPERATORS = {
    "simhash": (
        lambda docs, _: find_near_duplicates(docs),
        "component_id",
        [None, 1, 1, 3, 3, 4, 5, 5],
    ),
    "mixing": (
        lambda docs, _: allocate_copies(docs, SOURCE_MIX),
        "size",
        [40, 0, 0, 50, 50, LONG_TEXT_LENGTH, 2, 4],
    ),
    "exact": (
        lambda docs, _: find_exact_duplicates(docs),
        "group_size",
        [1, 2, 2, 2, 2, 1, 1, 1],
    ),
    "quality": (
        lambda docs, load_table: classify_quality(
            docs, load_table("labels"), *document_site()
        ),
        "kept",
        [True, False, False, *[True] * 5],
    ),
    "substring": (
        lambda docs, _: remove_repeated_passages(docs),
        "n_removed",
        [0, 0, 0, 50, 50, 0, 0, 0],
    ),
    "language_model": (
        lambda docs, _: LanguageModel.fit(
            docs, states=2, iterations=1, head_words=10
        ).transform(docs),
        "n_known",
        [41, 1, 1, 51, 51, LONG_TEXT_LENGTH + 1, 3, 5],
    ),
    "decontamination": (
        lambda docs, load_table: find_contamination(docs, load_table("benchmark")),
        "n_hit",
        [20, 0, 0, 0, 0, 3, 0, 2],
    ),
    "licenses": (
        lambda docs, _: scan_licenses(docs),
        "size(matches)",
        [0, 0, 0, 0, 0, 1, 0, 0],
    ),
    "toxicity": (
        lambda docs, load_table: ToxicityModel.fit(
            docs, load_table("labels"), prior=0.1
        ).transform(docs),
        "score < 0.5",
        [True] * 8,
    ),
}
EXPECTED_RETAINED_IDS = {
    "quality_classifier": [None, 3, 3, 4, 5, 5],
    "exact_dedup": [None, 1, 3, 4, 5, 5],
    "simhash_near_dedup": [None, 1, 3, 4, 5, 5],
    "benchmark_decontamination": [1, 2, 3, 3, 4, 5],
    "source_mixing": [None, None, 3, 3, 3, 3, 4],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = table(spark, ROWS).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )
    benchmark_rows = [
        (1, generate_text(0, 20)),
        (2, "first text"),
        (3, "all rights reserved"),
        (None, None),
    ]
    tables = {
        "documents": docs,
        "nothing": docs.limit(0),
        "labels": table(
            spark, [(3, 1), (3, 1), (4, None), (None, 0)], "doc_id long, quality int"
        ),
        "benchmark": table(spark, benchmark_rows, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(autouse=True)
def nothing_is_small_enough_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(summaries, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_expected_result_for_each_row(spark, folder, name):
    def load_table(table_name):
        return read_table(spark, folder, table_name)

    operator, expression, expected = OPERATORS[name]
    result = operator(load_table("documents"), load_table)
    assert collect_sorted_rows(result.selectExpr("doc_id", expression)) == list(
        zip(IDS, expected, strict=True)
    )
    assert collect_sorted_rows(
        operator(load_table("documents").filter("doc_id IN (1, 2)"), load_table).select(
            "doc_id"
        )
    ) == [(1,), (2,)]
    empty_result = operator(load_table("nothing"), load_table)
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_retains_expected_rows_and_preserves_columns(spark, folder, name, stage):
    docs = read_table(spark, folder, "documents")
    retained_rows = collect_sorted_rows(stage(spark, docs, folder).select(docs.columns))
    assert set(retained_rows) <= set(collect_sorted_rows(docs))
    # Ignore the two short texts (doc_id 5) for source mixing, since their copy counts depend on rounding.
    assert [
        row[0] for row in retained_rows if name != "source_mixing" or row[0] != 5
    ] == EXPECTED_RETAINED_IDS[name]
    assert stage(spark, read_table(spark, folder, "nothing"), folder).collect() == []
