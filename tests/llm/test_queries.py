import zlib

import pytest

import corpus_pipeline
from creditloom.llm import queries
from creditloom.llm.decontamination import find_contamination
from creditloom.llm.simhash import find_near_duplicates
from creditloom.queries.statements import load_statements
from tests.comparison import assert_same_table, run_duckdb_query

SQL = load_statements(queries.SQL_FOLDER)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, small_delivery, name):
    expected = run_duckdb_query(SQL[name], small_delivery)
    assert_same_table(getattr(queries, name)(spark, small_delivery).toArrow(), expected)


def test_fingerprints_are_sixteen_hex_digits(spark, small_delivery):
    fingerprints = queries.near_duplicates(spark, small_delivery).toPandas()[
        "fingerprint"
    ]
    assert fingerprints.str.fullmatch("[0-9a-f]{16}").all() and {"0", "f"} <= set(
        fingerprints.str[0]
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, delivery
):
    scores = queries.language_model_scores(spark, delivery).toPandas()
    assert scores["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores["doc_id"]
    ]
    assert (
        scores["train_tokens"] == scores[~scores["held_out"]]["n_tokens"].sum()
    ).all()
    held_out_totals = scores[scores["held_out"]].sum()
    assert (held_out_totals["score"] - held_out_totals["base_score"]) / held_out_totals[
        "n_tokens"
    ] > 0.05


def test_toxic_documents_are_flagged_and_clean_ones_are_not(spark, delivery):
    labels = queries.read_table(spark, delivery, "labels")
    predictions = (
        queries.toxicity_scores(spark, delivery).join(labels, "doc_id").toPandas()
    )
    flag_rates = (
        predictions[predictions["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert flag_rates[1] > 0.6 and flag_rates[0] < 0.02


def test_pipeline_produces_clean_mix_without_dropping_clean_documents(spark, delivery):
    table_names = ("documents", "labels", "benchmark")
    docs, labels, benchmark = (
        queries.read_table(spark, delivery, name) for name in table_names
    )
    mixed_docs = corpus_pipeline.run(spark, delivery)
    unique_docs = mixed_docs.where("copy = 0").drop("copy")
    assert (
        unique_docs.exceptAll(docs).isEmpty()
        and unique_docs.join(labels.where("quality = 0"), "doc_id").isEmpty()
    )
    assert find_near_duplicates(unique_docs).where("NOT kept").isEmpty()
    assert find_contamination(unique_docs, benchmark).where("contaminated").isEmpty()

    clean_ids = queries.quality_scores(spark, delivery).where("kept").select("doc_id")
    clean_ids = clean_ids.intersect(
        queries.benchmark_overlap(spark, delivery)
        .where("NOT contaminated")
        .select("doc_id")
    )
    clean_docs = docs.join(clean_ids, "doc_id").join(
        find_near_duplicates(docs).where("kept"), "doc_id"
    )
    word_counts = [
        sum(len(row.text.split()) for row in df.select("text").collect())
        for df in (mixed_docs, clean_docs)
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.02)
