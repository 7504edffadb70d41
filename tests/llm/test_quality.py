import math
import random

import pytest

from creditloom.llm.quality import (
    classify_quality,
    extract_quality_signals,
    apply_site_shrinkage,
    parse_url_site,
)
from creditloom.llm.queries import document_site, read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text, table

SCORED_SCHEMA = "host string, path string, log_odds double"


def test_classifier_trained_on_bounded_sample_predicts_held_out_labels(spark, delivery):
    docs, labels = (
        read_table(spark, delivery, name) for name in ("documents", "labels")
    )
    predictions = classify_quality(
        docs, labels.where("doc_id % 3 > 0"), *document_site(), max_training_rows=200
    )
    held_out = predictions.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    retention_rates = held_out.groupby("quality")["kept"].mean()
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_quality_signals_match_hand_computed_values(spark):
    (row,) = extract_quality_signals(
        create_documents_df(spark, ["Go go go go | 42\nlonger."]), *document_site()
    ).collect()
    expected = {
        "capitals": 1 / 25,
        "digits": 2 / 25,
        "symbols": 1 / 25,
        "line_breaks": 1 / 25,
        "brevity": 1 / 7,
    }
    expected |= {
        "short_words": 6 / 7,
        "letterless_words": 2 / 7,
        "stutters": 3 / 7,
        "repeated_phrases": 1 / 7,
    }
    assert {name: row[name] ** 2 for name in expected} == pytest.approx(expected)


def test_site_priors_resolve_ambiguous_texts_and_sparse_sites_shrink_toward_parent(
    spark,
):
    site_counts = {
        ("good", "a"): (95, 5),
        ("good", "spam"): (2, 38),
        ("good", "new"): (0, 0),
        ("bad", "a"): (5, 95),
    }
    site_counts |= {
        ("fair", "a"): (60, 40),
        ("sparse", "a"): (0, 1),
        ("new", "a"): (0, 0),
        (None, None): (30, 0),
    }
    rows = [
        (*site, log_odds)
        for site, (n_good, n_bad) in site_counts.items()
        for log_odds in [9.0] * n_good + [-9.0] * n_bad + [0.0]
    ]
    scored_df = apply_site_shrinkage(
        table(spark, rows, SCORED_SCHEMA), trained_rate=0.5
    )
    ambiguous_rows = {
        (row.host, row.path): row for row in scored_df.where("log_odds = 0").collect()
    }
    scores = {site: row.score for site, row in ambiguous_rows.items()}
    assert (
        scores["good", "a"] > 0.9
        and scores["bad", "a"] < 0.1
        and scores["good", "spam"] < 0.15
    )
    assert scores["new", "a"] == pytest.approx((192 + 4) / len(rows), abs=1e-3)
    assert (
        scores["bad", "a"]
        < scores["sparse", "a"]
        < scores["new", "a"]
        < scores[None, None]
    )
    assert scores["good", "new"] == pytest.approx(
        ambiguous_rows["good", "new"].host_rate
    )
    assert scored_df.where(
        "log_odds > 0 AND score < 0.5 OR log_odds < 0 AND score > 0.5"
    ).isEmpty()


def test_site_shrinkage_ignores_random_variation_between_sites(spark):
    rng = random.Random(5)
    sampled_log_odds = rng.choices([9.0, -9.0, 1.0, -1.0], k=2000)
    rows = [
        (f"h{rng.randrange(40)}", f"p{rng.randrange(3)}", log_odds)
        for log_odds in sampled_log_odds
    ]
    scores = (
        apply_site_shrinkage(table(spark, rows, SCORED_SCHEMA), trained_rate=0.5)
        .where("log_odds = 1")
        .toPandas()["score"]
    )
    assert scores.tolist() == pytest.approx(
        [1 / (1 + math.exp(-1))] * len(scores), abs=0.02
    )


def test_parse_url_site_extracts_host_and_top_level_directory(spark):
    urls = [
        "https://WWW.Example.org/blog/2024/post?x=1",
        "http://m.example.net/index.html",
        "not a url",
        None,
    ]
    sites = table(spark, list(enumerate(urls)), "id int, url string").select(
        "id", *parse_url_site("url")
    )
    assert collect_sorted_rows(sites) == [
        (0, "example.org", "blog"),
        (1, "m.example.net", ""),
        (2, None, None),
        (3, None, None),
    ]


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 1), (1, None), (2, 1), (None, 0), (99, 0)]]
)
def test_rejects_only_blank_texts_without_negative_examples(spark, labels):
    docs = create_documents_df(
        spark, [generate_text(0, 50), generate_text(1, 80), None, " \n"]
    )
    predictions = classify_quality(
        docs, table(spark, labels, "doc_id long, quality int"), *document_site()
    )
    assert collect_by_id(predictions, "kept") == [True, True, False, False]
