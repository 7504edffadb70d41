import random

import pytest

from creditloom.llm.toxicity import ToxicityModel, estimate_toxic_prior
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text, table

# Made-up words used as placeholders for insults.
INSULTS = ("grobnik", "snerf", "blatzo", "quarg", "zudd")


def text(number):
    """Generate a document's text, appending insults when `number` is a multiple of five."""
    insults = random.Random(number).sample(INSULTS, 2) if number % 5 == 0 else []
    return " ".join([generate_text(number, 30), *insults])


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(spark, map(text, range(1500)))


@pytest.fixture(scope="module")
def confirmed(spark):
    return table(spark, [(doc_id,) for doc_id in range(0, 1500, 20)], "doc_id long")


@pytest.mark.parametrize(
    "options",
    [{"prior": 0.2}, {"prior": 0.25, "max_confirmed": 60, "max_unlabelled": 700}],
)
def test_model_trained_on_few_positive_labels_detects_unseen_toxic_texts(
    spark, location, docs, confirmed, options
):
    # 75% of toxic texts are unlabelled, so a model that treated unlabelled texts as negatives would flag nothing.
    model = ToxicityModel.fit(docs, confirmed, **options).save(location)
    scores = collect_by_id(
        model.transform(create_documents_df(spark, map(text, range(2000, 2500)))),
        "score",
    )
    assert (
        sum((score >= 0.5) != (doc_id % 5 == 0) for doc_id, score in enumerate(scores))
        <= 2
    )

    edge_cases = [
        None,
        "",
        "GROBNIK, Snerf!",
        f"{generate_text(1, 50_000)} grobnik snerf",
    ]
    null_score, empty_score, uppercase_score, long_text_score = collect_by_id(
        model.transform(create_documents_df(spark, edge_cases)), "score"
    )
    assert (
        0 < null_score == empty_score < 0.1
        and 0.9 < uppercase_score <= long_text_score <= 1
    )


def test_scores_default_to_prior_without_positive_labels(spark, docs):
    model = ToxicityModel.fit(
        docs, table(spark, [(None,), (9999,)], "doc_id long"), prior=0.1
    )
    assert collect_by_id(
        model.transform(create_documents_df(spark, ["grobnik", None])), "score"
    ) == pytest.approx([0.1, 0.1])
    with pytest.raises(ValueError, match="class prior"):
        ToxicityModel.fit(docs, docs, prior=1)


def test_prior_estimate_deduplicates_texts_and_ignores_null_labels(spark):
    labels = table(
        spark,
        [(0, 1), (1, 1), (2, 0), (3, 0), (4, None), (9, 1)],
        "doc_id long, toxic int",
    )
    assert estimate_toxic_prior(
        create_documents_df(spark, ["a", "a", "b", "c", "d"]), labels
    ) == (1 + 0.5) / (3 + 2)
