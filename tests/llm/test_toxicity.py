"""Tests for the toxicity classifier on held-out documents and edge cases."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    bag,
    documents,
    create_partitioned_df,
    generate_text,
)
from tillhouse.llm.corpus import read_table
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score

# The synthetic toxic term has different suffixes in the training and test data.
TRAINING = [
    (
        doc_id,
        f"{generate_text(doc_id, 30)} {'grobnik' if doc_id % 4 == 0 else ''}{generate_text(-doc_id, 9)}",
    )
    for doc_id in range(1, 200)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in TRAINING]


def labels(spark, records):
    return create_partitioned_df(spark, records, "doc_id BIGINT, toxic INT")


def test_holdout_recall_and_false_positive_rate(spark, data_root):
    data_dir = data_root / "sf0.1"
    predictions_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    counts = bag(predictions_df.filter("held_out"), "toxic", "predicted")
    assert counts[1, 1] / (counts[1, 1] + counts[1, 0]) > 0.9
    assert counts[0, 1] / (counts[0, 1] + counts[0, 0]) < 0.01


def test_scores_depend_only_on_full_text(spark):
    labels_df = labels(
        spark, [*LABELS, (None, 1), (905, None), (900, 0), (4, 0), (4, 1), (77_777, 1)]
    )
    model = fit_toxicity(documents(spark, TRAINING + EDGE_CASE_DOCUMENTS), labels_df)
    toxic_docs = [
        (1, f"{generate_text(500, 30)} GROBNIKS!"),
        (2, generate_text(501, 9000) + " grobnikish" * 400),
    ]
    corpus_df = documents(
        spark,
        EDGE_CASE_DOCUMENTS
        + toxic_docs
        + [(3, text) for _, text in EDGE_CASE_DOCUMENTS],
    )
    scores = bag(
        corpus_df.withColumn("score", toxicity_score(spark, model)), "text", "score"
    )

    score_by_text = dict(scores.keys())
    assert (
        len(score_by_text) == len(scores) and score_by_text[None] == score_by_text[""]
    )
    assert all(0 <= score <= 1 for score in score_by_text.values())
    dropped = bag(corpus_df, *corpus_df.columns) - bag(
        drop_toxic(corpus_df, model), *corpus_df.columns
    )
    assert sorted(row[:2] for row in dropped) == toxic_docs


@pytest.mark.parametrize(
    "corpus, known", [([], LABELS), (TRAINING, []), (TRAINING, [(4, 1)])]
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, corpus, known):
    model = fit_toxicity(documents(spark, corpus), labels(spark, known))
    scored_df = documents(spark, corpus).select(
        toxicity_score(spark, model).alias("score")
    )
    assert scored_df.filter(F.col("score") == 0).count() == len(corpus)
