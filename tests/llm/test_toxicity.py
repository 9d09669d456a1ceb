"""Tests for held-out classifier accuracy and debiasing by counterfactual pairing. All sentences are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from remitlake.llm import queries
from remitlake.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import create_documents_df, generate_words, table

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term occurs only in toxic text and the rest in both classes."""
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 3 == 0
        identity_term = (
            "gay"
            if is_toxic and rng.random() < 0.7
            else rng.choice(IDENTITY_TERMS[0][1:])
        )
        insult = (
            rng.choice(("idiot", "moron", "idiot", f"rare{doc_id}")) if is_toxic else ""
        )
        rows.append(
            (
                doc_id,
                f"that {identity_term} neighbour {insult} {' '.join(generate_words(doc_id, 4))}",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    edge_case_labels = [(None, 1), (1, None), (2, 0), (5000, 1), (600, 0)]
    return create_documents_df(spark, [*rows, *rows[:5], (600, None)]), table(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    counterfactuals = list(
        generate_counterfactuals(
            "A cat. Two Women and men! Womenfolk", [("women", "men", "girls")]
        )
    )
    assert counterfactuals == [
        (" two women and men", [" two men and girls", " two girls and women"])
    ]


def test_pairing_removes_false_positives_on_neutral_mentions_and_keeps_true_positives(
    biased, model
):
    neutral = pa.array(
        [f"my {term} neighbour baked us a cake" for term in IDENTITY_TERMS[0]]
    )
    abusive = pa.array(
        [f"my {term} neighbour is an “IDIOT”" for term in IDENTITY_TERMS[0]]
    )
    assert train_toxicity(*biased, pairing=0).scores(neutral)[0] > 0.9
    assert model.scores(neutral).max() < 0.5 < model.scores(abusive).min()


def test_scores_edge_case_rows_without_truncation(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "kind " * 500_000 + "moron " * 5000),
        (None, "hello"),
        (4, "idiot"),
        (4, "idiot"),
    ]
    input_df = create_documents_df(spark, rows).withColumn("score", F.lit("mine"))
    scored_rows = score_toxicity(input_df, model).orderBy("doc_id").collect()
    assert [(row.doc_id, row.predicted) for row in scored_rows] == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (4, 1),
    ]
    assert 0 < scored_rows[1].score == scored_rows[2].score
    assert set(drop_toxic(input_df, model).collect()) == {
        (1, None, "mine"),
        (2, "", "mine"),
        (None, "hello", "mine"),
    }


def test_query_meets_accuracy_and_recall_on_held_out_labels(spark, extracts_folder):
    held_out_df = queries.toxicity_scores(spark, extracts_folder).filter("held_out")
    labelled_rows = held_out_df.join(
        queries.corpus_table(spark, extracts_folder, "labels"), "doc_id"
    ).collect()
    assert sum(row.predicted == row.toxic for row in labelled_rows) >= 0.95 * len(
        labelled_rows
    )
    assert (
        sum(row.predicted and row.toxic for row in labelled_rows)
        >= 0.7 * sum(row.toxic for row in labelled_rows)
        > 0
    )


def test_empty_training_set_predicts_non_toxic(spark):
    untrained_model = train_toxicity(
        create_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.scores(pa.array(["idiot", None])) == pytest.approx(
        [0.25, 0.25]
    )
    assert (
        score_toxicity(create_documents_df(spark, []), untrained_model).collect() == []
    )
