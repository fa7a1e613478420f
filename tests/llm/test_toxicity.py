"""The insults in these tests are invented words."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    check_passthrough_and_collect,
    add_conflicting_columns,
    make_docs,
    words,
)
from tests.support import column, frame, rows
from vigilake.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_texts(seed, count):
    rng, texts = random.Random(seed), []
    for doc_id in range(count):
        tokens = words(rng, rng.randint(5, 80))
        if doc_id % 5 == 0:
            insult = rng.choice(["grobnak", "Zlürf", "snivv"]) + rng.choice(
                ["", "ish", "s!"]
            )
            tokens.insert(rng.randint(0, len(tokens)), insult)
        texts.append(" ".join(tokens))
    return texts, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(1, 900)
    edge_case_labels = [(None, 1), (900, 0), (901, None), (5000, 1), labels[1]]
    corpus_df = add_conflicting_columns(make_docs(*texts, None, ""), "toxic")
    return fit_toxicity(
        corpus_df, frame(labels + edge_case_labels, LABELS_SCHEMA), max_examples=700
    )


def test_held_out_accuracy(model):
    texts, labels = make_labelled_texts(2, 300)
    predictions = rows(score_toxicity(make_docs(*texts), model), "doc_id", "predicted")
    assert np.mean([row == label for row, label in zip(predictions, labels)]) >= 0.99


def test_distinguishes_repeated_insult_from_single_mention():
    def generate_texts(seed, count):
        rng = random.Random(seed)
        for doc_id in range(count):
            tokens = words(rng, 60)
            mention_count = {0: 6, 1: 1}.get(doc_id % 10, 0)
            for position in rng.sample(range(0, 60, 3), mention_count):
                tokens[position] = "grobnak"
            yield " ".join(tokens)

    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(400)]
    fitted_model = fit_toxicity(
        make_docs(*generate_texts(3, 400)), frame(labels, LABELS_SCHEMA)
    )
    scored_df = score_toxicity(make_docs(*generate_texts(4, 100)), fitted_model)
    assert rows(scored_df, "doc_id", "predicted") == labels[:100]


def test_edge_case_rows_are_scored_independently_on_full_text(model):
    long_text = "a calm and friendly text " * 100_000
    records = [
        *enumerate([None, "", long_text, f"{long_text}GROBNAK", "gro", "bna"]),
        *[(None, "snivv")] * 2,
    ]
    scored_df = score_toxicity(
        add_conflicting_columns(frame(records, DOCS_SCHEMA), "score", "probability"),
        model,
    )
    _, scores, predictions = zip(
        *check_passthrough_and_collect(scored_df, "doc_id", "score", "predicted")
    )
    assert predictions == (0, 0, 0, 1, 0, 0, 1, 1)
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_handles_empty_inputs_and_single_class_labels(model):
    assert rows(score_toxicity(make_docs(), model)) == []
    for labels in ([], [(doc_id, 0) for doc_id in range(3)]):
        corpus_df = make_docs("some text", "more text", None)
        degenerate_model = fit_toxicity(corpus_df, frame(labels, LABELS_SCHEMA))
        scores = column(score_toxicity(corpus_df, degenerate_model), "score")
        assert len(set(scores)) == 1 and scores[0] < 0.3
