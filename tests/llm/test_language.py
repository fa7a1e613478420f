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
from tests.support import frame, rows
from vigilake.llm import gru
from vigilake.llm.language import fit_languages, identify_languages

LABELLED_SCHEMA = "text string, lang string"


def make_sentence(rng, lang, n_words):
    """Generate a sentence in `lang`. "rising" and "falling" differ only in letter order."""
    tokens = words(rng, n_words, "абвгдеж" if lang == "cyrillic" else "abcdefg")
    return " ".join(
        "".join(sorted(token, reverse=lang == "falling")) for token in tokens
    )


def make_examples(seed, count):
    rng = random.Random(seed)
    langs = ["rising"] * 4 + ["falling", "cyrillic"]
    return [
        (make_sentence(rng, lang, rng.randint(5, 150)), lang) for lang in langs * count
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "rising"), ("123", "digits"), ("abc", None)]
    return fit_languages(
        frame(make_examples(1, 60) + invalid_examples, LABELLED_SCHEMA),
        max_examples=150,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(*map(np.float64, gru.init_network(3, 4, rng)))
    symbols = rng.choice([1, 2, 3, gru.PAD], (6, 5))
    labels = rng.integers(0, 3, (6, 5))

    def compute_loss():
        probs = np.take_along_axis(
            gru.predict_proba(network, symbols), labels[:, None], 1
        )
        return -np.log(probs[:, 0][symbols != gru.PAD]).mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, symbols, labels)
    ):
        delta = rng.normal(0, 1e-7, weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_held_out_accuracy(model):
    predictions = rows(
        identify_languages(frame(make_examples(2, 30), LABELLED_SCHEMA), model),
        "lang",
        "lang_pred",
    )
    assert model.languages == ("cyrillic", "falling", "rising")
    assert np.mean([lang == predicted for lang, predicted in predictions]) >= 0.98


def test_scores_long_multilingual_text_without_truncation(model):
    rng = random.Random(3)
    text = f"{make_sentence(rng, 'falling', 30_000)} {make_sentence(rng, 'rising', 70_000)}"
    (row,) = identify_languages(make_docs(text), model).collect()
    assert (row.lang_pred, row.score) == ("rising", pytest.approx(0.7, abs=0.03))
    assert row.lang_shares["falling"] == pytest.approx(0.3, abs=0.03)


def test_classifies_edge_case_rows_independently(model):
    records = [
        (1, None),
        (2, ""),
        (3, "12 + 😀"),
        (4, "абв где"),
        (4, "абв где"),
        (None, "абв где"),
    ]
    result = identify_languages(
        add_conflicting_columns(frame(records, DOCS_SCHEMA), "score", "shares"), model
    )
    result = check_passthrough_and_collect(result, "doc_id", "lang_pred", "score")
    assert [row[1:] for row in result[:3]] == [("und", 0.0)] * 3
    assert [row[1:] for row in result[3:]] == [
        ("cyrillic", pytest.approx(result[3][2]))
    ] * 3


def test_empty_tables(model):
    assert rows(identify_languages(make_docs(), model)) == []
    untrained_model = fit_languages(frame([], LABELLED_SCHEMA))
    assert rows(
        identify_languages(make_docs("abc"), untrained_model), "lang_pred", "score"
    ) == [("und", 0)]
