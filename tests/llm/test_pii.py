"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCS_SCHEMA,
    check_passthrough_and_collect,
    add_conflicting_columns,
    make_docs,
)
from tests.support import column, frame, rows
from vigilake.llm import boosting
from vigilake.llm.pii import find_pii, fit_pii
from vigilake.llm.pii_surrogates import generate_synthetic_documents


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    terms = [digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits(value)))]
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def plain(spans):
    return [(span.kind, span.start, span.end) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_documents(spark))


def test_rule_based_spans_match_reference(model):
    rng = random.Random(10)
    fragments = [
        "a",
        "b.c",
        "@",
        "a@b.c",
        ".",
        "1.2",
        "255.",
        "256",
        "0000007",
        "+1",
        " ",
        "-",
        "(",
    ]
    fragments += ["😀", "é\n", "4111 1111 1111 1111", "555-0100", "_", "10.0.0.1"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    spans_by_doc = dict(
        find_pii(make_docs(*texts), model).select("doc_id", "pii").collect()
    )
    rule_spans = [
        plain(span for span in spans_by_doc[n] if span.certain)
        for n in range(len(texts))
    ]
    assert rule_spans == list(map(brute_force, texts))
    assert {kind for spans in rule_spans for kind, *_ in spans} == set(REFERENCE_RULES)


def test_model_redacts_additional_formats_and_ignores_hard_negatives(model):
    expected_redactions = {
        "Ring (415) 555-0132 today.": "Ring [PHONE] today.",
        "Her phone is 4155550132.": "Her phone is [PHONE].",
        "Ask jo [at] example [dot] org, é.": "Ask [EMAIL], é.",
        "SSN 078-05-1120": "SSN [NATIONAL_ID]",
        "Pay DE89 3704 0044 0532 0130 00 now": "Pay [BANK_ACCOUNT] now",
        "From 2001:db8::8a2e:370:7334 again": "From [IP] again",
        "😀 jo@example.org, 192.0.2.1": "😀 [EMAIL], [IP]",
    }
    negatives = [
        "Your order 4155550132 left on 2024-03-15 at 12:30:45.",
        "ISBN 978-3-16-148410-0",
    ]
    negatives += ["Licensed under version 2.0.", "From 1914-1918 it cost $1 250 000."]
    result = dict(
        rows(
            find_pii(make_docs(*expected_redactions, *negatives), model),
            "text",
            "redacted",
        )
    )
    assert result == expected_redactions | {text: text for text in negatives}


def test_held_out_precision_and_recall(spark, model):
    held_out_df = generate_synthetic_documents(spark, 1500, seed=1).withColumnRenamed(
        "pii", "truth"
    )
    predictions = find_pii(held_out_df, model).collect()
    precision_hits = [
        span in plain(row.truth)
        for row in predictions
        for span in plain(span for span in row.pii if not span.certain)
    ]
    recall_hits = [
        span in plain(row.pii) for row in predictions for span in plain(row.truth)
    ]
    assert np.mean(precision_hits) >= 0.97 and np.mean(recall_hits) >= 0.9


def test_edge_case_rows_and_long_repetitive_texts(model):
    long_texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "a@" + "b." * 100_000,
    ]
    records = [
        *enumerate([None, "", *long_texts, "a@b.c " * 20_000]),
        *[(None, "a@b.c")] * 2,
    ]
    result = find_pii(
        add_conflicting_columns(frame(records, DOCS_SCHEMA), "pii"), model
    )
    result = check_passthrough_and_collect(
        result.withColumn("pii", F.size("pii")), "doc_id", "pii", "redacted"
    )
    assert [count for _, count, _ in result] == [0, 0, 0, 0, 0, 1, 20_000, 1, 1]
    assert (result[0][2], result[6][2]) == ("", "[EMAIL] " * 20_000)


def test_empty_tables(spark, model):
    assert rows(find_pii(make_docs(), model)) == []
    untrained_model = fit_pii(generate_synthetic_documents(spark, 0))
    result = find_pii(make_docs("a@b.c or phone 555-0132"), untrained_model)
    assert column(result, "redacted") == ["[EMAIL] or phone 555-0132"]


def test_sql_tree_margins_match_numpy():
    features = np.random.default_rng(0).integers(0, 6, (300, 3))
    labels = (features[:, 0] > 1) & (features[:, 1] < 4) | (features[:, 2] == 5)
    trees = boosting.fit_trees(features, labels, count=15, depth=3)
    margins = boosting.predict_margins(trees, features)
    features_df = frame(enumerate(features.tolist()), "number int, x array<int>")
    sql_rows = rows(features_df.selectExpr("number", boosting.margin_sql(trees, "x")))
    assert [margin for _, margin in sql_rows] == pytest.approx(margins)
    assert ((margins > 0) == labels).all()
