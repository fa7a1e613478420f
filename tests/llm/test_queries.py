"""Test the operators on realistic tables with their production settings."""

import hashlib

import duckdb
import numpy as np
import pytest

from tests.llm import test_pii, test_repeats
from tests.llm.support import make_docs
from tests.support import assert_matches, rows
from vigilake.llm import queries, sql

SQL_BY_QUERY = {
    queries.decontamination: sql.CONTAMINATION,
    queries.jaccard_join: sql.NEAR_DUPLICATE_GROUPS,
    queries.exact_dedup: sql.EXACT_DUPLICATES,
    queries.url_filter: sql.URL_VERDICTS,
}


def create_corpus_database(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def select(data_dir, statement):
    return (
        create_corpus_database(data_dir).sql(f"{statement} ORDER BY doc_id").fetchall()
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_matches_reference_sql(spark, data_dir, query):
    assert_matches(
        query(spark, data_dir),
        create_corpus_database(data_dir).sql(SQL_BY_QUERY[query]),
    )


def test_source_mix_meets_targets_within_tolerance(spark, data_dir):
    mixed_pdf = queries.source_mix(spark, data_dir).toPandas()
    source_stats = mixed_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(mixed_pdf["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()


def test_suffix_array_dedup_matches_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    records = select(data_dir, "SELECT doc_id, text FROM documents")
    passages = dict(test_repeats.reference_passages(records, 50))
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_repeated_words,
        )
        for doc_id, spans, kept_bytes in test_repeats.reference_repeats(records, 400)
        for n_removed in [sum(end - start for start, end in spans)]
        for n_repeated_words in [sum(end - start for start, end in passages[doc_id])]
    ]
    assert rows(queries.suffix_array_dedup(spark, data_dir)) == expected


def test_passage_removal_threshold_uses_bytes_not_words(spark, tmp_path):
    # Two synthetic 80-word passages: one of 399 bytes and one of 400.
    short_passage = " ".join(f"a{n:03}" for n in range(80))
    long_passage = short_passage.replace("a", "b") + "."
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in (short_passage, long_passage)
        for delimiter in "#%"
    ]
    make_docs(*texts).write.parquet(f"{tmp_path}/documents.parquet")
    digests = [
        hashlib.sha256(kept_text.encode()).hexdigest()
        for kept_text in (*texts[:2], "##", "%%")
    ]
    assert rows(queries.suffix_array_dedup(spark, str(tmp_path))) == [
        (0, 401, 0, 0, digests[0], 78),
        (1, 401, 0, 0, digests[1], 78),
        (2, 402, 400, 1, digests[2], 78),
        (3, 402, 400, 1, digests[3], 78),
    ]


def test_reports_passages_of_at_least_50_words_below_removal_threshold(spark, tmp_path):
    # Synthetic passages of 49, 50 and 51 words, all under 400 bytes.
    passages = [" ".join(f"{size}w{n}" for n in range(size)) for size in (49, 50, 51)]
    texts = [
        f"{delimiter} {passage} {delimiter}"
        for passage in passages
        for delimiter in "#%"
    ]
    make_docs(*texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.suffix_array_dedup(spark, str(tmp_path))
    assert rows(result, "doc_id", "n_removed", "n_repeated_words") == [
        (doc_id, 0, n_repeated_words)
        for doc_id, n_repeated_words in enumerate([0, 0, 50, 50, 51, 51])
    ]


def test_language_id_held_out_accuracy(spark, data_dir):
    langs = dict(select(data_dir, "SELECT doc_id, lang FROM documents"))
    predictions = queries.language_id(spark, data_dir).where("held_out").collect()
    assert np.mean([row.lang_pred == langs[row.doc_id] for row in predictions]) >= 0.98


def test_toxicity_held_out_precision_and_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = dict(select(data_dir, "SELECT doc_id, toxic FROM labels"))
    predictions = rows(
        queries.toxicity(spark, data_dir).where("held_out"), "doc_id", "predicted"
    )
    y_true, y_pred = np.array(
        [
            (labels[doc_id], predicted)
            for doc_id, predicted in predictions
            if doc_id in labels
        ],
        bool,
    ).T
    assert y_true[y_pred].mean() >= 0.9 and y_pred[y_true].mean() >= 0.88


def test_personal_data_includes_reference_rule_spans(spark, data_dir):
    texts = select(data_dir, "SELECT text FROM documents")
    result = rows(queries.personal_data(spark, data_dir))
    for (text,), (_, *counts, digest, spans) in zip(texts, result, strict=True):
        rule_spans = [":".join(map(str, span)) for span in test_pii.brute_force(text)]
        assert counts == [
            ",".join(rule_spans).count(kind) for kind in test_pii.REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        assert set(rule_spans) <= set(spans.split(","))
