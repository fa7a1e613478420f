import random

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import words
from tests.support import to_arrow_table, column, frame, rows

# The trailing column names collide with columns that the operators add.
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, "
    "score string, kept string, component_id string, contaminated string, copies string"
)


def run(spark, data_dir, documents, items):
    records = [(*document, *["extra"] * 5) for document in documents]
    pq.write_table(
        to_arrow_table(records, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        to_arrow_table(items, "item_id long, text string"),
        data_dir / "benchmark.parquet",
    )
    return corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = [
        " ".join(words(rng, 100, alphabet)) for alphabet in ["abcdef", "uvwxyz"] * 10
    ]
    question, long_text = (
        " ".join(words(rng, count, "abcdef")) for count in (20, 30_000)
    )
    documents = [
        (n, text, "ab"[n % 2], "xy"[n % 2]) for n, text in enumerate(clean_texts)
    ] + [
        (20, None, "a", "x"),
        (21, "", None, None),
        (22, "12 34", "a", "x"),
        (23, clean_texts[0], None, None),
        (24, f"{clean_texts[1]} uvw", "b", "y"),
        (25, f"abc {question} fed", "a", "x"),
        (26, long_text, "a", "z"),
        (2, clean_texts[2], "a", "x"),
        (None, "abc fed cab bad", "a", "x"),
    ]
    mixed_df = run(spark, tmp_path, documents, [(1, question)])

    remaining_ids = sorted(document[0] for document in documents[:-1])
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, ([20, 21, 22], [0, 2], [24], [25])
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert column(stage_df, "doc_id") == [None, *remaining_ids]
        assert [*stage_df.columns, "epoch"] == mixed_df.columns
    assert set(rows(mixed_df, *mixed_df.columns[4:-1])) == {("extra",) * 5}
    assert column(mixed_df.where("doc_id = 4"), "epoch") == [1, 2, 3]


def test_unlabelled_corpus_keeps_texts_with_letters(spark):
    unlabelled_df = frame(
        [("words", None), ("12", None), (None, None)], "text string, lang string"
    )
    assert rows(corpus_pipeline.keep_known_languages(spark, unlabelled_df, "")) == [
        ("words", None)
    ]


def test_empty_tables(spark, tmp_path):
    assert rows(run(spark, tmp_path, [], [])) == []
