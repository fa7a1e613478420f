from tests.llm.support import (
    DOCS_SCHEMA,
    sort_by_id,
    check_passthrough_and_collect,
    add_conflicting_columns,
    make_docs,
)
from tests.support import frame, rows
from vigilake.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates

COLUMNS = ("doc_id", "text", "keep_id", "group_size", "kept")


def reference_exact_duplicates(records):
    for doc_id, text in records:
        member_ids = [
            other_id
            for other_id, other_text in records
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, text, keep_id, len(member_ids), doc_id == keep_id


def test_edge_cases_and_skewed_text_match_reference(as_if_large):
    texts = [
        None,
        "",
        " ",
        "abcd",
        "abcd" * 2,
        "abcd" * 3,
        "abcd" * 4,
        "abcdabc",
        "ABCD",
        "éééé",
    ]
    texts += ["abcdefgh", "efghabcd", "abcd" * 3 + "\0", *["abcdefghij"] * 600]
    records = [
        *enumerate(texts + texts[:9]),
        (None, "abcd"),
        (None, "no id"),
        (None, "no id"),
    ]
    records += [(5, "abcd" * 3), (5, "another text under a used id")]
    result = mark_exact_duplicates(
        add_conflicting_columns(frame(records, DOCS_SCHEMA), "KEPT"), block_bytes=4
    )
    assert check_passthrough_and_collect(result, *COLUMNS) == sort_by_id(
        reference_exact_duplicates(records)
    )


def test_distinguishes_long_texts_by_last_byte_and_deduplicates_identical_rows():
    prefix = "x" * 2_000_000
    records = [
        (1, prefix + "a"),
        (2, prefix + "b"),
        (3, prefix + "a"),
        (3, prefix + "a"),
    ]
    assert rows(
        drop_exact_duplicates(frame(records, DOCS_SCHEMA), 1 << 18), "doc_id"
    ) == [(2,), (3,)]


def test_empty_table():
    assert rows(mark_exact_duplicates(make_docs())) == []
