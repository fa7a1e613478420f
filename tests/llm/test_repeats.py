import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCS_SCHEMA,
    sort_by_id,
    check_passthrough_and_collect,
    add_conflicting_columns,
    make_docs,
    words,
)
from tests.support import frame, rows
from vigilake.llm.arrays import sizes_to_offsets
from vigilake.llm.repeats import remove_repeats
from vigilake.llm.suffix_array import SENTINEL, sort_suffixes

STRINGS = st.lists(st.sampled_from([1, 2, 3, 256]), max_size=40)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(STRINGS, min_size=1, max_size=3), min_size=1, max_size=3))
def test_suffix_arrays_match_naive_sort(shards):
    terminated_shards = [
        [symbol for string in shard for symbol in [*string, SENTINEL]]
        for shard in shards
    ]
    symbols = sum(terminated_shards, [])
    offsets = sizes_to_offsets(list(map(len, terminated_shards)))
    expected = [
        start
        for low, high in pairwise(offsets)
        for start in sorted(
            range(low, high), key=lambda i: symbols[i : symbols.index(SENTINEL, i)]
        )
    ]
    assert sort_suffixes(np.array(symbols, np.uint16), offsets).tolist() == expected


def reference_repeats(records, length):
    contents = [(text or "").encode() for _, text in records]
    windows = [
        [content[i : i + length] for i in range(len(content) - length + 1)]
        for content in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), content, doc_windows in zip(records, contents, windows):
        removed_mask = np.zeros(len(content), bool)
        for start, window in enumerate(doc_windows):
            removed_mask[start : start + length] |= counts[window] > 1
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(removed_mask)), removed_mask.item)
            if is_removed
        ]
        retained_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], retained_bytes


def assert_matches_reference(records, length, **options):
    result = remove_repeats(
        add_conflicting_columns(frame(records, DOCS_SCHEMA), "kept"), length, **options
    )
    result = check_passthrough_and_collect(result, "doc_id", "removed", "kept")
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, spans, retained_bytes in result
    ]
    assert sort_by_id(actual) == sort_by_id(reference_repeats(records, length))


@pytest.mark.parametrize("shard_bytes", [60, 1 << 20])
def test_short_windows_match_brute_force(as_if_large, shard_bytes):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aabé", k=rng.randint(0, 90))) for _ in range(150)]
    texts += [
        None,
        "",
        "z" * 12,
        "y" * 13,
        "xw" * 40,
        "0123456789ab",
        "3456789ab",
        "012",
    ]
    records = [
        *enumerate(texts),
        (None, "a row without an id"),
        *[(7, "a repeated row")] * 2,
    ]
    assert_matches_reference(records, 12, shard_bytes=shard_bytes)


def test_long_texts_with_400_byte_windows():
    rng = random.Random(5)
    long_text = " ".join(words(rng, 20_000))
    texts = [
        long_text,
        f"#{long_text[-399:]}",
        f"#{long_text[70_000:70_400]}#",
        long_text[500:1500] * 2,
        "=" * 50_000,
    ]
    assert_matches_reference(list(enumerate(texts)), 400)


def test_empty_input_returns_no_rows():
    assert rows(remove_repeats(make_docs())) == []


def reference_passages(records, window_size):
    tokenized_docs = [(text or "").encode().split() for _, text in records]
    windows = [
        [tuple(doc[i : i + window_size]) for i in range(len(doc) - window_size + 1)]
        for doc in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), tokens, doc_windows in zip(records, tokenized_docs, windows):
        repeated_mask = np.zeros(len(tokens) + 2, bool)
        for start, window in enumerate(doc_windows, 1):
            repeated_mask[start : start + window_size] |= counts[window] > 1
        yield doc_id, np.flatnonzero(np.diff(repeated_mask)).reshape(-1, 2).tolist()


@pytest.mark.parametrize("shard_bytes", [100, 1 << 20])
def test_passages_match_brute_force(as_if_large, shard_bytes):
    rng = random.Random(6)
    fragments = [
        word + separator
        for word in ("a", "A", "ab", "ba", "é")
        for separator in (" ", "\n", "\t ")
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(150)]
    texts += [
        None,
        "",
        " \n",
        "z " * 6,
        "y " * 7,
        "x w " * 40,
        "1 2 3 4 5 6",
        "1 2 3",
        "4 5 6",
    ]
    records = [
        *enumerate(texts),
        (None, "x w x w x w"),
        *[(7, "a row that is here twice")] * 2,
    ]
    docs_df = add_conflicting_columns(frame(records, DOCS_SCHEMA), "passages")
    result_df = remove_repeats(docs_df, shard_bytes=shard_bytes, passage_words=6)
    actual = [
        (doc_id, list(map(list, spans)))
        for doc_id, spans in check_passthrough_and_collect(
            result_df, "doc_id", "passages"
        )
    ]
    assert sort_by_id(actual) == sort_by_id(reference_passages(records, 6))


@pytest.mark.parametrize("texts", [(), (None, "", " ")])
def test_empty_or_blank_input_has_no_passages(texts):
    assert rows(remove_repeats(make_docs(*texts), passage_words=6), "passages") == [
        ([],)
    ] * len(texts)
