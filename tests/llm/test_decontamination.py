import random
import re

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    sort_by_id,
    check_passthrough_and_collect,
    add_conflicting_columns,
    make_docs,
)
from tests.support import frame, rows
from vigilake.llm.decontamination import find_contamination

ITEMS_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(records, items, window_words):
    for doc_id, text in records:
        doc_tokens = split(text)
        hit_positions = set()
        item_ids = set()
        for item_id, item_tokens in ((item_id, split(text)) for item_id, text in items):
            size = min(window_words, len(item_tokens))
            ngrams = [
                item_tokens[start : start + size]
                for start in range(len(item_tokens) - size + 1)
            ]
            for start in range(len(doc_tokens) if item_tokens else 0):
                if doc_tokens[start : start + size] in ngrams:
                    hit_positions.update(range(start, start + size))
                    item_ids.add(item_id)
        sorted_ids = sorted(map(str, item_ids - {None}))
        yield doc_id, len(doc_tokens), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(doc_tokens)


@pytest.mark.parametrize("automaton_bytes", [300, 1 << 20])
def test_matches_reference(automaton_bytes):
    rng = random.Random(3)

    def make_text(n_words):
        vocabulary = ["a", "A", "ab", "b", "É", "é", "7", "c"]
        separators = [" ", ", ", "_", "\n\0"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(n_words)
        )

    items = [(n, make_text(rng.randint(2, 12))) for n in range(12)]
    items += [items[0], (None, "c c"), (20, None), (21, "..."), (22, items[1][1])]
    records = [(n, make_text(rng.randint(0, 60))) for n in range(80)]
    records += [(None, "c c"), (80, None), (81, ""), records[3]]
    result = find_contamination(
        add_conflicting_columns(frame(records, DOCS_SCHEMA), "spans"),
        frame(items, ITEMS_SCHEMA),
        window_words=4,
        automaton_bytes=automaton_bytes,
    )
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert check_passthrough_and_collect(result, *columns) == sort_by_id(
        reference_contamination(records, items, 4)
    )


def test_span_offsets_refer_to_original_text():
    items = frame(
        [(1, "what is 2 + 2?", "Four")], "item_id int, question string, answer string"
    )
    text = "😀 é -- WHAT  is\t2+2 ... fourteen or so (four)"
    (row,) = find_contamination(
        make_docs(text), items, ["question", "answer"]
    ).collect()
    assert [text[start:end] for start, end in row.spans] == ["WHAT  is\t2+2", "four"]


def test_flags_five_percent_overlap_regardless_of_position():
    texts = [("pad " * count) + "hit" for count in (19, 20, 500_000)] + [
        "hit " * 50_000
    ]
    result = find_contamination(make_docs(*texts), frame([(1, "hit")], ITEMS_SCHEMA))
    assert rows(result, "doc_id", "n_hit", "contaminated") == [
        (0, 1, True),
        (1, 1, False),
        (2, 1, False),
        (3, 50_000, True),
    ]


def test_empty_tables():
    assert rows(
        find_contamination(make_docs("a"), frame([], ITEMS_SCHEMA)), "n_words", "n_hit"
    ) == [(1, 0)]
    assert rows(find_contamination(make_docs(), frame([(1, "a")], ITEMS_SCHEMA))) == []
