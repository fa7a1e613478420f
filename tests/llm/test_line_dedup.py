import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    sort_by_id,
    check_passthrough_and_collect,
    add_conflicting_columns,
    make_docs,
    label_components,
    words,
)
from tests.support import frame, rows
from vigilake.llm import line_dedup, linking
from vigilake.llm.line_dedup import MinHashConfig, remove_repeated_lines


def reference_line_dedup(records):
    """Deduplicate lines by brute force. Records must be sorted by ID; only the last may repeat."""
    lines = [
        (record, line_no, line.strip(" \t\r"))
        for record in dict.fromkeys(records)
        for line_no, line in enumerate((record[1] or "").split("\n"))
        if line.strip(" \t\r")
    ]
    shingle_sets = [
        {line[start : start + 8] for start in range(max(len(line) - 7, 1))}
        for *_, line in lines
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    removed_keys = {
        lines[n][:2]
        for n, label in enumerate(label_components(len(lines), edges))
        if label != n
    }
    for record in records:
        doc_lines = (record[1] or "").split("\n")
        kept_lines = [
            line
            for line_no, line in enumerate(doc_lines)
            if (record, line_no) not in removed_keys
        ]
        n_lines = sum(line[0] == record for line in lines)
        yield record[0], record[1] and "\n".join(kept_lines), n_lines, len(
            doc_lines
        ) - len(kept_lines)


def test_matches_reference(as_if_large, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_SIDE", 8)
    monkeypatch.setattr(line_dedup, "_SHINGLES_AT_ONCE", 100)
    rng, lines = random.Random(8), [
        "",
        " \r",
        "short",
        "Short",
        " short\r",
        "é" * 8,
        "é" * 30,
    ]
    for size in (6, 12, 20, 40):
        variants = [" ".join(words(rng, size))]
        for _ in range(40):
            line = rng.choice(variants)
            pos = rng.randrange(len(line))
            variants.append(f"{line[:pos]}ß{line[pos + 1 :]}")
        lines += variants
    long_line = " ".join(words(rng, 40_000))
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 8)) + lines[:3])
        for _ in range(70)
    ]
    records = [
        *enumerate([*texts, None, "", long_line, f"{long_line}!"]),
        *[(None, "new\nnew\nshort")] * 2,
    ]
    result = remove_repeated_lines(
        add_conflicting_columns(frame(records, DOCS_SCHEMA), "n_lines"),
        MinHashConfig(bands=40),
    )
    columns = ("doc_id", "kept_text", "n_lines", "n_removed")
    assert check_passthrough_and_collect(result, *columns) == sort_by_id(
        reference_line_dedup(records)
    )


@pytest.mark.parametrize("shingles", [10, 100, 1000])
def test_default_lsh_bands_have_high_recall_at_threshold(shingles):
    rng = random.Random(9)
    full_lines = [
        "".join(words(rng, shingles // 2 + 4))[: shingles + 7] for _ in range(2000)
    ]
    lines = [*full_lines, *(line[: -shingles // 5] for line in full_lines)]
    batch = pa.record_batch(
        {"node": np.arange(4000), "line": lines, "copies": [1] * 4000}
    )
    band_keys = np.concatenate(
        [
            key_batch["key"]
            for key_batch in line_dedup._lsh_band_keys(MinHashConfig(), [batch])
        ]
    )
    full_keys, truncated_keys = band_keys.reshape(2, len(full_lines), -1)
    assert (full_keys == truncated_keys).any(axis=1).mean() >= 0.985


def test_empty_table():
    assert rows(remove_repeated_lines(make_docs())) == []
