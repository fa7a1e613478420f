import random
from collections import Counter

import pytest

from tests.llm.support import check_passthrough_and_collect, add_conflicting_columns
from tests.support import frame, rows
from vigilake.llm import mixing

SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_by_code_point_with_null_last():
    sources_df = frame(
        [(name,) for name in ("b", None, "é", "B", "b", "")], "source string"
    )
    weights = dict(rows(mixing.cyclic_weights(sources_df, (5, 2, 1))))
    assert weights == {"": 5, "B": 2, "b": 1, "é": 5, None: 2}


def test_meets_capped_targets_and_copies_are_monotonic_in_budget(as_if_large):
    rng = random.Random(1)
    sources = ["hot"] * 6000 + [None] * 2500 + ["small"] * 300 + ["tiny"] * 10
    records = [
        (n, source, "w " * rng.randint(0, 8)) for n, source in enumerate(sources)
    ]
    source_sizes = Counter()
    for _, source, text in records:
        source_sizes[source] += len(text.split())
    sized_df = mixing.count_words(frame(records, SCHEMA))
    weights_df = frame(
        [("hot", 1.0), (None, 2.0), ("small", 2.0), ("tiny", 5.0)], WEIGHTS_SCHEMA
    )
    mixed_rows = mixing.apply_mix(
        sized_df, mixing.plan_mix(sized_df, weights_df, (0.5, 1))
    ).collect()

    for budget in (0.5, 1):
        capped_targets = {
            source: 3 * source_sizes[source] for source in ("small", "tiny")
        }
        remaining_words = budget * source_sizes.total() - sum(capped_targets.values())
        for source, target in {
            **capped_targets,
            "hot": remaining_words / 3,
            None: 2 * remaining_words / 3,
        }.items():
            source_rows = [
                row
                for row in mixed_rows
                if (row.budget, row.source) == (budget, source)
            ]
            assert (source_rows[0].source_size, source_rows[0].target) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 4
    copies = {(row.doc_id, row.budget): row.copies for row in mixed_rows}
    assert all(copies[n, 0.5] <= copies[n, 1] <= 3 for n in range(len(records)))


def test_edge_case_rows():
    records = [
        (None, "a", "x\ty\r\nz"),
        (1, "a", None),
        (2, "b", "x\u00a0y"),
        (2, "b", "x\u00a0y"),
    ]
    records += [(3, "empty", ""), (4, "unweighted", "w " * 300_000)]
    corpus_df = add_conflicting_columns(frame(records, SCHEMA), "target", "epoch")
    weights_df = frame(
        [("a", 1.0), ("b", 1.0), ("empty", 9.0), ("absent", None)], WEIGHTS_SCHEMA
    )
    mixed_df = mixing.apply_mix(
        corpus_df, mixing.plan_mix(mixing.count_words(corpus_df), weights_df)
    )
    assert check_passthrough_and_collect(
        mixed_df, "doc_id", "source_size", "target", "copies"
    ) == [
        (1, 3, 9, 3),
        (2, 2, 6, 3),
        (2, 2, 6, 3),
        (3, 0, 0, 0),
        (4, 300_000, 0, 0),
        (None, 3, 9, 3),
    ]
    assert Counter(rows(mixing.explode_copies(mixed_df), "epoch")) == {
        (1,): 4,
        (2,): 4,
        (3,): 4,
    }


def test_empty_table():
    sized_df = mixing.count_words(frame([], SCHEMA))
    plan = mixing.plan_mix(sized_df, mixing.cyclic_weights(sized_df, [1]))
    assert rows(mixing.apply_mix(sized_df, plan)) == []
