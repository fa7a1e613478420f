import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCS_SCHEMA,
    sort_by_id,
    check_passthrough_and_collect,
    add_conflicting_columns,
    make_docs,
    label_components,
    words,
)
from tests.support import column, frame, rows
from vigilake.llm import jaccard_join, linking
from vigilake.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from vigilake.llm.scratch import scratch_tables


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def reference_near_duplicates(records):
    shingle_sets = [shingles(text) for _, text in records]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    labels = label_components(len(records), edges)
    for (doc_id, _), doc_shingles, label in zip(records, shingle_sets, labels):
        member_ids = {
            other_id
            for (other_id, _), other_label in zip(records, labels)
            if other_label == label
        }
        yield doc_id, len(doc_shingles), min(member_ids - {None}, default=None)


def test_edited_variants_match_reference(as_if_large, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_SIDE", 4)
    rng, texts = random.Random(6), []
    for size in (9, 30, 50, 60, 100, 700):
        variants = [words(rng, size)]
        for _ in range(50):
            edited = list(rng.choice(variants))
            pos = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[pos : pos + rng.randint(0, 2)] = words(
                rng, rng.randint(0, size // 8 + 1)
            )
            variants.append(edited)
        texts += map(" ".join, variants)
    texts += [
        None,
        "",
        " \n",
        "a b",
        "A\tb\r",
        "a b c",
        "b a",
        "É",
        "é",
        "a\u00a0b",
        "x " * 99,
    ]
    rng.shuffle(texts)
    records = [
        *enumerate(texts),
        (None, "a b"),
        (None, "alone"),
        (3, texts[3]),
        (3, "x " * 5),
    ]
    result = find_near_duplicates(
        add_conflicting_columns(frame(records, DOCS_SCHEMA), "component_id")
    )
    columns = ("doc_id", "n_shingles", "component_id")
    assert check_passthrough_and_collect(result, *columns) == sort_by_id(
        reference_near_duplicates(records)
    )


def test_long_texts_match_at_exact_jaccard_threshold():
    tokens = words(random.Random(7), 100_004)
    texts = [" ".join(part) for part in (tokens[20_001:], tokens, tokens[:80_004])]
    records = [*enumerate(texts), (1, texts[1])]
    assert rows(drop_near_duplicates(frame(records, DOCS_SCHEMA)), "doc_id") == [
        (0,),
        (1,),
    ]


def test_links_large_cluster_without_all_pairs_comparison(spark):
    postings = spark.range(3000).selectExpr(
        "explode(array(1, 2)) AS key", "struct(id AS node) AS member", "1 AS weight"
    )
    with scratch_tables(postings, "test") as scratch:
        pivot_result = linking.link_to_pivots(
            scratch, postings, lambda pairs: pairs.where("target < 2999")
        )
        unmatched_df, candidates_df = linking.build_tiles(
            pivot_result.undecided, "node"
        )
        pair_counts_df = (
            unmatched_df.join(candidates_df, linking.TILE_KEY)
            .groupBy(*linking.TILE_KEY)
            .count()
        )
        assert pivot_result.tried.count() == pivot_result.components.count() == 2999
        assert set(column(unmatched_df, "node")) == {2999}
        assert (
            sum(tile_sizes := column(pair_counts_df, "count")) == 2 * 2999
            and max(tile_sizes) < 600
        )


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 40), min_size=1), st.sets(st.integers(0, 40)))
def test_suffix_filter_never_overestimates_hamming_distance(left, right):
    arrays = [np.array(sorted(tokens), np.uint64) for tokens in (left, right)]
    for pivot in arrays[0]:
        bound = jaccard_join._hamming_lower_bound(*arrays, pivot, 2)
        assert abs(len(left) - len(right)) <= bound <= len(left ^ right)


def test_empty_table():
    assert rows(find_near_duplicates(make_docs())) == []
