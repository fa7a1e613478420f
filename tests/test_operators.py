"""Test the large-input code paths of the generic operators against brute-force implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import at, column, frame, sort_rows, rows, settings
from vigilake.operators import graph, joins, similarity, timeline
from vigilake.operators.ordering import with_row_number, with_rank, sort_evenly

pytestmark = pytest.mark.usefixtures("as_if_large")

EVENTS_SCHEMA = "key string, event_time timestamp_ntz, value string"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    times = [rng.randint(-150, 150) * 50 + rng.choice([0, 0, 1e-6]) for _ in range(500)]
    return [
        (rng.choice("aaabcdefg"), at(time), rng.choice("xxxxxyzw")) for time in times
    ]


def window(events, key, start, width_seconds):
    end = start + timedelta(seconds=width_seconds)
    return [event for event in events if event[0] == key and start <= event[1] <= end]


def get_distinct_key_times(events):
    return sorted({event[:2] for event in events})


def get_partition_sizes(df):
    return Counter(
        column(df.select(F.spark_partition_id().alias("part")), "part")
    ).values()


def test_sliding_counts(events):
    result = timeline.sliding_counts(
        frame(events, EVENTS_SCHEMA), ["key"], {"short": 50, "long": 300}
    )
    assert rows(result, "key", "event_time", "short", "long", "long_end") == [
        (
            *key_time,
            len(window(events, *key_time, 50)),
            len(window(events, *key_time, 300)),
            max(event[1] for event in window(events, *key_time, 300)),
        )
        for key_time in get_distinct_key_times(events)
    ]


def test_sliding_distinct(events):
    widths = {"short": 100, "long": 900}
    result = timeline.sliding_distinct(
        frame(set(events), EVENTS_SCHEMA), ["key"], "value", widths
    )
    assert rows(result) == [
        (
            *key_time,
            *(
                len({e[2] for e in window(events, *key_time, w)})
                for w in widths.values()
            ),
        )
        for key_time in get_distinct_key_times(events)
    ]


@pytest.mark.parametrize("least", [1, 2, 3])
def test_first_windows_with_min_distinct(events, least):
    expected = {}
    for key, start in reversed(get_distinct_key_times(events)):
        if len({event[2] for event in window(events, key, start, 200)}) >= least:
            expected[key] = start
    result = timeline.first_windows_with_min_distinct(
        frame(events, EVENTS_SCHEMA), ["key"], "value", least, 200
    )
    assert dict(rows(result, "key", "window_start")) == expected


def test_running_totals_accumulate_across_time_slices(events):
    sorted_events = sorted(set(events))
    result = timeline.with_running_totals(
        frame(sorted_events, EVENTS_SCHEMA),
        ["key"],
        ties=["value"],
        before=(F.sum, F.lit(1)),
        previous=(F.max, F.col("event_time")),
    )
    expected = []
    for index, event in enumerate(sorted_events):
        preceding_times = [
            other[1] for other in sorted_events[:index] if other[0] == event[0]
        ]
        expected.append(
            (*event, len(preceding_times) or None, max(preceding_times, default=None))
        )
    assert rows(result) == expected


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(how):
    skewed_df = frame(
        zip([*["hot"] * 300, *[None] * 300, *"abcd"], range(999)), "key string, n int"
    )
    lookup_df = frame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)], "key string, v int"
    )
    assert rows(joins.salted_join(skewed_df, lookup_df, ["key"], how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(6400, numPartitions=64).select(
        (F.col("id") < 0).alias("key")
    )
    joined_df = joins.salted_join(
        duplicates_df, frame([(False, 1)], "key boolean, v int"), ["key"]
    )
    assert max(get_partition_sizes(joined_df)) <= 6400 * 0.6


def test_lookup_join_broadcasts_only_below_size_limit(monkeypatch):
    lookup_df = frame([("k", "x" * 2000)], "key string, text string")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        for limit, expect_salted in ((3000, False), (2000, True)):
            monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
            joined_df = joins.lookup_join(lookup_df.select("key"), lookup_df, ["key"])
            assert (
                "_salt" in joined_df._jdf.queryExecution().toString()
            ) == expect_salted


def test_sort_evenly_distributes_ties_across_partitions(spark):
    ties_df = spark.range(4000, numPartitions=16).select((F.col("id") < 0).alias("key"))
    assert max(get_partition_sizes(sort_evenly(ties_df, ["key"]))) <= 1500


def test_row_numbers_and_ranks():
    scores = random.Random(1).choices(range(40), k=300)
    df = frame(zip(scores), "score int")
    assert rows(with_row_number(df, ["score"], "n"), "n", "score") == list(
        enumerate(sorted(scores), 1)
    )
    ranks = [(score, 1 + sum(other > score for other in scores)) for score in scores]
    assert rows(with_rank(df, ["score"], "rank")) == sorted(ranks)
    assert rows(with_rank(df.where("score < 0"), ["score"], "rank")) == []


def test_connected_components_handles_long_chain_star_and_self_loop():
    edges = [(f"c{n:04}", f"c{n + 1:04}") for n in range(1000)]
    edges += [("h", f"h{n}") for n in range(1000)] + [
        ("s", "s"),
        ("p1", "p2"),
        ("p2", "p1"),
    ]
    result = rows(
        graph.connected_components(frame(edges, "source string, target string"))
    )
    assert [node for node, _ in result] == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({component for _, component in result}) == 4
    assert all(node[0] == component[0] for node, component in result)


def test_find_roots_handles_long_chain_and_cycles():
    chain = [(f"n{depth}", f"n{depth - 1}") for depth in range(1, 70)]
    cyclic = [
        ("self", "self"),
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("tail", "a"),
        ("tip", "tail"),
    ]
    expected = [(node, "n0", int(node[1:])) for node, _ in chain]
    expected += [(node, None, None) for node, _ in cyclic]
    parents = frame(chain + cyclic, "node string, parent string")
    assert rows(graph.find_roots(parents)) == sort_rows(expected)


def test_longer_path_can_propagate_lower_label():
    edges = [("a", "d", 9), ("a", "b", 1), ("b", "d", 1), ("d", "e", 1), ("e", "a", 1)]
    labels = graph.propagate_min_labels(
        frame([("a", 0)], "node string, label int"),
        frame(
            [*edges, ("x", "a", 1), ("a", "y", None)],
            "source string, target string, cost int",
        ),
        lambda label: label + F.col("cost"),
    )
    assert rows(labels) == [("a", 0), ("b", 1), ("d", 2), ("e", 3)]


@pytest.mark.parametrize("least", [1 / 3, 0.5, 1.0])
def test_find_similar_sets_returns_all_matching_pairs(monkeypatch, least):
    monkeypatch.setattr(similarity, "_OWNERS_PER_SALT", 8)
    monkeypatch.setattr(similarity, "_ITEMS_PER_SHARD", 4)
    rng = random.Random(2)
    sets = {
        f"o{n:03}": {0, *rng.sample(range(22), rng.randint(1, 14))} for n in range(120)
    }
    sets.update(twin=sets["o001"], lone={0, 100, 101, 102})
    expected = []
    for (a, items_a), (b, items_b) in combinations(sorted(sets.items()), 2):
        intersection_size = len(items_a & items_b)
        union_size = len(items_a | items_b)
        if (
            min(len(items_a), len(items_b)) >= 3
            and intersection_size / union_size >= least
        ):
            expected.append((a, b, intersection_size, intersection_size / union_size))
    members = [(owner, item) for owner, items in sets.items() for item in items] * 2
    members = frame(members, "owner string, item int")
    result = similarity.find_similar_sets(members, least, least_size=3, recall=1 - 1e-6)
    assert expected and rows(result) == expected


def test_lsh_yields_few_candidate_pairs_for_shared_item_pool():
    rng = random.Random(3)
    sets = {f"o{n}": rng.sample(range(200), 10) for n in range(1000)}
    sets |= {f"half of o{n}": sets[f"o{n}"][:5] for n in range(100)}
    pairs = [(owner, item) for owner in sets for item in sets[owner]]
    members = frame(pairs, "owner string, item int")
    assert similarity.find_similar_sets(members, 0.5).count() >= 98
    bands = similarity._lsh_band_keys(
        similarity._sharded_sets(members, 1).frame, 0.5, 0.999
    )
    assert similarity._candidate_pairs(bands, 0.5).count() < 3000


def test_label_propagation_checkpoints_only_frontier_per_iteration(monkeypatch):
    sizes, original_checkpoint = [], graph.checkpoint

    def checkpoint_spy(*args, **metrics):
        checkpointed = original_checkpoint(*args, **metrics)
        sizes.append(checkpointed.size)
        return checkpointed

    monkeypatch.setattr(graph, "checkpoint", checkpoint_spy)
    cycle_edges = frame(
        [(n, (n + 1) % 10) for n in range(10)], "source int, target int"
    )
    initial_labels = frame([(0, 0)], "node int, label int")
    labels = graph.propagate_min_labels(
        initial_labels, cycle_edges, lambda hops: hops + 1
    )
    assert rows(labels) == [(n, n) for n in range(10)] and max(sizes) == sizes[0]
