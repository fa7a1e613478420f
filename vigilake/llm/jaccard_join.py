"""Exact Jaccard similarity self-join of documents on their word shingles.

Uses prefix filtering: with shingles ordered by ascending frequency, two similar sets must share a
token in their prefixes (Xiao, Wang, Lin and Yu, 2008). Documents are joined on prefix tokens, the
length, positional and suffix filters prune the candidate pairs, and each remaining pair is verified
once. Shingles are compared by their hashes.

Most shingles occur in only one document. They sort first and match nothing, so a document whose
prefix contains only such shingles is filtered out before the join.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm import arrays, linking
from vigilake.llm.corpus import (
    ROW_KEY,
    join_results,
    select_by_row_keys,
    select_keyed_texts,
)
from vigilake.llm.linking import EDGE_SCHEMA, PAIR_COLUMNS, TILE_KEY
from vigilake.llm.scratch import Scratch, scratch_tables
from vigilake.llm.shingles import with_frequencies
from vigilake.operators.joins import salted_join

# A token is a shingle hash prefixed with its log-scale frequency class, so rare shingles sort first.
_CLASS_BITS = 8
_CLASS_LIMITS = np.geomspace(2, 2.0**40, 2**_CLASS_BITS - 1, dtype=np.float32)
_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]
_MEMBER_COLUMNS = ["position", "node", "size", *_PARITY_COLUMNS]
_SUFFIX_DEPTH = 2
_SLICE_BYTES = 2 << 20
_SET_SCHEMA = pa.schema(
    {"size": pa.int64(), "digest": pa.binary(), "tokens": pa.binary()}
)


def find_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return every row of `docs` with `n_shingles` and its near-duplicate cluster's `component_id`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its
    distinct n-grams of `width` words, or a single shingle of all its words if it has fewer. Two
    documents match if their Jaccard similarity is at least `min_percent` percent, and
    `component_id` is the smallest `doc_id` in the connected component of matches.

    A text that is null or has no words matches nothing. Duplicate rows match each other. Rows with
    null ids match as usual, but `component_id` is null only if the component has no other id. The
    two output columns overwrite existing columns of the same names. Empty input returns no rows.
    """
    return join_results(
        docs, _cluster_documents(docs, width, min_percent).drop("doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one copy of each row whose `doc_id` is its `component_id` in `find_near_duplicates`."""
    return select_by_row_keys(
        docs,
        _cluster_documents(docs, width, min_percent).where("doc_id <=> component_id"),
    )


def _cluster_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row key."""
    if not 0 < percent <= 100:
        raise ValueError(
            "The least similarity must be above 0 and at most 100 percent."
        )
    with scratch_tables(docs, "jaccard-join") as scratch:
        tokenized = with_frequencies(
            select_keyed_texts(docs),
            width,
            partial(_build_token_set, percent),
            _SET_SCHEMA,
        )
        token_sets = scratch.store(tokenized).frame
        candidates = token_sets.where(F.col("digest").isNotNull())
        component_ids = _assign_component_ids(scratch, candidates, percent)
        doc_columns = [*ROW_KEY, "doc_id", F.col("size").alias("n_shingles")]
        clustered = salted_join(
            candidates.select(*doc_columns, "digest"), component_ids, ["digest"]
        ).drop("digest")
        singletons = token_sets.where(F.col("digest").isNull()).select(
            *doc_columns, F.col("doc_id").alias("name")
        )
        return scratch.keep(clustered.union(singletons).distinct())


def _assign_component_ids(
    scratch: Scratch, token_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the `component_id` of each `digest`. Identical sets are joined as a single node."""
    nodes = token_sets.groupBy("digest", "size").agg(
        F.min("doc_id").alias("first_id"), F.first("tokens").alias("tokens")
    )
    nodes = scratch.store(linking.assign_node_ids(nodes, "digest")).frame
    components = _cluster_similar_sets(
        scratch, nodes.select("node", "size", "tokens"), percent
    )
    members = linking.with_component(
        nodes.select("digest", "node", "first_id"), components
    )
    members = scratch.store(members).frame
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(members, component_ids, ["component"]).select(
        "digest", "component_id"
    )


def _cluster_similar_sets(
    scratch: Scratch, nodes: DataFrame, percent: int
) -> DataFrame:
    """Self-join `nodes` on prefix tokens and return the `component` of each matched `node`."""

    def verify(pairs: DataFrame) -> DataFrame:
        return linking.join_pair_attributes(pairs, nodes).mapInArrow(
            partial(_verify_pairs, percent), EDGE_SCHEMA
        )

    schema = ", ".join(f"{name} long" for name in ["key", *_MEMBER_COLUMNS])
    prefixes = scratch.store(
        nodes.mapInArrow(partial(_explode_prefixes, percent), schema)
    ).frame
    postings = prefixes.select(
        "key", F.struct(*_MEMBER_COLUMNS).alias("member"), F.lit(1).alias("weight")
    )
    pivot_pass = linking.link_to_pivots(
        scratch, postings, verify, _candidate_filter(percent)
    )

    probes, partners = linking.build_tiles(pivot_pass.undecided, "member", "largest")
    tile_pairs = probes.join(
        partners.drop("largest").toDF(*TILE_KEY, "other", "partner"), TILE_KEY
    )
    candidates = tile_pairs.where("other = largest OR component < other").where(
        _candidate_filter(percent)
    )
    unverified = scratch.store(
        linking.distinct_pairs(candidates).join(pivot_pass.tried, PAIR_COLUMNS, "anti")
    )
    if not unverified.rows:
        return pivot_pass.components
    return linking.merge_components(scratch, pivot_pass, verify(unverified.frame))


def _prefix_size(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Return the length of the prefix that any similar set must overlap, elementwise for arrays."""
    return size * (100 - percent) // 100 + 1


def _build_token_set(
    percent: int, shingles: np.ndarray, frequencies: np.ndarray
) -> tuple:
    """Return a set's size and, if it can match, its digest and shared shingles as sorted tokens."""
    is_shared = frequencies > 1
    size = len(shingles)
    n_shared = np.count_nonzero(is_shared)
    if not n_shared or size - n_shared >= _prefix_size(size, percent):
        return size, None, None
    frequency_classes = _CLASS_LIMITS.searchsorted(frequencies[is_shared]).astype(
        np.uint64
    )
    tokens = (
        frequency_classes << (64 - _CLASS_BITS) | shingles[is_shared] >> _CLASS_BITS
    )
    return size, xxhash.xxh3_128_digest(shingles), np.sort(tokens).tobytes()


def _explode_prefixes(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per shared token in a set's prefix, with the parities of the suffix after it."""
    for batch in arrays.split_batches_by_size(batches, "tokens", _SLICE_BYTES):
        tokens, offsets = arrays.unpack(pa.chunked_array([batch["tokens"]]), np.uint64)
        nodes = batch["node"].to_numpy()
        sizes = batch["size"].to_numpy()
        n_unshared = sizes - np.diff(offsets)
        counts = _prefix_size(sizes, percent) - n_unshared
        prefix_idx = arrays.concat_ranges(offsets[:-1], counts)
        member_arrays = [
            arrays.concat_ranges(n_unshared, counts),
            nodes.repeat(counts),
            sizes.repeat(counts),
        ]
        member_arrays += _suffix_parities(
            tokens, prefix_idx + 1, offsets[1:].repeat(counts)
        )
        yield pa.record_batch(
            [tokens[prefix_idx].view(np.int64), *member_arrays],
            names=["key", *_MEMBER_COLUMNS],
        )


def _suffix_parities(
    tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[np.ndarray]:
    """Return a bitmap per suffix marking which of 256 fixed hash buckets have an odd token count."""
    words = (tokens >> 6) % len(_PARITY_COLUMNS)
    bits = np.uint64(1) << (tokens & 63)
    cumulative_xor = np.zeros(len(tokens) + 1, np.uint64)
    columns = []
    for word in range(len(_PARITY_COLUMNS)):
        np.bitwise_xor.accumulate(bits * (words == word), out=cumulative_xor[1:])
        columns.append((cumulative_xor[stops] ^ cumulative_xor[starts]).view(np.int64))
    return columns


def _candidate_filter(percent: int) -> Column:
    """Build a predicate combining the length, positional and suffix filters.

    Similar sets always pass on the row that joins them on their first common token.
    """
    left, right = F.col("member"), F.col("partner")
    sizes = left["size"], right["size"]
    total_size = sizes[0] + sizes[1]
    min_overlap = F.ceil(total_size * percent / (100 + percent))
    parity_distance = reduce(
        add,
        (F.bit_count(left[name].bitwiseXOR(right[name])) for name in _PARITY_COLUMNS),
    )
    length_filter = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    positional_filter = (
        F.least(*(side["size"] - side["position"] for side in (left, right)))
        >= min_overlap
    )
    suffix_filter = (
        left["position"] + right["position"] + parity_distance
        <= total_size - 2 * min_overlap
    )
    return length_filter & positional_filter & suffix_filter


def _verify_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = [
        "key",
        *(f"{side}_{name}" for name in ("size", "tokens") for side in PAIR_COLUMNS),
    ]
    for batch in arrays.split_batches_by_size(batches, "source_tokens", _SLICE_BYTES):
        pairs = zip(*(batch[name].to_pylist() for name in columns))
        yield batch.select(PAIR_COLUMNS).filter(
            pa.array([_is_similar(percent, *pair) for pair in pairs])
        )


def _is_similar(
    percent: int, key: int, left_size: int, right_size: int, *packed_tokens: bytes
) -> bool:
    """Refine the suffix filter with pivots from the sets themselves, then check the exact overlap."""
    left, right = (np.frombuffer(tokens, np.uint64) for tokens in packed_tokens)
    min_overlap = math.ceil((left_size + right_size) * percent / (100 + percent))
    pivot = np.int64(key).view(np.uint64)
    if (
        _hamming_lower_bound(left, right, pivot, _SUFFIX_DEPTH)
        > len(left) + len(right) - 2 * min_overlap
    ):
        return False
    return len(np.intersect1d(left, right, assume_unique=True)) >= min_overlap


def _hamming_lower_bound(
    left: np.ndarray, right: np.ndarray, pivot: np.uint64, depth: int
) -> int:
    """Return a lower bound on the size of the symmetric difference of two sorted token arrays.

    `pivot` must be a token in `left`.
    """
    left_idx = left.searchsorted(pivot)
    right_idx = right.searchsorted(pivot)
    in_both = int(right_idx < len(right) and right[right_idx] == pivot)
    distance = 1 - in_both
    for lhs, rhs in (
        (left[:left_idx], right[:right_idx]),
        (left[left_idx + 1 :], right[right_idx + in_both :]),
    ):
        if depth and len(lhs) and len(rhs):
            distance += _hamming_lower_bound(lhs, rhs, lhs[len(lhs) // 2], depth - 1)
        else:
            distance += abs(len(lhs) - len(rhs))
    return distance
