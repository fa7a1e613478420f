"""Exact and near-duplicate line removal across a corpus.

Identical lines are grouped first. Each distinct line gets a MinHash signature of its character
shingles, and lines that match in any LSH band become candidates. Candidates are verified by the
Jaccard similarity of their full sets of 64-bit shingle hashes. A distributed union-find clusters
the matches, and the first line of each connected component is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm import arrays, linking
from vigilake.llm.corpus import (
    ROW_KEY,
    PassthroughColumns,
    join_results,
    select_keyed_texts,
)
from vigilake.llm.expressions import let
from vigilake.llm.linking import EDGE_SCHEMA, PAIR_COLUMNS, TILE_KEY
from vigilake.llm.packed import Entries, find_duplicate_key_entries
from vigilake.llm.scratch import Scratch, StoredTable, scratch_tables
from vigilake.operators.contraction import min_connected_nodes
from vigilake.operators.joins import lookup_join

_LINE_KEY = [*ROW_KEY, "number"]
_TRIM_CHARS = " \t\r"
_EMPTY_BIN = np.uint64(2**64 - 1)
_SLICE_BYTES = 1 << 17
_SHINGLES_PER_WEIGHT = 1024
_SHINGLES_AT_ONCE = 4096


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for finding near-duplicate lines.

    Lines with similarity s become candidates with probability about 1 - (1 - s ** rows) ** bands.
    With the defaults, that is 99% at 0.8 and 99.9% at 0.85.
    """

    least_percent: int = 80
    shingle_chars: int = 8
    bands: int = 16
    rows: int = 6


def remove_repeated_lines(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate lines across `docs`, adding `kept_text`, `n_lines` and `n_removed` to every row.

    In each connected component of similar lines, the first by `doc_id` and position is kept.
    Leading and trailing spaces, tabs and carriage returns are ignored, and a line shorter than a
    shingle matches only its exact duplicates. Blank lines are always kept and are not counted.

    A null text stays null and has no lines. Rows with a null id sort last. Rows with the same id
    and text are treated as one document and get the same result. The three output columns overwrite
    existing columns of the same names. Empty input returns no rows.
    """
    exploded = F.posexplode_outer(F.transform(_split_lines(), _trim_line)).alias(
        "number", "line"
    )
    lines = (
        select_keyed_texts(docs).select(*ROW_KEY, exploded).where(F.col("line") != "")
    )
    first_occurrences = lines.groupBy("line").agg(
        F.min(F.struct(*_LINE_KEY)).alias("place"), F.count("*").alias("copies")
    )
    with scratch_tables(docs, "line-dedup") as scratch:
        distinct_lines = scratch.store(
            linking.assign_node_ids(first_occurrences, "line")
        )
        members = distinct_lines.frame.join(
            _cluster_similar_lines(scratch, distinct_lines, likeness), "node", "left"
        )
        components = members.groupBy(F.coalesce("component", "node"))
        retained_keys = components.agg(F.min("place").alias("place")).select("place.*")
        line_numbers = retained_keys.groupBy(*ROW_KEY).agg(F.collect_list("number"))
        retained_per_doc = scratch.keep(line_numbers.toDF(*ROW_KEY, "staying"))
    passthrough = PassthroughColumns(docs, ["kept_text", "n_lines", "n_removed"])
    rewritten = let(
        _split_lines(), partial(_rebuild_text, F.coalesce("staying", F.array()))
    )
    joined = join_results(
        passthrough.select("doc_id", "text"), retained_per_doc
    ).withColumn("rewritten", rewritten)
    return passthrough.restore(joined.select("*", "rewritten.*"))


def _split_lines() -> Column:
    return F.split(F.make_valid_utf8("text"), "\n")


def _trim_line(line: Column) -> Column:
    """Trim a line only if needed, because Spark scans the whole string to trim a character set."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS)
    )
    return F.when(needs_trim, F.btrim(line, F.lit(_TRIM_CHARS))).otherwise(line)


def _rebuild_text(staying: Column, lines: Column) -> Column:
    """Rebuild the text from blank lines and the line numbers in `staying`, and add line counts."""

    def build_result(blank_numbers: Column) -> Column:
        retained_lines = F.transform(
            F.sort_array(F.concat(blank_numbers, staying)), lambda number: lines[number]
        )
        n_lines = F.zeroifnull(F.array_size(lines) - F.array_size(blank_numbers)).cast(
            "long"
        )
        return F.struct(
            F.array_join(retained_lines, "\n").alias("kept_text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(staying)).alias("n_removed"),
        )

    blank_numbers = F.transform(
        lines, lambda line, number: F.when(_trim_line(line) == "", number)
    )
    return let(F.array_compact(blank_numbers), build_result)


def _cluster_similar_lines(
    scratch: Scratch, distinct_lines: StoredTable, likeness: MinHashConfig
) -> DataFrame:
    """Return the `component` of each `node` whose line has a near duplicate.

    Each bucket's pivot is its most frequent line, since the others tend to be edits of it.
    """
    lines = distinct_lines.frame.drop("place").where(
        F.substring("line", likeness.shingle_chars, 1) != ""
    )
    columns = ["key", "node", "copies", "weight"]
    expected_entries = distinct_lines.rows * likeness.bands
    collisions = find_duplicate_key_entries(
        lines, partial(_lsh_band_keys, likeness), columns, expected_entries
    )
    collisions = scratch.store(collisions).frame
    candidates = lookup_join(
        lines.drop("copies"), collisions.select("node").distinct(), ["node"], "semi"
    )
    candidates = scratch.store(candidates).frame

    def verify(pairs: DataFrame) -> DataFrame:
        line_pairs = linking.join_pair_attributes(pairs, candidates)
        return line_pairs.mapInArrow(partial(_verify_pairs, likeness), EDGE_SCHEMA)

    member = F.struct((-F.col("copies")).alias("rank"), "node").alias("member")
    pivot_pass = linking.link_to_pivots(
        scratch, collisions.select("key", member, "weight"), verify
    )
    probes, partners = linking.build_tiles(
        pivot_pass.undecided.join(candidates, "node"), "line"
    )
    links = (
        probes.withColumn("is_partner", F.lit(0))
        .union(partners.withColumn("is_partner", F.lit(1)))
        .select(F.xxhash64(*TILE_KEY).alias("tile"), "is_partner", "component", "line")
        .repartition("tile")
        .sortWithinPartitions("tile", "is_partner")
        .mapInArrow(partial(_verify_tiles, likeness), EDGE_SCHEMA)
    )
    return linking.merge_components(scratch, pivot_pass, links)


def _hash_shingles(lines: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and each line's offsets into it."""
    code_points, offsets = arrays.flatten_code_points(lines)
    counts = np.diff(offsets) - width + 1
    hashes = arrays.rolling_hashes(code_points, width)[
        arrays.concat_ranges(offsets[:-1], counts)
    ]
    return hashes, arrays.sizes_to_offsets(counts)


def _minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, probe_order: np.ndarray
) -> np.ndarray:
    """Compute one-permutation MinHash signatures `[line, bin]`, one bin per row of `probe_order`.

    Densification fills an empty bin from the first non-empty bin in its probe order (Shrivastava,
    2017), so two lines match in any given bin with probability equal to their similarity.
    """
    n_bins = len(probe_order)
    minima = np.full((len(offsets) - 1) * n_bins, _EMPTY_BIN)
    bins = ((hashes >> 32) * n_bins >> 32).view(np.int64)
    np.minimum.at(
        minima,
        np.arange(0, len(minima), n_bins).repeat(np.diff(offsets)) + bins,
        hashes,
    )
    signatures, (empty_idx,), n_probes = (
        minima.copy(),
        (minima == _EMPTY_BIN).nonzero(),
        1,
    )
    while len(empty_idx) and n_probes <= n_bins:
        bin_idx = empty_idx % n_bins
        probed = minima[
            (empty_idx - bin_idx)[:, None]
            + probe_order[bin_idx, n_probes - 1 : 2 * n_probes - 1]
        ]
        signatures[empty_idx] = probed[
            np.arange(len(empty_idx)), (probed != _EMPTY_BIN).argmax(axis=1)
        ]
        empty_idx = empty_idx[signatures[empty_idx] == _EMPTY_BIN]
        n_probes = 2 * n_probes
    return signatures.reshape(-1, n_bins)


def _lsh_band_keys(
    likeness: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Entries]:
    """Emit an LSH bucket key for each band of each line."""
    n_bins = likeness.rows * likeness.bands
    probe_order = (
        arrays.mix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins).argsort()
    )
    for batch in arrays.split_batches_by_size(batches, "line", _SLICE_BYTES):
        hashes, offsets = _hash_shingles(batch["line"], likeness.shingle_chars)
        signatures = _minhash_signatures(hashes, offsets, probe_order)
        keys = np.arange(likeness.bands, dtype=np.uint64)
        for row in np.hsplit(signatures, likeness.rows):
            keys = arrays.mix64(keys + row)
        per_line = {name: batch[name].to_numpy() for name in ("node", "copies")}
        per_line["weight"] = np.diff(offsets) // _SHINGLES_PER_WEIGHT + 1
        per_band = {
            name: values.repeat(likeness.bands) for name, values in per_line.items()
        }
        yield {"key": keys.ravel().view(np.int64), **per_band}


def _verify_pairs(
    likeness: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "source_line", _SLICE_BYTES):
        shingle_sets = []
        for side in PAIR_COLUMNS:
            hashes, offsets = _hash_shingles(
                batch[f"{side}_line"], likeness.shingle_chars
            )
            shingle_sets.append(
                [
                    arrays.distinct(hashes[start:stop])
                    for start, stop in pairwise(offsets)
                ]
            )
        combined = [np.concatenate(pair) for pair in zip(*shingle_sets)]
        union = np.array([len(arrays.distinct(shingles)) for shingles in combined])
        intersection = np.array([len(shingles) for shingles in combined]) - union
        yield batch.select(PAIR_COLUMNS).filter(
            100 * intersection >= likeness.least_percent * union
        )


def _verify_tiles(
    likeness: MinHashConfig, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit just enough edges to connect the components of all similar probe-partner pairs."""
    for batch in arrays.align_batches_to_groups(
        arrays.split_batches_by_size(rows, "line", _SLICE_BYTES), "tile"
    ):
        hashes, offsets = _hash_shingles(batch["line"], likeness.shingle_chars)
        component_ids, component_idx = np.unique(
            batch["component"].to_numpy(), return_inverse=True
        )
        is_partner = batch["is_partner"].to_numpy()
        links = []
        for start, size in zip(*arrays.runs(batch["tile"].to_numpy())):
            bounds = offsets[start : start + size + 1]
            split = size - is_partner[start:][:size].sum()
            intersection, union = _intersection_union_sizes(
                hashes[bounds[0] : bounds[-1]], bounds - bounds[0], split
            )
            probe_idx, partner_idx = (
                100 * intersection >= likeness.least_percent * union
            ).nonzero()
            links.append(
                component_idx[start + np.stack([probe_idx, split + partner_idx])]
            )
        sources, targets = np.concatenate(links, axis=1)
        if len(sources):
            roots = min_connected_nodes(sources, targets)
            (non_roots,) = (roots != np.arange(len(roots))).nonzero()
            yield pa.record_batch(
                {
                    "source": component_ids[non_roots],
                    "target": component_ids[roots[non_roots]],
                }
            )


def _intersection_union_sizes(
    hashes: np.ndarray, offsets: np.ndarray, split: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise intersection and union sizes between the lines before `split` and the rest.

    A bucket can be full of pairs just below the similarity threshold. A matrix product compares
    them in nanoseconds each, without materializing a row per pair.
    """
    n_lines = len(offsets) - 1
    shingle_ids = pc.dictionary_encode(hashes).indices.to_numpy().astype(np.int64)
    postings = arrays.distinct(
        shingle_ids << 32 | np.arange(n_lines).repeat(np.diff(offsets))
    )
    shingles = postings >> 32
    lines = postings & 0xFFFFFFFF
    sizes = np.bincount(lines)
    starts, line_counts = arrays.runs(shingles)
    on_both_sides = (lines[starts] < split) & (lines[starts + line_counts - 1] >= split)
    starts = starts[on_both_sides]
    line_counts = line_counts[on_both_sides]
    intersection = np.zeros((split, n_lines - split), np.int64)
    for chunk_start in range(0, len(starts), _SHINGLES_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_AT_ONCE)
        matrix = np.zeros((len(starts[chunk]), n_lines), np.float32)
        row_idx = np.arange(len(matrix)).repeat(line_counts[chunk])
        matrix[
            row_idx, lines[arrays.concat_ranges(starts[chunk], line_counts[chunk])]
        ] = 1
        intersection += (matrix[:, :split].T @ matrix[:, split:]).astype(np.int64)
    return intersection, sizes[:split, None] + sizes[split:] - intersection
