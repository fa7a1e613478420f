"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A window is a fixed-length substring. Its anchor (minimizer) is the minimum hash of the shorter
substrings inside it. Equal windows have equal anchors, so the windows sharing an anchor form a shard
that can be processed independently. Consecutive windows with the same anchor are shuffled as a
single segment.

Only repeated anchors become shards, and identical segments are deduplicated and counted. A suffix
array of the shard then makes equal windows adjacent. A shard that is too large for one task is split
recursively using longer anchors. Hashes are used only for partitioning; equality is checked on bytes.

The same algorithm finds repeated passages of words by encoding each word as a fixed-width code.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.llm import arrays
from vigilake.llm.corpus import ROW_KEY, join_results, row_key, text_or_empty
from vigilake.llm.expressions import gaps, let, merge_spans, span
from vigilake.llm.packed import Entries, find_duplicate_key_entries
from vigilake.llm.scratch import Scratch, scratch_tables
from vigilake.llm.shingles import word_hashes
from vigilake.llm.suffix_array import SENTINEL, sort_suffixes
from vigilake.operators.joins import lookup_join
from vigilake.workspace import checkpoint

# Identifies a document segment by its row key and starting byte offset.
_POSITION_KEY = [*ROW_KEY, "offset"]
_SLICE_BYTES = 1 << 16
_SORT_BATCH_BYTES = 1 << 20
_COMPARE_BATCH_SIZE = 1 << 10
_WORD_CODE_DTYPE = np.dtype("<u4")


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 1 << 20,
    passage_words: int | None = None,
) -> DataFrame:
    """Return `docs` with repeated UTF-8 byte spans in `removed` and the remaining bytes in `kept`.

    A byte is removed if it lies in a substring of `length` bytes that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones, and substrings
    never cross documents. `removed` holds the maximal spans (`start`, exclusive `end`). `kept` is
    binary, since a span may end inside a character.

    A repeated sequence of many short words can be shorter than `length` bytes. If `passage_words`
    is set, the `passages` column holds the maximal spans, in word offsets, covered by repeated
    sequences of that many words. These are only reported, not removed. Words are split on any ASCII
    whitespace and compared by a 32-bit hash: there are no false negatives, and one pair of words in
    2 ** 32 collides.

    Null text is treated as empty, and text shorter than `length` is unchanged. Repeated rows count
    as duplicates regardless of their ids. The output columns overwrite any with the same names.
    """
    content = text_or_empty().cast("binary")
    texts = docs.select(
        *row_key(), F.lit(0).cast("long").alias("offset"), content.alias("bytes")
    )
    with scratch_tables(docs, "repeats") as scratch:
        unique_runs = _find_unique_windows(
            scratch, texts, length, length // 2, shard_bytes
        )
        per_row = scratch.keep(_merge_runs_per_row(unique_runs, "removed"))
    if passage_words:
        with scratch_tables(docs, "passages") as scratch:
            passages = scratch.keep(
                _find_repeated_passages(scratch, texts, passage_words, shard_bytes)
            )
        per_row = passages.join(per_row, ROW_KEY, "left").select(
            *per_row.columns, "passages"
        )
    return (
        join_results(docs, per_row)
        .withColumn(
            "removed",
            _repeated_spans(F.col("removed"), F.octet_length(content), length),
        )
        .withColumn(
            "kept",
            let(
                content, lambda text_bytes: _remove_spans(text_bytes, F.col("removed"))
            ),
        )
    )


def _find_repeated_passages(
    scratch: Scratch, texts: DataFrame, passage_words: int, shard_bytes: int
) -> DataFrame:
    """Return each row key with the `passages` covered by repeated windows of `passage_words` words."""
    schema = "row_id long, row_hash long, offset long, bytes binary, n_words long"
    encoded = scratch.store(texts.mapInArrow(_encode_words, schema)).frame
    length = passage_words * _WORD_CODE_DTYPE.itemsize
    unique_runs = _find_unique_windows(
        scratch, encoded.drop("n_words"), length, length // 2, shard_bytes
    )
    # Round up to keep only the windows aligned to a word code boundary.
    word_offsets = {
        bound: F.ceil(F.col(bound) / _WORD_CODE_DTYPE.itemsize)
        for bound in ("start", "end")
    }
    unique_runs = unique_runs.withColumns(word_offsets).where(
        F.col("start") < F.col("end")
    )
    word_counts = encoded.select(*ROW_KEY, "n_words").distinct()
    return word_counts.join(
        _merge_runs_per_row(unique_runs, "lonely"), ROW_KEY, "left"
    ).select(
        *ROW_KEY,
        _repeated_spans(F.col("lonely"), F.col("n_words"), passage_words).alias(
            "passages"
        ),
    )


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "bytes", _SLICE_BYTES):
        hashes, bounds = word_hashes(batch["bytes"])
        codes = arrays.pack(hashes.astype(_WORD_CODE_DTYPE), bounds)
        key_columns = {name: batch[name] for name in _POSITION_KEY}
        yield pa.record_batch(
            {**key_columns, "bytes": codes, "n_words": np.diff(bounds)}
        )


def _merge_runs_per_row(runs: DataFrame, output_col: str) -> DataFrame:
    return runs.groupBy(*ROW_KEY).agg(
        merge_spans(F.collect_list(F.struct("start", "end"))).alias(output_col)
    )


def _repeated_spans(unique_runs: Column, size: Column, length: int) -> Column:
    """Return the maximal spans covered by windows outside `unique_runs` in a text of length `size`."""
    repeated_runs = _complement_runs(unique_runs, size, length)
    return merge_spans(
        F.transform(
            repeated_runs, lambda run: span(run["start"], run["end"] + length - 1)
        )
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove `spans` from binary `content`. Joining the rest as strings copies each byte once."""
    kept_parts = F.transform(
        gaps(spans, F.octet_length(content)),
        lambda gap: F.substring(content, gap["start"] + 1, gap["end"] - gap["start"]),
    )
    return F.array_join(kept_parts.cast("array<string>"), "").cast("binary")


def _complement_runs(runs: Column, size: Column, length: int) -> Column:
    """Return the runs of windows not covered by `runs` (sorted, or null) in a text of `size` bytes."""
    complement = gaps(F.coalesce(runs, F.array()), size - length + 1)
    return F.filter(complement, lambda run: run["start"] < run["end"])


def _find_unique_windows(
    scratch: Scratch, texts: DataFrame, length: int, reach: int, shard_bytes: int
) -> DataFrame:
    """Return the runs (row key, `start`, `end`) of windows that occur only once across `texts`.

    Anchors are `reach` bytes shorter than windows. When `reach` is 0, a shard is a single string.
    """
    size = F.octet_length("bytes")
    texts = texts.where(size >= length)
    sizes = scratch.store(
        texts.select(*_POSITION_KEY, size.alias("size")), total=F.sum("size")
    )
    shared_anchor_runs = find_duplicate_key_entries(
        texts,
        partial(_anchor_segments, length, reach),
        ["key", *_POSITION_KEY, "start", "end"],
        expected=2 * (sizes.metrics["total"] or 0) / (reach + 2),
    )
    candidates = scratch.store(
        shared_anchor_runs.groupBy(*_POSITION_KEY).agg(
            F.collect_set(F.struct("start", "end", "key")).alias("runs")
        )
    ).frame
    unique_anchor_runs = sizes.frame.join(candidates, _POSITION_KEY, "left").select(
        *_POSITION_KEY,
        F.inline(_complement_runs(merge_spans(F.col("runs")), F.col("size"), length)),
    )
    offset = F.col("offset")
    unique_runs = unique_anchor_runs.select(
        *ROW_KEY, offset + F.col("start"), offset + F.col("end")
    )

    segments = scratch.store(
        _deduplicate_segments(texts.join(candidates, _POSITION_KEY), length)
    ).frame
    if reach:
        shard_sizes = segments.groupBy("key").agg(F.sum("size").alias("size"))
        hot_keys = checkpoint(
            shard_sizes.where(F.col("size") > shard_bytes).select("key")
        )
        if hot_keys.size:
            up_to_two_copies = F.explode(
                F.sequence(F.lit(1), F.least("copies", F.lit(2)))
            )
            hot_segments = lookup_join(segments, hot_keys, ["key"], "semi").select(
                *_POSITION_KEY, "bytes", up_to_two_copies
            )
            resharded_runs = _find_unique_windows(
                scratch, hot_segments.drop("col"), length, reach // 4, shard_bytes
            )
            unique_runs = unique_runs.union(resharded_runs)
            segments = lookup_join(segments, hot_keys, ["key"], "anti")
    return unique_runs.union(_find_unique_runs(segments, length)).toDF(
        *ROW_KEY, "start", "end"
    )


def _anchor_segments(
    length: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Entries]:
    """Split each text into runs of at most `reach + 1` windows that share an anchor.

    In periodic text an anchor recurs within its run. Splitting the run after the first occurrence
    makes the anchor count as a duplicate key, so the windows are compared with each other.
    """
    for batch in arrays.split_batches_by_size(batches, "bytes", _SLICE_BYTES):
        data, bounds = arrays.flatten_bytes(batch["bytes"])
        hashes = arrays.rolling_hashes(data, length - reach)
        anchors = arrays.rolling_min(hashes, reach + 1)
        splits = np.concatenate(
            [arrays.runs(anchors)[0], bounds[:-1], bounds[1:] - length + 1]
        )
        anchor_splits = np.append(
            np.flatnonzero(hashes[: len(anchors)] == anchors) + 1, len(anchors)
        )
        splits = np.append(
            splits,
            anchor_splits.take(
                anchor_splits.searchsorted(splits, "right"), mode="clip"
            ),
        )
        splits = arrays.distinct(splits)
        run_counts = -(-np.diff(splits) // (reach + 1))
        starts = splits[:-1].repeat(run_counts) + arrays.concat_ranges(
            0 * run_counts, run_counts
        ) * (reach + 1)
        ends = np.append(starts[1:], splits[-1])
        row_indices = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts + length <= bounds[row_indices + 1]
        starts, ends, row_indices = (
            starts[in_bounds],
            ends[in_bounds],
            row_indices[in_bounds],
        )
        yield {
            "key": anchors[starts].view(np.int64),
            **{name: batch[name].to_numpy()[row_indices] for name in _POSITION_KEY},
            "start": starts - bounds[row_indices],
            "end": ends - bounds[row_indices],
        }


def _deduplicate_segments(candidates: DataFrame, length: int) -> DataFrame:
    """Deduplicate the `bytes` of candidate runs, keeping a count of `copies` and one position."""

    def extract_segment(content: Column, run: Column) -> Column:
        size = run["end"] - run["start"] + length - 1
        return F.struct(
            run["key"].alias("key"),
            F.substring(content, run["start"] + 1, size).alias("bytes"),
            (F.col("offset") + run["start"]).alias("offset"),
        )

    segments = let(
        F.col("bytes"),
        lambda content: F.transform("runs", partial(extract_segment, content)),
    )
    exploded = candidates.select(*ROW_KEY, F.inline(segments))
    return exploded.groupBy("key", "bytes").agg(
        F.count("*").alias("copies"),
        F.octet_length("bytes").alias("size"),
        *(F.first(name).alias(name) for name in _POSITION_KEY),
    )


def _find_unique_runs(segments: DataFrame, length: int) -> DataFrame:
    """Return each shard's runs of unique windows, skipping shards with only duplicated segments.

    Shards of similar size are sorted together.
    """
    shard_window = Window.partitionBy("key")
    with_shard_stats = segments.withColumns(
        {
            "shard_size": F.sum("size").over(shard_window),
            "fewest": F.min("copies").over(shard_window),
        }
    )
    return (
        with_shard_stats.where(F.col("fewest") == 1)
        .sortWithinPartitions("shard_size", "key")
        .mapInArrow(
            partial(_find_unique_runs_in_partition, length),
            "row_id long, row_hash long, start long, end long",
        )
    )


def _find_unique_runs_in_partition(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.align_batches_to_groups(
        arrays.split_batches_by_size(batches, "bytes", _SORT_BATCH_BYTES), "key"
    ):
        data, bounds = arrays.flatten_bytes(batch["bytes"])
        symbols = np.insert(data.astype(np.uint16) + 1, bounds[1:], SENTINEL)
        segment_offsets = bounds + np.arange(len(bounds))
        shard_row_offsets = arrays.sizes_to_offsets(
            arrays.runs(batch["key"].to_numpy())[1]
        )
        suffixes = sort_suffixes(symbols, segment_offsets[shard_row_offsets])

        row_indices = np.full(len(symbols), -1, np.int32)
        window_counts = np.diff(bounds) - length + 1
        row_indices[arrays.concat_ranges(segment_offsets[:-1], window_counts)] = (
            np.arange(len(batch)).repeat(window_counts)
        )
        windows = suffixes[row_indices[suffixes] >= 0]
        equals_prev = _adjacent_windows_equal(
            data, windows - row_indices[windows], length
        )
        is_unique = (
            ~equals_prev[:-1]
            & ~equals_prev[1:]
            & (batch["copies"].to_numpy()[row_indices[windows]] == 1)
        )

        unique_windows = np.sort(windows[is_unique])
        run_starts, run_lengths = arrays.runs(
            unique_windows - np.arange(len(unique_windows))
        )
        run_rows = row_indices[unique_windows[run_starts]]
        starts = (
            unique_windows[run_starts]
            - segment_offsets[run_rows]
            + batch["offset"].to_numpy()[run_rows]
        )
        key_columns = {name: batch[name].take(run_rows) for name in ROW_KEY}
        yield pa.record_batch(
            {**key_columns, "start": starts, "end": starts + run_lengths}
        )


def _adjacent_windows_equal(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask that is true at i if windows `starts[i - 1]` and `starts[i]` exist and are equal."""
    windows = sliding_window_view(data, length)
    equals_prev = np.zeros(len(starts) + 1, bool)
    for block_start in range(0, len(starts), _COMPARE_BATCH_SIZE):
        block = windows[starts[block_start : block_start + _COMPARE_BATCH_SIZE + 1]]
        equals_prev[block_start + 1 : block_start + len(block)] = (
            block[1:] == block[:-1]
        ).all(axis=1)
    return equals_prev
