"""Word shingles for each document, along with their document frequencies.

Documents are hash-partitioned into blocks of a fixed target size. Each block pre-aggregates its
shingle counts, shuffles them to hash buckets as packed rows, and receives global counts for the
shingles that occur more than once. This avoids skew: no matter how frequent a shingle is, its
bucket receives at most one entry per block.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from vigilake.llm import arrays
from vigilake.llm.corpus import ROW_KEY, get_shuffle_partitions
from vigilake.llm.packed import pack_by

_BLOCK_BYTES = 6 << 20
_SLICE_BYTES = 1 << 16
_COUNTS_SCHEMA = "bucket long, marks binary, counts binary, asker long"


def with_frequencies(
    texts_df: DataFrame,
    shingle_size: int,
    compute_columns: Callable[[np.ndarray, np.ndarray], tuple],
    computed_schema: pa.Schema,
) -> DataFrame:
    """Replace `text` in keyed rows with the output of `compute_columns(shingles, frequencies)`.

    Shingles are counted by bucket and 32-bit fingerprint. About one in 4,000 collides with another,
    so a frequency may be overestimated, but is never underestimated and is consistent across rows.
    """
    (total_bytes,) = texts_df.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + 64))
    ).first()
    num_blocks = max(
        total_bytes // _BLOCK_BYTES, get_shuffle_partitions(texts_df.sparkSession)
    )
    blocked_df = texts_df.withColumn(
        "block", F.pmod(F.xxhash64(*ROW_KEY), F.lit(num_blocks))
    )
    by_block = blocked_df.groupBy("block")
    partial_counts_df = by_block.applyInArrow(
        lambda block: _count_block_shingles(block, shingle_size, num_blocks),
        _COUNTS_SCHEMA,
    )
    global_counts_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, _COUNTS_SCHEMA
    )
    schema = StructType(
        [*texts_df.drop("text").schema, *from_arrow_schema(computed_schema)]
    )

    def process_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(block, shingle_size)
        frequencies = _lookup_frequencies(
            _shingle_keys(shingles, num_blocks), global_counts
        )
        rows = [
            compute_columns(shingles[a:b], frequencies[a:b])
            for a, b in pairwise(offsets)
        ]
        result = block.drop_columns(["text", "block"])
        for field, values in zip(computed_schema, zip(*rows)):
            result = result.append_column(field, pa.array(values, field.type))
        return result

    return by_block.cogroup(global_counts_df.groupBy("asker")).applyInArrow(
        process_block, schema
    )


def shingle_sets(table: pa.Table, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each `text` as a flat array with offsets."""
    hash_sets = []
    for batch in arrays.split_batches_by_size(table.to_batches(), "text", _SLICE_BYTES):
        words, offsets = word_hashes(pc.ascii_lower(batch["text"]))
        # Zero-pad each text so that one shorter than `shingle_size` still yields a single shingle.
        padded = np.insert(words, offsets[1:].repeat(shingle_size - 1), 0)
        shingles = arrays.rolling_hashes(padded, shingle_size)
        starts, sizes = offsets[:-1] + np.arange(len(batch)) * (
            shingle_size - 1
        ), np.diff(offsets)
        ends = starts + np.maximum(sizes - shingle_size + 1, sizes > 0)
        hash_sets += [
            arrays.distinct(shingles[start:end]) for start, end in zip(starts, ends)
        ]
    return np.concatenate(hash_sets), arrays.sizes_to_offsets(
        [len(hashes) for hashes in hash_sets]
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes (sums over each word's bytes and their positions) and per-text offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    (starts,) = (in_word & ~prev_in_word[:-1]).nonzero()
    word_bytes = data[in_word]
    (word_offsets,) = (~prev_in_word[:-1][in_word]).nonzero()
    positions = arrays.concat_ranges(
        np.ones_like(word_offsets), np.diff(word_offsets, append=len(word_bytes))
    )
    hashes = np.add.reduceat(arrays.mix64(positions << 8 | word_bytes), word_offsets)
    return hashes, np.searchsorted(starts, offsets)


def _shingle_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return a key per shingle: its bucket in the upper 32 bits, its fingerprint in the lower."""
    return ((shingles >> 32) * num_buckets) >> 32 << 32 | shingles & 0xFFFFFFFF


def _count_block_shingles(
    block: pa.Table, shingle_size: int, num_buckets: int
) -> pa.Table:
    keys = np.sort(_shingle_keys(shingle_sets(block, shingle_size)[0], num_buckets))
    run_starts, counts = arrays.runs(keys)
    columns = {
        "marks": keys[run_starts].astype(np.uint32),
        "counts": counts.astype(np.float32),
    }
    partial_counts = pa.table(pack_by("bucket", keys[run_starts] >> 32, columns))
    return partial_counts.append_column(
        "asker", pa.repeat(block["block"][0], len(partial_counts))
    )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return each block's fingerprints that occur more than once globally, with their totals."""
    fingerprints, offsets = arrays.unpack(bucket["marks"], np.uint32)
    codes = pc.dictionary_encode(fingerprints).indices.to_numpy()
    totals = np.bincount(codes, arrays.unpack(bucket["counts"], np.float32)[0])[codes]
    (repeated_idx,) = (totals > 1).nonzero()
    offsets = np.searchsorted(repeated_idx, offsets)
    columns = {
        "marks": fingerprints[repeated_idx],
        "counts": totals[repeated_idx].astype(np.float32),
    }
    packed = {name: arrays.pack(values, offsets) for name, values in columns.items()}
    return pa.table(
        {"bucket": bucket["bucket"], **packed, "asker": bucket["asker"]}
    ).filter(np.diff(offsets) > 0)


def _lookup_frequencies(keys: np.ndarray, global_counts: pa.Table) -> np.ndarray:
    fingerprints, offsets = arrays.unpack(global_counts["marks"], np.uint32)
    buckets = (
        global_counts["bucket"].to_numpy().astype(np.uint64).repeat(np.diff(offsets))
    )
    indices = (
        pc.index_in(keys, pa.array(buckets << 32 | fingerprints))
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(
        arrays.unpack(global_counts["counts"], np.float32)[0], np.float32(1)
    )[indices]
