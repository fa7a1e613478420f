"""Pack many small entries into a few rows to reduce shuffle overhead.

Most fingerprints in a corpus occur once, and a Spark row for each would cost several times its
payload. Instead, a task emits one row per hash bucket, with the bucket's entries as binary columns.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilake.llm import arrays
from vigilake.llm.corpus import get_shuffle_partitions

_ENTRIES_IN_MEMORY = 1 << 19
_ENTRIES_PER_BUCKET = 1 << 17
_HOT_KEY_THRESHOLD = 8

Entries = Mapping[str, np.ndarray]


def find_duplicate_key_entries(
    df: DataFrame,
    extract: Callable[[Iterator[pa.RecordBatch]], Iterator[Entries]],
    columns: Sequence[str],
    expected: float,
) -> DataFrame:
    """Apply `extract` to `df` and return the entries whose `key` occurs more than once.

    Entries consist of the 64-bit integer `columns`, including the hash `key`. The `expected` entry
    count determines the number of buckets, so that each bucket fits in a task's memory.
    """
    buckets = max(
        int(expected / _ENTRIES_PER_BUCKET), get_shuffle_partitions(df.sparkSession)
    )
    packed_schema = ", ".join(
        ["bucket long", *(f"{name} binary" for name in [*columns, "real"])]
    )
    return (
        df.mapInArrow(partial(_extract_and_pack, extract, buckets), packed_schema)
        .groupBy("bucket")
        .applyInArrow(
            _keep_duplicate_keys, ", ".join(f"{name} long" for name in columns)
        )
    )


def pack_by(
    group_col: str, groups: np.ndarray, entries: Entries
) -> dict[str, pa.Array]:
    """Pack `entries` into binary columns with one row per group and the group id in `group_col`."""
    order = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    starts, sizes = arrays.runs(groups[order])
    offsets = arrays.sizes_to_offsets(sizes)
    packed = {
        column: arrays.pack(values[order], offsets)
        for column, values in entries.items()
    }
    return {group_col: pa.array(groups[order[starts]], pa.int64()), **packed}


def _extract_and_pack(
    extract: Callable, buckets: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for entries in extract(batches):
        buffer.append(entries)
        if sum(len(chunk["key"]) for chunk in buffer) >= _ENTRIES_IN_MEMORY:
            yield _pack_by_bucket(buffer, buckets)
            buffer = []
    if buffer:
        yield _pack_by_bucket(buffer, buckets)


def _pack_by_bucket(chunks: list[Entries], buckets: int) -> pa.RecordBatch:
    """Pack entries by the hash bucket of their key, salting hot keys to avoid skew.

    A key that is hot within these entries is already a known duplicate. Its entries go to a salted
    bucket and its original bucket gets one placeholder, so a hot key is not shuffled to one task.
    """
    entries = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
    keys = entries["key"]
    order = np.argsort(keys)
    starts, sizes = arrays.runs(keys[order])
    starts = starts[sizes >= _HOT_KEY_THRESHOLD]
    sizes = sizes[sizes >= _HOT_KEY_THRESHOLD]
    hot_idx = order[arrays.concat_ranges(starts, sizes)]
    placeholder_idx = order[starts]
    entries = {
        name: np.append(values, values[placeholder_idx])
        for name, values in entries.items()
    }
    salt = sum(
        int(arrays.mix64(values[:_HOT_KEY_THRESHOLD]).sum())
        for values in entries.values()
    )
    bucket_ids = entries["key"] % buckets
    bucket_ids[hot_idx] = (bucket_ids[hot_idx] + salt % buckets) % buckets
    entries["real"] = np.arange(len(bucket_ids)) < len(keys)
    return pa.record_batch(pack_by("bucket", bucket_ids, entries))


def _keep_duplicate_keys(bucket: pa.Table) -> pa.Table:
    columns = bucket.drop_columns(["bucket", "real"]).column_names
    entries = {name: arrays.unpack(bucket[name], np.int64)[0] for name in columns}
    order = np.argsort(entries["key"])
    _, sizes = arrays.runs(entries["key"][order])
    duplicate_idx = order[(sizes > 1).repeat(sizes)]
    duplicate_idx = duplicate_idx[arrays.unpack(bucket["real"], bool)[0][duplicate_idx]]
    return pa.table({name: values[duplicate_idx] for name, values in entries.items()})
