"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Multipliers from the SplitMix64 finalizer.
_MIX64_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` of `column` data."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that consecutive rows with the same `column` value stay in one batch."""
    pending = None
    for batch in batches:
        if pending is not None:
            n_same_key = np.count_nonzero(
                batch[column].to_numpy() == pending[column][-1].as_py()
            )
            pending = pa.concat_batches([pending, batch[:n_same_key]])
            batch = batch[n_same_key:]
            if not len(batch):
                continue
            yield pending
        pending = batch
    if pending is not None:
        yield pending


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets; text i is `bytes[offsets[i]:offsets[i + 1]]`."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets, laid out as in `flatten_bytes`. Requires valid UTF-8."""
    utf32 = str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, np.uint32), sizes_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    indices = (starts + sizes - sizes.cumsum()).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.empty(len(values) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    (offsets,) = is_boundary.nonzero()
    return offsets[:-1], offsets[1:] - offsets[:-1]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Sorting is faster than `np.unique`, which hashes integers."""
    sorted_values = np.sort(values)
    return sorted_values[runs(sorted_values)[0]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX64_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` symbols to 64 bits, in about log2(width) passes."""
    hashes = symbols.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * (xxhash.xxh64_intdigest(b"", current_width) | 3)
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return mix64(hashes)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values, in about log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element i is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like `to_list_array`, but encode each list as a binary value that Spark treats as opaque."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by `pack` into values and offsets."""
    data, byte_offsets = flatten_bytes(packed.combine_chunks())
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize
