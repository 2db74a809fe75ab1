"""NumPy and Arrow helpers shared by the tasks of several operators."""

from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_SLICE_BYTES = 2 << 20


def with_memory_release(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Wrap a task to release unused memory on completion. Reused workers would otherwise retain their peak memory."""

    @wraps(task)
    def wrapper(*args) -> Iterator:
        yield from task(*args)
        release_memory()

    return wrapper


def release_memory() -> None:
    """Return unused memory from this process's Arrow memory pools to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of uint64 hashes, comparing the high 32 bits."""
    keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return (keys & _LOW_32_BITS_MASK).view(np.int64)


def slice_by_bytes(
    batch: pa.RecordBatch, column: str, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` in a non-null column. Only a slice's last row may exceed the target."""
    start_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(start_offsets // target_bytes)), len(batch)]
    ):
        yield batch[start:end]


def split_words(
    data: np.ndarray, text_offsets: np.ndarray, boundary_table: np.ndarray
) -> pa.ListArray:
    """Split each text in ``data`` into words, between bytes ``a`` and ``b`` where ``boundary_table[a, b]`` is set."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
    )


def concat_bytes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts into one byte array and return it with their offsets."""
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        [len(text) for text in texts]
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array from ``data``, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values``, split at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_lists(lists: pa.ListArray) -> list[list]:
    """Convert a numeric list array to Python lists, many times faster than ``to_pylist``."""
    values = lists.flatten().to_numpy().tolist()
    return [
        values[start:end]
        for start, end in pairwise(
            lengths_to_offsets(lists.value_lengths().to_numpy()).tolist()
        )
    ]


def expand_lexicon_entries(
    lexicon: pa.ListArray, indices: pa.Array | np.ndarray, offsets: pa.Array
) -> pa.ListArray:
    """Look up ``indices`` in ``lexicon`` and concatenate the lists within each group delimited by ``offsets``."""
    entries = lexicon.take(indices)
    return to_list_array(entries.values, entries.offsets.to_numpy()[offsets.to_numpy()])
