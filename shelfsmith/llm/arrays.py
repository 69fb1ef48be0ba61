"""Array steps for use inside tasks. Ragged rows are held as their joined values and their lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores are added as whole multiples of this unit, which makes a sum independent of its order.
SCORE_UNIT = 2.0**-32
# Odd multipliers with well-spread bits, from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of every value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(len(positions))
    return positions


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each row's whole numbers or flags; 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns differs from the position before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices whose sizes add up to at most ``limit``, or that hold one item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def count_unique_rows(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The sorted distinct rows of small non-negative columns, and last how often each occurs."""
    shape = [int(column.max(initial=0)) + 1 for column in columns]
    rows, counts = np.unique(np.ravel_multi_index(columns, shape), return_counts=True)
    return *np.unravel_index(rows, shape), counts


def index_in(values: np.ndarray | pa.Array, keys: np.ndarray | pa.Array) -> np.ndarray:
    """The position of each value among the keys, or -1."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(keys)).fill_null(-1).to_numpy()
    )


def index_in_sorted(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """``positions_in`` for ascending keys. Its cost hardly depends on how many keys there are."""
    if not len(keys):
        return np.full(len(values), -1)
    # A search is fast if it follows the one before it, so values are first sorted unless they nearly are.
    if np.count_nonzero(values[1:] < values[:-1]) > 1:
        order = np.argsort(values)
        positions = np.empty(len(values), np.int64)
        positions[order] = index_in_sorted(values.take(order), keys)
        return positions
    found = np.searchsorted(keys, values)
    return np.where(keys.take(found, mode="clip") == values, found, -1)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The positions of non-negative keys in ascending order. Equal keys keep theirs."""
    shift = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + shift > 63:
        return np.argsort(keys, kind="stable")
    # Sorting keys that carry their positions in their low bits is several times faster than any argsort.
    packed = np.left_shift(keys, shift, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << shift) - 1
    return packed


def factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number among the sorted distinct pairs of small non-negative values, and a row of each."""
    keys = first * (np.int64(second.max(initial=0)) + 1) + second
    order = stable_argsort(keys)
    starts = run_starts(keys.take(order))
    numbers = np.zeros(len(keys), np.int64)
    numbers[starts[1:]] = 1
    numbers[order] = np.cumsum(numbers)
    return numbers, order.take(starts)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers."""
    mixed = values.view(np.uint64) * _GOLDEN
    mixed ^= mixed >> 32
    mixed *= _SCRAMBLE
    mixed ^= mixed >> 29
    return mixed.view(np.int64)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of an ordered pair of hashes."""
    return mix64(first) ^ second


def logistic(values: np.ndarray) -> np.ndarray:
    """The probabilities that have the given log odds."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Ragged rows as an Arrow list column."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def from_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """An Arrow list column as ragged rows. A null list is empty."""
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy()


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """The bytes of ragged rows as an Arrow binary column."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow string or binary column without nulls as ragged rows of bytes."""
    lengths = pc.binary_length(strings).to_numpy()
    if not lengths.any():
        return np.empty(0, np.uint8), lengths
    plain = strings.cast(pa.binary())
    _, offsets, data = plain.buffers()
    first = np.frombuffer(offsets, np.int32, count=1, offset=4 * plain.offset)[0]
    return np.frombuffer(data, np.uint8, count=lengths.sum(), offset=first), lengths
