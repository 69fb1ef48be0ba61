"""Shuffle and aggregate large numbers of narrow integer rows, stored as a matrix of shape (columns, rows).

One Spark row per token would cost more to shuffle than the source text, so each task bundles all of its rows
for one ``route`` (the shuffle key) into a single Spark row. Values use a variable-length encoding: one byte
in ``heads`` holds the five low bits and a size code, and the remaining bits take that many bytes of ``tails``.

All rows are encoded in one pass and the bundles are sliced from the result, so the number of routes adds no
work. In the worst case a bundle holds one row and costs the same as a plain Spark row.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfsmith.llm.arrays import (
    combine,
    from_binary,
    lengths_to_offsets,
    row_sums,
    run_starts,
    slice_by_size,
    stable_argsort,
    to_binary,
)

BUNDLE_SCHEMA = "route long, heads binary, tails binary"
Bundles = pa.RecordBatch | pa.Table

_LOW_BITS, _LOW_MASK = 5, 0b11111
# A size code is the tail length in bytes, except that the highest code means all eight bytes.
_FULL_WIDTH_CODE = 7
_TAIL_MASKS = np.array([(1 << 8 * length) - 1 for length in range(8)] + [-1])
# A byte mask has one bit per byte of a value. Map nonzero bytes to a size code, and a size code to stored bytes.
_BYTE_MASK_TO_SIZE_CODE = np.array(
    [min(mask.bit_length(), _FULL_WIDTH_CODE) for mask in range(256)], np.uint8
)
_SIZE_CODE_TO_BYTE_MASK = np.array(
    [(1 << size) - 1 for size in (*range(_FULL_WIDTH_CODE), 8)], np.uint8
)
# Rows are encoded in blocks that fit in the CPU cache, and yielded in chunks that fit in task memory.
_BLOCK_ROWS, _PORTION_ROWS = 4096, 500_000


def encode_bundles(routes: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
    """Encode one bundle per distinct route, preserving row order within each bundle."""
    order = stable_argsort(routes)
    return encode_bundles_from_entries(routes.take(order), (columns, [order]))


def encode_bundles_from_entries(
    routes: np.ndarray, *tables: tuple[np.ndarray, list[np.ndarray]]
) -> pa.RecordBatch:
    """Like ``encode_bundles``, for rows already sorted by route and assembled from small lookup tables.

    Each table is a pair of its columns and a list of index arrays, each of which selects one entry per row.
    An entry is encoded only once, however many rows reference it.
    """
    heads, tails, tail_indices, entry_offset = [], [], [], 0
    for columns, index_arrays in tables:
        blocks = np.split(
            columns, range(_BLOCK_ROWS, columns.shape[1], _BLOCK_ROWS), axis=1
        )
        head, tail, sizes = map(np.concatenate, zip(*map(_pack_rows, blocks)))
        heads += [
            column
            for idx in index_arrays
            for column in head.reshape(-1, len(columns)).take(idx, axis=0).T
        ]
        tail_indices += [idx + entry_offset for idx in index_arrays]
        tails.append(to_binary(tail, sizes))
        entry_offset += len(sizes)
    row_tails = pa.concat_arrays(tails).take(
        np.stack(tail_indices, axis=1, dtype=np.int32).ravel()
    )
    starts = run_starts(routes)
    bounds, (_, offsets, data) = np.append(starts, len(routes)), row_tails.buffers()
    bundle_offsets = pa.py_buffer(
        np.frombuffer(offsets, np.int32).take(bounds * len(tail_indices))
    )
    return pa.record_batch(
        {
            "route": pa.array(routes.take(starts), pa.int64()),
            "heads": to_binary(
                np.stack(heads, axis=1).ravel(), np.diff(bounds) * len(heads)
            ),
            "tails": pa.Array.from_buffers(
                pa.binary(), len(starts), [None, bundle_offsets, data]
            ),
        }
    )


def decode_bundles(
    bundles: Bundles, width: int, leading: int | None = None
) -> np.ndarray:
    """Decode bundles into their ``width`` columns, or only the first ``leading`` columns if given."""
    heads, tails = (_concat_binary_column(bundles, name) for name in ("heads", "tails"))
    heads = heads.reshape(-1, width)
    padded = np.append(tails, np.zeros(8, np.uint8))
    windows = np.ndarray(len(tails) + 1, "<i8", padded, strides=1)
    columns = np.empty((leading or width, len(heads)), np.int64)
    bytes_read = 0
    for start in range(0, len(heads), _BLOCK_ROWS):
        block = heads[start : start + _BLOCK_ROWS].T.copy()
        lengths = _tail_bytes(block >> _LOW_BITS)
        offsets = lengths_to_offsets(lengths.sum(axis=0, dtype=np.uint16))
        positions = offsets[:-1]
        aligned = windows[bytes_read : bytes_read + offsets[-1] + 1].copy()
        bytes_read += offsets[-1]
        for values, head, length in zip(
            columns[:, start : start + _BLOCK_ROWS], block, lengths
        ):
            np.bitwise_and(
                aligned.take(positions), _TAIL_MASKS.take(length), out=values
            )
            values <<= _LOW_BITS
            values |= head & _LOW_MASK
            positions += length
    return columns


def iter_decoded_chunks(batches: Iterable[Bundles], width: int) -> Iterator[np.ndarray]:
    """Decode a stream of bundles in bounded chunks, without splitting any bundle."""
    for batch in batches:
        for chunk_slice in slice_by_size(
            pc.binary_length(batch["heads"]).to_numpy(), _PORTION_ROWS * width
        ):
            yield decode_bundles(batch[chunk_slice], width)


def sum_consecutive_by_key(columns: np.ndarray, keys: int) -> np.ndarray:
    """Group consecutive rows by the first ``keys`` columns and sum the remaining columns."""
    starts = run_starts(*columns[:keys])
    lengths = np.diff(starts, append=columns.shape[1])
    sums = (row_sums(column, lengths) for column in columns[keys:])
    return np.stack([*columns[:keys].take(starts, axis=1), *sums])


def sum_by_key(columns: np.ndarray, keys: int) -> np.ndarray:
    """Group all rows by the first ``keys`` columns and sum the remaining columns."""
    return sum_consecutive_by_key(
        columns.take(np.argsort(reduce(combine, columns[:keys])), axis=1), keys
    )


def sum_bundles_by_key(batches: Iterable[Bundles], width: int, keys: int) -> np.ndarray:
    """Apply ``sum_by_key`` to a stream of bundles. Memory use scales with the number of distinct keys."""
    total = np.empty((width, 0), np.int64)
    for columns in iter_decoded_chunks(batches, width):
        total = sum_by_key(np.hstack([total, columns]), keys)
    return total


def _pack_rows(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode rows and return their heads, their tails, and each row's total tail length in bytes."""
    values = columns.T.astype("<u8", order="C").ravel()
    high_bytes = (values >> _LOW_BITS).view(np.uint8)
    size_codes = _BYTE_MASK_TO_SIZE_CODE.take(
        np.packbits(high_bytes, bitorder="little")
    )
    byte_mask = pa.Array.from_buffers(
        pa.bool_(),
        len(high_bytes),
        [None, pa.py_buffer(_SIZE_CODE_TO_BYTE_MASK.take(size_codes))],
    )
    heads = size_codes << _LOW_BITS | values.astype(np.uint8) & _LOW_MASK
    row_bytes = np.einsum(
        "ij->i", _tail_bytes(size_codes).reshape(-1, len(columns)).astype(np.int32)
    )
    return heads, pa.array(high_bytes).filter(byte_mask).to_numpy(), row_bytes


def _tail_bytes(size_codes: np.ndarray) -> np.ndarray:
    return size_codes + (size_codes == _FULL_WIDTH_CODE).view(np.uint8)


def _concat_binary_column(bundles: Bundles, name: str) -> np.ndarray:
    chunks = pa.table(bundles)[name].chunks
    return np.concatenate(
        [np.empty(0, np.uint8), *(from_binary(chunk)[0] for chunk in chunks)]
    )
