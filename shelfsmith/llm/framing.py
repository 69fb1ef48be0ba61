"""TFRecord framing: length-delimited records with masked CRC-32C checksums.

A frame is the payload's length (8 bytes), the checksum of those bytes (4), the payload, and its checksum (4).
Numbers are little-endian. Checksums are masked so they stay reliable for data that itself contains checksums.
"""

from collections.abc import Sequence

import numpy as np

from shelfsmith.llm.arrays import lengths_to_offsets, concat_ranges

# The reflected Castagnoli polynomial, and the constant that masking adds after the rotation.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)
_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_ROW_BYTES = 64


class CorruptRecord(ValueError):
    """Raised when a frame's length or checksums do not match its content."""


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a frame."""
    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                _masked_checksums(lengths),
                payloads,
                _masked_checksums(payloads),
            ),
        )
    )


def decode_frames(frames: Sequence[bytes]) -> list[bytes]:
    """Return the payload of each frame, after validating its length and both checksums."""
    payloads = [
        frame[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES] for frame in frames
    ]
    if encode_frames(payloads) != list(frames):
        raise CorruptRecord("a record is damaged or cut short")
    return payloads


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksums of a batch of messages.

    A CRC is linear and, with an initial value of zero, unaffected by leading zeros. The messages are therefore
    left-padded to whole rows of a matrix, and the CRCs of all rows are computed column by column. Each row's
    CRC is then shifted past the remaining rows of its message, in steps of powers of two.
    """
    sizes = np.fromiter(map(len, messages), np.int64, len(messages)) + len(_START)
    row_counts = -(-sizes // _ROW_BYTES)
    prefixes = [
        _START.rjust(len(_START) + padding, b"\0")
        for padding in (-sizes % _ROW_BYTES).tolist()
    ]
    padded = b"".join(part for parts in zip(prefixes, messages) for part in parts)
    crcs = _apply_crc_tables(
        _COLUMN_TABLES, np.frombuffer(padded, np.uint8).reshape(-1, _ROW_BYTES)
    )

    shifts = -concat_ranges(1 - row_counts, row_counts)
    shift_tables = _COLUMN_TABLES[:4]
    while shifts.any():
        is_odd = shifts % 2 == 1
        crcs[is_odd] = _apply_crc_tables(
            shift_tables, _checksums_to_bytes(crcs[is_odd])
        )
        shifts = shifts // 2
        shift_tables = _apply_crc_tables(
            shift_tables, _checksums_to_bytes(shift_tables)
        ).reshape(shift_tables.shape)
    return ~np.bitwise_xor.reduceat(crcs, lengths_to_offsets(row_counts)[:-1])


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    crcs = crc32c(messages)
    return [
        row.tobytes()
        for row in _checksums_to_bytes((crcs >> 15 | crcs << 17) + _MASK_DELTA)
    ]


def _apply_crc_tables(tables: np.ndarray, rows: np.ndarray) -> np.ndarray:
    crcs = np.zeros(len(rows), np.uint32)
    for table, column in zip(tables, rows.T):
        crcs ^= table.take(column)
    return crcs


def _checksums_to_bytes(crcs: np.ndarray) -> np.ndarray:
    return crcs.astype("<u4").view(np.uint8).reshape(-1, 4)


def _build_crc_tables() -> np.ndarray:
    """Build one lookup table per column, mapping each byte value to its contribution to the row's CRC."""
    tables, crcs = [], np.arange(256, dtype=np.uint32)
    for _ in range(_ROW_BYTES):
        for _ in range(8):
            crcs = crcs >> 1 ^ _POLYNOMIAL * (crcs & 1)
        tables.append(crcs)
    return np.array(tables[::-1])


def _crc_init_prefix() -> bytes:
    """Reverse 32 CRC steps to find the four bytes that take a zero state to the all-ones initial value."""
    state = 0xFFFFFFFF
    for _ in range(32):
        state = (state ^ int(_POLYNOMIAL)) << 1 | 1 if state >> 31 else state << 1
    return state.to_bytes(_CHECKSUM_BYTES, "little")


_COLUMN_TABLES = _build_crc_tables()
_START = _crc_init_prefix()
