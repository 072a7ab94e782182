"""Serialize integer columns to a compact byte string."""

import struct

import numpy as np
import zstandard

# Per-column header: the number of values and the byte width of the largest one.
_COLUMN_HEADER = struct.Struct("<IB")


def pack(*columns: np.ndarray) -> bytes:
    """Compress the columns one byte plane at a time, so that small values take little space."""
    header, planes = bytes([len(columns)]), []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8").view("<u8")
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += _COLUMN_HEADER.pack(len(values), width)
        planes += [values.view(np.uint8)[byte::8].tobytes() for byte in range(width)]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(map(len, planes))
    )
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    compressed = [
        compressor.compress(plane) + compressor.flush(flush_mode) for plane in planes
    ]
    return b"".join([header, *compressed, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack` into 64-bit integer columns."""
    header_end = 1 + packed[0] * _COLUMN_HEADER.size
    planes = zstandard.ZstdDecompressor().decompress(packed[header_end:])
    columns, offset = [], 0
    for length, width in _COLUMN_HEADER.iter_unpack(packed[1:header_end]):
        values = np.zeros(length, "<i8")
        for byte in range(width):
            values.view(np.uint8)[byte::8] = np.frombuffer(
                planes, np.uint8, length, offset
            )
            offset += length
        columns.append(values)
    return columns
