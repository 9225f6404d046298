"""Pack small integers into one binary value, so Spark shuffles a row per block, not per token."""

from collections.abc import Iterable

import numpy as np
import zstandard


def pack_columns(columns: Iterable[np.ndarray]) -> bytes:
    """Compress integer columns, grouping bytes by significance for a better compression ratio."""
    columns = [np.ascontiguousarray(column, "<i8").view("<u8") for column in columns]
    shapes = [
        (len(col), (int(col.max(initial=0)).bit_length() + 7) // 8) for col in columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [
        compressor.compress(np.append(len(columns), shapes).astype("<i8").tobytes())
    ]
    for column, (_, width) in zip(columns, shapes):
        for byte_idx in range(width):
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            chunks.append(
                compressor.compress(column.view(np.uint8)[byte_idx::8].copy())
            )
    return b"".join([*chunks, compressor.flush()])


def unpack_columns(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of ``pack_columns`` into 64-bit integer columns."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    num_columns = int.from_bytes(data[:8], "little")
    offset, columns = 8 + 16 * num_columns, []
    for length, width in np.frombuffer(data, "<i8", 2 * num_columns, 8).reshape(-1, 2):
        columns.append(np.zeros(length, "<i8"))
        for byte_idx in range(width):
            columns[-1].view(np.uint8)[byte_idx::8] = np.frombuffer(
                data, np.uint8, length, offset
            )
            offset += length
    return columns
