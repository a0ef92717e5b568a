"""Measure zstandard compressed sizes, excluding frame overhead."""

from collections.abc import Callable

import zstandard

COMPRESSION_LEVEL = 3

# Magic number, frame descriptor, window size and block header.
_FRAME_BYTES = 9


def make_compressed_size_fn(dictionary: bytes = b"") -> Callable[[bytes], int]:
    """Return a function that computes the compressed size of its input, capped at the uncompressed size."""
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return lambda data: min(len(compress(data)) - _FRAME_BYTES, len(data))


def chunks(data: bytes, size: int) -> list[bytes]:
    """Split ``data`` into ``size``-byte chunks. The last may overlap the previous one; shorter data is one chunk."""
    return (
        [data[start : start + size] for start in range(0, len(data) - size, size)]
        + [data[-size:]]
        if data
        else []
    )
