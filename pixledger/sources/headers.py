"""Parse image file headers inside a task, using the same rules that ``image_header`` applies to a column."""

import re
import struct

from pixledger.functions.images import (
    STANDALONE_MARKERS,
    TERMINAL_MARKERS,
    FRAME_MARKERS,
    MAX_DIMENSION,
    SIGNATURES,
)
from pixledger.sources.files import FileTree

Header = tuple[str | None, int | None, int | None]

_FIRST_READ_BYTES = 64 * 1024
_MARKER = re.compile(rb"\xff++[^\xff]")


def _jpeg_size(data: bytes) -> tuple[int, int]:
    """Return a JPEG's width and height, skipping whole segments to avoid an embedded thumbnail's frame header."""
    offset = 2
    while marker_match := _MARKER.match(data, offset):
        offset = marker_match.end()
        marker = data[offset - 1]
        if marker in FRAME_MARKERS:
            height, width = struct.unpack_from(">HH", data, offset + 3)
            return width, height
        if marker in TERMINAL_MARKERS:
            break
        if marker not in STANDALONE_MARKERS:
            offset += struct.unpack_from(">H", data, offset)[0]
    return 0, 0


def _png_size(data: bytes) -> tuple[int, int]:
    return struct.unpack_from(">ii", data, 16)


def _gif_size(data: bytes) -> tuple[int, int]:
    return struct.unpack_from("<HH", data, 6)


def _bmp_size(data: bytes) -> tuple[int, int]:
    width, height = struct.unpack_from("<ii", data, 18)
    return width, abs(height)


_SIZE_READERS = {
    "jpeg": _jpeg_size,
    "png": _png_size,
    "gif": _gif_size,
    "bmp": _bmp_size,
}


def read_header(data: bytes) -> Header:
    """Return format, width and height. The dimensions are None unless both are present and in the valid range."""
    image_format = next(
        (
            name
            for name, signatures in SIGNATURES.items()
            if data.startswith(signatures)
        ),
        None,
    )
    if image_format is None:
        return None, None, None
    try:
        width, height = _SIZE_READERS[image_format](data)
    except struct.error:
        return image_format, None, None
    has_valid_size = 0 < width <= MAX_DIMENSION and 0 < height <= MAX_DIMENSION
    return (
        (image_format, width, height) if has_valid_size else (image_format, None, None)
    )


def file_header(tree: FileTree, key: str) -> Header | None:
    """Read an image header with one ranged read, fetching the whole file in the rare case that is not enough."""
    data = tree.read(key, _FIRST_READ_BYTES)
    if data is None:
        return None
    header = image_format, width, _ = read_header(data)
    if image_format and width is None and len(data) == _FIRST_READ_BYTES:
        return read_header(tree.read(key) or data)
    return header
