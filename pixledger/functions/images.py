"""Read an image's format, width and height from its header. Pixels are never decoded.

The reader is a native expression, because handing whole photographs to Python costs several times their scan.
The helpers below build its SQL text, in which ``bytes`` stands for the body and offsets count from zero.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bytes with which the files of each format begin.
SIGNATURES = {
    "jpeg": (b"\xff\xd8\xff",),
    "png": (b"\x89PNG\r\n\x1a\n",),
    "gif": (b"GIF87a", b"GIF89a"),
    "bmp": (b"BM",),
}

# JPEG marker codes: frame headers, markers that carry no length, and those after which no header follows.
FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
STANDALONE_MARKERS = frozenset(range(0xD0, 0xD9)) | {0x01}
TERMINAL_MARKERS = frozenset({0xD9, 0xDA})

MAX_DIMENSION = 2**31 - 1


def _read_uint_sql(*offsets: int | str) -> str:
    """The unsigned number in the bytes at these offsets, most significant first; null if the body ends before."""
    digits = ", ".join(f"substring(bytes, {offset} + 1, 1)" for offset in offsets)
    present = f"length(bytes) > greatest({offsets[0]}, {offsets[-1]})"
    return f"if({present}, CAST(conv(hex(concat({digits})), 16, 10) AS BIGINT), NULL)"


def _dimensions_struct_sql(image_format: str, width: str, height: str) -> str:
    return (
        f"named_struct('format', {image_format}, 'width', {width}, 'height', {height})"
    )


def _jpeg_dimensions_sql() -> str:
    """Hop from segment to segment, so that the frame header of an embedded thumbnail is never seen.

    The walk's state ``at`` is the offset of the next marker. It ends as minus the offset of the frame header, or as
    zero if there is none. SQL has no early exit, so hops are made in ever longer laps, which a finished walk skips.
    The last lap has a hop for every byte and so reaches any header.
    """
    marker = "substring(bytes, at + 1, 2)"

    def is_one_of(codes: Iterable[int]) -> str:
        literals = ", ".join(f"X'FF{code:02X}'" for code in sorted(codes))
        return f"{marker} IN ({literals})"

    hop = f"""CASE WHEN at <= 0 THEN at
                   WHEN {is_one_of(FRAME_MARKERS)} THEN -at
                   WHEN {marker} < X'FF00' OR {is_one_of(TERMINAL_MARKERS)} THEN 0
                   WHEN {marker} = X'FFFF' THEN at + 1
                   WHEN {is_one_of(STANDALONE_MARKERS)} THEN at + 2
                   ELSE coalesce(at + 2 + {_read_uint_sql("at + 2", "at + 3")}, 0) END"""
    lap = f"if(start <= 0, start, aggregate(sequence(1, hops), start, (at, hop) -> {hop}))"
    width = f"if(found < 0, {_read_uint_sql('7 - found', '8 - found')}, NULL)"
    sides = _dimensions_struct_sql(
        "'jpeg'", width, _read_uint_sql("5 - found", "6 - found")
    )
    return f"aggregate(array(6, 24, 1000, length(bytes)), 2L, (start, hops) -> {lap}, found -> {sides})"


def image_header(body_column: str) -> Column:
    """The ``format``, ``width`` and ``height`` in a binary column, as a struct; null for a null body.

    The sides are null unless both are present and positive.
    """
    bmp_height = _read_uint_sql(25, 24, 23, 22)
    stored = {
        "jpeg": _jpeg_dimensions_sql(),
        "png": _dimensions_struct_sql(
            "'png'", _read_uint_sql(16, 17, 18, 19), _read_uint_sql(20, 21, 22, 23)
        ),
        "gif": _dimensions_struct_sql(
            "'gif'", _read_uint_sql(7, 6), _read_uint_sql(9, 8)
        ),
        "bmp": _dimensions_struct_sql(
            "'bmp'",
            _read_uint_sql(21, 20, 19, 18),
            f"least({bmp_height}, {2**32} - {bmp_height})",
        ),
    }
    branches = " ".join(
        f"WHEN substring(bytes, 1, {len(signature)}) = X'{signature.hex()}' THEN {stored[name]}"
        for name, signatures in SIGNATURES.items()
        for signature in signatures
    )
    read = f"CASE {branches} WHEN bytes IS NOT NULL THEN {_dimensions_struct_sql('NULL', 'NULL', 'NULL')} END"
    # A negative side reads as an unsigned number above the largest.
    readable = f"raw.width > 0 AND raw.height > 0 AND greatest(raw.width, raw.height) <= {MAX_DIMENSION}"
    checked = _dimensions_struct_sql(
        "raw.format",
        f"if({readable}, int(raw.width), NULL)",
        f"if({readable}, int(raw.height), NULL)",
    )
    # Each mention of a binary column copies it out of its row, so the body is bound to a lambda's variable once.
    headers = f"transform(array(`{body_column}`), bytes -> {read})"
    return F.expr(f"transform({headers}, raw -> if(raw IS NULL, NULL, {checked}))[0]")


def format_dimensions(width: Column, height: Column) -> Column:
    """``<width> * <height>``; null if either is."""
    return F.concat(width.cast("string"), F.lit(" * "), height.cast("string"))


def parse_dimensions(text: Column) -> tuple[Column, Column]:
    """The width and height in text made by ``format_dimensions``; both null for any other text."""
    well_formed = text.rlike(r"^[0-9]{1,9} \* [0-9]{1,9}\z")
    width, height = (
        F.when(well_formed, F.substring_index(text, " ", side).cast("int"))
        for side in (1, -1)
    )
    return width, height
