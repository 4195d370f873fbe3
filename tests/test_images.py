"""Tests for the image header parsers. The corrupt images are synthetic."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pixledger.sources.buckets import Bucket
from pixledger.sources.contents import with_header
from pixledger.sources.headers import read_header
from tests.support import (
    make_bmp,
    make_gif,
    make_jpeg,
    make_jpeg_segment,
    objects,
    make_png,
    rows,
)

THUMBNAIL = make_jpeg_segment(0xE1, b"Exif\0\0" + make_jpeg(8, 6))

HEADER_CASES = {
    "baseline": (make_jpeg(64, 48), ("jpeg", 64, 48)),
    "progressive": (make_jpeg(64, 48, marker=0xC2), ("jpeg", 64, 48)),
    "wider than a signed short": (make_jpeg(65535, 1), ("jpeg", 65535, 1)),
    "thumbnail": (make_jpeg(64, 48, before=THUMBNAIL), ("jpeg", 64, 48)),
    "huffman table first": (
        make_jpeg(64, 48, before=make_jpeg_segment(0xC4, bytes(range(20)))),
        ("jpeg", 64, 48),
    ),
    "fill bytes": (make_jpeg(64, 48, before=b"\xff" * 500_000), ("jpeg", 64, 48)),
    "far header": (
        make_jpeg(64, 48, before=make_jpeg_segment(0xE2, bytes(60_000)) * 5),
        ("jpeg", 64, 48),
    ),
    "scan before header": (
        make_jpeg(64, 48, before=make_jpeg_segment(0xDA, b"")),
        ("jpeg", None, None),
    ),
    "zero-length segment": (
        make_jpeg(64, 48, before=b"\xff\xe1\0\0"),
        ("jpeg", None, None),
    ),
    "no height": (make_jpeg(64, 0), ("jpeg", None, None)),
    "cut after the width": (make_jpeg(64, 48)[:20], ("jpeg", 64, 48)),
    "cut inside the width": (make_jpeg(64, 48)[:19], ("jpeg", None, None)),
    "png": (make_png(70_000, 3), ("png", 70_000, 3)),
    "negative png": (make_png(-1, 3), ("png", None, None)),
    "gif": (make_gif(40_000, 2), ("gif", 40_000, 2)),
    "top-down bmp": (make_bmp(5, -7), ("bmp", 5, 7)),
    "bmp too high for an int": (make_bmp(5, -(2**31)), ("bmp", None, None)),
    "text": (b"hello", (None, None, None)),
    "empty": (b"", (None, None, None)),
}


@pytest.mark.parametrize("case", HEADER_CASES)
def test_read_header_returns_format_and_dimensions(case):
    data, expected = HEADER_CASES[case]
    assert read_header(data) == expected


def parse_headers_with_spark(
    spark, bodies: dict[str, bytes | None]
) -> dict[str, tuple]:
    header_rows = rows(
        with_header(objects(spark, bodies).repartition(2)),
        "object_key",
        "format",
        "width",
        "height",
    )
    return {key: tuple(header) for key, *header in header_rows}


def test_with_header_adds_format_and_dimensions(spark):
    bodies, expected = (
        {case: pair[index] for case, pair in HEADER_CASES.items()} for index in (0, 1)
    )
    assert parse_headers_with_spark(spark, bodies | {"null": None}) == expected | {
        "null": (None, None, None)
    }


def test_with_header_matches_read_header_on_corrupt_images(spark):
    rng, bodies = Random(4), {}
    valid_images = [
        make_jpeg(300, 200, before=THUMBNAIL + b"\xff\xff\xd0"),
        make_png(300, 200),
        make_gif(300, 200),
        make_bmp(300, -200),
    ]
    for number in range(6000):
        data = bytearray(rng.choice(valid_images + valid_images[:1] * 3))
        for _ in range(rng.randrange(4)):
            data[rng.randrange(len(data))] = rng.choice(
                [0, 1, 0x80, 0xC0, 0xC4, 0xD8, 0xDA, 0xFF]
            )
        bodies[str(number)] = bytes(
            data[: rng.choice([None, rng.randrange(len(data))])]
        )
    assert parse_headers_with_spark(spark, bodies) == {
        key: read_header(data) for key, data in bodies.items()
    }


@given(
    st.sampled_from([b"", b"\xff\xd8\xff", b"BM", b"GIF87a", make_png(1, 1)[:8]]),
    st.binary(),
)
def test_read_header_handles_arbitrary_bytes(signature, payload):
    _, width, height = read_header(signature + payload)
    assert (width, height) == (None, None) or min(width, height) > 0


@given(st.lists(st.binary(max_size=300)), st.integers(1, 65535), st.integers(1, 65535))
def test_segment_payloads_are_not_parsed_as_frame_header(payloads, width, height):
    segments = b"".join(
        make_jpeg_segment(0xE1, payload + make_jpeg(1, 1)) for payload in payloads
    )
    assert read_header(make_jpeg(width, height, before=segments)) == (
        "jpeg",
        width,
        height,
    )


def test_imageio_file_dimensions_match_spark_image_source(spark, tmp_path):
    jvm = spark.sparkContext._jvm
    for number, image_format in enumerate(["jpeg", "png", "gif", "bmp"]):
        image = jvm.java.awt.image.BufferedImage(300 + number, 20 - number, 1)
        jvm.javax.imageio.ImageIO.write(
            image, image_format, jvm.java.io.File(f"{tmp_path}/{image_format}.jpg")
        )
    decoded_df = spark.read.format("image").load(str(tmp_path))
    expected_df = decoded_df.selectExpr(
        "regexp_extract(image.origin, '([a-z]+).jpg$')", "image.width", "image.height"
    )
    headers_df = with_header(Bucket(spark, "b", str(tmp_path)).objects())
    assert rows(headers_df, "format", "width", "height") == rows(expected_df)
    assert headers_df.count() == 4
