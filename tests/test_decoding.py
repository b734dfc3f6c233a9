"""Tests for image decoding against known pixel values and Spark's built-in image data source."""

import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import crc32

from tests.builders import make_noise_image, encode_png, build_png_file
from tests.support import decode_files, make_tree, collect_rows, read_table_rows
from trainyard.operators.decoding import with_pixels
from trainyard.tasks import create_local_dataframe


def decode_with_spark(spark, folder):
    images = {}
    for row in collect_rows(
        spark.read.format("image").load(str(folder)).select("image.*")
    ):
        if row["height"] > 0:
            pixels = np.frombuffer(row["data"], np.uint8).reshape(
                row["height"], row["width"], -1
            )
            rgb = (
                pixels.repeat(3, axis=2)
                if row["nChannels"] == 1
                else pixels[..., 2::-1]
            )
            images[row["origin"].rpartition("/")[2]] = rgb
    return images


def assert_same_as_spark(spark, folder):
    expected = decode_with_spark(spark, folder)
    files = {file.name: file.read_bytes() for file in folder.iterdir()}
    for name, image in decode_files(spark, files).items():
        is_truncated_jpeg = files[name].startswith(b"\xff\xd8") and not files[
            name
        ].endswith(b"\xff\xd9")
        np.testing.assert_array_equal(
            image, None if is_truncated_jpeg else expected.get(name), name
        )


def make_bmp(width, height, bit_depth, compression, palette, data):
    data_offset = 54 + len(palette)
    dib_fields = (
        width,
        height,
        1,
        bit_depth,
        compression,
        len(data),
        0,
        0,
        len(palette) // 4,
        0,
    )
    header = struct.pack(
        "<2sIIIIiiHHIIiiII",
        b"BM",
        data_offset + len(data),
        0,
        data_offset,
        40,
        *dib_fields,
    )
    return header + palette + data


@pytest.fixture(scope="module")
def java_images(spark):
    """Encode images in a range of formats and pixel layouts with Java ImageIO."""
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio

    def encode(fmt, layout, size, interlaced=False):
        source = image_io.ImageIO.read(
            java.io.ByteArrayInputStream(encode_png(make_noise_image(*size)))
        )
        image_cls = java.awt.image.BufferedImage
        height, width = size
        image = image_cls(width, height, getattr(image_cls, f"TYPE_{layout}"))
        bounds = (0, 0, width, height)
        image.setRGB(*bounds, source.getRGB(*bounds, None, 0, width), 0, width)
        writer = image_io.ImageIO.getImageWritersByFormatName(fmt).next()
        options = writer.getDefaultWriteParam()
        buffer = java.io.ByteArrayOutputStream()
        if interlaced:
            options.setProgressiveMode(image_io.ImageWriteParam.MODE_DEFAULT)
        stream = image_io.stream.MemoryCacheImageOutputStream(buffer)
        writer.setOutput(stream)
        writer.write(None, image_io.IIOImage(image, None, None), options)
        stream.close()
        return bytes(buffer.toByteArray())

    layouts = ("3BYTE_BGR", "BYTE_GRAY", "BYTE_INDEXED", "BYTE_BINARY")
    variants = [(fmt, layout, False) for fmt in ("png", "bmp") for layout in layouts]
    variants += [("png", layout, True) for layout in (*layouts, "4BYTE_ABGR")]
    variants += [
        ("jpeg", layout, interlaced)
        for layout in layouts[:2]
        for interlaced in (False, True)
    ]
    variants += [("tiff", "3BYTE_BGR", False)]
    return {
        f"{fmt}-{layout}-{interlaced}-{size[0]}": encode(fmt, layout, size, interlaced)
        for fmt, layout, interlaced in variants
        for size in ((1, 1), (19, 35))
    }


def test_all_png_colour_types_decode_to_rgb(spark):
    samples = make_noise_image(11, 7, 4)
    palette = make_noise_image(1, 256, seed=1)[0]
    grey = samples[..., :1].repeat(3, axis=2)
    for content, expected in [
        (encode_png(samples[..., :3]), samples[..., :3]),
        (encode_png(samples, 6), samples[..., :3]),
        (encode_png(samples[..., :1], 0), grey),
        (encode_png(samples[..., :2], 4), grey),
        (encode_png(samples[..., :1], 3, palette), palette[samples[..., 0]]),
    ]:
        np.testing.assert_array_equal(decode_files(spark, {0: content})[0], expected)


def test_decodes_uncommon_image_formats(spark, java_images):
    red, blue = [255, 0, 0], [0, 0, 255]
    files = {
        "16 bits": make_bmp(2, 1, 16, 0, b"", struct.pack("<2H", 0x7C00, 0x001F)),
        "run lengths": make_bmp(
            3,
            1,
            8,
            1,
            bytes([0, 0, 255, 0, 255, 0, 0, 0]),
            bytes([2, 0, 1, 1, 0, 0, 0, 1]),
        ),
        "deep grey": build_png_file(1, 1, 16, 0, b"\0\x80\x80"),
    }
    images = decode_files(spark, files | java_images)
    assert images["16 bits"].tolist() == [[red, blue]]
    assert images["run lengths"].tolist() == [[red, red, blue]]
    assert images["deep grey"].tolist() == [[[128] * 3]]
    np.testing.assert_array_equal(
        images["tiff-3BYTE_BGR-False-19"], make_noise_image(19, 35)
    )
    np.testing.assert_array_equal(
        images["jpeg-3BYTE_BGR-True-19"], images["jpeg-3BYTE_BGR-False-19"]
    )


def test_decodes_large_image_but_rejects_inflated_header_dimensions(spark):
    side = 12_000
    scanlines = (b"\0" + b"\xff" * side) * side
    files = [
        build_png_file(side, side, 8, 0, scanlines),
        build_png_file(90_000, 90_000, 8, 2, scanlines[:99]),
    ]
    images_df = with_pixels(
        create_local_dataframe(
            spark, [{"content": file} for file in files], "content binary"
        )
    )
    actual = images_df.select("decoded", "height", crc32("pixels")).collect()
    assert actual == [
        (True, side, zlib.crc32(b"\xff" * 3 * side**2)),
        (False, None, None),
    ]


def test_sample_images_match_spark_decoder(spark, medium_tables, tmp_path):
    rows = read_table_rows(medium_tables, "image_files")
    make_tree(tmp_path, {str(index): row["content"] for index, row in enumerate(rows)})
    assert_same_as_spark(spark, tmp_path)


def test_other_pixel_layouts_match_spark_decoder(spark, java_images, tmp_path):
    assert_same_as_spark(spark, make_tree(tmp_path, java_images))


def test_jpeg_with_restart_markers_matches_spark_decoder(spark, java_images, tmp_path):
    base_jpeg = java_images["jpeg-3BYTE_BGR-False-1"]
    size_offset = base_jpeg.index(b"\xff\xc0") + 5
    scan_offset = base_jpeg.index(b"\xff\xda")
    headers = (
        base_jpeg[:size_offset]
        + struct.pack(">HH", 16, 40)
        + base_jpeg[size_offset + 4 : scan_offset]
    )
    scan_header = base_jpeg[scan_offset : scan_offset + 14]
    mcu = base_jpeg[scan_offset + 14 : -2]
    restart_interval_segment = b"\xff\xdd\x00\x04\x00\x01"
    scan_data = mcu + b"\xff\xd0" + mcu + b"\xff\xd1" + mcu + b"\xff\xd9"
    content = headers + restart_interval_segment + scan_header + scan_data
    assert decode_files(spark, {0: content})[0].shape == (16, 40, 3)
    assert_same_as_spark(spark, make_tree(tmp_path, {"restarts": content}))


@pytest.mark.parametrize(
    "kind", ["png-False", "bmp-False", "jpeg-False", "jpeg-True", "tiff-False"]
)
def test_truncated_files_are_undecodable(spark, java_images, kind):
    content = java_images[kind.replace("-", "-3BYTE_BGR-") + "-19"]
    images = decode_files(
        spark, {size: content[:size] for size in range(len(content) - 1, -1, -7)}
    )
    assert [size for size, image in images.items() if image is not None] == []


def test_random_corruption_does_not_fail_job(spark, java_images):
    # The corrupt files are synthetic test data.
    rng, files = random.Random(0), {}
    for index in range(3000):
        files[index] = content = bytearray(rng.choice(list(java_images.values())))
        content[rng.randrange(len(content))] = rng.choice([0, 255, rng.randrange(256)])
    assert {image is None for image in decode_files(spark, files).values()} == {
        True,
        False,
    }
