"""Tests for the NumPy imaging helpers that run on executors. The corrupt files are synthetic."""

import json
import struct
import zlib
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from boxwright.imaging.box_index import BoxIndex
from boxwright.imaging.codec import decode, encode_jpeg, encode_png
from boxwright.imaging.detector import built_in_detector, colour_detector
from boxwright.imaging.native import (
    MissingDecoderError,
    NativeCodecs,
    UnreadableImageError,
)
from boxwright.imaging.network import Network
from boxwright.imaging.raster import WHITE, BilinearResizer, strokes
from boxwright.imaging.regions import ProposalConfig, box_features, propose_regions
from tests.support import brute_force, made_up, png

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)
side_lengths = st.integers(1, 9)
pictures = arrays(np.uint8, st.tuples(side_lengths, side_lengths, st.just(3)))


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (4, 3, 2, 1, 0)])
@pytest.mark.parametrize("colour_type", png.CHANNELS)
def test_decodes_every_colour_type_and_row_filter(colour_type, filters):
    rng = np.random.default_rng(0)
    samples = rng.integers(256, size=(7, 5, png.CHANNELS[colour_type]))
    palette = rng.integers(256, size=(256, 3)) if colour_type == png.PALETTE else None
    data = png.write(samples, colour_type, filters, palette)
    assert np.array_equal(decode(data), png.read(data))


@deterministic_settings
@given(pictures)
def test_png_encoding_is_lossless(pixels):
    assert np.array_equal(png.read(encode_png(pixels)), pixels)
    assert np.array_equal(decode(encode_png(pixels)), pixels)


def test_jpeg_round_trip():
    pixels = np.full((16, 24, 3), (200, 50, 50), np.uint8)
    assert np.abs(decode(encode_jpeg(pixels)).astype(int) - pixels).max() <= 3


def make_raw_png(width, height, bit_depth, scanlines, interlace=0):
    header = struct.pack(
        ">IIBBBBB", width, height, bit_depth, png.GREY, 0, 0, interlace
    )
    body = png.encode_chunk(b"IHDR", header) + png.encode_chunk(
        b"IDAT", zlib.compress(scanlines, 1)
    )
    return png.SIGNATURE + body + png.encode_chunk(b"IEND")


@pytest.mark.parametrize(
    "data, levels",
    [
        (make_raw_png(2, 2, 1, b"\0\x80\0\x40"), [[255, 0], [0, 255]]),
        (make_raw_png(2, 1, 16, b"\0\x12\x34\xab\xcd"), [[0x12, 0xAB]]),
        (
            make_raw_png(2, 2, 8, b"\0\x0a\0\x14\0\x1e\x28", interlace=1),
            [[10, 20], [30, 40]],
        ),
    ],
    ids=["1 bit", "16 bits", "interlaced"],
)
def test_decodes_1_bit_16_bit_and_interlaced_png(data, levels):
    assert decode(data).tolist() == [[[level] * 3 for level in row] for row in levels]


@pytest.mark.parametrize("colour_type", png.CHANNELS)
def test_native_decoder_matches_reference(colour_type, codecs=NativeCodecs()):
    rng = np.random.default_rng(1)
    samples = rng.integers(256, size=(7, 5, png.CHANNELS[colour_type]))
    palette = rng.integers(256, size=(256, 3)) if colour_type == png.PALETTE else None
    data = png.write(samples, colour_type, (4, 3), palette)
    assert np.array_equal(codecs.decode(data), png.read(data))


@pytest.mark.parametrize("row_filter", [0, 1, 2])
@pytest.mark.parametrize("colour_type", png.CHANNELS)
def test_simple_png_is_decoded_without_native_codec(
    colour_type, row_filter, monkeypatch
):
    rng = np.random.default_rng(2)
    samples = rng.integers(256, size=(7, 5, png.CHANNELS[colour_type]))
    palette = rng.integers(256, size=(256, 3)) if colour_type == png.PALETTE else None
    data = png.write(samples, colour_type, (row_filter,), palette)
    expected = NativeCodecs().decode(data)
    monkeypatch.setattr(
        NativeCodecs, "decode", lambda *_: pytest.fail("unpacked again")
    )
    pixels = decode(data)
    assert np.array_equal(pixels, expected)
    assert (
        pixels.dtype == np.uint8
        and pixels.flags.writeable
        and pixels.flags.c_contiguous
    )


def outcome(decoder, data):
    try:
        return decoder(data).tolist()
    except (MissingDecoderError, UnreadableImageError) as error:
        return repr(error)


@pytest.mark.parametrize("methods", [(0, 0), (1, 0), (0, 1)])
@pytest.mark.parametrize("colour_type", [png.GREY, png.PALETTE])
def test_nonstandard_png_handling_matches_native_codec(colour_type, methods):
    compressed = zlib.compress(b"\0\0\2")
    chunks = {
        "head": (b"IHDR", struct.pack(">IIBBBBB", 2, 1, 8, colour_type, *methods, 0)),
        "colours": (b"PLTE", bytes(range(9))),
        "few": (b"PLTE", bytes(range(6))),
        "ragged": (b"PLTE", bytes(range(10))),
        "many": (b"PLTE", bytes(range(3)) * 257),
        "gamma": (b"gAMA", b"?"),
        "rows": (b"IDAT", compressed),
        "start": (b"IDAT", compressed[:4]),
        "rest": (b"IDAT", compressed[4:]),
        "nothing": (b"IDAT", b""),
    }
    layouts = """head rows, head colours rows, head few rows, head ragged rows, head many rows,
        head few colours rows, head rows colours, colours head rows, head colours gamma rows,
        head start colours rest, head colours nothing start nothing rest, head nothing rows"""
    for layout in layouts.split(","):
        body = b"".join(png.encode_chunk(*chunks[name]) for name in layout.split())
        data = png.SIGNATURE + body + png.encode_chunk(b"IEND")
        assert outcome(decode, data) == outcome(NativeCodecs().decode, data), layout


@pytest.mark.parametrize("data", [None, b""])
def test_null_or_empty_data_is_unreadable(data):
    with pytest.raises(UnreadableImageError, match="no content"):
        decode(data)


def test_decodes_very_large_image():
    side = 2**14 + 1
    assert decode(make_raw_png(side, side, 8, bytes(side * (side + 1)))).shape == (
        side,
        side,
        3,
    )


def test_truncated_jpeg_is_unreadable():
    valid_jpeg = encode_jpeg(png.read(made_up.TRUCK_AND_BUS))
    for corrupt in (
        valid_jpeg[:-40],
        valid_jpeg[:100],
        valid_jpeg[:3] + made_up.HTML_ERROR_PAGE,
    ):
        with pytest.raises(UnreadableImageError):
            decode(corrupt)


@pytest.mark.skipif(NativeCodecs().has_pillow, reason="Pillow decodes this format")
def test_missing_decoder_is_not_reported_as_corruption():
    with pytest.raises(MissingDecoderError, match="webp"):
        decode(b"RIFF\x24\0\0\0WEBPVP8 ")


def test_truncated_or_bit_flipped_png_is_unreadable():
    data = made_up.CAR
    for offset in range(len(data)):
        for corrupt in (
            data[:offset],
            data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :],
        ):
            with pytest.raises(UnreadableImageError):
                decode(corrupt)


@pytest.mark.parametrize(
    "width, height, colour_type, raw",
    [
        (2**20, 2**20, png.GREY, b"\0"),
        (0, 1, png.GREY, b"\0"),
        (1, 2, png.GREY, b"\0\0"),
        (1, 1, png.GREY, b"\0" * 10**6),
        (1, 1, png.GREY, b"\5\0"),
        (1, 1, png.PALETTE, b"\0\0"),
        (1, 1, 9, b"\0\0"),
    ],
    ids=[
        "huge",
        "no width",
        "too few",
        "too many",
        "bad filter",
        "no palette",
        "bad type",
    ],
)
def test_malformed_png_with_valid_checksums_is_unreadable(
    width, height, colour_type, raw
):
    header = png.encode_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
    )
    with pytest.raises(UnreadableImageError):
        decode(
            png.SIGNATURE
            + header
            + png.encode_chunk(b"IDAT", zlib.compress(raw))
            + png.encode_chunk(b"IEND")
        )


@deterministic_settings
@given(pictures, pictures, st.integers(1, 20), st.integers(1, 20))
def test_bilinear_resize_matches_reference_within_rounding(
    first, second, width, height
):
    resize = BilinearResizer(width, height)
    for pixels, result in [(first, resize(first)), (second, resize(second))]:
        assert (
            np.abs(result - png.reference_bilinear_resize(pixels, width, height)).max()
            < 0.501
        )


@deterministic_settings
@given(
    pictures,
    st.integers(0, 200),
    st.lists(st.tuples(*[st.integers(0, 255)] * 3), max_size=20),
)
def test_colour_detector(pixels, tolerance, colours):
    classes = [{"name": f"class {n}", "rgb": rgb} for n, rgb in enumerate(colours)]
    weights = json.dumps({"tolerance": tolerance, "classes": classes})
    actual = [
        tuple(detection.values()) for detection in colour_detector(weights)()(pixels)
    ]
    assert actual == list(brute_force.detect(weights, pixels))


def render_ascii_box(caption, x1, y1, x2, y2):
    box = dict(
        label_name="Bus", caption=caption, x1=x1, y1=y1, x2=x2, y2=y2, is_relative=False
    )
    canvas = np.full((13, 11), ".")
    for index, colour in strokes(box, 11, 13):
        canvas[index] = "#" if colour == WHITE else "o"
    return ["".join(row) for row in canvas]


def test_caption_bar_is_drawn_above_box():
    assert render_ascii_box("b1", 1, 7, 7, 11) == [
        ".ooooooooo.",
        ".o##ooo#oo.",
        ".o#o#o##oo.",
        ".o##ooo#oo.",
        ".o#o#oo#oo.",
        ".o##oo###o.",
        ".ooooooooo.",
        ".ooooooo...",
        ".ooooooo...",
        ".oo...oo...",
        ".ooooooo...",
        ".ooooooo...",
        "...........",
    ]


@deterministic_settings
@given(st.text(max_size=8), st.tuples(*[st.integers(-30, 30)] * 4))
def test_caption_stays_within_image_bounds(caption, corners):
    is_outside = max(corners[0], corners[2]) < 0 or min(corners[1], corners[3]) >= 13
    assert set("".join(render_ascii_box(caption, *corners))) <= set(
        "." if is_outside else ".o#"
    )


def test_box_features_match_region_proposal_features():
    pixels = png.read(made_up.CAR)
    _, car_region = propose_regions(pixels)
    assert [car_region[corner] for corner in ("x1", "x2", "y1", "y2")] == [
        0.25,
        0.75,
        0.25,
        0.5,
    ]
    inverted_box = dict(x_min=0.75, x_max=0.25, y_min=0.25, y_max=0.5)
    assert box_features(pixels, inverted_box) == car_region["features"].tolist()
    out_of_bounds_box = dict(x_min=2, x_max=2, y_min=-1, y_max=-1)
    assert box_features(pixels, out_of_bounds_box)[3:] == [1 / 24, 1 / 16, 1]


def test_regions_are_connected_components():
    grid = ["#.#.#.##", "#.#.#.##", "#####..."]
    pixels = np.array(
        [[[255 * (char == "#")] * 3 for char in row] for row in grid], np.uint8
    )
    white_regions = [
        region for region in propose_regions(pixels) if region["features"][0] > 0
    ]
    extents = [
        (region["x1"] * 8, region["x2"] * 8, region["features"][-1])
        for region in white_regions
    ]
    assert extents == [(0, 5, 11 / 15), (6, 8, 1)]


def test_proposal_config_is_serialized_with_weights():
    pixels = np.full((3, 3, 3), 100, np.uint8)
    pixels[1, 1] = made_up.CLASS_COLOURS[0]
    network = Network.pretrained(made_up.weights(tolerance=30), made_up.CLASS_NAMES)
    assert built_in_detector(network.to_json())()(pixels) == []
    sensitive_weights = replace(
        network, proposals=ProposalConfig(min_pixels=1)
    ).to_json()
    assert [
        detection["label_name"]
        for detection in built_in_detector(sensitive_weights)()(pixels)
    ] == ["Car"]


def test_converting_colour_detector_to_network_preserves_detections():
    weights = Network.pretrained(
        made_up.weights(tolerance=30), made_up.CLASS_NAMES
    ).to_json()
    assert Network.pretrained(weights, made_up.CLASS_NAMES).to_json() == weights
    detections = built_in_detector(weights)()(png.read(made_up.TWO_CARS_AND_TAXI))
    boxes = [
        (detection["label_name"], detection["x1"], detection["x2"])
        for detection in detections
    ]
    assert boxes == [("Car", 0, 6), ("Taxi", 12, 18), ("Car", 18, 24)]
    with pytest.raises(ValueError):
        Network.pretrained(weights, ["Bicycle"])


@pytest.mark.parametrize("floor", [1e-300, 0.5])
@pytest.mark.parametrize("n_boxes", [1, 129, 700])
def test_box_index_matches_brute_force_search(n_boxes, floor):
    # Use a coarse coordinate grid so that IoU ties are common.
    x, y, width, height = (
        np.random.default_rng(n_boxes).integers(1, 7, (4, n_boxes + 150)) / 16
    )
    boxes, detections = np.split(
        np.array([x, x + width, y, y + height]), [n_boxes], axis=1
    )
    index = BoxIndex(boxes)
    unmatched = dict(enumerate(boxes.T.tolist()))

    def find_best_match(query):
        neg_iou, position = min(
            [(-brute_force.iou(query, b), n) for n, b in unmatched.items()] + [(0, -1)]
        )
        return position if -neg_iou >= floor else -1

    assert index.best(detections, floor)[0].tolist() == [
        find_best_match(query) for query in detections.T.tolist()
    ]
    for query in detections.T:
        [position], [iou] = index.best(query[:, None], floor)
        assert position == find_best_match(query.tolist())
        if position >= 0:
            assert iou == brute_force.iou(query, unmatched.pop(position))
            index.remove(position)
