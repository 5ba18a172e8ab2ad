"""Tests that a response's boxes are drawn once for both the annotated image and its digest."""

import zlib

import numpy as np
import pytest

from boxwright.imaging.raster import CLASS_COLOURS, WHITE, strokes
from boxwright.operators import drawing
from boxwright.operators.pictures import pixel_digest


def mark(label_name, caption, x1, y1, x2, y2):
    return dict(
        label_name=label_name,
        caption=caption,
        x1=x1,
        y1=y1,
        x2=x2,
        y2=y2,
        is_relative=False,
    )


CAR = mark("Car", "Car 0.90", 2, 9, 20, 18)
MARKS = {
    "null": None,
    "none": [],
    "repeated": [CAR, CAR],
    "no name or caption": [mark(None, None, 1, 1, 5, 5), mark(None, "", 9, 9, 3, 3)],
    "outside": [
        mark("Bus", "Bus 1.00", -9, -9, -3, -3),
        mark("Bus", "Bus 1.00", 38, 22, 90, 90),
    ],
    "covered letters": [
        CAR,
        mark("Bus", "Bus", 6, 12, 30, 20),
        mark("Taxi", None, 0, 3, 9, 4),
    ],
}


@pytest.mark.parametrize("marks", MARKS.values(), ids=MARKS)
def test_caption_text_is_drawn_but_excluded_from_digest(marks):
    pixels = np.random.default_rng(0).integers(256, size=(24, 40, 3), dtype=np.uint8)
    without_text = pixels.copy()
    with_text = pixels.copy()
    for index, colour in (
        stroke for box in marks or () for stroke in strokes(box, 40, 24)
    ):
        with_text[index] = colour
        if colour != WHITE:
            without_text[index] = colour
    assert drawing.draw_and_digest(pixels, marks, None) == pixel_digest(without_text)
    assert np.array_equal(pixels, with_text)


def test_overlay_text_is_excluded_from_digest():
    colour = CLASS_COLOURS["Car"]
    bar_colour = int.from_bytes(colour, "little")
    overlay = zlib.compress(
        np.array([[-1, bar_colour, bar_colour | drawing._INK]], "<i8")
    )
    pixels = np.zeros((1, 3, 3), np.uint8)
    without_text = np.array([[(0, 0, 0), colour, colour]], np.uint8)
    assert drawing.draw_and_digest(pixels, None, overlay) == pixel_digest(without_text)
    assert np.array_equal(pixels, [[(0, 0, 0), colour, WHITE]])


def test_strokes_are_computed_once_per_box(monkeypatch):
    calls = []
    monkeypatch.setattr(
        drawing, "strokes", lambda *args: calls.append(args) or strokes(*args)
    )
    drawing.draw_and_digest(np.zeros((24, 40, 3), np.uint8), [CAR], None)
    assert calls == [(CAR, 40, 24)]
