"""Image resizing and rendering of bounding boxes and captions."""

from collections.abc import Iterator, Mapping

import numpy as np

OUTLINE_WIDTH = 2
WHITE = (255, 255, 255)

# RGB box colour by class name. Names match as written here or in lower case.
CLASS_COLOURS = {
    "Car": (0, 128, 255),
    "Vehicle registration plate": (0, 204, 102),
    "Truck": (255, 102, 178),
    "Taxi": (0, 0, 255),
    "Bus": (255, 0, 255),
    "Cart": (255, 255, 0),
    "Golf cart": (255, 128, 0),
}
CLASS_COLOURS |= {name.lower(): rgb for name, rgb in CLASS_COLOURS.items()}
DEFAULT_COLOUR = (192, 192, 192)

# A 3 x 5 uppercase bitmap font: one octal digit per row from the top, highest bit on the left.
_GLYPHS = {
    "A": "25755",
    "B": "65656",
    "C": "34443",
    "D": "65556",
    "E": "74647",
    "F": "74644",
    "G": "34553",
    "H": "55755",
    "I": "72227",
    "J": "11152",
    "K": "55655",
    "L": "44447",
    "M": "57755",
    "N": "65555",
    "O": "25552",
    "P": "65644",
    "Q": "25573",
    "R": "65655",
    "S": "34216",
    "T": "72222",
    "U": "55557",
    "V": "55552",
    "W": "55775",
    "X": "55255",
    "Y": "55222",
    "Z": "71247",
    "0": "75557",
    "1": "26227",
    "2": "71747",
    "3": "71317",
    "4": "55711",
    "5": "74717",
    "6": "74757",
    "7": "71222",
    "8": "75757",
    "9": "75717",
    " ": "00000",
    ".": "00002",
    "-": "00700",
    "_": "00007",
    "?": "61202",
}
_CAPTION_BAR_HEIGHT = 7
_GLYPH_PITCH = 4


class BilinearResizer:
    """Resizes images to a fixed size by bilinear interpolation, without cropping or padding."""

    def __init__(self, width: int, height: int):
        self._width, self._height = width, height
        # Preallocate the buffers: allocating them per image would cost more than the arithmetic.
        self._upper, self._rise = np.empty((2, height, width, 3), np.float32)

    def __call__(self, pixels: np.ndarray) -> np.ndarray:
        left, right, x_weights = _interpolation_coefficients(
            pixels.shape[1], self._width
        )
        top, _, y_weights = _interpolation_coefficients(pixels.shape[0], self._height)
        rows = pixels.take(left, axis=1).astype(np.float32)
        rows += (pixels.take(right, axis=1) - rows) * x_weights.repeat(3).reshape(-1, 3)
        # The final cast truncates, so add 0.5 to round to the nearest integer.
        rows += 0.5
        rows.take(top, axis=0, out=self._upper, mode="clip")
        np.diff(rows, axis=0, append=rows[-1:]).take(
            top, axis=0, out=self._rise, mode="clip"
        )
        self._rise *= y_weights[:, None, None]
        self._rise += self._upper
        return self._rise.astype(np.uint8)


def _interpolation_coefficients(
    src_size: int, dst_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower and upper source indices for each output index, and the upper's weight."""
    position = np.clip(
        (np.arange(dst_size) + 0.5) * src_size / dst_size - 0.5, 0, src_size - 1
    )
    lower = position.astype(np.intp)
    return (
        lower,
        np.minimum(lower + 1, src_size - 1),
        (position - lower).astype(np.float32),
    )


def strokes(box: Mapping, width: int, height: int) -> Iterator[tuple[tuple, tuple]]:
    """Yield (array index, colour) pairs that draw a box and its caption, clipped to the image.

    ``box`` has ``label_name``, corner coordinates and a nullable ``caption``. If ``is_relative``
    is set, the coordinates are normalized to the image size instead of given in pixels.
    """
    colour = CLASS_COLOURS.get(box["label_name"], DEFAULT_COLOUR)
    caption = box["caption"]
    x_scale, y_scale = (width, height) if box["is_relative"] else (1, 1)
    left, right = sorted((int(box["x1"] * x_scale), int(box["x2"] * x_scale)))
    top, bottom = sorted((int(box["y1"] * y_scale), int(box["y2"] * y_scale)))
    right, bottom = right + 1, bottom + 1
    yield _clipped_slices(left, top, right, min(top + OUTLINE_WIDTH, bottom)), colour
    yield _clipped_slices(left, max(bottom - OUTLINE_WIDTH, top), right, bottom), colour
    yield _clipped_slices(left, top, min(left + OUTLINE_WIDTH, right), bottom), colour
    yield _clipped_slices(max(right - OUTLINE_WIDTH, left), top, right, bottom), colour

    if caption and right > 0 and bottom > 0 and left < width and top < height:
        # Place the caption bar above the box, shifting it inward if it would overflow the image.
        bar_width = _GLYPH_PITCH * len(caption) + 1
        x = max(min(left, width - bar_width), 0)
        y = max(top - _CAPTION_BAR_HEIGHT, 0)
        yield _clipped_slices(x, y, x + bar_width, y + _CAPTION_BAR_HEIGHT), colour
        rows, columns = _render_text_mask(caption)[
            : height - y - 1, : width - x
        ].nonzero()
        yield (rows + y + 1, columns + x), WHITE


def _clipped_slices(
    left: int, top: int, right: int, bottom: int
) -> tuple[slice, slice]:
    return slice(max(top, 0), max(bottom, 0)), slice(max(left, 0), max(right, 0))


def _render_text_mask(text: str) -> np.ndarray:
    """Return the pixel mask for a line of text, with a blank column before each glyph."""
    digits = "".join(_GLYPHS.get(char.upper(), _GLYPHS["?"]) for char in text)
    rows = (
        (np.frombuffer(digits.encode(), np.uint8) - ord("0")).reshape(len(text), -1).T
    )
    return (rows[:, :, None] & np.array([8, 4, 2, 1], np.uint8)).reshape(len(rows), -1)
