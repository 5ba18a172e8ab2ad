"""Native image codecs: Pillow if it is installed, with Java ImageIO as the fallback.

Every executor has Java, so JPEG works without extra dependencies. Spark cannot call ImageIO on a
column, so a Python worker that needs it communicates with a small subprocess over pipes. The
subprocess takes about a second to start, is reused across the worker's tasks and exits with it.
"""

import io
import os
import struct
import subprocess
import tempfile
import threading
from functools import cached_property
from importlib.util import find_spec

import numpy as np

from boxwright.workers import get_worker_state

_JAVA_FORMATS = ("png", "jpeg", "gif", "bmp", "tiff")
_DONE, _DAMAGED, _UNSUPPORTED = range(3)
# Header: JPEG quality (request; 0 means decode) or status (response), width, height, payload size.
_HEADER = ">4i"
_IMAGE_IO_PROGRAM = b"""
import java.awt.image.*;
import java.io.*;
import javax.imageio.*;

class Pictures {
    static DataOutputStream out = new DataOutputStream(
        new BufferedOutputStream(new FileOutputStream(FileDescriptor.out)));

    public static void main(String[] arguments) throws IOException {
        ImageIO.setUseCache(false);
        var in = new DataInputStream(System.in);
        for (byte[] header; (header = in.readNBytes(16)).length > 0; ) {
            var fields = java.nio.ByteBuffer.wrap(header).asIntBuffer();
            byte[] data = in.readNBytes(fields.get(3));
            try {
                if (fields.get(0) == 0) decode(data);
                else encode(fields.get(0), fields.get(1), fields.get(2), data);
            } catch (IOException | RuntimeException error) {
                var reason = String.valueOf(error.getMessage());
                var isKnown = reason.matches("Unsupported (Image Type|JPEG process).*|Sorry.*");
                reply(isKnown ? 2 : 1, 0, 0, reason.getBytes("UTF-8"));
            } catch (OutOfMemoryError error) {
                reply(2, 0, 0, "not enough memory".getBytes("UTF-8"));
            }
        }
    }

    static void decode(byte[] data) throws IOException {
        var input = ImageIO.createImageInputStream(new ByteArrayInputStream(data));
        var reader = ImageIO.getImageReaders(input).next();
        reader.addIIOReadWarningListener((source, note) -> {
            if (note.matches("(?i).*(truncated|premature).*")) throw new RuntimeException(note);
        });
        reader.setInput(input, true, true);
        var image = reader.read(0);
        reader.dispose();
        int width = image.getWidth(), height = image.getHeight();
        var model = image.getColorModel();
        // Grey levels are taken as stored; converting them to RGB would apply a gamma curve.
        var isGrey = model.getNumColorComponents() == 1;
        var row = new int[width];
        var pixels = new byte[Math.multiplyExact(3 * width, height)];
        for (int y = 0, at = 0; y < height; y++) {
            if (isGrey) image.getRaster().getSamples(0, y, width, 1, 0, row);
            else image.getRGB(0, y, width, 1, row, 0, width);
            for (int value : row) {
                int rgb = isGrey ? (value >> model.getComponentSize(0) - 8) * 0x010101 : value;
                for (int shift = 16; shift >= 0; shift -= 8) pixels[at++] = (byte) (rgb >> shift);
            }
        }
        reply(0, width, height, pixels);
    }

    static void encode(int quality, int width, int height, byte[] pixels) throws IOException {
        var image = new BufferedImage(width, height, BufferedImage.TYPE_3BYTE_BGR);
        image.getRaster().setDataElements(0, 0, width, height, pixels);
        var writer = ImageIO.getImageWritersByFormatName("jpeg").next();
        var settings = writer.getDefaultWriteParam();
        settings.setCompressionMode(ImageWriteParam.MODE_EXPLICIT);
        settings.setCompressionQuality(quality / 100f);
        var encoded = new ByteArrayOutputStream();
        try (var output = ImageIO.createImageOutputStream(encoded)) {
            writer.setOutput(output);
            writer.write(null, new IIOImage(image, null, null), settings);
        }
        writer.dispose();
        reply(0, width, height, encoded.toByteArray());
    }

    static void reply(int status, int width, int height, byte[] data) throws IOException {
        for (int field : new int[] {status, width, height, data.length}) out.writeInt(field);
        out.write(data);
        out.flush();
    }
}
"""


class UnreadableImageError(ValueError):
    """Raised when the bytes cannot be fully decoded as an image."""


class MissingDecoderError(RuntimeError):
    """Raised when an image may be valid but no available codec can decode it."""


class NativeCodecs:
    """Decodes and encodes images with the available backend. Picklable for use in Spark tasks."""

    def __getstate__(self) -> dict:
        return {}

    def reads(self, image_format: str | None) -> bool:
        """Return whether a codec supports the format. Pillow also attempts unknown formats."""
        if not self.has_pillow:
            return image_format in _JAVA_FORMATS
        from PIL import Image

        Image.init()
        return image_format is None or image_format.upper() in Image.OPEN

    def decode(self, data: bytes) -> np.ndarray:
        """Decode an image to a (height, width, 3) uint8 RGB array. No size limit is enforced."""
        if not self.has_pillow:
            width, height, pixels = self._ask_java(0, 0, 0, data)
            return np.frombuffer(bytearray(pixels), np.uint8).reshape(height, width, 3)
        from PIL import Image

        Image.MAX_IMAGE_PIXELS = None
        try:
            with Image.open(io.BytesIO(data)) as image:
                if image.mode.startswith("I;16"):
                    return (
                        (np.array(image) >> 8)
                        .astype(np.uint8)[..., None]
                        .repeat(3, axis=2)
                    )
                return np.array(image.convert("RGB"))
        except (OSError, SyntaxError, ValueError) as error:
            raise UnreadableImageError(
                f"damaged picture: {type(error).__name__}"
            ) from error

    def encode_jpeg(self, pixels: np.ndarray, quality: int) -> bytes:
        """Encode RGB pixels as JPEG with a quality from 1 to 100."""
        if not self.has_pillow:
            return self._ask_java(
                quality, pixels.shape[1], pixels.shape[0], pixels.tobytes()
            )[2]
        from PIL import Image

        buffer = io.BytesIO()
        Image.fromarray(pixels).save(buffer, "JPEG", quality=quality)
        return buffer.getvalue()

    @cached_property
    def has_pillow(self) -> bool:
        """Whether Pillow is installed in the current environment."""
        return find_spec("PIL") is not None

    def _ask_java(self, quality: int, width: int, height: int, data: bytes) -> tuple:
        # Return the process to the pool only after a full round trip, to avoid stale responses.
        pool = get_worker_state("image_io")
        thread_id = threading.get_ident()
        process = pool.pop(thread_id, None) or _start_java_process()
        try:
            process.stdin.write(
                struct.pack(_HEADER, quality, width, height, len(data)) + data
            )
            process.stdin.flush()
            header = process.stdout.read(struct.calcsize(_HEADER))
            status, width, height, length = struct.unpack(_HEADER, header)
        except (OSError, struct.error) as error:
            raise RuntimeError(
                "Java's picture codecs do not run; install Pillow"
            ) from error
        payload, pool[thread_id] = process.stdout.read(length), process
        if status == _DAMAGED:
            raise UnreadableImageError(f"damaged picture: {payload.decode()}")
        if status == _UNSUPPORTED:
            raise MissingDecoderError(payload.decode())
        return width, height, payload


def _start_java_process() -> subprocess.Popen:
    java_home = os.environ.get("JAVA_HOME")
    cmd = [
        f"{java_home}/bin/java" if java_home else "java",
        "-Djava.awt.headless=true",
        "-Xms16m",
    ]
    cmd += [
        "-XX:+UseSerialGC",
        "-XX:TieredStopAtLevel=1",
        "-XX:-UsePerfData",
        "-Xlog:disable",
    ]
    with tempfile.TemporaryFile() as source_file:
        source_file.write(_IMAGE_IO_PROGRAM)
        source_file.seek(0)
        return subprocess.Popen(
            [*cmd, "--source", "17", f"/dev/fd/{source_file.fileno()}"],
            stdin=subprocess.PIPE,
            stdout=subprocess.PIPE,
            pass_fds=[source_file.fileno()],
        )
