"""Jobs that decode, resize and annotate image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.functions.boxes import has_coordinates, edges_to_pixel_corners
from boxwright.functions.classes import box_caption, box_colour
from boxwright.functions.paths import IMAGE_EXTENSIONS, has_extension
from boxwright.operators import pictures
from boxwright.plans import serving
from boxwright.queries.inputs import Inputs
from boxwright.runtime import new_shared_path, releases_scratch
from boxwright.schemas import CORNERS
from boxwright.sinks.tables import write_report, write_table, write_with_quarantine
from boxwright.sources.files import scan_images_by_id
from boxwright.sources.tables import read_repartitioned, read_table


@releases_scratch
def decode_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode every image file and quarantine unreadable files with their error.

    The format is detected from the content, not the extension. ``pixel_md5`` hashes the decoded
    pixels, so identical pixels have the same hash in any encoding.
    """
    output = output or new_shared_path(spark, "decode_images")
    files = read_repartitioned(spark, data_dir, "image_files")
    contents = files.selectExpr("file_path", "file_data AS image_data")
    images = contents.filter(has_extension("file_path", IMAGE_EXTENSIONS))
    decoded = pictures.fingerprint_pictures(images)
    written = write_with_quarantine(decoded, f"{output}/pictures", F.isnull("error"))
    return written.selectExpr(
        "file_path", "error IS NULL AS is_readable", "width", "height", "pixel_md5"
    )


@releases_scratch
def resize_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str = "data",
    **settings,
) -> DataFrame:
    """Resize the downloaded images to the training ``size`` and re-encode them.

    Images are stretched without cropping or padding, so normalised boxes stay valid. Returns the
    re-encoded bytes of each readable file.
    Settings: ``size``, ``encoder``.
    """
    output = output or new_shared_path(spark, "resize_images")
    files = Inputs(spark, data_dir).downloads(folder)
    resized = pictures.resize_pictures(
        files.select("file_path", "image_data"), **settings
    )
    written = write_table(resized, f"{output}/pictures")
    write_report(pictures.unreadable(written, "file_path"), output, "unreadable_files")
    size_cols = ["source_width", "source_height", "width", "height"]
    mean_cols = ["mean_r", "mean_g", "mean_b"]
    return pictures.filter_readable(written).select(
        "file_path", *size_cols, *mean_cols, "image_data"
    )


def _images_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    images = scan_images_by_id(read_repartitioned(spark, data_dir, "image_files"))
    return images, read_table(spark, data_dir, "vehicle_labels")


@releases_scratch
def style_stored_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixel corners, colour and caption of each stored box in a readable image.

    This is everything a client needs to render the boxes. Corners are truncated, not clamped.
    """
    images, labels = _images_and_labels(spark, data_dir)
    image_sizes = pictures.filter_readable(pictures.validate_images(images))
    style_cols = {
        "rgb": box_colour("label_name"),
        "caption": box_caption("label_name", "confidence"),
    }
    channel_exprs = ["rgb[0] AS red", "rgb[1] AS green", "rgb[2] AS blue"]
    return (
        labels.filter(has_coordinates())
        .join(image_sizes, "image_id")
        .withColumns({**edges_to_pixel_corners(), **style_cols})
        .selectExpr("image_id", "label_name", *CORNERS, *channel_exprs, "caption")
    )


@releases_scratch
def draw_box_outlines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a copy of each downloaded image with its stored boxes outlined.

    Intended for visual inspection of labels. Boxes are drawn in label name order, so the output
    does not depend on row order.
    """
    output = output or new_shared_path(spark, "draw_box_outlines")
    images, labels = _images_and_labels(spark, data_dir)
    annotated = serving.annotate_pictures(images, labels, output, captions=False)
    return annotated.select("image_id", "n_boxes", "n_painted", "pixel_md5")


@releases_scratch
def draw_box_captions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a copy of each downloaded image with its boxes outlined and captioned.

    Each caption shows the label name and confidence in white on the class colour. It is shifted
    inward if it would extend past the image bounds.
    """
    output = output or new_shared_path(spark, "draw_box_captions")
    annotated = serving.annotate_pictures(*_images_and_labels(spark, data_dir), output)
    return annotated.select(
        "image_id", "width", "height", "n_boxes", "n_painted", "pixel_md5"
    )
