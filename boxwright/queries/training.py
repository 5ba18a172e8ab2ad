"""Jobs that train, fine-tune and validate models."""

from pyspark.sql import DataFrame, SparkSession

from boxwright.imaging.detector import ModelLoader
from boxwright.plans import training
from boxwright.queries.inputs import Inputs
from boxwright.runtime import new_shared_path, releases_scratch
from boxwright.sources.dataset import scan_dataset_images, label_files
from boxwright.sources.runs import DEFAULT_WEIGHTS_PATH, scan_registry
from boxwright.sources.tables import read_repartitioned, read_table


def _read_dataset(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    images = scan_dataset_images(read_repartitioned(spark, data_dir, "image_files"))
    return images, label_files(read_table(spark, data_dir, "text_files"))


@releases_scratch
def validate_detector(
    spark: SparkSession,
    data_dir: str,
    model: str | ModelLoader = DEFAULT_WEIGHTS_PATH,
    **settings,
) -> DataFrame:
    """Compute a detector's per-class precision and recall on the validation split.

    Metrics are computed directly from images and label files, so no stored detections are needed.
    Settings: ``min_confidence``.
    """
    load_model = Inputs(spark, data_dir).model(model)
    return training.validate_detector(
        *_read_dataset(spark, data_dir), load_model, **settings
    )


@releases_scratch
def train_detector(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings
) -> DataFrame:
    """Train a detector on the training split and return its detections on the validation split.

    Writes a servable ``weights/best.pt``, ``args.yaml`` and ``results.csv`` (the validation mAP) to
    ``output``.
    Settings: ``iterations``.
    """
    output = output or new_shared_path(spark, "train_detector")
    return training.train_detector(*_read_dataset(spark, data_dir), output, **settings)


@releases_scratch
def train_weighted_box_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings
) -> DataFrame:
    """Train a class-weighted box classifier and return its predictions for the validation boxes.

    Without class weights, a model could score well by classifying every vehicle as a car.
    Settings: ``iterations``.
    """
    output = output or new_shared_path(spark, "train_weighted_box_classifier")
    return training.train_weighted_box_classifier(
        *_read_dataset(spark, data_dir), output, **settings
    )


@releases_scratch
def finetune_and_register_detector(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
    pretrained: str = DEFAULT_WEIGHTS_PATH,
    **settings,
) -> DataFrame:
    """Export the stores, fine-tune a detector's classifier on them and register a new version.

    The classifier uses colour and size features of region proposals rather than pixels, and there
    is no box regression. This exercises the store-to-registry pipeline; it does not train a deep
    network. Returns one row per epoch, with the run's version and stage.
    Settings: ``model_name``, ``run_id``, ``epochs``, ``iterations``, ``seed``.
    """
    files = read_table(spark, data_dir, "text_files")
    return training.finetune_and_register_detector(
        *Inputs(spark, data_dir).stored(store),
        Inputs(spark, data_dir).weights(pretrained),
        scan_registry(files),
        output or new_shared_path(spark, "finetune_and_register_detector"),
        **settings,
    )
