"""Restartable multi-stage pipelines: curate and load, then export or crawl."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from boxwright.counting import has_counts, read_counts
from boxwright.functions.classes import CLASS_INDEX, TARGET_CLASSES
from boxwright.functions.paths import file_name, join_path
from boxwright.imaging.codec import encode_jpeg, encode_png
from boxwright.operators.classes import resolve_classes
from boxwright.operators.fetching import Fetcher
from boxwright.operators.labels import distinct_boxes
from boxwright.operators.pictures import Encoder
from boxwright.operators.sampling import CURATION_SEED, IMAGES_PER_CLASS, SPLIT_SEED
from boxwright.operators.statistics import count_boxes
from boxwright.plans import crawl, curation, export, loading
from boxwright.sinks.tables import read_written_labels
from boxwright.sources.files import ObjectStore, read_files
from boxwright.sources.manifests import parse_manifest_ids, read_manifest
from boxwright.storage import claim_folder, exists, write_text

logger = logging.getLogger(__name__)


def curate_load_export(
    boxes: DataFrame,
    classes: DataFrame,
    objects: ObjectStore,
    output: str,
    targets: Sequence[str] = TARGET_CLASSES,
    quota: int = IMAGES_PER_CLASS,
    curation_seed: int = CURATION_SEED,
    split_seed: int = SPLIT_SEED,
    encoder: Encoder = encode_jpeg,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Curate into ``curated/``, load the result into ``store/`` and export it to ``dataset/``.

    Each stage reads only the previous stage's output, and a restart skips completed stages.
    ``names`` are the training classes. They default to the vehicle classes if those cover the
    targets, and otherwise to the targets as spelled in the class dictionary.
    Returns each sampled row with its ``outcome``: missing, unreadable, train or val.
    """
    spark = boxes.sparkSession
    names = list(names or _training_class_names(classes, targets))
    settings = dict(
        targets=list(targets), quota=quota, seeds=[curation_seed, split_seed]
    )
    claim_folder(output, "curate_load_export", names=names, **settings)
    curated_folder = f"{output}/curated"
    dataset_folder = f"{output}/dataset"
    store = loading.DatasetStore(spark, f"{output}/store")

    def run_curation() -> None:
        curation.curate_balanced_dataset(
            boxes, classes, objects, curated_folder, targets, quota, curation_seed
        )

    def run_export() -> None:
        tables = store.images.read(), store.labels.read()
        export.export_training_dataset(*tables, dataset_folder, split_seed, names)

    _run_stage(output, "curate", run_curation)
    _run_stage(
        output,
        "load",
        lambda: _load_curated_dataset(spark, curated_folder, store, encoder),
    )
    _run_stage(output, "export", run_export)

    splits = spark.read.parquet(f"{dataset_folder}/{export.SPLITS_TABLE}")
    box_counts = count_boxes(distinct_boxes(store.labels.read(), names), "image_id")
    return (
        spark.read.parquet(f"{curated_folder}/{curation.PICKS_TABLE}")
        .join(_fetched_files(spark, curated_folder), "image_id", "left")
        .join(splits, "image_id", "left")
        .join(box_counts, "image_id", "left")
        .selectExpr(
            "class_name",
            "pick_no",
            "image_id",
            "is_exclusive",
            "coalesce(split, IF(file_path IS NULL, 'missing', 'unreadable')) AS outcome",
            "coalesce(n_boxes, 0) AS n_lines",
        )
    )


def ingest_with_run_counts(
    boxes: DataFrame,
    classes: DataFrame,
    objects: ObjectStore,
    searches: DataFrame,
    fetch: Fetcher,
    frames: DataFrame,
    output: str,
    targets: Sequence[str] = TARGET_CLASSES,
    quota: int = IMAGES_PER_CLASS,
    seed: int = CURATION_SEED,
    encoder: Encoder = encode_png,
) -> DataFrame:
    """Curate into ``curated/``, load the result into ``store/`` and crawl into ``crawled/``.

    Each job collects counters as it runs and writes its report last, so a restart skips jobs that
    already have a report. Returns the ``job``, ``counter`` and ``n`` columns of those reports.
    """
    spark = boxes.sparkSession
    claim_folder(
        output, "ingest_with_run_counts", targets=list(targets), quota=quota, seed=seed
    )
    curated_folder, store_folder, crawl_folder = (
        f"{output}/{name}" for name in ("curated", "store", "crawled")
    )
    if not has_counts(curated_folder):
        curation.curate_balanced_dataset(
            boxes, classes, objects, curated_folder, targets, quota, seed
        )
    if not has_counts(store_folder):
        _load_curated_dataset(
            spark, curated_folder, loading.DatasetStore(spark, store_folder), encoder
        )
    if not has_counts(crawl_folder):
        crawl.crawl_and_store_media(
            searches, fetch, frames, crawl_folder, encoder=encoder
        )
    return read_counts(spark, curated_folder, store_folder, crawl_folder)


def _load_curated_dataset(
    spark: SparkSession,
    curated_folder: str,
    store: loading.DatasetStore,
    encoder: Encoder,
) -> None:
    files = read_files(curated_folder, _fetched_files(spark, curated_folder))
    images = files.withColumnRenamed("file_data", "image_data")
    labels = read_written_labels(spark, f"{curated_folder}/{curation.LABEL_FILE}")
    loading.load_image_store(images, labels, store, encoder=encoder, has_twins=False)


def _training_class_names(classes: DataFrame, targets: Sequence[str]) -> Sequence[str]:
    target_order = [target.lower() for target in targets]
    if set(target_order) <= {name.lower() for name in CLASS_INDEX}:
        return CLASS_INDEX
    label_names = (
        resolve_classes(classes, targets).select("class_name", "label_name").distinct()
    )
    return [
        name
        for _, name in sorted(
            (target_order.index(c), name) for c, name in label_names.collect()
        )
    ]


def _run_stage(output: str, name: str, stage_fn: Callable[[], None]) -> None:
    if exists(f"{output}/{name}.done"):
        logger.info("stage %s is finished already", name)
        return
    stage_fn()
    write_text(output, f"{name}.done", "")


def _fetched_files(spark: SparkSession, curated_folder: str) -> DataFrame:
    """Return the ``image_id`` and ``file_path`` of each image fetched by a curation run."""
    fetched = parse_manifest_ids(
        read_manifest(spark, f"{curated_folder}/{curation.FETCHED_MANIFEST}")
    )
    path = join_path(curation.PICTURE_FOLDER, file_name("image_id", "jpg"))
    return fetched.withColumn("file_path", path)
