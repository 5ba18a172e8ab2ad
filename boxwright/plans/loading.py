"""Load images and labels into their stores, and export them back to files.

Each file is either loaded, rejected as corrupt, or *parked* in the dead-letter queue because no
installed decoder supports its format. Parked files keep their bytes, so they can be replayed once
the decoder is available.
"""

import hashlib
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.counting import RunCounters, materialize_with_count
from boxwright.functions.paths import base_name, file_name, join_path
from boxwright.imaging.codec import Decoders, encode_png
from boxwright.operators.labels import diff_label_counts, filter_labels_by_images
from boxwright.operators.pictures import (
    CRAWL_SIZE,
    IS_MISSING_DECODER,
    TRAINING_SIZE,
    Encoder,
    validate_images,
    filter_readable,
    resize_pictures,
    unreadable,
)
from boxwright.operators.skew import (
    keep_latest_version,
    filter_by_keys,
    first_by,
    last_by,
    repeat_rows,
)
from boxwright.plans.curation import LABEL_FILE, PICTURE_FOLDER
from boxwright.runtime import (
    broadcast_if_small,
    run_concurrently,
    repartition_by_row_count,
    materialize,
)
from boxwright.schemas import LABEL_COLUMNS, STORED_IMAGES_SCHEMA, STORED_LABELS_SCHEMA
from boxwright.sinks.buckets import ROWS_PER_BUCKET, NARROW_ROWS_PER_BUCKET, BucketSpec
from boxwright.sinks.parking import DEAD_LETTER_COUNT_EXPR, DeadLetterQueue
from boxwright.sinks.stores import ImageStore, BucketedStore, AppendOnlyStore
from boxwright.sinks.tables import write_labels_csv, write_report
from boxwright.storage import FileTarget, claim_folder, to_absolute_path

CRAWLED_IMAGES = f"{STORED_IMAGES_SCHEMA}, file_path STRING, width INT, height INT"
# ``source_md5`` fingerprints an image's source file and the settings used to process it.
# ``offered_in`` is the load that ingested that file; for a replayed file, it is the load that
# parked it. Among files with the same image id, the latest load wins, then the greatest path.
_LOAD_DETAILS = """
    width INT, height INT, source_md5 STRING, pixel_md5 STRING, offered_in BIGINT, file_path STRING
"""
_SOURCE = ["image_id", "source_md5"]
_OFFER = ["offered_in", "file_path"]
# A parked file ``is_outranked`` if its load also had a readable duplicate with a greater path.
_PARKED = "file_path STRING, image_id STRING, offered_in BIGINT, is_outranked BOOLEAN"


class DatasetStore:
    """An image store and a label store in one folder, optionally seeded with initial rows.

    The same folder holds ``letters``, the dead-letter queue for loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        images: DataFrame | None = None,
        labels: DataFrame | None = None,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        self.folder = folder
        bucket_spec = BucketSpec(["image_id"], NARROW_ROWS_PER_BUCKET)
        self.images = ImageStore(
            spark, f"{folder}/images", images, _LOAD_DETAILS, rows_per_bucket
        )
        self.labels = BucketedStore(
            spark, f"{folder}/labels", STORED_LABELS_SCHEMA, bucket_spec, labels
        )
        self.letters = DeadLetterQueue(spark, folder, _PARKED, ["file_path"])

    def require_loaded(self) -> None:
        """Raise if the folder has no loads, since it would otherwise read as an empty store."""
        if not self.images.loads():
            raise FileNotFoundError(f"nothing has been loaded into {self.folder}")

    def compact(self, folder: str) -> DataFrame:
        """Copy each table's current rows into a single load in a new folder, keeping the source.

        Label ids and pending dead letters are preserved, and an interrupted copy resumes on rerun.
        Returns each ``table`` with its source ``n_loads`` and ``n_rows``, and ``n_kept``, the row
        count of the copy.
        """
        self.require_loaded()
        tables = {
            name: table for name, table in self._tables().items() if table.loads()
        }
        next_loads = {name: table.next_load() for name, table in tables.items()}
        claim_folder(
            folder,
            "compact_store",
            source=to_absolute_path(self.folder),
            loads=next_loads,
        )
        targets = DatasetStore(self.images.spark, folder)._tables()
        summaries = []
        for name, table in tables.items():
            if not targets[name].loads():
                table.compact(targets[name].path)
            source_rows = table.read_loads(table.loads()).selectExpr("false AS is_kept")
            summaries.append(
                source_rows.union(targets[name].read().selectExpr("true")).selectExpr(
                    f"'{name}' AS table",
                    f"{len(table.loads())} AS n_loads",
                    "count_if(NOT is_kept) AS n_rows",
                    "count_if(is_kept) AS n_kept",
                )
            )
        return reduce(DataFrame.union, summaries)

    def _tables(self) -> dict[str, AppendOnlyStore]:
        # Images come last so that an incomplete copy does not count as loaded.
        dlq_tables = {"parked": self.letters.parked, "replayed": self.letters.replayed}
        return {**dlq_tables, "labels": self.labels, "images": self.images}


def upsert_images(pictures: DataFrame, store: ImageStore) -> DataFrame:
    """Upsert images into the store, keeping the file with the greatest path for each image id.

    Returns each image in the store with its ``action`` and the selected file's other columns.
    """
    deduplicated = keep_latest_version(pictures, "image_id", "file_path")
    before = store.read()
    store.upsert(*store.changed(deduplicated))
    return _with_upsert_action(before, deduplicated.drop("image_data"))


def _with_upsert_action(before: DataFrame, loaded: DataFrame) -> DataFrame:
    action = """
        CASE WHEN file_path IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END
    """
    merged = before.selectExpr("image_id", "true AS was_stored").join(
        loaded, "image_id", "full"
    )
    return merged.selectExpr("*", f"{action} AS action").drop("was_stored")


def append_labels(labels: DataFrame, images: DataFrame, store: BucketedStore) -> None:
    """Append the given images' labels that are not yet in the store, assigning new ids."""
    counts = RunCounters()
    _append_surplus(
        _diff_against_stored_labels(labels, images, store, counts), store, counts
    )


def _diff_against_stored_labels(
    labels: DataFrame, images: DataFrame, store: BucketedStore, counts: RunCounters
) -> DataFrame:
    """Diff the images' labels against the stored labels, reading only those images' buckets."""
    existing = (
        store.matching(materialize(filter_labels_by_images(labels, images)))
        if store.loads()
        else store.read()
    )
    # Count all incoming labels, including those already appended by an earlier attempt.
    metrics = {"labels": "sum(n_incoming)", "new_labels": "sum(greatest(surplus, 0))"}
    return materialize(
        counts.watch(diff_label_counts(labels, existing, images), **metrics)
    )


def _append_surplus(
    label_diff: DataFrame, store: BucketedStore, counts: RunCounters
) -> None:
    # Ids are assigned before the bucketing shuffle, so sort to keep them stable on task retries.
    rows = repeat_rows(label_diff, "surplus").sortWithinPartitions(*LABEL_COLUMNS)
    store.append(store.with_new_ids(rows), counts["new_labels"])


def load_image_store(
    pictures: DataFrame,
    labels: DataFrame,
    store: DatasetStore,
    size: tuple[int, int] = TRAINING_SIZE,
    encoder: Encoder = encode_png,
    decoders: Decoders | None = None,
    has_twins: bool = True,
) -> DataFrame:
    """Load images as ``load_images`` does, append their labels, and write the run's counters.

    Images are written first, so a label is never stored without its image, and both steps are
    idempotent. Set ``has_twins=False`` if the input has no duplicate image ids, to skip a pass over
    its file names. Returns each stored image with its upsert action and label counts.
    """
    before = store.images.read()
    counts = RunCounters()
    _, loaded, writes = _prepare_load(
        pictures, store, size, encoder, decoders, counts, has_twins
    )
    label_diff, *_ = run_concurrently(
        pictures.sparkSession,
        lambda: _diff_against_stored_labels(labels, loaded, store.labels, counts),
        *writes,
    )
    _append_surplus(label_diff, store.labels, counts)
    counts.write(store.folder, "load", "unreadable", "stored", "labels")
    added_counts = (
        label_diff.filter("surplus > 0")
        .groupBy("image_id")
        .agg(F.sum("surplus").alias("n_added"))
    )
    label_counts = (
        store.labels.read().groupBy("image_id").agg(F.count("*").alias("n_labels"))
    )
    with_size = loaded.withColumns({"width": F.lit(size[0]), "height": F.lit(size[1])})
    actions = _with_upsert_action(before, with_size).select(
        "image_id", "action", "file_path", "width", "height"
    )
    summary = actions.join(label_counts, "image_id", "left").join(
        added_counts, "image_id", "left"
    )
    return summary.fillna(0, ["n_labels", "n_added"])


def load_images(
    pictures: DataFrame,
    store: DatasetStore,
    size: tuple[int, int] = TRAINING_SIZE,
    encoder: Encoder = encode_png,
    decoders: Decoders | None = None,
) -> DataFrame:
    """Resize and upsert the readable file with the greatest path for each image id.

    Files with no decoder are dead-lettered once each, and are reported along with corrupt files.
    Files stored by an earlier load are not decoded, and the rest are decoded only once.
    Returns every file with its ``pixel_md5`` and ``outcome``: loaded, parked or rejected.
    """
    files, _, writes = _prepare_load(
        pictures, store, size, encoder, decoders, RunCounters()
    )
    run_concurrently(pictures.sparkSession, *writes)
    return files.selectExpr(
        "file_path",
        "image_id",
        f"IF(error IS NULL, 'loaded', IF({IS_MISSING_DECODER}, 'parked', 'rejected')) AS outcome",
        "pixel_md5",
    )


def _source_digest(size: tuple[int, int], encoder: Encoder) -> Column:
    # Hashing an encoded blank image fingerprints the size, format and quality settings.
    settings_hash = hashlib.sha256(
        encoder(np.zeros((*reversed(size), 3), np.uint8))
    ).hexdigest()
    return F.md5(F.concat(F.lit(settings_hash), F.md5("image_data"))).alias(
        "source_md5"
    )


def _flag_superseded(preferred_files: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``is_outranked``, true if the image has a preferred file with a greater path."""
    joined = files.join(
        preferred_files.selectExpr("image_id", "file_path AS rival"), "image_id", "left"
    )
    return joined.withColumn(
        "is_outranked", F.expr("(file_path < rival) IS TRUE")
    ).drop("rival")


def _prepare_load(
    pictures: DataFrame,
    store: DatasetStore,
    size: tuple[int, int],
    encoder: Encoder,
    decoders: Decoders | None,
    counts: RunCounters,
    has_twins: bool = True,
) -> tuple[DataFrame, DataFrame, list[Callable[[], object]]]:
    """Return all files with their ``error``, the selected file per image, and pending writes."""
    load_id = store.images.next_load()
    files = pictures.select(
        "image_id", "file_path", _source_digest(size, encoder), "image_data"
    )
    incoming = files.drop("image_data")
    unchanged = files.drop("image_data").limit(0)
    if load_id:
        incoming = materialize(incoming)
        existing = store.images.describe(incoming).select(*_SOURCE, "pixel_md5")
        unchanged = incoming.join(existing, _SOURCE)
        files = filter_by_keys(
            files, incoming.join(existing, _SOURCE, "left_anti"), "file_path"
        )

    # Duplicates with a smaller path are only validated, not resized. Their bytes are kept as a
    # fallback in case the preferred file is unreadable.
    max_paths = incoming.groupBy("image_id").agg(
        F.max("file_path").alias("file_path"), F.count("*")
    )
    duplicates = broadcast_if_small(max_paths.filter(f"{has_twins} AND `count(1)` > 1"))
    files = _flag_superseded(duplicates, files).selectExpr(
        "*", "IF(is_outranked, image_data, NULL) AS spare"
    )
    files = files.withColumn("offered_in", F.lit(load_id))
    error_metrics = {"unreadable": "count(error)", "parked": DEAD_LETTER_COUNT_EXPR}
    resized = resize_pictures(files, size, encoder, decoders, skip="is_outranked")
    resized = materialize(
        counts.watch(resized, resized="count(width)", **error_metrics)
    )
    validated = resized.drop("image_data", "spare").unionByName(
        unchanged, allowMissingColumns=True
    )
    candidates = filter_readable(validated).select(
        "image_id", "file_path", "is_outranked"
    )
    selected = last_by(candidates, ["image_id"], ["file_path"])
    selected = materialize(
        counts.watch(selected, stored="count(*)", spares="count_if(is_outranked)")
    )

    def upsert() -> None:
        rows = filter_readable(resized).filter("NOT is_outranked")
        if counts["spares"]:
            promoted = resized.filter("is_outranked").join(
                selected, "file_path", "left_semi"
            )
            fallbacks = promoted.selectExpr(*_SOURCE, *_OFFER, "spare AS image_data")
            fallbacks = repartition_by_row_count(
                fallbacks, counts["spares"], "file_path"
            )
            fallbacks = materialize(resize_pictures(fallbacks, size, encoder, decoders))
            rows = rows.unionByName(fallbacks, allowMissingColumns=True)
        store.images.upsert(rows, counts["resized"])

    def write_dead_letters() -> None:
        store.letters.park(_flag_superseded(selected, store.letters.among(resized)))

    def report_errors() -> None:
        write_report(unreadable(resized, "file_path"), store.folder, "unreadable_files")

    return (
        validated,
        selected,
        (
            [upsert, report_errors, write_dead_letters]
            if counts["parked"]
            else [upsert, report_errors]
        ),
    )


def replay_dead_letters(
    store: DatasetStore,
    decoders: Decoders | None = None,
    labels: DataFrame | None = None,
    size: tuple[int, int] = TRAINING_SIZE,
    encoder: Encoder = encode_png,
) -> DataFrame:
    """Retry decoding the pending files in the dead-letter queue; see ``DeadLetterQueue.replay``.

    A recovered file is stored, with its image's ``labels``, if it would be the current version of
    the image had its original load decoded it. Rerunning after an interruption adds no duplicates.
    """

    def decode(files: DataFrame) -> DataFrame:
        # The digest lets a later load without the decoder recognise the file as already stored.
        with_digest = files.select("*", _source_digest(size, encoder))
        return resize_pictures(with_digest, size, encoder, decoders)

    def store_recovered(recovered: DataFrame) -> None:
        candidates = recovered.filter("NOT is_outranked").select(
            "image_id", "ticket", *_OFFER
        )
        existing = store.images.describe(candidates).select(
            "image_id", F.struct(*_OFFER).alias("held")
        )
        latest = last_by(candidates, ["image_id"], _OFFER).join(
            existing, "image_id", "left"
        )
        is_newer = F.isnull("held") | (F.struct(*_OFFER) > F.col("held"))
        selected, n_selected = materialize_with_count(latest.filter(is_newer))
        if n_selected:
            store.images.upsert(
                filter_by_keys(recovered, selected, "ticket"), n_selected
            )
        if labels is not None:
            append_labels(labels, recovered, store.labels)

    return store.letters.replay(decode, store_recovered)


def unload_image_store(
    images: DataFrame, labels: DataFrame, output: str, **claim_settings
) -> DataFrame:
    """Export the readable stored images to ``data/`` and their labels to ``labels.csv``.

    Fails if the folder was written with different ``claim_settings``, such as another selection.
    """
    claim_folder(output, "unload_image_store", **claim_settings)
    target = FileTarget(output, join_path(PICTURE_FOLDER, file_name("image_id", "jpg")))
    written = materialize(
        validate_images(images.select("image_id", "image_data"), save=target)
    )
    unloaded, _ = run_concurrently(
        images.sparkSession,
        lambda: write_labels_csv(
            filter_labels_by_images(labels, filter_readable(written)),
            f"{output}/{LABEL_FILE}",
        ),
        lambda: write_report(
            unreadable(written, "image_id"), output, "unreadable_images"
        ),
    )
    return unloaded


def unload_images(store: DatasetStore, images: DataFrame, output: str) -> DataFrame:
    """Run ``unload_image_store`` on the given images and report any missing from the store."""
    store.require_loaded()
    counts = RunCounters()
    image_ids = images.select("image_id").distinct()
    image_ids = materialize(
        counts.watch(image_ids, digest="bit_xor(xxhash64(image_id))")
    )
    images_and_labels = store.images.pictures_of(image_ids), store.labels.matching(
        image_ids
    )
    unloaded = unload_image_store(
        *images_and_labels, output, selection=counts["digest"]
    )
    write_report(store.images.unknown(image_ids), output, "unknown_images")
    return unloaded


def insert_new_images(
    pictures: DataFrame,
    folder: str,
    size: tuple[int, int] = CRAWL_SIZE,
    encoder: Encoder = encode_png,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    decoders: Decoders | None = None,
) -> DataFrame:
    """Insert the earliest readable image for each file name that is not yet in the store.

    Deduplication uses only file metadata, so only the selected files are resized. Returns each
    stored image's metadata with ``n_ignored``, the count of its duplicates in ``pictures``.
    """
    spark = pictures.sparkSession
    bucket_spec = BucketSpec(["image_id"], rows_per_bucket)
    store = BucketedStore(spark, f"{folder}/images", CRAWLED_IMAGES, bucket_spec)
    files = pictures.select("file_path", "modified_at", "image_data")
    validated = materialize(validate_images(files, decoders=decoders))
    candidates = filter_readable(validated).select(
        "file_path", "modified_at", base_name("file_path").alias("image_id")
    )

    def insert() -> None:
        earliest = first_by(
            store.unknown(candidates), ["image_id"], ["modified_at", "file_path"]
        )
        new_paths, n_new = materialize_with_count(earliest.select("file_path"))
        new_files = filter_by_keys(
            pictures.select("file_path", "image_data"), new_paths, "file_path"
        )
        new_images = new_files.withColumn("image_id", base_name("file_path"))
        store.append(resize_pictures(new_images, size, encoder, decoders), n_new)

    run_concurrently(
        spark,
        insert,
        lambda: write_report(
            unreadable(validated, "file_path"), folder, "unreadable_files"
        ),
    )
    stored = store.read().drop("image_data")
    ignored_counts = (
        candidates.join(stored, "file_path", "left_anti").groupBy("image_id").count()
    )
    return stored.join(ignored_counts, "image_id", "left").selectExpr(
        *stored.columns, "coalesce(count, 0) AS n_ignored"
    )
