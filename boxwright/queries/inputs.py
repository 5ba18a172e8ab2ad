"""Shared job inputs, read from tables or from external sources that can replace them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from boxwright.functions.classes import CLASS_INDEX
from boxwright.imaging.detector import ModelLoader, built_in_detector
from boxwright.imaging.onnx_model import onnx_detector
from boxwright.operators.classes import filter_by_class, resolve_classes
from boxwright.operators.fetching import Fetcher, live_fetcher, recorded_fetcher
from boxwright.operators.runs import best_run, aggregate_run_scores_and_weights
from boxwright.plans.loading import DatasetStore
from boxwright.plans.tracking import RunLog
from boxwright.runtime import rebalance_scan
from boxwright.sources.files import (
    ObjectStore,
    scan_downloaded_images,
    folder_object_store,
    table_object_store,
)
from boxwright.sources.runs import (
    read_weights,
    run_files,
    scan_run_folders,
    scan_metrics_and_weights,
)
from boxwright.sources.tables import read_table
from boxwright.storage import exists, read_text

# Builds a model loader from the contents of a weights file.
WeightsOpener = Callable[[bytes], ModelLoader]


def open_weights_file(path: str) -> ModelLoader:
    """Return a model loader for an ``.onnx`` file or built-in detector weights on shared storage."""
    if path.endswith(".onnx"):
        return onnx_detector(path, CLASS_INDEX)
    return built_in_detector(read_text(path))


@dataclass(frozen=True)
class Inputs:
    """Accessors for job inputs, backed by the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def boxes_and_classes(self) -> tuple[DataFrame, DataFrame]:
        """Return the raw box annotations and the class lookup table."""
        return self._table("box_annotations"), self._table("class_descriptions")

    def target_boxes(self, targets: Sequence[str], required: bool = False) -> DataFrame:
        """Return the raw boxes of the target classes, with ``label_name`` and ``class_name``."""
        boxes, classes = self.boxes_and_classes()
        return filter_by_class(boxes, resolve_classes(classes, targets), required)

    def initial(self, table_name: str) -> DataFrame | None:
        """Return the seed table for a new store, or None if the store should start empty."""
        return (
            self._table(table_name)
            if exists(f"{self.data_dir}/{table_name}.parquet")
            else None
        )

    def store_at(self, folder: str, **layout) -> DatasetStore:
        """Open the target image and label stores for a load job."""
        seed_tables = self.initial("stored_images"), self.initial("stored_labels")
        return DatasetStore(self.spark, folder, *seed_tables, **layout)

    def downloads(self, folder: str = "data") -> DataFrame:
        """Return a download folder's images, rebalanced across tasks regardless of table layout.

        They are partitioned by ``image_id``, so a load's join on that key does not reshuffle them.
        """
        return rebalance_scan(
            scan_downloaded_images(self._table("image_files"), folder), "image_id"
        )

    def stored_images(self, store_dir: str | None = None) -> DataFrame:
        """Return only the images from ``stored``, without requiring the ``stored_labels`` table."""
        return (
            self.stored(store_dir)[0]
            if store_dir
            else rebalance_scan(self._table("stored_images"))
        )

    def stored(self, store_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
        """Return images and labels from an earlier load's ``output``, or from the input tables."""
        if store_dir is None:
            return self.stored_images(), self._table("stored_labels")
        store = DatasetStore(self.spark, store_dir)
        store.require_loaded()
        return store.images.read(), store.labels.read()

    def objects(self, folder: str | None) -> ObjectStore:
        """Return a ``<split>/<id>.jpg`` object store over a folder, a bucket or ``image_files``."""
        return (
            folder_object_store(folder)
            if folder
            else table_object_store(self._table("image_files"))
        )

    def fetcher(self, fetch: Fetcher | str) -> Fetcher:
        """Return the ``recorded`` or ``live`` fetcher, or ``fetch`` itself if it is callable."""
        if callable(fetch):
            return fetch
        if fetch not in ("recorded", "live"):
            raise ValueError(
                f"fetch must be 'recorded', 'live' or a function, not {fetch!r}"
            )
        return (
            live_fetcher()
            if fetch == "live"
            else recorded_fetcher(self._table("web_responses"))
        )

    def run_files(self, runs_dir: str | None = None) -> DataFrame:
        """Return run files from ``<runs_dir>/<model_name>/<run_id>``, or from ``text_files``."""
        if runs_dir is None:
            return run_files(self._table("text_files"))
        return scan_run_folders(self.spark, runs_dir)

    def model(
        self, model: ModelLoader | str, tracking_dir: str | None = None
    ) -> ModelLoader:
        """Return a model loader for an ``.onnx`` file, another weights path or the ``best`` run.

        A custom loader is returned unchanged.
        """
        if callable(model):
            return model
        if model.endswith(".onnx"):
            return open_weights_file(model)
        if model == "best":
            return self.model_of(self.best_run(tracking_dir).first(), tracking_dir)
        return built_in_detector(self.weights(model))

    def model_of(
        self,
        run: Row,
        tracking_dir: str | None,
        open_weights: WeightsOpener = built_in_detector,
    ) -> ModelLoader:
        """Return a model loader for the weights referenced by a ``best_run`` row."""
        if tracking_dir is None or run.run_id is None:
            return self.model(run.weights_path)
        return open_weights(
            RunLog(self.spark, tracking_dir).read_weights(run.weights_path)
        )

    def weights(self, path: str) -> str:
        """Read weights from storage for a URI or a ``/``, ``./`` or ``../`` path, else ``text_files``."""
        is_storage_path = path.startswith(("/", "./", "../")) or ":/" in path
        return (
            read_text(path)
            if is_storage_path
            else read_weights(self._table("text_files"), path)
        )

    def best_run(self, tracking_dir: str | None = None) -> DataFrame:
        """Select the best run logged to ``tracking_dir`` if given, otherwise from ``text_files``."""
        if tracking_dir is None:
            return best_run(
                aggregate_run_scores_and_weights(
                    scan_metrics_and_weights(self._table("text_files"))
                )
            )
        run_log = RunLog(self.spark, tracking_dir)
        if not run_log.versions.loads():
            raise FileNotFoundError(f"nothing has been logged to {tracking_dir}")
        return best_run(run_log.candidates())

    def _table(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table_name)
