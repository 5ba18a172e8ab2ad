"""Content-addressed store for training run artifacts, kept unmodified and deduplicated.

Objects are stored in ``objects/`` by SHA-256, and the ``archived`` table maps each model, run and
artifact path to its object. Executors stream the files, so contents are never loaded into a row.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.operators.skew import prepare_for_skew_join
from boxwright.rowwise import RowFunction, map_rows
from boxwright.runtime import materialize, target_task_count
from boxwright.sinks.files import force_evaluation
from boxwright.sinks.stores import AppendOnlyStore
from boxwright.sources.runs import RUN_KEY
from boxwright.storage import InputFolder, OutputFolder

ARTIFACT_KEY = [*RUN_KEY, "artifact_path"]
_ARCHIVED = "model_name STRING, run_id STRING, artifact_path STRING, sha256 STRING, n_bytes BIGINT"


class ArtifactStore:
    """A directory of archived artifacts. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = AppendOnlyStore(spark, f"{folder}/archived", _ARCHIVED)
        self._objects = f"{folder}/objects"

    def archive(self, artifacts: DataFrame, folder: str, path: Column) -> None:
        """Copy each artifact from ``path`` under ``folder`` into the store, preserving the source.

        Already archived artifacts are not re-read or overwritten, and duplicate content is not
        copied. Each object is written atomically before the table references it.
        """
        candidates = artifacts.select(*ARTIFACT_KEY, path.alias("source"))
        new_artifacts = materialize(
            _compute_digests(
                self.table.unknown(candidates, ARTIFACT_KEY), folder, "sha256"
            )
        )
        unique_objects = new_artifacts.groupBy("sha256").agg(
            F.min("source").alias("source")
        )
        _copy(
            unique_objects.withColumn("target", _object_path()), folder, self._objects
        )
        self.table.append(new_artifacts)

    def read(self, model_name: str, run_id: str, artifact_path: str) -> bytes:
        """Return the content of one artifact, raising an error if its checksum does not match."""
        matches = self.table.read()
        for name, value in zip(ARTIFACT_KEY, (model_name, run_id, artifact_path)):
            matches = matches.filter(F.col(name) == value)
        for path, sha256 in matches.select(_object_path(), "sha256").take(1):
            return b"".join(
                _read_verified_chunks(InputFolder(self._objects), path, sha256)
            )
        raise FileNotFoundError(
            f"{model_name}/{run_id}/{artifact_path} is not archived"
        )

    def restore(self, folder: str, condition: Column | str = "true") -> None:
        """Restore matching artifacts to ``<model_name>/<run_id>/<artifact_path>`` if missing."""
        path_cols = {
            "source": _object_path(),
            "target": F.concat_ws("/", *ARTIFACT_KEY),
        }
        _copy(
            self.table.read().filter(condition).withColumns(path_cols),
            self._objects,
            folder,
        )

    def verify(self) -> DataFrame:
        """Read each object once and return every artifact's ``n_bytes`` and ``data_md5``.

        ``n_sharing`` is the number of artifacts with identical content.
        """
        archived = self.table.read().drop("n_bytes")
        ref_counts = archived.groupBy("sha256").agg(F.count("*").alias("n_sharing"))
        digests = _compute_digests(
            ref_counts.withColumn("source", _object_path()), self._objects, "md5"
        )
        with_digests = archived.join(prepare_for_skew_join(digests), "sha256")
        return with_digests.selectExpr(
            *ARTIFACT_KEY, "n_bytes", "md5 AS data_md5", "n_sharing"
        )


def _object_path() -> Column:
    return F.expr("concat(left(sha256, 2), '/', sha256)")


def _compute_digests(files: DataFrame, folder: str, algorithm: str) -> DataFrame:
    """Add each ``source`` file's ``n_bytes`` and its digest, in a column named after the algorithm."""
    input_folder = InputFolder(folder)

    def hash_file(source: str) -> dict:
        hasher = hashlib.new(algorithm, usedforsecurity=False)
        n_bytes = 0
        for chunk in input_folder.chunks(source):
            hasher.update(chunk)
            n_bytes += len(chunk)
        return {algorithm: hasher.hexdigest(), "n_bytes": n_bytes}

    repartitioned = files.repartition(target_task_count(files.sparkSession))
    digest_ddl = f"{algorithm} STRING"
    return map_rows(
        repartitioned,
        lambda: nullcontext(hash_file),
        ["source"],
        f"{digest_ddl}, n_bytes BIGINT",
    )


def _read_verified_chunks(
    folder: InputFolder, path: str, sha256: str
) -> Iterator[bytes]:
    hasher = hashlib.sha256()
    for chunk in folder.chunks(path):
        hasher.update(chunk)
        yield chunk
    if hasher.hexdigest() != sha256:
        raise OSError(f"{path} has changed since its digest was taken")


def _copy(files: DataFrame, source_folder: str, target_folder: str) -> None:
    """Copy each ``source`` to its ``target``, verifying ``sha256`` and skipping existing targets."""
    sources = InputFolder(source_folder)
    existing_targets = InputFolder(target_folder)
    targets = OutputFolder(target_folder)

    @contextmanager
    def open_task() -> Iterator[RowFunction]:
        def copy_file(source: str, target: str, sha256: str) -> dict:
            if not existing_targets.has(target):
                write(target, _read_verified_chunks(sources, source, sha256))
            return {}

        with targets.writer() as write:
            yield copy_file

    repartitioned = files.select("source", "target", "sha256").repartition(
        target_task_count(files.sparkSession)
    )
    force_evaluation(map_rows(repartitioned, open_task, repartitioned.columns))
