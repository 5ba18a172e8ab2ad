"""Log completed training runs and register them as model versions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.operators.runs import (
    METRIC_NAMES,
    MODEL_DESCRIPTION,
    PROMOTION_THRESHOLD,
    VERSION_TAGS,
    artifact_catalog,
    unpivot_metrics,
    assign_next_versions,
    summarize_runs,
    version_tags,
)
from boxwright.runtime import run_concurrently, materialize
from boxwright.sinks.artifacts import ARTIFACT_KEY, ArtifactStore
from boxwright.sinks.stores import AppendOnlyStore
from boxwright.sinks.tables import write_report
from boxwright.sources.runs import RESULT_COLUMNS, RUN_KEY, run_file_relative_path

_RUN_KEY_SCHEMA = "model_name STRING, run_id STRING"


class RunLog:
    """A folder's ``runs``, ``metrics``, ``artifacts``, ``versions`` and ``models`` tables.

    Artifacts from run folders on disk are copied into ``archive``. Artifacts from a table of text
    files are stored inline in ``artifacts``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, columns: str) -> AppendOnlyStore:
            return AppendOnlyStore(
                spark, f"{folder}/{name}", f"{_RUN_KEY_SCHEMA}, {columns}"
            )

        self.folder = folder
        self.runs = make_table(
            "runs", "experiment STRING, run_name STRING, params MAP<STRING, STRING>"
        )
        self.metrics = make_table("metrics", "name STRING, metric_value DOUBLE")
        self.artifacts = make_table(
            "artifacts",
            "kind STRING, artifact_path STRING, file_path STRING, file_text STRING",
        )
        self.versions = make_table(
            "versions", "version BIGINT, stage STRING, tags MAP<STRING, STRING>"
        )
        self.models = AppendOnlyStore(
            spark, f"{folder}/models", "model_name STRING, description STRING"
        )
        self.archive = ArtifactStore(spark, folder)

    def weights(self) -> DataFrame:
        """Return the weights artifacts whose content is stored inline or in the archive."""
        weight_artifacts = self.artifacts.read().filter("kind = 'weights'")
        joined = weight_artifacts.join(self.archive.table.read(), ARTIFACT_KEY, "left")
        return joined.filter("file_text IS NOT NULL OR sha256 IS NOT NULL")

    def read_weights(self, file_path: str) -> bytes:
        """Return the content of the weights that were logged from ``file_path``."""
        for row in self.weights().filter(F.col("file_path") == file_path).take(1):
            key = [row[name] for name in ARTIFACT_KEY]
            return self.archive.read(*key) if row.sha256 else row.file_text.encode()
        raise FileNotFoundError(
            f"no weights from {file_path} are logged in {self.folder}"
        )

    def candidates(self) -> DataFrame:
        """Return logged runs in the schema ``best_run`` expects, with model as experiment id."""
        scores = self.metrics.read().filter(F.col("name") == METRIC_NAMES["map50"])
        return (
            scores.filter("metric_value > -1")
            .join(self.weights(), RUN_KEY)
            .selectExpr(
                "model_name AS experiment_id",
                "run_id",
                "metric_value AS map50",
                "file_path AS weights_path",
            )
        )

    def search_table(self) -> DataFrame:
        """Return one row per run and parameter or metric, with the run's experiment and name."""
        runs = self.runs.read()
        run_columns = [*RUN_KEY, "experiment", "run_name"]
        params = runs.selectExpr(
            *run_columns, "'param' AS kind", "explode(params) AS (name, param_value)"
        )
        metrics = runs.join(self.metrics.read(), RUN_KEY).selectExpr(
            *run_columns, "'metric' AS kind", "name", "metric_value"
        )
        return params.unionByName(metrics, allowMissingColumns=True)


def _log_run_summaries(summaries: DataFrame, log: RunLog) -> None:
    # Each table skips runs it already has, so a rerun recovers from a failure between the writes.
    valid_runs = summaries.filter("status = 'ok'")
    invalid_runs = summaries.filter("status != 'ok'").select(*RUN_KEY, "status")
    run_concurrently(
        summaries.sparkSession,
        lambda: log.runs.insert_new(valid_runs, RUN_KEY),
        lambda: log.metrics.insert_new(unpivot_metrics(valid_runs), RUN_KEY),
        lambda: write_report(invalid_runs, log.folder, "unusable_runs"),
    )


def record_runs(runs: DataFrame, log: RunLog) -> DataFrame:
    """Log the parameters and final metrics of the ``run_files`` that have valid results."""
    _log_run_summaries(materialize(summarize_runs(runs)), log)
    return log.search_table()


def log_training_runs(
    runs: DataFrame,
    registry: DataFrame | None,
    log: RunLog,
    threshold: float = PROMOTION_THRESHOLD,
    tags: Mapping[str, str] = VERSION_TAGS,
    description: str = MODEL_DESCRIPTION,
    run_folders: str | None = None,
) -> DataFrame:
    """Log and version unregistered runs with their artifacts, promoting them by ``threshold``.

    ``registry`` lists externally registered versions, which are imported into the versions table.
    Each version is tagged with ``tags`` and its run's parameters, and each new model gets
    ``description``. If the runs were scanned from ``run_folders`` on disk, their artifacts are
    archived from there. Versions are written last, so a run only counts as logged once all other
    writes have succeeded. Returns the runs registered by this call.
    """
    spark = runs.sparkSession
    local_versions = log.versions.read().select(*RUN_KEY, "version")
    registry = local_versions.limit(0) if registry is None else registry
    imported, summaries = run_concurrently(
        spark,
        lambda: materialize(log.versions.unknown(registry, ["model_name", "version"])),
        lambda: materialize(summarize_runs(runs)),
    )
    registered = local_versions.unionByName(registry)
    unregistered = summaries.join(registered, RUN_KEY, "left_anti")
    valid_runs = unregistered.filter("status = 'ok'")
    artifacts = artifact_catalog(runs).join(valid_runs, RUN_KEY, "left_semi")
    model_names = (
        valid_runs.select("model_name").union(imported.select("model_name")).distinct()
    )
    models = model_names.withColumn("description", F.lit(description))
    versions, *_ = run_concurrently(
        spark,
        lambda: materialize(assign_next_versions(valid_runs, registered, threshold)),
        lambda: _log_run_summaries(unregistered, log),
        lambda: log.artifacts.insert_new(artifacts, RUN_KEY),
        lambda: log.models.insert_new(models, ["model_name"]),
    )
    if run_folders is not None:
        log.archive.archive(artifacts, run_folders, run_file_relative_path())
    imported_versions = imported.join(summaries, RUN_KEY, "left")
    new_versions = versions.unionByName(imported_versions, allowMissingColumns=True)
    log.versions.append(new_versions.withColumn("tags", version_tags(tags)))
    return versions.select(*RUN_KEY, "version", "stage", *RESULT_COLUMNS)
