"""Jobs that read, log, register and select training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.operators import runs as run_ops
from boxwright.plans import tracking as run_log
from boxwright.queries.inputs import Inputs
from boxwright.queries.sql_parts import (
    WHITE_SPACE,
    file_lines,
    parse_finite_double,
    number,
)
from boxwright.runtime import new_shared_path, releases_scratch
from boxwright.sinks.tables import write_report
from boxwright.sources import runs
from boxwright.sources.tables import read_table


def _read_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_files(read_table(spark, data_dir, "text_files"))


def _report_damaged_logs(logs: DataFrame, output: str) -> None:
    malformed_logs = logs.filter("problem IS NOT NULL").select("file_path", "problem")
    write_report(malformed_logs, output, "damaged_logs")


@releases_scratch
def scan_training_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the per-epoch results of all runs into one table and report runs with no results file.

    ``row_no`` follows file order, because epoch numbers restart when a run is resumed. Missing,
    non-numeric and non-finite values become null.
    """
    files = _read_run_files(spark, data_dir)
    folders = files.groupBy(*runs.RUN_KEY).agg(
        F.expr("any(name = 'results.csv') AS has_results")
    )
    missing_results = folders.filter("NOT has_results").drop("has_results")
    write_report(
        missing_results,
        output or new_shared_path(spark, "scan_training_results"),
        "missing_results",
    )
    return runs.scan_training_results(files)


_RESULTS_SQL = f"""
    result_lines AS (
        SELECT parts[2] AS model_name, parts[3] AS run_id, line_no, tokens,
               string_split(line, ',') AS cells,
               first(cells) OVER (PARTITION BY file_path ORDER BY line_no) AS header
        FROM {file_lines("runs/[^/]*/[^/]*/results[.]csv")}),
    results AS (
        SELECT model_name, run_id,
               row_number() OVER (PARTITION BY model_name, run_id ORDER BY line_no)::INT AS row_no,
               {parse_finite_double("cells[list_position(header, 'metrics/mAP50(B)')]")} AS map50,
               {parse_finite_double("cells[list_position(header, 'metrics/mAP50-95(B)')]")} AS map50_95,
               {parse_finite_double("cells[list_position(header, 'train/box_loss')]")} AS train_box_loss,
               {parse_finite_double("cells[list_position(header, 'val/box_loss')]")} AS val_box_loss,
               list_has_all(header, ['metrics/mAP50(B)', 'metrics/mAP50-95(B)',
                                     'train/box_loss', 'val/box_loss']) AS is_usable
        FROM result_lines WHERE line_no > 0 AND len(tokens) > 0),
    finals AS (
        SELECT * EXCLUDE (row_no, is_usable) FROM results WHERE is_usable
        QUALIFY row_no = max(row_no) OVER (PARTITION BY model_name, run_id))
"""
SCAN_TRAINING_RESULTS_SQL = (
    f"WITH {_RESULTS_SQL} SELECT * EXCLUDE (is_usable) FROM results"
)


@releases_scratch
def final_metrics(spark: SparkSession, data_dir: str, **gate) -> DataFrame:
    """Return each run's final metrics and whether they pass the quality gate.

    Metrics come from the last row of ``results.csv``, not the best epoch. For a run without
    metrics, ``status`` gives the reason.
    Settings: ``threshold``.
    """
    metrics = run_ops.final_metrics(_read_run_files(spark, data_dir)).drop(
        "modified_at"
    )
    return metrics.withColumn("passes_gate", run_ops.passes_gate(**gate))


FINAL_METRICS_SQL = f"""
    WITH {_RESULTS_SQL},
    folders AS (
        SELECT split_part(file_path, '/', 2) AS model_name, split_part(file_path, '/', 3) AS run_id,
               bool_or(regexp_full_match(file_path, 'runs/[^/]*/[^/]*/results[.]csv')) AS has_file
        FROM text_files WHERE regexp_matches(file_path, '^runs/[^/]*/[^/]*/') GROUP BY 1, 2)
    SELECT model_name, run_id,
           CASE WHEN NOT has_file THEN 'missing' WHEN is_usable IS NULL THEN 'empty'
                WHEN is_usable THEN 'ok' ELSE 'bad_header' END AS status,
           map50, map50_95, train_box_loss, val_box_loss,
           coalesce(map50 >= 0.7, false) AS passes_gate
    FROM folders LEFT JOIN finals USING (model_name, run_id)
    LEFT JOIN (SELECT DISTINCT model_name, run_id, is_usable FROM results)
    USING (model_name, run_id)
"""


@releases_scratch
def artifact_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artifact files of each run with their destination paths.

    Artifacts are the results, best weights, known plots and validation examples. File contents
    are not read.
    """
    return run_ops.artifact_catalog(_read_run_files(spark, data_dir)).drop("file_text")


ARTIFACT_CATALOG_SQL = """
    SELECT file_path, split_part(file_path, '/', 2) AS model_name,
           split_part(file_path, '/', 3) AS run_id, kind,
           folder || split_part(file_path, '/', -1) AS artifact_path
    FROM text_files JOIN (VALUES
        ('results', '', 'results[.]csv'), ('weights', '', 'weights/best[.]pt'),
        ('training_plots', 'training_plots/',
         '(results|confusion_matrix(_normalized)?|(F1|P|R|PR)_curve)[.]png'),
        ('training_plots', 'training_plots/', 'labels(_correlogram)?[.]jpg'),
        ('val_examples', 'val_examples/', 'val_batch[^/]*[.]jpg')) kinds(kind, folder, pattern)
    ON regexp_full_match(file_path, 'runs/[^/]*/[^/]*/' || pattern)
"""


@releases_scratch
def record_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record each run's parameters and final metrics, and return them in long format.

    One row per run and parameter or metric name makes runs easy to query. Already recorded runs
    are skipped, and runs without usable results are reported.
    """
    log = run_log.RunLog(spark, output or new_shared_path(spark, "record_runs"))
    return run_log.record_runs(_read_run_files(spark, data_dir), log)


_SETTINGS_SQL = f"""
    settings AS (
        SELECT parts[2] AS model_name, parts[3] AS run_id,
               trim(split_part(line, ':', 1), {WHITE_SPACE}) AS name,
               max_by(trim(line[instr(line, ':') + 1:], {WHITE_SPACE}), line_no) AS setting
        FROM {file_lines("runs/[^/]*/[^/]*/args[.]yaml")} WHERE contains(line, ':')
        GROUP BY 1, 2, 3)
"""
RECORD_RUNS_SQL = f"""
    WITH {_RESULTS_SQL},
    {_SETTINGS_SQL},
    titles AS (
        SELECT model_name, run_id, max(setting) FILTER (name = 'experiment') AS experiment,
               max(setting) FILTER (name = 'name') AS run_name
        FROM settings GROUP BY 1, 2),
    entries AS (
        SELECT model_name, run_id, 'param' AS kind, name, setting AS param_value,
               NULL::DOUBLE AS metric_value
        FROM settings SEMI JOIN finals USING (model_name, run_id)
        WHERE name IN ('epochs', 'imgsz', 'batch', 'optimizer', 'lr0')
        UNION ALL
        SELECT model_name, run_id, 'metric',
               unnest(['mAP50', 'mAP50-95', 'train_box_loss', 'val_box_loss']), NULL,
               unnest([map50, map50_95, train_box_loss, val_box_loss])
        FROM finals)
    SELECT model_name, run_id, experiment, run_name, kind, name, param_value, metric_value
    FROM entries LEFT JOIN titles USING (model_name, run_id)
"""


@releases_scratch
def log_training_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_folders: str | None = None,
    **settings,
) -> DataFrame:
    """Log unregistered runs as new model versions and promote those that pass the quality gate.

    Versions are assigned in run completion order. Promotion to Production depends only on the
    run's own final mAP50, and earlier versions are never demoted. Returns the newly logged runs.
    Settings: ``threshold``, ``tags``, ``description``.
    """
    return run_log.log_training_runs(
        Inputs(spark, data_dir).run_files(run_folders),
        runs.scan_registry(read_table(spark, data_dir, "text_files")),
        run_log.RunLog(spark, output or new_shared_path(spark, "log_training_runs")),
        run_folders=run_folders,
        **settings,
    )


_REGISTRY_PATH_PATTERN = "tracking/models/[^/]*/version-([0-9]+)/meta[.]yaml"
LOG_TRAINING_RUNS_SQL = f"""
    WITH {_RESULTS_SQL},
    highest AS (
        SELECT split_part(file_path, '/', 3) AS model_name,
               max(regexp_extract(file_path, '{_REGISTRY_PATH_PATTERN}', 1)::BIGINT) AS n
        FROM text_files WHERE regexp_full_match(file_path, '{_REGISTRY_PATH_PATTERN}') GROUP BY 1),
    registered AS (
        SELECT parts[3] AS model_name, trim(line[8:], {WHITE_SPACE}) AS run_id
        FROM {file_lines(_REGISTRY_PATH_PATTERN)} WHERE starts_with(line, 'run_id:'))
    SELECT model_name, run_id,
           coalesce(n, 0) + row_number() OVER (PARTITION BY model_name ORDER BY modified_at, run_id)
               AS version,
           IF(map50 >= 0.7, 'Production', 'None') AS stage,
           map50, map50_95, train_box_loss, val_box_loss
    FROM finals ANTI JOIN registered USING (model_name, run_id) LEFT JOIN highest USING (model_name)
    JOIN text_files ON file_path = concat_ws('/', 'runs', model_name, run_id, 'results.csv')
"""


@releases_scratch
def tag_model_versions(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings
) -> DataFrame:
    """Log the completed runs and return the model registry with tags and descriptions.

    Each version is tagged with its model type, task and main hyperparameters. ``is_new`` flags
    versions added by logging, as opposed to those imported from the registry files.
    Settings: same as ``log_training_runs``.
    """
    log = run_log.RunLog(spark, output or new_shared_path(spark, "tag_model_versions"))
    log_training_runs(spark, data_dir, log.folder, **settings)
    model_versions = log.versions.read().join(log.models.read(), "model_name")
    return model_versions.selectExpr(
        "model_name",
        "version",
        "run_id",
        "stage IS NOT NULL AS is_new",
        "tags",
        "description",
    )


TAG_MODEL_VERSIONS_SQL = f"""
    WITH {_SETTINGS_SQL},
    named AS (
        SELECT file_path, trim(line[8:], {WHITE_SPACE}) AS run_id
        FROM {file_lines(_REGISTRY_PATH_PATTERN)} WHERE starts_with(line, 'run_id:')),
    versions AS (
        SELECT split_part(file_path, '/', 3) AS model_name,
               regexp_extract(file_path, '{_REGISTRY_PATH_PATTERN}', 1)::BIGINT AS version,
               run_id, false AS is_new
        FROM text_files LEFT JOIN named USING (file_path)
        WHERE regexp_full_match(file_path, '{_REGISTRY_PATH_PATTERN}')
        UNION ALL
        SELECT model_name, version, run_id, true FROM ({LOG_TRAINING_RUNS_SQL})),
    tagged AS (
        SELECT model_name, run_id, list(name) AS names, list(setting) AS texts FROM settings
        WHERE name IN ('imgsz', 'epochs', 'optimizer') GROUP BY 1, 2)
    SELECT versions.*,
           map(list_concat(['model_type', 'task'], names),
               list_concat(['YOLOv11', 'vehicle_detection'], texts)) AS tags,
           'YOLOv11 model for vehicle detection' AS description
    FROM versions LEFT JOIN tagged USING (model_name, run_id)
"""


@releases_scratch
def scan_metric_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read each tracked run's mAP50 history, dropping and reporting logs with any malformed line.

    ``is_final`` flags the value that ``select_best_model`` uses to rank the run.
    """
    logs = runs.scan_metric_logs(read_table(spark, data_dir, "text_files"))
    _report_damaged_logs(logs, output or new_shared_path(spark, "scan_metric_logs"))
    return run_ops.metric_history(logs)


_HISTORY_SQL = f"""
    history AS (
        SELECT parts[2] AS experiment_id, parts[3] AS run_id,
               row_number() OVER (PARTITION BY file_path ORDER BY line_no)::INT AS row_no,
               nullif({number("tokens[2]")}, 'nan'::DOUBLE) AS map50,
               line_no = max(line_no) OVER (PARTITION BY file_path) AS is_final
        FROM {file_lines("tracking/[0-9]+/[^/]*/metrics/mAP50")} WHERE len(tokens) > 0
        QUALIFY bool_and({number("tokens[2]")} IS NOT NULL) OVER (PARTITION BY file_path))
"""
SCAN_METRIC_LOGS_SQL = f"WITH {_HISTORY_SQL} SELECT * FROM history"

SERVABLE_RUNS_SQL = f"""
    WITH {_HISTORY_SQL}
    SELECT experiment_id, run_id, map50, file_path AS weights_path
    FROM history JOIN text_files
    ON file_path = concat_ws('/', 'tracking', experiment_id, run_id, 'artifacts/best.pt')
    WHERE is_final AND map50 > -1
"""


@releases_scratch
def select_best_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tracking: str | None = None,
) -> DataFrame:
    """Select the best tracked run's weights for serving, falling back to the default weights.

    Runs are ranked by final mAP50 and are eligible only if their metric log is valid and their
    weights exist. Always returns one row. To select from the output of ``log_training_runs``,
    pass its path as ``tracking``.
    """
    if tracking is None:
        logs = runs.scan_metric_logs(read_table(spark, data_dir, "text_files"))
        _report_damaged_logs(
            logs, output or new_shared_path(spark, "select_best_model")
        )
    return Inputs(spark, data_dir).best_run(tracking)


SELECT_BEST_MODEL_SQL = f"""
    SELECT best.experiment_id, best.run_id, best.map50,
           coalesce(best.weights_path, 'weights/default.pt') AS weights_path, n_qualified
    FROM (SELECT first(run ORDER BY map50 DESC, experiment_id, run_id) AS best,
                 count(*) AS n_qualified
          FROM ({SERVABLE_RUNS_SQL}) run)
"""
