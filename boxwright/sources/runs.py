"""Read trainer and experiment tracker artifacts: results, settings, metric logs and weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.functions import text
from boxwright.functions.paths import join_path
from boxwright.runtime import materialize
from boxwright.sources.files import decode_text_files, match_files, read_files
from boxwright.sources.listing import list_folder

RUN_KEY = ["model_name", "run_id"]
TRACKED_RUN_KEY = ["experiment_id", "run_id"]
DEFAULT_WEIGHTS_PATH = "weights/default.pt"

# Maps each metric name to its column in the trainer's results.csv.
RESULT_COLUMNS = {
    "map50": "metrics/mAP50(B)",
    "map50_95": "metrics/mAP50-95(B)",
    "train_box_loss": "train/box_loss",
    "val_box_loss": "val/box_loss",
}


def run_files(files: DataFrame, folder: str = "runs") -> DataFrame:
    """Return files under ``<folder>/<model_name>/<run_id>``; ``name`` is the run-relative path."""
    depth = folder.count("/") + 3
    matched = match_files(files, f"{folder}/<model_name>/<run_id>/**")
    return matched.withColumn(
        "name", F.get(F.split("file_path", "/", depth + 1), depth)
    )


def list_run_files(
    spark: SparkSession, folder: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """List the ``<model_name>/<run_id>`` directories on storage in the format of ``run_files``.

    Pass ``subfolders`` to restrict the listing.
    """
    listing = list_folder(spark, folder, subfolders)
    return run_files(listing.withColumn("file_path", join_path("runs", "file_path")))


def run_file_relative_path() -> Column:
    """Return the path of a file from ``list_run_files`` relative to the listed directory."""
    return F.regexp_replace("file_path", "^runs/", "")


def scan_run_folders(
    spark: SparkSession, folder: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """Like ``list_run_files``, but also read results and settings. No other file is opened."""
    files = list_run_files(spark, folder, subfolders)
    text_files = files.filter("name IN ('results.csv', 'args.yaml')")
    paths = text_files.select(
        *RUN_KEY, "name", run_file_relative_path().alias("file_path")
    )
    contents = decode_text_files(read_files(folder, paths)).drop("file_path")
    return materialize(files.join(contents, [*RUN_KEY, "name"], "left"))


def _filter_by_filename(files: DataFrame, name: str) -> DataFrame:
    # The cheap suffix check runs first to avoid splitting the path for most files.
    return files.filter(f"endswith(file_path, '/{name}') AND name = '{name}'")


def _scan_result_files(runs: DataFrame) -> DataFrame:
    header = F.split(text.header_line("file_text"), ",")
    positions = ", ".join(
        f"array_position(header, '{name}')" for name in RESULT_COLUMNS.values()
    )
    results = _filter_by_filename(runs, "results.csv").withColumn("header", header)
    return results.withColumn("positions", F.expr(f"array({positions})"))


def _with_metrics(lines: DataFrame) -> DataFrame:
    metrics = {
        name: text.finite_number(F.expr(f"get(cells, INT(positions[{index}]) - 1)"))
        for index, name in enumerate(RESULT_COLUMNS)
    }
    return lines.withColumn("cells", F.split("line", ",")).withColumns(metrics)


def scan_training_results(runs: DataFrame) -> DataFrame:
    """Return the metrics from every data row of each results file, with a 1-based ``row_no``."""
    numbered_lines = F.posexplode(text.data_lines("file_text")).alias(
        "position", "line"
    )
    lines = _scan_result_files(runs).select(*RUN_KEY, "positions", numbered_lines)
    return _with_metrics(lines).selectExpr(
        *RUN_KEY, "position + 1 AS row_no", *RESULT_COLUMNS
    )


def scan_final_results(runs: DataFrame) -> DataFrame:
    """Return the metrics from the last (not best) row of each results file, with a ``status``."""
    status_expr = """
        CASE WHEN line IS NULL THEN 'empty'
             WHEN array_contains(positions, 0) THEN 'bad_header'
             ELSE 'ok' END
    """
    last_lines = (
        _scan_result_files(runs)
        .withColumn("line", F.try_element_at(text.data_lines("file_text"), F.lit(-1)))
        .withColumn("status", F.expr(status_expr))
        .withColumn("line", F.expr("IF(status = 'ok', line, NULL)"))
    )
    return _with_metrics(last_lines).select(
        *RUN_KEY, "status", *RESULT_COLUMNS, "modified_at"
    )


def scan_run_settings(runs: DataFrame, params: Sequence[str]) -> DataFrame:
    """Return the ``experiment``, ``run_name`` and ``params`` map from each run's ``args.yaml``."""
    values = F.array(*[text.extract_setting("file_text", key) for key in params])
    param_map = F.map_from_arrays(F.lit(list(params)), values)
    return _filter_by_filename(runs, "args.yaml").select(
        *RUN_KEY,
        text.extract_setting("file_text", "experiment").alias("experiment"),
        text.extract_setting("file_text", "name").alias("run_name"),
        F.map_filter(param_map, lambda _, value: value.isNotNull()).alias("params"),
    )


def scan_registry(files: DataFrame, folder: str = "tracking/models") -> DataFrame:
    """Return each registered model version with the ``run_id`` it references."""
    entries = match_files(files, f"{folder}/<model_name>/version-<version>/meta.yaml")
    return entries.filter(F.col("version").rlike(r"^\d+\z")).select(
        "model_name",
        text.extract_setting("file_text", "run_id").alias("run_id"),
        F.col("version").cast("bigint"),
    )


def _scan_tracking_files(files: DataFrame, folder: str, pattern: str) -> DataFrame:
    matched = match_files(files, f"{folder}/<experiment_id>/<run_id>/{pattern}")
    return matched.filter(F.col("experiment_id").rlike(r"^\d+\z"))


def _parse_metric_history() -> Column:
    """Parse the second token of each non-blank metric log line as a number, or null if invalid."""
    lines = text.non_blank_lines("file_text")
    return F.transform(lines, lambda line: text.number(F.get(text.tokens(line), 1)))


_LOG_ERROR_EXPR = """
    CASE WHEN coalesce(array_size(history), 0) = 0 THEN 'no values'
         WHEN exists(history, value -> value IS NULL) THEN 'a line has no number' END
"""


def scan_metric_logs(files: DataFrame, folder: str = "tracking") -> DataFrame:
    """Return each tracked run's mAP50 ``history``, with any validation error in ``problem``."""
    logs = _scan_tracking_files(files, folder, "metrics/mAP50").withColumn(
        "history", _parse_metric_history()
    )
    return logs.selectExpr(
        "file_path", *TRACKED_RUN_KEY, "history", f"{_LOG_ERROR_EXPR} AS problem"
    )


def scan_metrics_and_weights(files: DataFrame, folder: str = "tracking") -> DataFrame:
    """Return one row per mAP50 log and per weights file, from a batch or streaming DataFrame.

    For a log, ``map50`` is the last value, or null if the log is malformed or that value is NaN or
    at most -1. For a weights file, ``weights_path`` is set.
    """
    is_log = "endswith(file_path, '/metrics/mAP50')"
    is_weights = "endswith(file_path, '/artifacts/best.pt')"
    return (
        _scan_tracking_files(files.filter(f"{is_log} OR {is_weights}"), folder, "*/*")
        .withColumn("history", F.when(F.expr(is_log), _parse_metric_history()))
        .withColumn("last", F.expr("nanvl(try_element_at(history, -1), NULL)"))
        .selectExpr(
            *TRACKED_RUN_KEY,
            f"IF({_LOG_ERROR_EXPR} IS NULL AND last > -1, last, NULL) AS map50",
            f"IF({is_log}, modified_at, NULL) AS logged_at",
            f"IF({is_weights}, file_path, NULL) AS weights_path",
        )
    )


def read_weights(files: DataFrame, path: str = DEFAULT_WEIGHTS_PATH) -> str:
    """Return the contents of the weights file at ``path``."""
    rows = files.filter(F.col("file_path") == path).select("file_text").collect()
    if not rows:
        raise FileNotFoundError(f"no weights at {path}")
    return rows[0].file_text
