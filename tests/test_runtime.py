"""Tests for the shared directory, scratch tables, query plans and the CLI."""

from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from boxwright import cli
from boxwright.queries import scans, statistics
from boxwright.rowwise import map_rows
from boxwright.runtime import (
    EXPENSIVE_ROWS_PER_TASK,
    broadcast_if_small,
    run_concurrently,
    get_session,
    group_task_count,
    materialize,
    releases_scratch,
    scratch_scope,
    get_shared_dir,
    rebalance_scan,
    target_task_count,
)
from boxwright.sources.files import scan_downloaded_images
from boxwright.sources.tables import read_repartitioned
from boxwright.storage import locate, to_plain_path
from tests.support.compare import read_table_rows


def test_user_config_overrides_recommended_defaults(spark, configure):
    configure("spark.sql.parquet.columnarReaderBatchSize", "64")
    conf = get_session().conf
    assert conf.get("spark.sql.parquet.columnarReaderBatchSize") == "64"
    assert conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_shared_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_shared_dir(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "location", ["file:{}/a b", "file://{}/a b/", "{}/x/../a b", "./a b"]
)
def test_locate_resolves_paths_like_spark(spark, location):
    assert locate(location.format(Path.cwd()))[1] == f"{Path.cwd()}/a b"


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(to_plain_path(materialize(spark.range(1)).inputFiles()[0]))

    outer_file = create_scratch_file()
    assert outer_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope():
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert outer_file.exists() and not any(
        file.parent.exists() for file in scoped_files
    )


def test_job_retains_only_scratch_tables_read_by_its_result(spark):
    files = []

    @releases_scratch
    def job():
        intermediate_df = materialize(spark.range(3))
        result_df = materialize(intermediate_df.filter("id > 0"))
        files.extend(
            Path(to_plain_path(df.inputFiles()[0]))
            for df in (intermediate_df, result_df)
        )
        return result_df

    with scratch_scope():
        assert job().count() == 2
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()
    assert all(hasattr(job, "__wrapped__") for job in cli.jobs().values())


@pytest.mark.parametrize("n_rows, is_broadcast", [(10, True), (11, False)])
def test_broadcast_if_small_respects_row_limit(spark, configure, n_rows, is_broadcast):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = spark.range(50).join(
        broadcast_if_small(spark.range(n_rows), limit=10), "id"
    )
    assert len(joined_df.collect()) == n_rows
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_map_rows_keeps_results_aligned_when_large_row_flushes_batch_early(spark):
    def make_payload(row_id):
        return {"data": bytes(40 << 20 if row_id == 100 else row_id)}

    mapped_df = map_rows(
        spark.range(600).coalesce(1),
        lambda: nullcontext(make_payload),
        ["id"],
        "data BINARY",
    )
    sizes = mapped_df.selectExpr("id", "length(data)").collect()
    assert sizes == [
        (row_id, 40 << 20 if row_id == 100 else row_id) for row_id in range(600)
    ]


def test_rebalance_scan_skips_shuffle_with_enough_partitions(spark):
    many_partitions_df = spark.range(100, numPartitions=50)
    assert rebalance_scan(many_partitions_df) is many_partitions_df
    rebalanced_df = rebalance_scan(spark.range(100, numPartitions=1))
    assert rebalanced_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("n_splits", [1, 20])
def test_rebalance_scan_splits_oversized_partitions(spark, n_splits):
    df = rebalance_scan(
        spark.range(40 * EXPENSIVE_ROWS_PER_TASK, numPartitions=n_splits)
    )
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    assert (
        sum(sizes) == 40 * EXPENSIVE_ROWS_PER_TASK
        and max(sizes) < 1.1 * EXPENSIVE_ROWS_PER_TASK
    )


def test_file_scans_use_predicate_pushdown_and_column_pruning(spark, data_dirs, capsys):
    def explain_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    boxes_plan = explain_plan(statistics.images_per_class(spark, data_dirs["awkward"]))
    assert (
        "In(label_id" in boxes_plan
        and "struct<image_id:string,label_id:string>" in boxes_plan
    )
    assert "Join" not in boxes_plan
    files_df = read_repartitioned(spark, data_dirs["awkward"], "image_files")
    assert "StringStartsWith(file_path,data/)" in explain_plan(
        scan_downloaded_images(files_df)
    )
    labels_plan = explain_plan(scans.scan_yolo_labels(spark, data_dirs["awkward"]))
    assert (
        "StringStartsWith(file_path,dataset/labels/)" in labels_plan
        and "Exchange" not in labels_plan
    )


def test_cli_passes_job_options_and_writes_result(spark, data_dirs, tmp_path):
    args = ['targets=["TAXI", "cart"]', "--result", f"{tmp_path}/result"]
    cli.main(["class_weights", data_dirs["awkward"], *args])
    names = {name for (name,) in read_table_rows(tmp_path / "result", "label_name")}
    assert names == {"Taxi", "TAXI", "Cart"}


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in [*cli.jobs(), "import_tables"])


def test_group_task_count_is_bounded_by_cluster_size(spark):
    min_tasks = target_task_count(spark)
    assert [group_task_count(spark, n) for n in (0, 3 * min_tasks)] == [
        min_tasks,
        3 * min_tasks,
    ]
    assert group_task_count(spark, 10**6) == group_task_count(spark, 10**9)
