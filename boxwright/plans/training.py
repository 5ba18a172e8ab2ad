"""Train and validate models on a dataset folder.

``pictures`` and ``label_files`` come from ``boxwright.sources.dataset``. A run folder contains
``args.yaml``, ``results.csv`` and ``weights/best.pt``, which the serving jobs accept as a model.
"""

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.boxes import centre_to_edges
from boxwright.functions.classes import CLASS_INDEX, MIN_CONFIDENCE, class_id_of, lookup
from boxwright.imaging.detector import ModelLoader
from boxwright.imaging.network import Network
from boxwright.imaging.regions import ProposalConfig
from boxwright.operators import learning
from boxwright.operators.detection import detect_objects, filter_detections
from boxwright.operators.evaluation import mean_average_precision, precision_and_recall
from boxwright.operators.pictures import filter_readable
from boxwright.operators.runs import VERSION_TAGS
from boxwright.operators.sampling import SPLIT_SEED
from boxwright.operators.statistics import count_boxes, with_class_weights
from boxwright.plans import export
from boxwright.plans.tracking import RunLog, log_training_runs
from boxwright.runtime import run_concurrently, materialize
from boxwright.schemas import COORDINATES, MEASURES
from boxwright.sinks.tables import write_table
from boxwright.sources.dataset import IMAGE_KEY, filter_valid_boxes
from boxwright.sources.runs import (
    RESULT_COLUMNS,
    RUN_KEY,
    scan_run_folders,
    scan_training_results,
)
from boxwright.storage import claim_folder, read_text, write_text

logger = logging.getLogger(__name__)

BEST_WEIGHTS_PATH = "weights/best.pt"

_MODEL_TAGS = {**VERSION_TAGS, "model_type": "region_classifier"}
_MODEL_DESCRIPTION = "Classifier of colour regions for vehicle detection"
_TRAIN, _VAL = "split = 'train'", "split = 'val'"


def _parse_ground_truth(label_files: DataFrame) -> DataFrame:
    """Return the distinct valid boxes in the label files, in the schema used for box matching."""
    boxes = (
        filter_valid_boxes(label_files)
        .drop("line_no")
        .distinct()
        .withColumns(centre_to_edges())
    )
    box = F.struct("class_id", *MEASURES).alias("box")
    return boxes.select(*IMAGE_KEY, "class_id", *COORDINATES, box)


def _regions_and_ground_truth(
    pictures: DataFrame, label_files: DataFrame, proposal_config: ProposalConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the region proposals and ground-truth boxes of the readable, labelled images."""
    regions = learning.picture_regions(pictures, proposal_config)
    proposals = regions.join(label_files, IMAGE_KEY, "left_semi")
    proposals, ground_truth = run_concurrently(
        pictures.sparkSession,
        lambda: materialize(proposals),
        lambda: materialize(_parse_ground_truth(label_files)),
    )
    return learning.explode_regions(proposals), ground_truth.join(
        proposals, IMAGE_KEY, "left_semi"
    )


def _validation_scores(
    detections: DataFrame, ground_truth: DataFrame, model_ids: Sequence[str]
) -> list[dict]:
    """Return each model's validation mAP, given the output of ``detect_in_regions``."""
    unit_size = {"image_width": F.lit(1), "image_height": F.lit(1)}
    val_detections = detections.filter(_VAL).withColumns(
        {"class_id": F.col("predicted_class"), **unit_size}
    )
    scores = mean_average_precision(val_detections, ground_truth.filter(_VAL))
    return _collect_model_metrics(scores, model_ids, default=0.0)


def _box_losses(detections: DataFrame, model_ids: Sequence[str]) -> list[dict]:
    """Return one minus each model's mean IoU, counting misclassified detections as IoU 0.

    This is computed for the run log only; training minimises the classification loss.
    """
    loss_expr = "1 - avg(IF(predicted_class = class_id, iou, 0))"
    losses = detections.groupBy("model_id").agg(
        F.expr(f"{loss_expr} FILTER (WHERE {_TRAIN}) AS train_box_loss"),
        F.expr(f"{loss_expr} FILTER (WHERE {_VAL}) AS val_box_loss"),
    )
    return _collect_model_metrics(losses, model_ids, default=1.0)


def _compute_result_rows(
    detections: DataFrame, ground_truth: DataFrame, model_ids: Sequence[str]
) -> list[dict]:
    """Return one ``results.csv`` row per model."""
    scores, losses = run_concurrently(
        detections.sparkSession,
        lambda: _validation_scores(detections, ground_truth, model_ids),
        lambda: _box_losses(detections, model_ids),
    )
    return [score | loss for score, loss in zip(scores, losses)]


def _collect_model_metrics(
    metrics: DataFrame, model_ids: Sequence[str], default: float
) -> list[dict]:
    """Collect one row of metrics per model, using ``default`` for models with no detections."""
    metric_names = metrics.drop("model_id").columns
    rows = {row.model_id: row for row in metrics.fillna(default).collect()}
    return [
        {n: rows[key][n] if key in rows else default for n in metric_names}
        for key in model_ids
    ]


def _write_results(folder: str, epochs: Sequence[Mapping[str, float]]) -> None:
    """Write ``results.csv`` with the column names that run logging expects."""
    metrics = [name for name in RESULT_COLUMNS if name in epochs[0]]
    rows = [["epoch", *[RESULT_COLUMNS[name] for name in metrics]]]
    rows += [
        [epoch_no, *map(result.get, metrics)]
        for epoch_no, result in enumerate(epochs, 1)
    ]
    write_text(
        folder, "results.csv", "".join(",".join(map(str, row)) + "\n" for row in rows)
    )


def _write_settings(folder: str, **settings) -> None:
    entries = {"names": list(CLASS_INDEX), "optimizer": "L-BFGS", **settings}
    write_text(
        folder,
        "args.yaml",
        "".join(f"{key}: {value}\n" for key, value in entries.items()),
    )


def validate_detector(
    pictures: DataFrame,
    label_files: DataFrame,
    load_model: ModelLoader,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return precision and recall per class on the readable, labelled validation images.

    Model classes are matched to dataset classes by name, ignoring case.
    """
    labels = label_files.filter(_VAL)
    scored = filter_readable(detect_objects(pictures.filter(_VAL), load_model))
    scored, ground_truth = run_concurrently(
        pictures.sparkSession,
        lambda: materialize(scored.join(labels, IMAGE_KEY, "left_semi")),
        lambda: materialize(_parse_ground_truth(labels)),
    )
    detections = scored.selectExpr(
        "*", "posexplode(detections) AS (position, found)"
    ).selectExpr(
        "concat(image_id, '/', position) AS detection_id",
        "'' AS model_id",
        "image_id",
        "width AS image_width",
        "height AS image_height",
        "found.*",
    )
    class_id = class_id_of(
        F.lower("label_name"), [name.lower() for name in CLASS_INDEX]
    )
    filtered = filter_detections(detections, min_confidence, CLASS_INDEX).withColumn(
        "class_id", class_id
    )
    return precision_and_recall(
        materialize(filtered), ground_truth.join(scored, IMAGE_KEY, "left_semi")
    )


def train_detector(
    pictures: DataFrame,
    label_files: DataFrame,
    output: str,
    iterations: int = learning.MAX_ITERATIONS,
    **proposal_settings,
) -> DataFrame:
    """Train a two-stage detector from scratch and return its detections on the validation split.

    Uniformly shaded patches are proposed as regions according to ``ProposalConfig``, and a
    classifier is fitted on the training split to identify the vehicles among them. ``output``
    becomes a run folder that can be logged. The detections use the weights reloaded from it.
    """
    proposal_config = ProposalConfig(**proposal_settings)
    settings = {"iterations": iterations, **proposal_config._asdict()}
    claim_folder(output, "train_detector", **settings)
    pictures = pictures.filter(f"{_TRAIN} OR {_VAL}")
    regions, ground_truth = _regions_and_ground_truth(
        pictures, label_files, proposal_config
    )
    examples = materialize(learning.label_regions(regions, ground_truth))
    network = learning.fit_classifier(examples.filter(_TRAIN), iterations=iterations)
    write_text(
        output, BEST_WEIGHTS_PATH, replace(network, proposals=proposal_config).to_json()
    )
    _write_settings(output, **settings, regularization=learning.REG_PARAM)

    reloaded = {"best": Network.from_json(read_text(f"{output}/{BEST_WEIGHTS_PATH}"))}
    detections = materialize(learning.detect_in_regions(examples, reloaded))
    _write_results(
        output, _compute_result_rows(detections, ground_truth, list(reloaded))
    )
    detections = write_table(
        detections.filter(_VAL).drop("class_id", "iou"), f"{output}/detections"
    )
    edges = ["x1 AS x_min", "x2 AS x_max", "y1 AS y_min", "y2 AS y_max"]
    return detections.selectExpr(
        "image_id", "predicted_class AS class_id", "confidence", *edges
    )


def train_weighted_box_classifier(
    pictures: DataFrame,
    label_files: DataFrame,
    output: str,
    iterations: int = learning.MAX_ITERATIONS,
) -> DataFrame:
    """Train a box classifier on colour and size features, upweighting rare classes.

    Writes ``classifier.json`` and ``class_weights.json``, and returns the predictions for the
    validation boxes.
    """
    claim_folder(output, "train_weighted_box_classifier", iterations=iterations)
    boxes = filter_valid_boxes(label_files.filter(f"{_TRAIN} OR {_VAL}"))
    examples = materialize(learning.extract_box_features(pictures, boxes))
    class_stats = with_class_weights(count_boxes(examples.filter(_TRAIN), "class_id"))
    weights = {row.class_id: row.weight for row in sorted(class_stats.collect())}
    class_weight = lookup(weights, "class_id").alias("class_weight")

    network = learning.fit_classifier(examples.filter(_TRAIN), class_weight, iterations)
    write_text(output, "classifier.json", network.to_json())
    weights_by_name = {
        CLASS_INDEX[class_id]: weight for class_id, weight in weights.items()
    }
    write_text(output, "class_weights.json", json.dumps(weights_by_name))
    predictions = learning.classify(examples.filter(_VAL), {"best": network})
    true_class = F.col("class_id").alias("true_class")
    return predictions.select(
        "image_id", "line_no", true_class, class_weight, "predicted_class"
    )


def finetune_detector(
    pictures: DataFrame,
    label_files: DataFrame,
    pretrained: str,
    run_dir: str,
    epochs: int,
    iterations: int,
    seed: int,
) -> int:
    """Fine-tune a detector's classifier on augmented region features and return the best epoch.

    ``weights/last.pt`` is overwritten after every epoch. The checkpoints are then validated
    together as separate models, which takes a single pass instead of one per epoch.
    """
    base_network = Network.pretrained(pretrained, CLASS_INDEX)
    regions, ground_truth = _regions_and_ground_truth(
        pictures, label_files, base_network.proposals
    )
    examples = materialize(learning.label_regions(regions, ground_truth))
    epoch_networks = learning.finetune(
        base_network,
        examples.filter(_TRAIN),
        epochs,
        export.AUGMENTATION,
        seed,
        iterations,
    )
    checkpoints = {}
    for epoch, network in enumerate(epoch_networks, 1):
        checkpoints[str(epoch)] = network
        write_text(run_dir, "weights/last.pt", network.to_json())
        logger.info("finished epoch %d of %d", epoch, epochs)

    detections = materialize(learning.detect_in_regions(examples, checkpoints))
    results = _compute_result_rows(detections, ground_truth, list(checkpoints))
    best_epoch = max(
        range(1, epochs + 1), key=lambda epoch: results[epoch - 1]["map50_95"]
    )
    write_text(run_dir, BEST_WEIGHTS_PATH, checkpoints[str(best_epoch)].to_json())
    _write_results(run_dir, results)
    return best_epoch


def finetune_and_register_detector(
    images: DataFrame,
    labels: DataFrame,
    pretrained: str,
    registry: DataFrame,
    output: str,
    model_name: str = "vehicle_detector",
    run_id: str = "finetune",
    epochs: int = 3,
    iterations: int = learning.ITERATIONS_PER_EPOCH,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Export the stores as a dataset, fine-tune a detector's classifier and register the run.

    Writes ``dataset/``, the run folder ``runs/<model_name>/<run_id>`` and ``tracking/``. Returns
    each epoch's results with the ``version`` and ``stage`` that the run was registered under.
    """
    spark = images.sparkSession
    settings = dict(epochs=epochs, iterations=iterations, seed=seed)
    dataset_dir = f"{output}/dataset"
    run_subdir = f"runs/{model_name}/{run_id}"
    claim_folder(output, "finetune_and_register_detector")
    # Registered runs are immutable, so different settings or weights require a new run id.
    pretrained_hash = hashlib.sha256(pretrained.encode()).hexdigest()
    claim_folder(
        f"{output}/{run_subdir}",
        "finetune_detector",
        pretrained=pretrained_hash,
        **settings,
    )

    splits = export.export_training_dataset(images, labels, dataset_dir, seed)
    pictures = export.read_exported_images(splits, dataset_dir)
    label_files = materialize(export.read_exported_labels(splits, dataset_dir))
    _write_settings(
        f"{output}/{run_subdir}", experiment="finetune", name=run_id, **settings
    )
    best_epoch = finetune_detector(
        pictures, label_files, pretrained, f"{output}/{run_subdir}", **settings
    )

    log = RunLog(spark, f"{output}/tracking")
    files = scan_run_folders(spark, f"{output}/runs", [f"{model_name}/{run_id}"])
    model_metadata = {"tags": _MODEL_TAGS, "description": _MODEL_DESCRIPTION}
    log_training_runs(
        files, registry, log, run_folders=f"{output}/runs", **model_metadata
    )
    registered = scan_training_results(files).join(log.versions.read(), RUN_KEY)
    return registered.select(
        *RUN_KEY,
        F.col("row_no").alias("epoch"),
        *RESULT_COLUMNS,
        (F.col("row_no") == best_epoch).alias("is_best"),
        "version",
        "stage",
    )
