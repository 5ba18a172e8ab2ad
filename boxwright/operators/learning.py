"""Train small colour-based models on Spark.

Tasks extract a ``features`` array for each region of an image. Regions are labelled with a spatial
join and augmented with a projection, and MLlib fits the weights. These are baselines for testing a
dataset end to end; deep networks are trained externally and plugged in through a model loader.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.functions.boxes import centre_to_edges
from boxwright.functions.classes import CLASS_INDEX
from boxwright.functions.planning import once
from boxwright.imaging.network import Network
from boxwright.imaging.regions import (
    COLOUR_SCALE,
    MID_GREY,
    N_FEATURES,
    ProposalConfig,
    box_features,
    propose_regions,
)
from boxwright.operators.matching import MATCH_IOU_THRESHOLD
from boxwright.operators.overlap import best_overlaps
from boxwright.operators.pictures import map_images, filter_readable
from boxwright.schemas import COORDINATES, CORNERS
from boxwright.sources.dataset import IMAGE_KEY

MAX_ITERATIONS = 15
ITERATIONS_PER_EPOCH = 5
REG_PARAM = 0.001

_BOXES_PER_ROW = 1024
_MIN_EXAMPLES_PER_TASK = 20_000


def picture_regions(
    images: DataFrame, config: ProposalConfig = ProposalConfig()
) -> DataFrame:
    """Return each readable image's key and its array of candidate ``regions``."""
    fields = """regions ARRAY<STRUCT<x1: DOUBLE, y1: DOUBLE, x2: DOUBLE, y2: DOUBLE,
                                     objectness: DOUBLE, features: ARRAY<DOUBLE>>>"""

    def transform(pixels: np.ndarray) -> dict:
        return {"regions": propose_regions(pixels, config)}

    return filter_readable(map_images(images, lambda: transform, fields)).select(
        *IMAGE_KEY, "regions"
    )


def explode_regions(proposals: DataFrame) -> DataFrame:
    """Return one row per region, with a unique ``detection_id``."""
    exploded = proposals.selectExpr("*", "posexplode(regions) AS (region_no, region)")
    id_expr = "concat_ws('/', split, image_id, region_no) AS detection_id"
    return exploded.selectExpr(*IMAGE_KEY, id_expr, "region.*")


def label_regions(
    regions: DataFrame,
    ground_truth: DataFrame,
    class_names: Sequence[str] = CLASS_INDEX,
) -> DataFrame:
    """Add the ``class_id`` and ``iou`` of each region's matching box, defaulting to background."""
    region_boxes = regions.select("detection_id", *IMAGE_KEY, *CORNERS)
    matched = best_overlaps(region_boxes, ground_truth, IMAGE_KEY, MATCH_IOU_THRESHOLD)
    labels = matched.select("detection_id", "box.class_id", "iou")
    return regions.join(labels, "detection_id", "left").fillna(
        {"class_id": len(class_names), "iou": 0}
    )


def extract_box_features(images: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per label line of each readable image, with the ``features`` of its box."""
    fields = "lines ARRAY<STRUCT<line_no: INT, class_id: INT, features: ARRAY<DOUBLE>>>"

    def transform(pixels: np.ndarray, chunk: list[dict]) -> dict:
        return {
            "lines": [{**box, "features": box_features(pixels, box)} for box in chunk]
        }

    # Chunk the boxes to bound row size. An image with many boxes is repeated once per chunk.
    chunks = (
        boxes.withColumns(centre_to_edges())
        .groupBy(*IMAGE_KEY, F.floor(F.col("line_no") / _BOXES_PER_ROW))
        .agg(
            F.collect_list(F.struct("line_no", "class_id", *COORDINATES)).alias(
                "portion"
            )
        )
        .select(*IMAGE_KEY, "portion")
    )
    featurized = map_images(
        images.join(chunks, IMAGE_KEY), lambda: transform, fields, ["portion"]
    )
    return featurized.select(*IMAGE_KEY, F.inline("lines"))


def augment(
    examples: DataFrame, settings: Mapping[str, float], seed: int, epoch: int
) -> DataFrame:
    """Apply per-image saturation, brightness and scale jitter to the region features.

    ``hsv_s``, ``hsv_v`` and ``scale`` set the maximum relative change of each. Flips and shifts are
    omitted because they do not affect the features. The noise is hash-based, so task retries are
    deterministic.
    """

    def random_gain(name: str) -> Column:
        noise = (
            F.pmod(F.xxhash64(F.lit(f"{seed}:{epoch}:{name}"), "image_id"), 2001) / 1000
            - 1
        )
        return (1 + settings[name] * noise).alias(name)

    white = MID_GREY / COLOUR_SCALE
    max_channel = "greatest(features[0], features[1], features[2])"
    saturated = [
        f"{max_channel} - ({max_channel} - features[{i}]) * gains.hsv_s"
        for i in range(3)
    ]
    brightened = [
        f"greatest({channel} + {white}, 0) * gains.hsv_v - {white}"
        for channel in saturated
    ]
    colour = [f"least({channel}, {white})" for channel in brightened]
    size = [f"least(features[{i}] * gains.scale, 1)" for i in (3, 4)]
    with_gains = examples.withColumn(
        "gains", once(F.struct(*map(random_gain, ("hsv_s", "hsv_v", "scale"))))
    )
    features = F.array(*map(F.expr, [*colour, *size, "features[5]"]))
    return with_gains.withColumn("features", features).drop("gains")


def _partition_for_fitting(examples: DataFrame) -> DataFrame:
    """Coalesce small tables, since every training iteration runs a job over all partitions."""
    n_examples = examples.count()
    if not n_examples:
        raise ValueError(
            "nothing to learn from: no readable training picture is labelled"
        )
    return examples.coalesce(n_examples // _MIN_EXAMPLES_PER_TASK + 1)


def _with_feature_vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def fit_classifier(
    examples: DataFrame,
    weight: Column | None = None,
    iterations: int = MAX_ITERATIONS,
    class_names: Sequence[str] = CLASS_INDEX,
) -> Network:
    """Fit a softmax regression of ``class_id`` on ``features``. The input should be materialized."""
    estimator = LogisticRegression(
        family="multinomial",
        labelCol="class_id",
        weightCol="_weight",
        maxIter=iterations,
        regParam=REG_PARAM,
    )
    weighted = _partition_for_fitting(examples).withColumn(
        "_weight", F.lit(1) if weight is None else weight
    )
    model = estimator.fit(_with_feature_vectors(weighted))
    # MLlib returns an infinite intercept if all examples have the same class.
    biases = model.interceptVector.toArray().clip(-1e6, 1e6)
    return Network(class_names, [(model.coefficientMatrix.toArray().T, biases)])


def finetune(
    network: Network,
    examples: DataFrame,
    epochs: int,
    augmentation: Mapping[str, float],
    seed: int,
    iterations: int = ITERATIONS_PER_EPOCH,
) -> Iterator[Network]:
    """Yield the network after each epoch of L-BFGS iterations on freshly augmented examples."""
    examples = _partition_for_fitting(examples)
    params = [param for layer in network.layers for param in layer]
    weights = np.concatenate([param.ravel() for param in params])
    offsets = np.cumsum([param.size for param in params])
    estimator = MultilayerPerceptronClassifier(
        labelCol="class_id",
        layers=[N_FEATURES, *[len(biases) for _, biases in network.layers]],
        maxIter=iterations,
    )
    for epoch in range(epochs):
        augmented = _with_feature_vectors(augment(examples, augmentation, seed, epoch))
        weights = estimator.setInitialWeights(weights).fit(augmented).weights.toArray()
        params = [
            new.reshape(old.shape)
            for new, old in zip(np.split(weights, offsets), params)
        ]
        yield Network(
            network.names, list(zip(params[::2], params[1::2])), network.proposals
        )


def classify(df: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Replace ``features`` with ``predicted_class`` and ``probability``, once per ``model_id``."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES)
            passthrough = batch.drop_columns("features")
            for model_id, network in networks.items():
                classes, probabilities = network.classify(features)
                yield (
                    passthrough.append_column(
                        "model_id", pa.repeat(model_id, batch.num_rows)
                    )
                    .append_column("predicted_class", pa.array(classes, pa.int32()))
                    .append_column("probability", pa.array(probabilities))
                )

    prediction_fields = "model_id STRING, predicted_class INT, probability DOUBLE"
    return df.mapInArrow(
        predict_batches, f"{df.drop('features').schema.toDDL()}, {prediction_fields}"
    )


def detect_in_regions(
    regions: DataFrame,
    networks: Mapping[str, Network],
    class_names: Sequence[str] = CLASS_INDEX,
) -> DataFrame:
    """Classify regions with each network, drop background predictions and add ``confidence``."""
    foreground = classify(regions, networks).filter(
        F.col("predicted_class") < len(class_names)
    )
    detection_columns = {
        "detection_id": F.concat_ws("/", "model_id", "detection_id"),
        "confidence": F.col("probability") * F.col("objectness"),
    }
    return foreground.withColumns(detection_columns).drop("probability", "objectness")
