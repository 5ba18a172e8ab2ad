"""Brute-force Python reference implementations of the jobs that have no reference SQL query."""

import csv
import hashlib
import json
import math
import os
import re
from collections import Counter, defaultdict, namedtuple
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq

from tests.support import png

CLASS_NAMES = ["Car", "Taxi", "Truck", "Bus"]
CLASS_COLOURS = {
    "Car": (0, 128, 255),
    "Vehicle registration plate": (0, 204, 102),
    "Truck": (255, 102, 178),
    "Taxi": (0, 0, 255),
    "Bus": (255, 0, 255),
    "Cart": (255, 255, 0),
    "Golf cart": (255, 128, 0),
}
IMAGE_NAME_PATTERN = r".*\.(?i:png|jpg|jpeg)"


def md5(data):
    return hashlib.md5(data.encode() if isinstance(data, str) else data).hexdigest()


def stem(path):
    return os.path.splitext(os.path.basename(path))[0]


def lines(text):
    return re.split(r"\r?\n", text or "")


def non_blank_lines(text):
    return [line for line in lines(text) if line.encode().strip()]


def finite(token):
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", token or "")
    return float(token) if is_number and math.isfinite(float(token)) else None


def box_edges(row):
    return row.x_min, row.x_max, row.y_min, row.y_max


def label(row):
    return row.image_id, *box_edges(row), row.label_name


def pixel_corners(row, pixels):
    height, width, _ = pixels.shape
    scaled = (
        row.x_min * width,
        row.y_min * height,
        row.x_max * width,
        row.y_max * height,
    )
    return tuple(map(int, scaled))


def class_colour(name):
    return next(
        (rgb for key, rgb in CLASS_COLOURS.items() if name in (key, key.lower())),
        (192,) * 3,
    )


def iou(a, b):
    overlap_w = min(a[1], b[1]) - max(a[0], b[0])
    overlap_h = min(a[3], b[3]) - max(a[2], b[2])
    if overlap_w <= 0 or overlap_h <= 0:
        return 0.0
    intersection = overlap_w * overlap_h
    return intersection / (
        (a[1] - a[0]) * (a[3] - a[2]) + (b[1] - b[0]) * (b[3] - b[2]) - intersection
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def build_label_lines(labels):
    """Convert (image_id, x_min, x_max, y_min, y_max, name) rows to YOLO label lines per image."""
    return group_by_key(
        (
            image,
            (CLASS_NAMES.index(name), (x1 + x2) / 2, (y1 + y2) / 2, x2 - x1, y2 - y1),
        )
        for image, x1, x2, y1, y2, name in set(labels)
        if name in CLASS_NAMES and None not in (x1, x2, y1, y2)
    )


def split(ids, seed):
    shuffled = sorted(ids, key=lambda image: md5(f"{seed}:{image}"))
    return {
        image: "train" if n < len(shuffled) * 9 // 10 else "val"
        for n, image in enumerate(shuffled)
    }


def detect(weights, pixels, pixel_index=...):
    """Yield (class_id, name, confidence, x1, y1, x2, y2) per class colour in the indexed pixels."""
    model = json.loads(weights)
    for class_id, entry in enumerate(model["classes"]):
        distances = np.abs(pixels.astype(int) - entry["rgb"]).max(2)
        ys, xs = np.where((distances <= model["tolerance"])[pixel_index])
        if len(xs):
            x1, y1, x2, y2 = map(int, (xs.min(), ys.min(), xs.max() + 1, ys.max() + 1))
            yield class_id, entry["name"], len(xs) / (
                (x2 - x1) * (y2 - y1)
            ), x1, y1, x2, y2


def average_precision(tp_flags, n_truth):
    """Compute 101-point AP from true-positive flags ordered by descending confidence."""
    tp_counts = np.cumsum(tp_flags)
    precision = tp_counts / np.arange(1, len(tp_counts) + 1)
    return np.mean(
        [precision[100 * tp_counts >= n * n_truth].max(initial=0) for n in range(101)]
    )


class ReferenceJobs:
    """Reference implementations: each method named after a job returns its expected rows."""

    # Output columns with no exact expected value; other tests check their properties.
    OPEN_COLUMNS = {
        "append_labels": ["id"],
        "append_feedback": ["id", "timestamp"],
        "write_yolo_labels": ["file_text"],
        "resize_images": ["mean_r", "mean_g", "mean_b", "image_data"],
        "draw_box_captions": ["n_painted", "pixel_md5"],
        "train_weighted_box_classifier": ["predicted_class"],
    }

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        table = pq.read_table(f"{self.data_dir}/{name}.parquet")
        row_type = namedtuple("Row", table.column_names)
        return [row_type(**row) for row in table.to_pylist()]

    def files(self, pattern):
        return [
            row
            for row in self.table("image_files")
            if re.fullmatch(pattern, row.file_path)
        ]

    def pictures(self, pattern):
        decoded = ((row, png.read(row.file_data)) for row in self.files(pattern))
        return [(row, pixels) for row, pixels in decoded if pixels is not None]

    def texts(self, pattern):
        rows = self.table("text_files")
        return {path: text for path, text, _ in rows if re.fullmatch(pattern, path)}

    def downloads(self):
        return self.pictures(r"data/[^/]*\.(?i:jpg)")

    def default_weights(self):
        return self.texts("weights/default.pt")["weights/default.pt"]

    def known_boxes(self):
        rows = self.table("vehicle_labels")
        return group_by_key(
            (row.image_id, row) for row in rows if None not in box_edges(row)
        )

    def dataset_boxes(self, split_name):
        """Yield (image_id, pixels, [(line_no, class_id, cx, cy, w, h)]) for one dataset split."""
        texts = self.texts(f"dataset/labels/{split_name}/.*")
        for row, pixels in self.pictures(rf"dataset/images/{split_name}/[^/]*\.jpg"):
            image = os.path.basename(row.file_path)[:-4]
            if (path := f"dataset/labels/{split_name}/{image}.txt") in texts:
                parsed = [
                    (n, line.split() + [""] * 5)
                    for n, line in enumerate(lines(texts[path]))
                ]
                class_lines = [
                    (n, tokens) for n, tokens in parsed if tokens[0] in list("0123")
                ]
                boxes = [
                    (n, int(tokens[0]), *map(finite, tokens[1:5]))
                    for n, tokens in class_lines
                ]
                yield image, pixels, [box for box in boxes if None not in box]

    # Text files

    def scan_annotation_files(self):
        for path, text in self.texts(r"annotations/[^/]*\.csv").items():
            header, *body = lines((text or "").removeprefix("\N{BYTE ORDER MARK}"))
            for record in csv.DictReader([header, *non_blank_lines("\n".join(body))]):
                values = [record.get(name) or None for name in ("ImageID", "LabelName")]
                values += [
                    finite(record.get(name))
                    for name in ("XMin", "XMax", "YMin", "YMax")
                ]
                yield path, *values, None not in values

    def scan_class_files(self):
        entries = [
            (path, *[cell or None for cell in (cells + [""])[:2]])
            for path, text in self.texts(r"classes/[^/]*\.csv").items()
            for cells in csv.reader(non_blank_lines(text))
        ]
        id_counts = Counter(entry[1] for entry in entries if None not in entry)
        for entry in entries:
            status = "repeated_id" if id_counts[entry[1]] > 1 else "ok"
            yield *entry, "incomplete" if None in entry else status

    def concat_labels(self):
        names = dict(self.table("class_descriptions"))
        boxes = [
            (row.image_id, row.label_id, *box_edges(row))
            for row in self.table("box_annotations")
        ]
        boxes += [row[1:-1] for row in self.scan_annotation_files() if row[-1]]
        return [
            (image, *box, names.get(label_id, "Unknown"))
            for image, label_id, *box in boxes
        ]

    # Stores and exports

    def _curation(self):
        """Return the target-class labels, the per-class samples, and file contents by image ID."""
        names = dict(self.table("class_descriptions"))
        labels = [
            (row.image_id, *box_edges(row), names[row.label_id])
            for row in self.table("box_annotations")
            if names.get(row.label_id, "").lower() in ("car", "truck", "bus", "taxi")
        ]
        class_image_pairs = {(row[-1].lower(), row[0]) for row in labels}
        n_classes = Counter(image for _, image in class_image_pairs)
        samples = []
        for name, images in group_by_key(class_image_pairs).items():
            images.sort(
                key=lambda image: (n_classes[image] > 1, md5(f"1610:{name}:{image}"))
            )
            samples += [
                (name, n, i, n_classes[i] == 1) for n, i in enumerate(images[:1000], 1)
            ]
        blobs = {
            row.file_path[6:-4]: row.file_data
            for row in self.files(r"train/[^/]*\.jpg")
        }
        return labels, samples, blobs

    def ingest_with_run_counts(self):
        labels, samples, blobs = self._curation()
        sampled = {sample[2] for sample in samples}
        fetched = sampled & blobs.keys()
        readable = {image for image in fetched if png.read(blobs[image]) is not None}
        ids_by_metric = {
            "picked": sampled,
            "fetched": fetched,
            "missing": sampled - fetched,
        }
        yield from (
            ("curate", name, len(images)) for name, images in ids_by_metric.items()
        )
        yield from [
            ("load", "unreadable", len(fetched - readable)),
            ("load", "stored", len(readable)),
        ]
        for job, images in {"curate": fetched, "load": readable}.items():
            yield job, "labels", sum(row[0] in images for row in labels)

        usable_videos = {
            video for video, n_frames, _ in self.table("videos") if (n_frames or 0) >= 6
        }
        counts = Counter(stored=len(self.crawl_and_store_media()))
        for search, hits, attempts, candidates in self._crawl_offers():
            if search.media == "images":
                counts.update(hits=len(attempts), failed=attempts.count(False))
                counts.update(unreadable=sum(attempts) - len(candidates))
            else:
                counts.update(
                    videos=len(attempts),
                    skipped=sum(v not in usable_videos for v in hits[:2]),
                )
                counts.update(frames=len(candidates))
            counts.update(ignored=len(candidates))
        counts.subtract(ignored=counts["stored"])
        yield from (("crawl", name, n) for name, n in counts.items())

    def curate_load_export(self):
        labels, samples, blobs = self._curation()
        splits = split(
            {s[2] for s in samples if png.read(blobs.get(s[2])) is not None}, 42
        )
        label_lines = build_label_lines(row for row in labels if row[0] in splits)
        for sample in samples:
            outcome = splits.get(
                sample[2], "unreadable" if sample[2] in blobs else "missing"
            )
            yield *sample, outcome, len(label_lines[sample[2]])

    def _added_labels(self, images):
        incoming = Counter(
            label(r) for r in self.table("vehicle_labels") if r.image_id in images
        )
        return list(
            (incoming - Counter(map(label, self.table("stored_labels")))).elements()
        )

    def load_image_store(self):
        path_by_image = {
            stem(path): path
            for path in sorted(r.file_path for r, _ in self.downloads())
        }
        stored = {row.image_id for row in self.table("stored_images")}
        existing_counts = Counter(row.image_id for row in self.table("stored_labels"))
        added_counts = Counter(row[0] for row in self._added_labels(path_by_image))
        for image in stored | set(path_by_image):
            upserted = (
                "updated" if image in stored else "inserted",
                path_by_image.get(image),
                224,
                224,
            )
            action = upserted if image in path_by_image else ("kept", None, None, None)
            yield image, *action, existing_counts[image] + added_counts[
                image
            ], added_counts[image]

    def unload_image_store(self):
        readable = {
            image
            for image, data in self.table("stored_images")
            if png.read(data) is not None
        }
        return [
            label(row)
            for row in self.table("stored_labels")
            if row.image_id in readable
        ]

    def insert_new_images(self):
        crawled = self.pictures(f"crawl/{IMAGE_NAME_PATTERN}")
        candidates = sorted((row.modified_at, row.file_path) for row, _ in crawled)
        for name, paths in group_by_key(
            (os.path.basename(path), path) for _, path in candidates
        ).items():
            yield name, paths[0], 256, 256, len(paths) - 1

    def append_labels(self):
        yield from ((row.id, *label(row), False) for row in self.table("stored_labels"))
        added = self._added_labels(
            {row.image_id for row in self.table("stored_images")}
        )
        yield from ((None, *row, True) for row in added)

    def append_feedback(self):
        for row in self.table("model_detections"):
            if row.confidence >= 0.5 and 0 <= row.class_id <= 3:
                x1 = int(row.x1) / row.image_width
                x2 = int(row.x2) / row.image_width
                y1 = int(row.y1) / row.image_height
                y2 = int(row.y2) / row.image_height
                name = CLASS_NAMES[row.class_id]
                prefix = (
                    row.detection_id,
                    row.image_id,
                    "user_upload",
                    name,
                    row.confidence,
                )
                yield *prefix, x1, x2, y1, y2, *[
                    False
                ] * 5, x1, x2, x1, x2, y1, y1, y2, y2, name

    def export_training_dataset(self):
        labels = self.unload_image_store()
        label_lines = build_label_lines(labels)
        for image, split_name in split({row[0] for row in labels}, 42).items():
            yield from (
                (image, split_name, *line)
                for line in label_lines[image] or [(None,) * 5]
            )

    def write_yolo_labels(self):
        labels = list(map(label, self.table("vehicle_labels")))
        label_lines = build_label_lines(labels)
        for image in {row[0] for row in labels}:
            class_ids = sorted(line[0] for line in label_lines[image])
            yield image, f"{image}.txt", len(class_ids), class_ids

    def labels_for_images(self):
        labels = list(map(label, self.table("vehicle_labels")))
        counts = Counter(row[0] for row in labels)
        label_lines = build_label_lines(labels)
        for row, _ in self.downloads():
            image = stem(row.file_path)
            yield row.file_path, image, counts[image], counts[image] > 0, bool(
                label_lines[image]
            )

    def stream_image_store(self):
        store = {
            image: (None, md5(data)) for image, data in self.table("stored_images")
        }
        files = [row for row, _ in self.downloads()]
        for path, data, _ in sorted(
            files, key=lambda row: (row.modified_at, row.file_path)
        ):
            store[stem(path)] = path, md5(data)
        return [(image, *entry) for image, entry in store.items()]

    # Image processing

    def decode_images(self):
        for row in self.files(IMAGE_NAME_PATTERN):
            if (pixels := png.read(row.file_data)) is None:
                yield row.file_path, False, None, None, None
            else:
                yield row.file_path, True, pixels.shape[1], pixels.shape[0], md5(
                    pixels.tobytes()
                )

    def resize_images(self):
        return [
            (row.file_path, p.shape[1], p.shape[0], 224, 224)
            for row, p in self.downloads()
        ]

    def _labelled_pictures(self):
        boxes_by_image = self.known_boxes()
        for row, pixels in self.pictures(r"data/[^/]*\.jpg"):
            yield row.file_path[5:-4], pixels, boxes_by_image[row.file_path[5:-4]]

    def style_stored_boxes(self):
        for image, pixels, boxes in self._labelled_pictures():
            for box in boxes:
                confidence = Decimal(
                    str(1 if box.confidence is None else box.confidence)
                )
                rounded = confidence.quantize(Decimal("0.01"), ROUND_HALF_UP)
                caption = (
                    None if box.label_name is None else f"{box.label_name} {rounded}"
                )
                yield image, box.label_name, *pixel_corners(box, pixels), *class_colour(
                    box.label_name
                ), caption

    def draw_box_outlines(self):
        for image, pixels, boxes in self._labelled_pictures():
            canvas = pixels.copy()
            painted_mask = np.zeros(pixels.shape[:2], bool)
            y, x = np.indices(painted_mask.shape)
            for box in sorted(
                boxes, key=lambda b: (b.label_name is not None, b.label_name)
            ):
                x1, y1, x2, y2 = pixel_corners(box, pixels)
                edge_distances = [
                    x - min(x1, x2),
                    max(x1, x2) - x,
                    y - min(y1, y2),
                    max(y1, y2) - y,
                ]
                outline = np.isin(np.min(edge_distances, axis=0), (0, 1))
                canvas[outline] = class_colour(box.label_name)
                painted_mask |= outline
            yield image, len(boxes), int(painted_mask.sum()), md5(canvas.tobytes())

    def draw_box_captions(self):
        return [
            (i, p.shape[1], p.shape[0], len(boxes))
            for i, p, boxes in self._labelled_pictures()
        ]

    # Crawling

    def searches(self):
        """Yield each search in chronological order with its result URLs or video IDs."""
        rows = self.table("search_responses")
        for row in sorted(rows, key=lambda row: (row.searched_at, row.search_id)):
            if row.media == "videos":
                yield row, [line.strip() for line in non_blank_lines(row.response_text)]
                continue
            try:
                entries = json.loads(row.response_text or "").get("images_results", [])
            except json.JSONDecodeError:
                entries = []
            urls = [
                entry.get("original") for entry in entries if isinstance(entry, dict)
            ]
            yield row, [url for url in urls if url is not None]

    def payloads(self):
        return {
            row.url: row.payload
            for row in self.table("web_responses")
            if row.http_status is not None
            and row.http_status < 400
            and row.elapsed_ms <= 10000
        }

    def frames(self):
        """Return each video's readable key frames as (frame_no, frame_index, pixels)."""
        frames_by_video = {}
        for video, n_frames, frames in self.table("videos"):
            positions = (
                [(n, n_frames // 7 * n) for n in range(1, 7)]
                if (n_frames or 0) >= 6
                else []
            )
            decoded = [
                (n, index, png.read(frames[index]))
                for n, index in positions
                if index < len(frames)
            ]
            frames_by_video[video] = [
                frame for frame in decoded if frame[2] is not None
            ]
        return frames_by_video

    def extract_key_frames(self):
        for video, frames in self.frames().items():
            for n, index, p in frames:
                name = f"{video}_frame_{n}.jpg"
                yield video, n, index, name, p.shape[1], p.shape[0], md5(p.tobytes())

    def crawl_test_media(self):
        payloads, frames = self.payloads(), self.frames()
        for search, hits in self.searches():
            if search.media == "images":
                for k, url in enumerate(
                    [url for url in hits if url in payloads][:50], 1
                ):
                    yield search.search_id, f"image_{k}.png", url, None
                continue
            for v, video in enumerate(hits[:5], 1):
                for n, index, _ in frames.get(video, []):
                    yield search.search_id, f"source{v}_frame_{n}.jpg", video, index

    def _crawl_offers(self):
        """Yield each search with its hits, download success flags and (name, origin) candidates."""
        payloads, frames = self.payloads(), self.frames()
        for search, hits in self.searches():
            if search.media == "images":
                attempted = list(enumerate(hits[:50], 1))
                readable = [
                    (k, url)
                    for k, url in attempted
                    if png.read(payloads.get(url)) is not None
                ]
                candidates = [(f"image_{k}.png", url) for k, url in readable]
                yield search, hits, [
                    url in payloads for _, url in attempted
                ], candidates
            else:
                candidates = [
                    (f"source{v}.mp4_frame_{n}.jpg", video)
                    for v, video in enumerate(hits[:2], 1)
                    for n, _, _ in frames.get(video, [])
                ]
                yield search, hits, [video in frames for video in hits[:2]], candidates

    def crawl_and_store_media(self):
        store = {}
        for search, _, _, candidates in self._crawl_offers():
            for name, origin in candidates:
                store.setdefault(
                    (search.query_text, name), (search.search_id, origin, 256, 256)
                )
        return [key + value for key, value in store.items()]

    def crawl_stage_counts(self):
        for search, hits, attempts, candidates in self._crawl_offers():
            yield search.search_id, search.media, len(hits), len(attempts), sum(
                attempts
            ), len(candidates)

    def stream_search_downloads(self):
        payloads = self.payloads()
        candidate_lists = [
            c for search, _, _, c in self._crawl_offers() if search.media == "images"
        ]
        for url in {url for candidates in candidate_lists for _, url in candidates}:
            height, width, _ = png.read(payloads[url]).shape
            yield url, width, height, md5(payloads[url])

    # Detection

    def _answers(self, weights=None):
        stored_boxes = self.known_boxes()
        weights = weights or self.default_weights()
        for upload in {row.upload_id: row for row in self.table("uploads")}.values():
            pixels = png.read(upload.file_data)
            image = stem(upload.file_name)
            if pixels is None or not re.fullmatch(IMAGE_NAME_PATTERN, upload.file_name):
                continue
            prefix = (upload.upload_id, image)
            for box in stored_boxes[image]:
                confidence = 1.0 if box.confidence is None else box.confidence
                yield pixels, (
                    *prefix,
                    "stored",
                    box.label_name,
                    confidence,
                    *pixel_corners(box, pixels),
                )
            threshold = 0.5 if upload.min_confidence is None else upload.min_confidence
            selected_classes = [
                name and name.lower() for name in upload.selected_objects or []
            ]
            for _, name, confidence, *box in (
                [] if stored_boxes[image] else detect(weights, pixels)
            ):
                if confidence >= threshold and (
                    not selected_classes or name.lower() in selected_classes
                ):
                    yield pixels, (*prefix, "model", name, confidence, *box)

    def serve_uploads(self):
        return [response for _, response in self._answers()]

    def log_and_serve_best_model(self):
        texts, candidates = self.texts("runs/.*"), []
        required_columns = {
            "metrics/mAP50(B)",
            "metrics/mAP50-95(B)",
            "train/box_loss",
            "val/box_loss",
        }
        for path, text in self.texts(r"runs/[^/]*/[^/]*/results\.csv").items():
            header, *body = lines(text)
            epochs = non_blank_lines("\n".join(body))
            columns = header.split(",")
            weights = texts.get(path.replace("results.csv", "weights/best.pt"))
            if epochs and weights and required_columns <= set(columns):
                map50 = finite(
                    dict(zip(columns, epochs[-1].split(","))).get("metrics/mAP50(B)")
                )
                if map50 is not None and map50 > -1:
                    candidates.append((-map50, *path.split("/")[1:3], weights))
        neg_map50, model, run, weights = min(candidates)
        for _, (upload, _, origin, *box) in self._answers(weights):
            if origin == "model":
                yield upload, *box, model, run, -neg_map50

    def stream_upload_feedback(self):
        for pixels, (
            upload,
            image,
            origin,
            name,
            confidence,
            x1,
            y1,
            x2,
            y2,
        ) in self._answers():
            h, w, _ = pixels.shape
            if origin == "model":
                yield upload, image, "user_upload", name, confidence, x1 / w, x2 / w, y1 / h, y2 / h

    def predict_validation_images(self):
        weights = self.default_weights()
        for row, pixels in self.pictures(r"dataset/images/val/[^/]*\.jpg"):
            for detection in list(detect(weights, pixels)) or [(None,) * 7]:
                yield os.path.basename(row.file_path)[:-4], *detection

    def score_with_best_model(self):
        texts, candidates = self.texts(".*"), []
        for path, text in self.texts(r"tracking/[0-9]+/[^/]*/metrics/mAP50").items():
            _, experiment, run, *_ = path.split("/")
            values = [(line.split() + [""])[1] for line in non_blank_lines(text)]
            weights_path = f"tracking/{experiment}/{run}/artifacts/best.pt"
            is_valid = values and all(
                v == "nan" or finite(v) is not None for v in values
            )
            if is_valid and float(values[-1]) > -1 and weights_path in texts:
                candidates.append((-float(values[-1]), experiment, run, weights_path))
        best_path = min(candidates)[-1] if candidates else "weights/default.pt"
        for row, pixels in self.pictures(f"crawl/{IMAGE_NAME_PATTERN}"):
            detections = detect(texts[best_path], pixels)
            yield from (
                (row.file_path, *d, best_path) for d in detections if d[2] >= 0.5
            )

    def score_store_in_batches(self):
        texts, versions = self.texts(".*"), [(0, None)]
        for path, text in self.texts(
            r"tracking/models/road_detector/[^/]*/meta\.yaml"
        ).items():
            run = re.search(r"run_id: *(\S*)", text)[1]
            if weights := texts.get(f"runs/road_detector/{run}/weights/best.pt"):
                versions.append((int(re.search(r"version-(\d+)", path)[1]), weights))
        version, weights = max(versions)
        weights = weights or self.default_weights()
        detection_cache = {}
        for image, data in self.table("stored_images"):
            if data not in detection_cache and (pixels := png.read(data)) is not None:
                rows, columns = (
                    [n * size // 640 for n in range(640)] for size in pixels.shape[:2]
                )
                detection_cache[data] = list(
                    detect(weights, pixels, np.ix_(rows, columns))
                )
            for *prefix, x1, y1, x2, y2 in detection_cache.get(data, []):
                if prefix[-1] >= 0.5:
                    yield image, *prefix, x1 / 640, x2 / 640, y1 / 640, y2 / 640, version or None

    def _vehicles(self, weights, pixels):
        detections = detect(weights, pixels)
        return [
            d[1:]
            for d in detections
            if d[2] >= 0.5 and d[1].capitalize() in CLASS_NAMES
        ]

    def detect_in_video_frames(self):
        weights = self.default_weights()
        for video, frames in self.frames().items():
            for n, index, pixels in frames:
                yield from (
                    (video, n, index, *detection)
                    for detection in self._vehicles(weights, pixels)
                )

    def validate_detector(self):
        weights = self.default_weights()
        n_truth = Counter()
        n_predicted = Counter()
        n_matched = Counter()
        for _, pixels, parsed in self.dataset_boxes("val"):
            h, w, _ = pixels.shape
            boxes = {box[1:] for box in parsed}
            n_truth.update(box[0] for box in boxes)
            for name, _, x1, y1, x2, y2 in self._vehicles(weights, pixels):
                class_id = CLASS_NAMES.index(name.capitalize())
                predicted_box = (x1 / w, x2 / w, y1 / h, y2 / h)
                ious = [
                    iou(
                        predicted_box,
                        (x - box_w / 2, x + box_w / 2, y - box_h / 2, y + box_h / 2),
                    )
                    for c, x, y, box_w, box_h in boxes
                    if c == class_id
                ]
                n_predicted[class_id] += 1
                n_matched[class_id] += max(ious, default=0) >= 0.5 - 1e-9
        for c in range(4):
            precision_recall = [
                n_matched[c] / total if total else None
                for total in (n_predicted[c], n_truth[c])
            ]
            yield c, n_truth[c], n_predicted[c], n_matched[c], *precision_recall

    def train_weighted_box_classifier(self):
        counts = Counter(
            box[1] for _, _, boxes in self.dataset_boxes("train") for box in boxes
        )
        weights = {
            class_id: counts.total() / (len(counts) * n)
            for class_id, n in counts.items()
        }
        for image, _, boxes in self.dataset_boxes("val"):
            yield from ((image, line_no, c, weights.get(c)) for line_no, c, *_ in boxes)

    def match_detections_one_to_one(self):
        ground_truth = group_by_key(
            ((image, CLASS_NAMES.index(name)), tuple(box))
            for image, *box, name in set(map(label, self.table("vehicle_labels")))
            if name in CLASS_NAMES and None not in box
        )
        rows = [
            row
            for row in self.table("model_detections")
            if not math.isnan(row.confidence)
        ]
        matched = set()
        for row in sorted(rows, key=lambda r: (-r.confidence, r.detection_id)):
            w, h = row.image_width, row.image_height
            predicted_box = (row.x1 / w, row.x2 / w, row.y1 / h, row.y2 / h)
            group_key = (row.model_id, row.image_id, row.class_id)
            unmatched = [
                box
                for box in ground_truth[group_key[1:]]
                if (group_key, box) not in matched
            ]
            neg_iou, box = min(
                ((-iou(predicted_box, box), box) for box in unmatched),
                default=(0, None),
            )
            if -neg_iou >= 0.5 - 1e-9:
                matched.add((group_key, box))
                yield row.detection_id, row.model_id, row.image_id, True, -neg_iou, *box
            else:
                yield row.detection_id, row.model_id, row.image_id, False, *[None] * 5
