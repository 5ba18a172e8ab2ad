"""Small synthetic tables of edge cases. All data, including the corrupt files, is test-only."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxwright.schemas import TABLE_SCHEMAS
from tests.support import png

NAN = float("nan")
CLASS_NAMES = ["Car", "Taxi", "Truck", "Bus"]
CLASS_COLOURS = [(200, 50, 50), (230, 200, 40), (50, 165, 70), (50, 80, 200)]
HTML_ERROR_PAGE = b"<html>made-up error page</html>"
RESULTS_HEADER = (
    "epoch,train/box_loss,metrics/mAP50(B),metrics/mAP50-95(B),val/box_loss"
)


def day(offset):
    return datetime(2025, 1, 1) + timedelta(days=offset)


def render_scene(*boxes, size=(24, 16)):
    """Render a grey PNG with a filled rectangle per (class_id, x_min, x_max, y_min, y_max)."""
    width, height = size
    pixels = np.full((height, width, 3), 100)
    for class_id, x_min, x_max, y_min, y_max in boxes:
        rows = slice(round(y_min * height), round(y_max * height))
        pixels[rows, round(x_min * width) : round(x_max * width)] = CLASS_COLOURS[
            class_id
        ]
    return png.write(pixels, filters=(0, 1, 2, 3, 4))


def weights(tolerance=10, names=("car", "TAXI", "Truck", "person")):
    classes = [{"name": name, "rgb": rgb} for name, rgb in zip(names, CLASS_COLOURS)]
    return json.dumps({"tolerance": tolerance, "classes": classes})


def make_image_search_response(*urls):
    return json.dumps(
        {"images_results": [{"original": url, "position": 9} for url in urls]}
    )


def _to_arrow_table(rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(rows, schema):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a known table name."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the table's declared schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table_name]), path)


def write_file_tree(folder, files):
    """Write files under ``folder`` from a mapping of relative path to bytes."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)


def write_data_dir(folder, **tables):
    for table_name, rows in tables.items():
        write_rows(f"{folder}/{table_name}.parquet", table_name, rows)
    return str(folder)


CAR = render_scene((0, 0.25, 0.75, 0.25, 0.5))
TWO_CARS_AND_TAXI = render_scene(
    (0, 0, 0.25, 0, 0.25), (0, 0.75, 1, 0.75, 1), (1, 0.5, 0.75, 0, 0.5)
)
TRUCK_AND_BUS = render_scene((2, 0, 0.5, 0, 1), (3, 0.5, 1, 0.5, 1), size=(100, 20))
GREY_PNG = png.write(np.arange(256).reshape(16, 16), png.GREY, filters=(4,))
TRUNCATED_PNG = CAR[:-20]


def _class_descriptions():
    names = [
        "Car",
        "Truck",
        "Taxi",
        "TAXI",
        "Car ",
        "Cart",
        "Scarf",
        "Person",
        "Person",
        "CAR",
    ]
    return [(f"/m/{i}", name) for i, name in enumerate([*names, "Unknown", "Bus"])]


def _box_annotations():
    rng = random.Random(1)
    image_ids = ["00000000000012e3", "0123", *[f"a{i:x}" for i in range(30)]]
    rows = []
    for _ in range(200):
        coords = [
            rng.choice([None, -0.5, 0.0, 0.29, 0.58, 1.0, 1.5] + [0.3] * 3)
            for _ in "abcd"
        ]
        # No box uses the label ID for Bus, and /m/99 is missing from class_descriptions.
        label = rng.choice([0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 99])
        rows.append(
            (
                rng.choice(image_ids),
                None,
                f"/m/{label}",
                None,
                *coords,
                1,
                0,
                -1,
                None,
                0,
            )
        )
    return rows + rows[:20]


def _vehicle_labels():
    car = ("a", 0.25, 0.75, 0.25, 0.5, "Car")
    return [
        (*car, 1.0),
        (*car, 1.0),
        (*car, 0.874),
        (*car, None),
        ("a", 0.3, 0.8, 0.25, 0.5, "Car", 1.0),
        ("a", 0.25, 0.75, 0.25, 0.5, "Truck", 1.0),
        ("a", 0.9, 0.1, 0.7, 0.2, "bus", 0.1),
        ("a", -0.5, 1.5, -0.02, 0.5, None, 0.3),
        ("a", None, 0.5, 0.0, 0.5, "Car", 1.0),
        ("wide", 0.29, 0.29, 0.0, 1.0, "Taxi", 0.5),
        ("wide", 0.0, 0.5, 0.0, 1.0, "Truck", 1.0),
        ("wide", 1.2, 1.4, 0.0005, 0.001, "Truck", 1.0),
        ("wide", 0.4, 0.6, 0.1, 0.9, ' a "quoted", padded name ', 1.0),
        ("00000000000012e3", 0.0, 1.0, 0.0, 1.0, "Car ", 1.0),
        ("straße 1", 0.1, 0.2, 0.1, 0.2, "Car", 1.0),
        ("_under", 0.1, 0.2, 0.1, 0.2, "Car", 1.0),
        (".hidden", 0.1, 0.2, 0.1, 0.2, "Taxi", 1.0),
        ("a.copy", 0.1, 0.2, 0.1, 0.2, "", 1.0),
        ("cut", 0.1, 0.2, 0.1, 0.2, "Car", 1.0),
        ("no_edges", None, None, None, None, "Car", 1.0),
        ("no_file", 0.1, 0.2, 0.1, 0.2, "Golf cart", 1.0),
    ]


def _dataset():
    """Return the images and label files of a training dataset, keyed by (split, image ID)."""
    rng = random.Random(2)
    images, labels = {}, {}
    for i in range(72):
        key = ("val" if i % 6 == 0 else "train", f"d{i}")
        boxes = [
            (rng.randrange(4), left, left + 0.375, 0.25, 0.75) for left in (0.0, 0.5)
        ]
        images[key] = render_scene(*boxes)
        labels[key] = "".join(
            f"{c} {(x1 + x2) / 2} 0.5 {x2 - x1} 0.5\n" for c, x1, x2, *_ in boxes
        )
    edge_case_labels = "\r\n".join(
        [
            "0 0.5 0.375 0.5 0.25",
            "",
            " \t0\t.5  3.75e-1 0.5 0.25 extra ",
            "+1 0.5 0.5 0.5 0.5",
            "1.0 0.5 0.5 0.5 0.5",
            "Car 0.5",
            "-1",
            "4 1d nan 1e999 Infinity",
            "2147483648 1 1 1 1",
            "2 0.5 0.5 nan 0.5",
            "3 2 2 -0.5 0",
            "\x0b",
        ]
    )
    for split in ("train", "val", "test"):
        images |= {
            (split, name): CAR for name in ("odd", "empty", "null", "unlabelled")
        }
        images[split, "cut"] = TRUNCATED_PNG
        labels |= {
            (split, name): edge_case_labels for name in ("odd", "cut", "no_picture")
        }
        labels |= {(split, "empty"): "", (split, "null"): None}
    return images, labels


def _image_files():
    files = {f"train/a{i:x}.jpg": CAR if i % 5 else HTML_ERROR_PAGE for i in range(24)}
    files |= {
        f"dataset/images/{s}/{name}.jpg": data
        for (s, name), data in _dataset()[0].items()
    }
    files |= {
        "train/00000000000012e3.jpg": GREY_PNG,
        "train/0123.jpg": b"",
        "train/.jpg": CAR,
        "test/a1.jpg": GREY_PNG,
        "data/a.jpg": CAR,
        "data/a.JPG": GREY_PNG,
        "data/a.copy.jpg": GREY_PNG,
        "data/wide.jpg": TRUCK_AND_BUS,
        "data/00000000000012e3.jpg": CAR,
        "data/straße 1.jpg": TWO_CARS_AND_TAXI,
        "data/_under.jpg": CAR,
        "data/.hidden.jpg": CAR,
        "data/cut.jpg": TRUNCATED_PNG,
        "data/cut.JPG": GREY_PNG,
        "data/no_edges.jpg": CAR,
        "data/unlabelled.Jpg": CAR,
        "data/plain.jpg": GREY_PNG,
        "data/empty.jpg": b"",
        "data/a.jpg.tmp": CAR,
        "data/old/a.jpg": CAR,
        "crawl/c1/images/image_1.png": HTML_ERROR_PAGE,
        "crawl/c2/images/image_1.png": TWO_CARS_AND_TAXI,
        "crawl/c3/images/image_1.png": CAR,
        "crawl/c4/images/image_1.png": GREY_PNG,
        "crawl/c1/images/kept/x.JPEG": TRUCK_AND_BUS,
        "crawl/c1/res.json": b"{}",
        "crawl/c1/videos/source1.mp4": b"stub",
        "crawl/c1/videos/source2.MP4": b"stub",
        "crawl/c1/videos/old/source1.mp4": b"stub",
    }
    return [(path, data, day(i % 2)) for i, (path, data) in enumerate(files.items())]


def _text_files():
    files = {
        f"dataset/labels/{s}/{name}.txt": text
        for (s, name), text in _dataset()[1].items()
    }
    files |= {
        "dataset/labels/train/old/x.txt": "9\n",
        "dataset/labels/train/x.txt.bak": "9\n",
        "weights/default.pt": weights(),
        "lists/good.txt": "train/a1\r\n  train/a2.jpg\t\ntrain/a1\ntest/a1\n"
        "train/\ntrain/a3xy/0\ntrain/FF",
        "lists/blank_line.txt": "train/a4\n\ntrain/00000000000012e3\n",
        "lists/bad.txt": "val/a5\nx/train/a6\nTrain/a7\ntr.jpgain/a8",
        "lists/one_blank.txt": "\n",
        "lists/empty.txt": "",
        "lists/null.txt": None,
        "lists/old/deep.txt": "train/a9\n",
        "annotations/a.csv": '\N{BYTE ORDER MARK}"YMax",Note,ImageID,LabelName,XMin,XMax,YMin\r\n'
        '0.5,"a, ""b""",00000000000012e3,/m/0,0.1,"0.2",3e-1,surplus\r\n\r\n'
        ',,"i""d",/m/99,"0,1",nan,1.2.3\r\n1,x,short\r\n"",,NA, ,1e999,.5,-1.\r\n',
        "annotations/b.csv": "ImageID,LabelName,XMin\n0123,/m/1,0\n0123,/m/1,0",
        "annotations/header_only.csv": "ImageID",
        "annotations/null.csv": None,
        "classes/a.csv": '/w/1,"Van, ""mini"""\n/w/2, Padded ,old\n \n'
        "/w/3\n,Nameless\n/w/4,NA\n/w/3,Three",
        "classes/b.csv": '/w/2,Again\r\n/w/5,""\r\n/w/6,Twice\r\n/w/6,Twice\r\n',
        "runs/m/late/results.csv": f"{RESULTS_HEADER}\n1,1,0.9,0.5,2\n\n1,1.5,0.7,0.4,2.5\n \n",
        "runs/m/late/args.yaml": "experiment: a: b\r\nepochs: 1\nno colon\n epochs :  5 \nlr0:\n",
        "runs/m/late/weights/best.pt": weights(),
        "runs/m/late/weights/last.pt": weights(),
        "runs/m/late/results.png": None,
        "runs/m/late/Results.png": None,
        "runs/m/late/val_batch.jpg": None,
        "runs/m/late/val_batch0/x.jpg": None,
        "runs/m/late/old/results.csv": f"{RESULTS_HEADER}\n1,1,1,1,1\n",
        "runs/m/below/results.csv": f"{RESULTS_HEADER}\r\n1,1,0.6999,0.5,2\r\n",
        "runs/m/below/args.yaml": None,
        "runs/m/cut/results.csv": f"{RESULTS_HEADER}\n1,1,0.9,0.5,2\n2,1",
        "runs/m/known/results.csv": f"{RESULTS_HEADER}\n1,1,0.9,0.5,2\n",
        "runs/m/no_data/results.csv": f"{RESULTS_HEADER}\n\n",
        "runs/m/null/results.csv": None,
        "runs/m/no_column/results.csv": "metrics/mAP50(B)\n0.9\n",
        "runs/m/no_results/labels.jpg": None,
        "runs/n/known/results.csv": f"{RESULTS_HEADER}\n1,,nan,x,2\n",
        "tracking/models/m/version-2/meta.yaml": "name: m\r\nrun_id: known\r\n",
        "tracking/models/m/version-10/meta.yaml": None,
    }
    metric_logs = {
        "1/fell": "1 0.9 0\n2 0.6 1\n",
        "1/tied_b": "1 0.5 0\n\n2\t0.7\n",
        "10/tied_a": "1 nan 0\n2 7e-1 1",
        "2/tied_a": "1 0.7 0\r\n",
        "2/tied_b": "1 0.7 0\n",
        "2/bad_line": "lost\n1 0.99 0\n",
        "2/bad_value": "1 0.99d 0\n",
        "3/nan": "1 nan 0\n",
        "3/floor": "1 -1 0\n",
        "3/empty": " \n",
        "3/null": None,
        "x1/not_digits": "1 0.98 0\n",
    }
    for run, log in metric_logs.items():
        files[f"tracking/{run}/metrics/mAP50"] = log
        files[f"tracking/{run}/artifacts/best.pt"] = weights(names=[run, "b", "c"])
    files["tracking/1/misplaced/metrics/mAP50"] = "1 0.95 0\n"
    files["tracking/1/misplaced/artifacts/weights/best.pt"] = weights()
    files["tracking/1/fell/metrics/mAP50-95"] = "1 0.99 0\n"
    return [(path, text, day(i % 3)) for i, (path, text) in enumerate(files.items())]


def _search_responses():
    urls = [url for url, *_ in _web_responses()] + ["https://a.example/unlisted"]
    edge_case_entries = [{}, {"original": None}, None, 7, {"original": urls[0]}]
    responses = [
        ("images", make_image_search_response(*urls)),
        ("images", make_image_search_response(*reversed(urls), *urls[:4] * 20)),
        ("images", json.dumps({"images_results": edge_case_entries}, indent=2)),
        ("images", make_image_search_response(*urls)[:-1]),
        ("images", make_image_search_response(*urls) + " trailing"),
        ("images", make_image_search_response(*urls).replace('"', "'")),
        ("images", '{"images_results": []}'),
        ("images", '{"error": "made up"}'),
        ("images", None),
        ("videos", " v7 \r\n\nv7\nv6\nv100\nshort\nv7\n"),
        ("videos", "unknown\nv100\nuncounted"),
        ("videos", "short\nv6"),
        ("videos", ""),
        ("videos", None),
    ]
    return [
        (i, "a/b" if i != 2 else "other", media_type, day(-(i // 2)), text)
        for i, (media_type, text) in enumerate(responses)
    ]


def _web_responses():
    responses = {
        "car": (200, 10000, CAR),
        'straße?q="1"': (399, 1, GREY_PNG),
        "html": (200, 1, HTML_ERROR_PAGE),
        "empty": (200, 1, b""),
        "no_payload": (200, 1, None),
        "slow": (404, 10001, CAR),
        "gone": (400, 1, CAR),
        "down": (None, 20000, CAR),
    }
    return [
        (f"https://a.example/{name}", *response) for name, response in responses.items()
    ]


def _videos():
    return [
        ("v6", 6, [TWO_CARS_AND_TAXI] + [GREY_PNG] * 5),
        ("v7", 7, [GREY_PNG, CAR, None, TRUNCATED_PNG, TRUCK_AND_BUS, GREY_PNG, CAR]),
        ("v100", 100, [CAR] * 30),
        ("huge", 2**40, [CAR]),
        ("short", 5, [CAR] * 9),
        ("negative", -1, []),
        ("uncounted", None, [CAR] * 9),
    ]


def _uploads():
    requests = [
        ("a.jpg", TRUCK_AND_BUS, 0.99, ["bus"]),
        ("a.PNG", CAR, None, None),
        ("no_edges.jpeg", TWO_CARS_AND_TAXI, None, None),
        ("image.png", TWO_CARS_AND_TAXI, 0.125, []),
        ("image.png", TWO_CARS_AND_TAXI, 0.0, ["CAR", None]),
        ("image.png", TRUCK_AND_BUS, 0.5, [None]),
        (".jpg", CAR, 0.5, None),
        ("grey.jpg", GREY_PNG, 0.5, None),
        ("wide.jpg", TRUNCATED_PNG, 0.5, None),
        ("a.gif", CAR, 0.5, None),
        ("image", CAR, 0.5, None),
    ]
    rows = [(2**62 - i, day(i), *request) for i, request in enumerate(requests)]
    return rows + rows[:4]


def _model_detections():
    rows = [
        ("m", "a", 0, 0.9, 25.0, 25.0, 75.0, 50.0),
        ("m", "a", 0, 0.9, 25.0, 25.0, 75.0, 50.0),
        ("m", "a", 0, 0.95, 25.9, 25.0, 60.7, 50.0),
        ("m", "a", 1, 0.58, 25.0, 25.0, 75.0, 50.0),
        ("m", "a", 7, 0.99, 25.0, 25.0, 75.0, 50.0),
        ("m", "a", -1, 0.99, 25.0, 25.0, 75.0, 50.0),
        ("m", "a", 0, NAN, 30.0, 25.0, 80.0, 50.0),
        ("m", "a", 2, 0.29, 75.0, 50.0, 25.0, 25.0),
        ("m", "wide", 2, 0.5, 0.0, 0.0, 25.0, 100.0),
        ("m", "wide", 1, 1.0, 29.0, 0.0, 29.0, 100.0),
        ("m", "elsewhere", 3, 0.57, -0.9, 0.0, 10.0, 10.0),
        ("n", "a", 0, 0.0, 30.0, 25.0, 80.0, 50.0),
        ("n", "_under", 0, 0.7, 10.0, 10.0, 30.0, 20.0),
        ("only_nan", "a", 0, NAN, 25.0, 25.0, 75.0, 50.0),
    ]
    return [
        (-i, model, image, 100, 100, *rest)
        for i, (model, image, *rest) in enumerate(rows)
    ]


def make_edge_case_tables():
    labels = [
        row[:6] for row in _vehicle_labels() if row[0] not in ("no_file", "straße 1")
    ]
    labels = [*labels[2:], labels[9], (None, 0.1, 0.2, 0.1, 0.2, "Car")]
    image_ids = dict.fromkeys([row[0] for row in labels if row[0]] + ["only_stored"])
    images = {"cut": TRUNCATED_PNG, "only_stored": TWO_CARS_AND_TAXI}
    return {
        "class_descriptions": _class_descriptions(),
        "box_annotations": _box_annotations(),
        "vehicle_labels": _vehicle_labels(),
        "image_files": _image_files(),
        "text_files": _text_files(),
        "stored_images": [
            (image_id, images.get(image_id, GREY_PNG)) for image_id in image_ids
        ],
        "stored_labels": [(3 * i - 5, *row) for i, row in enumerate(labels)],
        "search_responses": _search_responses(),
        "web_responses": _web_responses(),
        "videos": _videos(),
        "uploads": _uploads(),
        "model_detections": _model_detections(),
    }


def make_empty_tables():
    """Return empty tables, except for class descriptions and default weights that jobs may need."""
    return dict.fromkeys(TABLE_SCHEMAS, []) | {
        "class_descriptions": _class_descriptions(),
        "text_files": [("weights/default.pt", weights(), day(0))],
    }
