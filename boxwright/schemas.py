"""Explicit schemas and shared column names.

Schema inference is never used, because it parses ids such as ``00000000000012e3`` as numbers.
"""

# The three bounding box formats. Their field orders differ, so always pass box fields by name.
COORDINATES = (
    "x_min",
    "x_max",
    "y_min",
    "y_max",
)  # edges, normalised to the image size
CORNERS = ("x1", "y1", "x2", "y2")  # top-left and bottom-right corners of a detection
MEASURES = (
    "x_center",
    "y_center",
    "width",
    "height",
)  # centre format used by training labels

LABEL_COLUMNS = ("image_id", *COORDINATES, "label_name")

# Column name -> header in the CSV files exchanged with external tools.
_COORDINATE_HEADERS = {
    "x_min": "XMin",
    "x_max": "XMax",
    "y_min": "YMin",
    "y_max": "YMax",
}
ANNOTATION_HEADERS = {
    "image_id": "ImageID",
    "label_id": "LabelName",
    **_COORDINATE_HEADERS,
}
LABEL_HEADERS = {
    "image_id": "ImageID",
    **_COORDINATE_HEADERS,
    "label_name": "LabelName_Text",
}
FLAG_HEADERS = {
    "is_occluded": "IsOccluded",
    "is_truncated": "IsTruncated",
    "is_group_of": "IsGroupOf",
    "is_depiction": "IsDepiction",
    "is_inside": "IsInside",
}

_EDGES_SCHEMA = "x_min DOUBLE, x_max DOUBLE, y_min DOUBLE, y_max DOUBLE"

CLASSES_SCHEMA = "label_id STRING, label_name STRING"
LABELS_SCHEMA = f"image_id STRING, {_EDGES_SCHEMA}, label_name STRING"
STORED_LABELS_SCHEMA = f"id BIGINT, {LABELS_SCHEMA}"
STORED_IMAGES_SCHEMA = "image_id STRING, image_data BINARY"

FEEDBACK_FLAG_COLUMNS = tuple(FLAG_HEADERS)
FEEDBACK_SCHEMA = f"""
    id BIGINT, image_id STRING, source STRING, label_name STRING, confidence DOUBLE, {_EDGES_SCHEMA},
    is_occluded BOOLEAN, is_truncated BOOLEAN, is_group_of BOOLEAN, is_depiction BOOLEAN,
    is_inside BOOLEAN,
    xclick1x DOUBLE, xclick2x DOUBLE, xclick3x DOUBLE, xclick4x DOUBLE,
    xclick1y DOUBLE, xclick2y DOUBLE, xclick3y DOUBLE, xclick4y DOUBLE,
    labelname_text STRING, timestamp TIMESTAMP_NTZ
"""

TABLE_SCHEMAS = {
    "class_descriptions": CLASSES_SCHEMA,
    "box_annotations": f"""
        image_id STRING, box_source STRING, label_id STRING, confidence DOUBLE, {_EDGES_SCHEMA},
        is_occluded INT, is_truncated INT, is_group_of INT, is_depiction INT, is_inside INT
    """,
    "vehicle_labels": f"{LABELS_SCHEMA}, confidence DOUBLE",
    "image_files": "file_path STRING, file_data BINARY, modified_at TIMESTAMP_NTZ",
    "text_files": "file_path STRING, file_text STRING, modified_at TIMESTAMP_NTZ",
    "stored_images": STORED_IMAGES_SCHEMA,
    "stored_labels": STORED_LABELS_SCHEMA,
    "search_responses": """
        search_id BIGINT, query_text STRING, media STRING, searched_at TIMESTAMP_NTZ,
        response_text STRING
    """,
    "web_responses": "url STRING, http_status INT, elapsed_ms INT, payload BINARY",
    "videos": "video_id STRING, total_frames BIGINT, frames ARRAY<BINARY>",
    "uploads": """
        upload_id BIGINT, uploaded_at TIMESTAMP_NTZ, file_name STRING, file_data BINARY,
        min_confidence DOUBLE, selected_objects ARRAY<STRING>
    """,
    "model_detections": """
        detection_id BIGINT, model_id STRING, image_id STRING, image_width INT, image_height INT,
        class_id INT, confidence DOUBLE, x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE
    """,
}
