"""DuckDB SQL fragments shared by the reference queries of several jobs."""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
HAS_COORDINATES = "x_min IS NOT NULL AND x_max IS NOT NULL AND y_min IS NOT NULL AND y_max IS NOT NULL"
CLASS_NAMES = "['Car', 'Taxi', 'Truck', 'Bus']"
# Compare as a string: DuckDB evaluates isnan() from Parquet statistics, which exclude NaN.
HAS_CONFIDENCE = "confidence::VARCHAR NOT LIKE '%nan'"

TARGET_BOXES = """
    target_boxes AS (
        SELECT b.*, label_name, lower(label_name) AS class_name
        FROM box_annotations b JOIN class_descriptions USING (label_id)
        WHERE lower(label_name) IN ('car', 'truck', 'bus', 'taxi'))
"""


def split_lines(text: str) -> str:
    """Return SQL that splits a string into a list of lines."""
    return rf"regexp_split_to_array(regexp_replace(nullif({text}, ''), '\r?\n$', ''), '\r?\n')"


def file_lines(path_pattern: str) -> str:
    """Return a subquery with one row per line of each matching text file, numbered from 0."""
    return f"""(
        SELECT *, regexp_extract_all(line, '[^[:space:]]+') AS tokens FROM (
            SELECT file_path, string_split(file_path, '/') AS parts, modified_at,
                   unnest(lines) AS line, generate_subscripts(lines, 1)::INT - 1 AS line_no
            FROM (SELECT *, {split_lines("file_text")} AS lines FROM text_files
                  WHERE regexp_full_match(file_path, '{path_pattern}'))))
    """


def number(text: str) -> str:
    """Return SQL that parses a decimal or ``nan`` as a DOUBLE, or null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|nan"
    return (
        f"IF(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS DOUBLE), NULL)"
    )


def parse_finite_double(text: str) -> str:
    """Return SQL that parses a decimal as a DOUBLE, or null if invalid or non-finite."""
    return f"IF(isfinite({number(text)}), {number(text)}, NULL)"


def parse_integer(text: str) -> str:
    """Return SQL that parses optionally signed digits as an INT, or null if invalid."""
    return rf"IF(regexp_full_match({text}, '[+-]?\d+'), TRY_CAST({text} AS INT), NULL)"


def stem(path: str) -> str:
    """Return SQL that extracts the base name of a path without its last extension."""
    return (
        rf"regexp_replace(string_split({path}, '/')[-1], '^(\.*[^.].*)\.[^.]*$', '\1')"
    )
