"""Parse saved search responses: JSON for image searches, one ID per line for video searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions import text
from boxwright.functions.planning import once

_URL_JSON_PATH = "$.images_results[*].original"


def parse_searches(searches: DataFrame) -> DataFrame:
    """Replace each response with ``hits``, an ordered array of image URLs or video IDs.

    ``problem`` explains why some or all of an image search's entries were dropped.
    """
    # The JSON parser stops after the first value and would accept trailing garbage. Wrap the
    # response in an array with its MD5 as a sentinel: the sentinel is parsed as the second element
    # only if the response is exactly one JSON value.
    wrapped_json = F.expr(
        """concat('[', response_text, ',"', md5(response_text), '"]')"""
    )
    elements = F.from_json(
        wrapped_json, "ARRAY<STRING>", {"allowSingleQuotes": "false"}
    )
    is_valid_json = F.expr("media = 'images'") & (
        F.get(elements, 1) == F.md5("response_text")
    )
    # A JSON path with a single match returns a scalar instead of an array.
    urls_json = F.when(
        F.col("is_whole"), F.get_json_object("response_text", _URL_JSON_PATH)
    )
    urls = F.from_json(
        F.regexp_replace(urls_json, r"(?s)^[^\[].*", "[$0]"), "ARRAY<STRING>"
    )
    n_entries = "json_array_length(get_json_object(response_text, '$.images_results'))"
    video_ids = F.transform(text.non_blank_lines("response_text"), text.strip)
    hits = F.when(F.expr("media = 'videos'"), video_ids).otherwise(
        F.array_compact("urls")
    )
    error_expr = f"""
        CASE WHEN media != 'images' THEN NULL
             WHEN is_whole IS NOT TRUE THEN 'response is not valid JSON'
             WHEN {n_entries} > size(hits) THEN 'an entry has no URL' END
    """
    return (
        searches.withColumn("is_whole", once(is_valid_json))
        .withColumn("urls", urls)
        .withColumn("hits", F.coalesce(hits, F.array()))
        .withColumn("problem", F.expr(error_expr))
        .drop("response_text", "is_whole", "urls")
    )


def explode_search_hits(parsed_searches: DataFrame) -> DataFrame:
    """Return one row per hit, with a 1-based ``hit_no`` and the URL or video ID as ``origin``."""
    hits = parsed_searches.selectExpr("*", "posexplode_outer(hits) AS (hit_no, origin)")
    # Use an outer explode followed by a filter. With an inner explode, Spark would parse every
    # response a second time to check for an empty array.
    numbered_hits = hits.filter("hit_no IS NOT NULL").withColumn(
        "hit_no", F.expr("hit_no + 1")
    )
    return numbered_hits.drop("hits", "problem")


def search_result_urls(searches: DataFrame) -> DataFrame:
    """Return one row per image search hit, with the image URL in ``url``."""
    hits = explode_search_hits(parse_searches(searches.filter("media = 'images'")))
    return hits.withColumnRenamed("origin", "url")
