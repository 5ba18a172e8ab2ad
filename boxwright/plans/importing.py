"""Import CSV files, a directory of small files or a database into the tables that jobs read."""

from pyspark.sql import DataFrame, SparkSession

from boxwright.functions.paths import IMAGE_EXTENSIONS, has_extension
from boxwright.runtime import empty_dataframe
from boxwright.schemas import TABLE_SCHEMAS
from boxwright.sources.annotations import (
    read_annotations_csv,
    read_classes_csv,
    read_labels_csv,
)
from boxwright.sources.database import read_database
from boxwright.sources.files import decode_text_files, path_matches, read_files
from boxwright.sources.listing import list_folder
from boxwright.sources.tables import read_table

_MEDIA_EXTENSIONS = (*IMAGE_EXTENSIONS, "mp4")


def import_tables(
    spark: SparkSession,
    data_dir: str,
    classes: str | None = None,
    boxes: str | None = None,
    labels: str | None = None,
    files: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write Parquet tables from the given sources, failing if a table already exists.

    ``classes``, ``boxes`` and ``labels`` are the class description, raw box and curated label CSVs.
    ``files`` is a folder read recursively into ``image_files`` and ``text_files``, one row per
    file, so keep large CSV files outside it. ``database`` is a JDBC URL. Returns the row count of
    each table.
    """
    tables = {}
    if classes:
        tables["class_descriptions"] = read_classes_csv(spark, classes)
    if boxes:
        tables["box_annotations"] = read_annotations_csv(spark, boxes)
    if labels:
        tables["vehicle_labels"] = read_labels_csv(spark, labels)
    if files:
        listing = list_folder(spark, files)
        is_media = has_extension("file_path", _MEDIA_EXTENSIONS)
        tables["image_files"] = read_files(files, listing.filter(is_media))
        # A run's plots are listed with its text files, by path only and without their content.
        plot_files = listing.filter(is_media & path_matches("runs/**"))
        text_files = decode_text_files(read_files(files, listing.filter(~is_media)))
        tables["text_files"] = text_files.unionByName(
            plot_files, allowMissingColumns=True
        )
    if database:
        tables["stored_images"], tables["stored_labels"] = read_database(
            spark, database
        )

    for name, df in tables.items():
        empty_df = empty_dataframe(spark, TABLE_SCHEMAS[name])
        aligned_df = empty_df.unionByName(df, allowMissingColumns=True).select(
            empty_df.columns
        )
        aligned_df.write.parquet(f"{data_dir}/{name}.parquet")
    row_counts = [(name, read_table(spark, data_dir, name).count()) for name in tables]
    return spark.createDataFrame(row_counts, "table_name STRING, n_rows BIGINT")
