"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, encode.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

``<tables>`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage
processes the full output of the previous one and is checkpointed to the shared folder before the
next one runs. All stages pass extra columns through, regardless of their names, and return an empty
table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.llm.bpe import BpeTokenizer
from boxwright.llm.decontamination import drop_contaminated
from boxwright.llm.near_duplicates import drop_near_duplicates
from boxwright.llm.quality import drop_low_quality, fit_quality_model
from boxwright.llm.repeats import drop_repeats
from boxwright.llm.tables import read_corpus_table, resolve_tokenizer_path
from boxwright.runtime import get_session, materialize, releases_scratch, scratch_scope

TOKENIZER_FILE = "byte_bpe_50k.json"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``.

    Null text is scored as an empty string. All rows are kept unless both classes have examples.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked at a similarity threshold of 0.8 over five-word shingles. Texts with no
    words and rows with a null id are kept. Rows that share an id are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that already occur earlier, and update ``n_chars``.

    Documents that lose all their words are dropped. Null and empty texts are left unchanged. Rows
    that share an id are deduplicated.
    """
    return drop_repeats(docs, min_words=50, length_column="n_chars")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    Null text is encoded as an empty string and has no tokens. Existing columns with these names
    are overwritten.
    """
    encoded = BpeTokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE)).round_trip(
        "text"
    )
    return docs.withColumns(
        {
            "token_ids": encoded["ids"],
            "n_tokens": F.size(encoded["ids"]).cast("long"),
            "round_trips": encoded["decoded"] == F.coalesce("text", F.lit("")),
        }
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the encoded documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds <table>.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    options = parser.parse_args()
    with scratch_scope():
        run(get_session(), options.tables).write.parquet(options.output)
