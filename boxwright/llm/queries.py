"""Predefined jobs that run on a directory of text corpus tables."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.llm.alignment import align_tokens, score_links
from boxwright.llm.bpe import BpeTokenizer
from boxwright.llm.decontamination import flag_contamination
from boxwright.llm.extraction import extract_main_text, fit_extractor
from boxwright.llm.language import fit_language_identifier, identify_languages
from boxwright.llm.language_model import fit_language_model, score_texts
from boxwright.llm.lexical_search import RankingConfig, search
from boxwright.llm.near_duplicates import group_near_duplicates
from boxwright.llm.pieces import PieceTokenizer
from boxwright.llm.quality import fit_quality_model, score_quality
from boxwright.llm.repeats import remove_repeats
from boxwright.llm.succession import compare_with_next
from boxwright.llm.suffix_dedup import remove_repeated_bytes
from boxwright.llm.tables import read_corpus_table, resolve_tokenizer_path
from boxwright.llm.token_counts import UnigramTokenizer, count_tokens
from boxwright.runtime import releases_scratch

# Equivalent DuckDB queries, used as reference implementations in the tests.
NEAR_DUPLICATE_GROUPS_SQL = (
    files(__package__) / "sql/near_duplicate_groups.sql"
).read_text()
REPEATED_PASSAGES_SQL = (files(__package__) / "sql/repeated_passages.sql").read_text()
REPEATED_BYTES_SQL = (files(__package__) / "sql/repeated_bytes.sql").read_text()
BENCHMARK_NEIGHBOURS_SQL = (
    files(__package__) / "sql/benchmark_neighbours.sql"
).read_text()

# Matches whitespace other than a single space.
_ODD_SPACING = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``, using CRC32 so any engine can reproduce it."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A third of the labels are held out for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = score_quality(documents, fit_quality_model(documents, train_labels))
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A fifth are held out for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    predictions = identify_languages(
        documents, fit_language_identifier(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Count the tokens in every document using the vocabulary of a SentencePiece model."""
    documents = read_corpus_table(spark, data_dir, "documents")
    token_counts = count_tokens(
        documents, UnigramTokenizer.from_file(resolve_tokenizer_path(tokenizer))
    )
    return token_counts.select("doc_id", "n_tokens", "n_pre_tokens")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    round_trip = BpeTokenizer.from_file(resolve_tokenizer_path(tokenizer)).round_trip(
        "text", packed=True
    )
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(round_trip["ids"]) / 4).cast("long").alias("n_tokens"),
        F.sha2(round_trip["ids"], 256).alias("ids_sha256"),
        F.sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Label each near-duplicate group with its smallest id, and flag that document as kept."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(
        documents, shingle_words=shingle_words, threshold=threshold
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and compute its similarity to the one with the next id."""
    return compare_with_next(read_corpus_table(spark, data_dir, "documents")).drop(
        "text"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 20
) -> DataFrame:
    """Count the words in every document that repeat earlier text, and hash the remaining words."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_words=min_words
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), _ODD_SPACING, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Count each document's bytes in long duplicate substrings, and hash the remaining bytes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_bytes(documents, min_bytes=min_bytes).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_neighbours(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` documents by BM25 score for each benchmark item, for review."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return search(
        documents,
        read_corpus_table(spark, data_dir, "benchmark"),
        ranking=RankingConfig(top),
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    first: str = "byte_bpe_50k.json",
    second: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by frequency.

    The token groups are returned as a digest, which is empty for a text with no tokens.
    """
    count_columns = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = align_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        BpeTokenizer.from_file(resolve_tokenizer_path(first)).without_special_tokens(),
        PieceTokenizer.from_file(resolve_tokenizer_path(second)),
        outputs=[*count_columns, "n_group_links", "groups", "id_pairs"],
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    projected = aligned.select(
        "doc_id", *count_columns, "n_group_links", "id_pairs", digest.alias("digest")
    )
    return score_links(projected).selectExpr(
        "doc_id",
        *count_columns,
        "n_best",
        "count_sum",
        "digest AS groups_sha256",
        "n_group_links"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the benchmark items that each document contains, verbatim or with different values."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(documents, benchmark).drop("text")


@releases_scratch
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model fitted on the corpus. A seventh are held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    model = fit_language_model(documents.filter(~is_held_out))
    return score_texts(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, using a model fitted on the same pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_extractor(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
