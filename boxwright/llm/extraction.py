"""Extract the main text of web pages by classifying blocks with a conditional random field."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.llm.crf import LabelledSequence, Crf, fit_crf
from boxwright.llm.html_blocks import (
    MAIN_ATTRIBUTE,
    block_features,
    block_transition_types,
    block_labels,
    parse_leaf_blocks,
)
from boxwright.llm.html_layouts import SyntheticPage
from boxwright.llm.linear import sample_examples
from boxwright.llm.texts import chunked_udf, sanitize_text
from boxwright.runtime import scratch_scope


@scratch_scope()
def fit_extractor(
    pages: DataFrame,
    html_column: str = "html",
    rows_per_kind: int = 300,
    bytes_per_kind: int = 8 << 20,
    layouts: int = 800,
) -> Crf:
    """Train a CRF on labelled pages to classify blocks as main text or boilerplate.

    A page is hand-labelled if its main elements have the ``data-main`` attribute, author-labelled
    if it has an ``article`` or ``main`` element, and otherwise unlabelled. At most
    ``rows_per_kind`` pages and ``bytes_per_kind`` bytes are sampled from each of the three kinds.
    Their paragraphs are also used to generate ``layouts`` synthetic labelled pages, so a model can
    be trained even if no input page is labelled.
    """
    html = sanitize_text(html_column)
    label_source = F.when(html.contains(MAIN_ATTRIBUTE), "hand").when(
        html.rlike("<(?i:article|main)"), "author"
    )
    examples = pages.select(
        html.alias("text"), label_source.otherwise("none").alias("label")
    )
    sample = sample_examples(examples, rows_per_kind, bytes_per_kind)
    parsed_pages = [parse_leaf_blocks(row.text) for row in sorted(sample.collect())]
    paragraphs = [
        block.text
        for blocks in parsed_pages
        for block in blocks
        if not block.link_share
    ]
    parsed_pages += [
        parse_leaf_blocks(SyntheticPage(paragraphs, seed).page())
        for seed in range(layouts)
    ]
    return fit_crf(
        [
            LabelledSequence(
                block_features(blocks), block_transition_types(blocks), labels
            )
            for blocks in parsed_pages
            if (labels := block_labels(blocks))
        ]
    )


def extract_main_text(
    pages: DataFrame, model: Crf, html_column: str = "html", output_column: str = "text"
) -> DataFrame:
    """Add a column with each page's main text blocks, including the headline, joined by spaces.

    Character references are decoded and ASCII whitespace is collapsed. Pages are parsed in full
    regardless of length or nesting depth. Null pages and pages without main text give an empty
    string, and duplicate rows are kept. An existing ``output_column`` is overwritten, and empty
    input gives empty output. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, model) for html in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        output_column, chunked_udf(extract_batch, "string")(sanitize_text(html_column))
    )


def extract_page_text(html: str, model: Crf) -> str:
    """Return the main text of a single HTML page."""
    blocks = parse_leaf_blocks(html)
    labels = model.viterbi(block_features(blocks), block_transition_types(blocks))
    return " ".join(block.text for block, is_main in zip(blocks, labels) if is_main)
