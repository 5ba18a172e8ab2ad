"""Test sparse matrix products against dense ones, and alignments against reference tokenizers."""

import hashlib
import random
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from boxwright.llm.alignment import (
    OUTPUT_TYPES,
    align_tokens,
    count_id_pairs,
    score_links,
)
from boxwright.llm.arrays import lengths_to_offsets
from boxwright.llm.bpe import BpeTokenizer
from boxwright.llm.pieces import PieceTokenizer
from boxwright.llm.queries import tokenizer_alignment
from boxwright.llm.sparse import CsrMatrix
from boxwright.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sample_dir, read_sample_table
from tests.support.compare import assert_same_rows

FIRST = resolve_tokenizer_path("byte_bpe_50k.json")
SECOND = resolve_tokenizer_path("piece_bpe_32k.model")
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "a",
    "The",
    "'s",
    "12",
    "é",
    "漢",
    "\xa0",
    ";",
    "<s>",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<0x41>",
    "\N{GRINNING FACE}",
    "tokenization",
    "\ufffd",
]
TEXTS = [
    "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 14)) for n in range(300)
]
TEXTS += [
    *EDGE_CASE_TEXTS,
    f"a{SPACE_MARKER}b",
    SPACE_MARKER,
    " ",
    "a ",
    " a",
    "a" + " " * 40 + "b",
]


class ReferenceAligner:
    def __init__(self):
        self.first = tokenizers.Tokenizer.from_file(FIRST)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=SECOND)

    def piece(self, token_id):
        piece = self.second.id_to_piece(token_id)
        is_byte = self.second.is_byte(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace(SPACE_MARKER, " ").encode()
        )

    def align(self, text):
        a_encoding, b_ids = self.first.encode(f" {text}"), self.second.encode(
            text or ""
        )
        pieces = [self.piece(token_id) for token_id in b_ids]
        a_ids, a_ends = a_encoding.ids, list(accumulate(map(len, a_encoding.tokens)))
        if b"".join(pieces) != f" {text}".encode():
            a_ids = b_ids = a_ends = pieces = []
        b_ends = list(accumulate(map(len, pieces)))
        byte_offsets = range(max(b_ends, default=0))
        token_indices = (
            np.searchsorted(ends, byte_offsets, "right") for ends in (a_ends, b_ends)
        )
        links = [
            (*pair, n)
            for pair, n in Counter(
                zip(*(idx.tolist() for idx in token_indices))
            ).items()
        ]
        shared_bounds = [0, *sorted(set(a_ends) & set(b_ends))]
        a_bounds, b_bounds = (
            np.searchsorted(ends, shared_bounds, "right") for ends in (a_ends, b_ends)
        )
        groups = list(
            zip(map(range, a_bounds, a_bounds[1:]), map(range, b_bounds, b_bounds[1:]))
        )
        serialized_groups = (
            ",".join(str(a_ids[i]) for i in a_span)
            + "|"
            + ",".join(str(b_ids[j]) for j in b_span)
            for a_span, b_span in groups
        )
        pair_counts = Counter((a_ids[i], b_ids[j]) for i, j, _ in links)
        return {
            "a_ids": a_ids,
            "b_ids": b_ids,
            "links": links,
            "group_links": (pair for group in groups for pair in product(*group)),
            "groups": ";".join(serialized_groups),
            "id_pairs": sorted((*pair, n) for pair, n in pair_counts.items()),
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_group_links": sum(
                len(a_span) * len(b_span) for a_span, b_span in groups
            ),
        }


def compute_link_scores(alignments):
    """Return the expected pair table rows and each alignment's ``(n_best, count_sum)``."""
    counts, max_counts = Counter(), Counter()
    for a, b, n in (pair for alignment in alignments for pair in alignment["id_pairs"]):
        counts[a, b] += n
        max_counts[b] = max(max_counts[b], counts[a, b])
    scores = [
        (
            sum(
                n for a, b, n in alignment["id_pairs"] if counts[a, b] == max_counts[b]
            ),
            sum(n * counts[a, b] for a, b, n in alignment["id_pairs"]),
        )
        for alignment in alignments
    ]
    return [(a, b, n, n == max_counts[b]) for (a, b), n in counts.items()], scores


@pytest.fixture(scope="module")
def both():
    return BpeTokenizer.from_file(
        FIRST
    ).without_special_tokens(), PieceTokenizer.from_file(SECOND)


def sparse(dense):
    rows, columns = np.nonzero(dense)
    return CsrMatrix(
        lengths_to_offsets((dense != 0).sum(1)),
        columns,
        dense[rows, columns],
        dense.shape[1],
    )


@given(st.integers(0, 10**6), st.integers(0, 6), st.integers(0, 6), st.integers(0, 6))
def test_sparse_matmul_matches_dense(seed, n_rows, inner_dim, n_cols):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.choice([0, 0, 0, 1, -1, 5], (n, inner_dim)) for n in (n_rows, n_cols)
    )
    actual = sparse(left) @ sparse(right).transposed()
    expected = sparse(left @ right.T)
    np.testing.assert_equal(vars(actual), vars(expected))


def test_per_word_encoding_matches_full_text_encoding(both):
    texts = [text or "" for text in TEXTS]
    assert both[1].ids_after_space(
        pa.array(texts)
    ).to_pylist() == ReferenceAligner().second.encode(texts)


def test_all_alignment_outputs_match_reference(spark, both):
    reference = ReferenceAligner()
    outputs = [name for name in OUTPUT_TYPES if name != "group_links"]
    rows = sorted(align_tokens(documents(TEXTS), *both, outputs=outputs).collect())
    for row, expected in zip(rows, map(reference.align, TEXTS), strict=True):
        assert [row[name] for name in outputs] == [expected[name] for name in outputs]
    assert {row.text for row in rows if not row.n_links} == {
        None,
        "",
        SPACE_MARKER,
        f"a{SPACE_MARKER}b",
    }

    short_docs = documents(TEXTS[:300] + ["x" * 99])
    rows = align_tokens(short_docs, *both, outputs=["group_links"]).collect()
    assert all(
        row.group_links == list(reference.align(row.text)["group_links"])
        for row in rows
    )


@pytest.mark.parametrize("frequent_pairs", [1, 200, 10**9])
def test_link_scores_are_independent_of_broadcast_size(spark, both, frequent_pairs):
    texts = TEXTS[:300] + [None, SPACE_MARKER]
    docs = documents(texts).selectExpr(
        "*", "1 AS row", "2 AS count", "3 AS a_id", "4 AS n_best"
    )
    aligned = align_tokens(docs.repartition(2), *both, outputs=["id_pairs"])
    pairs, scores = compute_link_scores(list(map(ReferenceAligner().align, texts)))
    actual = sorted(score_links(aligned, frequent_pairs).collect())
    assert actual == [(n, text, 1, 2, 3, *scores[n]) for n, text in enumerate(texts)]
    if frequent_pairs == 1:
        assert_same_rows(count_id_pairs(aligned).collect(), pairs)


def test_alignment_job_matches_reference_on_sample_data(spark):
    docs = read_sample_table("documents")
    alignments = list(map(ReferenceAligner().align, docs.text))
    expected = [
        (
            doc_id,
            *(alignment[name] for name in ("n_a", "n_b", "n_groups", "n_links")),
            *scores,
            alignment["groups"]
            and hashlib.sha256(alignment["groups"].encode()).hexdigest(),
            alignment["n_group_links"],
        )
        for doc_id, alignment, scores in zip(
            docs.doc_id, alignments, compute_link_scores(alignments)[1]
        )
    ]
    assert_same_rows(tokenizer_alignment(spark, sample_dir()).collect(), expected)
