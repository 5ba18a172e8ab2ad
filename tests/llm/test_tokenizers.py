"""Test BPE encoding and unigram token counts against ``tokenizers`` and brute-force references."""

import base64
import math
import random
import struct
import sys
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from boxwright.llm.bpe import BpeTokenizer
from boxwright.llm.queries import bpe_round_trip
from boxwright.llm.tables import resolve_tokenizer_path
from boxwright.llm.token_counts import UnigramTokenizer, count_tokens
from boxwright.llm.trie import WordTrie
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sample_dir, read_sample_table
from tests.support.made_up import frame

FRAGMENTS = [
    *"' 's 't 're 've 'm 'll 'd 'S s l ll e a aa the 1 20 ² . .. ! é 漢 <| |> <|endoftext|>".split(),
    *" \n\t\r\x1c\x85\xa0\N{LINE SEPARATOR}\N{ZERO WIDTH SPACE}\0",
    *[" "] * 5,
    "\N{GRINNING FACE}",
]


@pytest.fixture(scope="module")
def bpe():
    return BpeTokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


def make_random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def test_trie_stores_each_prefix_once():
    words = [
        b"tea",
        b"team",
        b"ten",
        b"tea",
        b"0123456789ab",
        b"0123456789aa",
        b"t",
        b"t\0",
    ]
    trie = WordTrie([pa.array(words[:3]), pa.array(words[3:])])
    branches = [(0, b"0123456789aa"), (11, b"b"), (0, b"t"), (1, b"\0"), (1, b"ea")]
    branches += [(3, b"m"), (2, b"n")]
    assert list(trie.branches()) == branches
    assert [chunk.tolist() for chunk in trie.terminals] == [[4, 5, 6], [4, 1, 0, 2, 3]]


def test_encode_matches_tokenizers_library_and_round_trips(spark, bpe, library):
    characters = [
        chr(n) for n in range(0, sys.maxunicode // 5, 7) if not 0xD800 <= n < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endof",
        "text|>",
        *make_random_texts(4000),
        *read_sample_table("documents").text[:200],
    ]
    texts.append("".join(f"{character}'s" for character in characters))
    encoded_df = documents(texts).select("doc_id", bpe.encode("text").alias("ids"))
    rows = sorted(encoded_df.withColumn("text", bpe.decode("ids")).collect())
    texts = [text or "" for text in texts]
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [
        text
        for text, row, encoding in zip(texts, rows, expected)
        if row.ids != encoding.ids
    ] == []
    assert [row.text for row in rows] == texts


def test_encode_from_ranks_file_matches_tiktoken(spark):
    path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [*make_random_texts(1000), *read_sample_table("documents").text[:100]]
    rows = (
        documents(texts)
        .select("doc_id", BpeTokenizer.from_ranks(path).encode("text"))
        .collect()
    )
    assert [ids for _, ids in sorted(rows)] == list(
        map(encoding.encode_ordinary, texts)
    )


def test_packed_ids_are_little_endian_uint32(spark, bpe):
    packed = bpe.encode("text", packed=True)
    rows = (
        documents(["Hello world", None])
        .select("doc_id", packed, bpe.decode(packed))
        .collect()
    )
    assert sorted(rows) == [
        (0, struct.pack("<2I", 15496, 995), "Hello world"),
        (1, b"", ""),
    ]


def test_round_trip_job_hashes_ids_and_decoded_text_in_one_udf(spark, library):
    digests_df = bpe_round_trip(spark, sample_dir())
    rows = digests_df.toPandas().merge(read_sample_table("documents"))
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("by_portion(")
        == 1
    )
    for row in rows.itertuples():
        ids = library.encode(row.text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == sha256(row.text.encode()).hexdigest()


def test_decode_of_arbitrary_ids_matches_tokenizers_library(spark, bpe, library):
    rng = random.Random(0)
    token_ids = [*range(300), 50256, 50257, 999_999]
    sequences = [rng.choices(token_ids, k=rng.randrange(9)) for _ in range(3000)]
    ids_df = frame(
        enumerate([*sequences, None, [None, -5, 64]]), "number INT, ids ARRAY<INT>"
    )
    decoded = [
        text for _, text in sorted(ids_df.select("number", bpe.decode("ids")).collect())
    ]
    assert decoded == [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_match_brute_force_segmentation(spark):
    pieces = {
        "▁": -2,
        "a": -2,
        "b": -3,
        "ab": -5,
        "▁a": -3,
        "ba": -9,
        "aba": -4,
        "bé": -6,
    }

    @cache
    def segment(word):
        if not word:
            return 0, 0
        candidates = [
            (-pieces[piece], 1, len(piece))
            for piece in pieces
            if word.startswith(piece)
        ]
        if word[0] not in pieces:
            candidates.append((19 * len(word[0].encode()), len(word[0].encode()), 1))
        return min(
            (cost + segment(word[n:])[0], count + segment(word[n:])[1])
            for cost, count, n in candidates
        )

    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaabb é\n", k=rng.randrange(16))) for _ in range(1000)
    ]
    rows = sorted(
        count_tokens(documents([*texts, None]), UnigramTokenizer(pieces)).collect()
    )
    for row in rows:
        words = [f"▁{word}" for word in row.text.split(" ")] if row.text else []
        assert (row.n_pre_tokens, row.n_tokens) == (
            len(words),
            sum(segment(w)[1] for w in words),
        )


def test_token_counts_match_tokenizers_unigram_model(spark):
    tokenizer = UnigramTokenizer.from_file(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    assert math.fsum(
        map(math.exp, tokenizer.log_probabilities.values())
    ) == pytest.approx(1)
    reserved = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    vocabulary = reserved + list(tokenizer.log_probabilities.items())
    reference = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")
    texts = [*EDGE_CASE_TEXTS, *read_sample_table("documents").text[:300]]
    rows = sorted(count_tokens(documents(texts), tokenizer).collect())
    expected = reference.encode_batch([f" {text}" if text else "" for text in texts])
    assert [row.n_tokens for row in rows] == list(map(len, expected))
