"""Small test corpora for the text operators. All texts defined here are synthetic."""

import os
import random
import re
import string

import pyarrow.parquet as pq

from tests.support.made_up import frame

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Tie",
    "Tie",
    "\0 nul\0byte",
    "no\N{NO-BREAK SPACE}break \N{GRINNING FACE} 漢字 İstanbul ẞ e\N{COMBINING ACUTE ACCENT}",
    "12345 !!! ...",
    "x" * 70_000,
    "la " * 40_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, count):
    """Return ``count`` random words. Different seeds share n-grams only by chance."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(count)]


def documents(texts):
    return frame(enumerate(texts), DOCUMENTS_SCHEMA)


def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def read_sample_table(name):
    return pq.read_table(f"{sample_dir()}/{name}.parquet").to_pandas()
