"""Tests for sorted-run merging and byte-level substring deduplication against brute force."""

import os.path
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boxwright.llm import sorted_runs, suffix_dedup
from boxwright.llm.sorted_runs import END, merge_runs, sort_run
from boxwright.llm.suffix_dedup import remove_repeated_bytes
from boxwright.llm.suffixes import SuffixSampler
from boxwright.llm.texts import CHUNK_BYTES
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support.events import ExecutionTrace, measured
from tests.support.made_up import frame


def front_encode(strings):
    run, _ = sort_run([string + END for string in strings])
    return run.front_coded(0, len(strings))


def reference_suffix_dedup(texts, min_bytes):
    """Yield the removed spans and the remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + min_bytes] for t in texts for i in range(len(t) - min_bytes + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1):
            removed_mask[start : start + min_bytes] |= (
                counts[text[start : start + min_bytes]] > 1
            )
        runs = [
            (is_removed, list(run))
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
        ]
        kept_bytes = bytes(
            text[i] for is_removed, run in runs if not is_removed for i in run
        )
        yield [
            (run[0], run[-1] + 1) for is_removed, run in runs if is_removed
        ], kept_bytes


def assert_matches_reference(texts, min_bytes, **settings):
    result_df = remove_repeated_bytes(
        documents(texts).repartition(3), min_bytes=min_bytes, **settings
    )
    rows = sorted(result_df.collect())
    assert [row.text for row in rows] == texts
    expected = list(reference_suffix_dedup(texts, min_bytes))
    assert [(list(map(tuple, row.spans)), row.kept) for row in rows] == expected
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows)
    return rows


def make_text(seed, n_bytes):
    return " ".join(prose(seed, n_bytes // 3))[:n_bytes]


@given(
    st.lists(
        st.lists(st.text("ab", max_size=60).map(str.encode), min_size=1), min_size=1
    )
)
def test_merge_returns_sorted_strings_and_lcp_lengths(runs):
    merged, order = merge_runs([front_encode(run) for run in runs])
    concatenated = [string for run in runs for string in sorted(s + END for s in run)]
    assert (
        merged.strings
        == sorted(concatenated)
        == [concatenated[index] for index in order]
    )
    pairs = zip(merged.strings, merged.strings[1:])
    lcp_lengths = [len(os.path.commonprefix(pair).rstrip(END)) for pair in pairs]
    assert merged.shared.tolist() == [0, *lcp_lengths]


def test_merge_skips_known_common_prefixes(monkeypatch):
    rng = random.Random(1)
    runs = [
        front_encode([b"x" * 500 + b"%d" % rng.getrandbits(30) for _ in range(99)])
        for _ in "abc"
    ]
    assert all(run.tail_bytes < 500 + 99 * 12 for run in runs)
    start_offsets = []
    original_common_prefix = sorted_runs.common_prefix

    def common_prefix_spy(first, second, known=0):
        start_offsets.append(known)
        return original_common_prefix(first, second, known)

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    merge_runs(runs)
    assert [start for start in start_offsets if start < 500] == [0] * (len(runs) - 1)


@pytest.mark.parametrize(
    "length, settings",
    [(8, {}), (21, {"run_length": 50, "fan_in": 3}), (45, {"run_length": 200})],
)
def test_small_alphabet_texts_match_brute_force(spark, length, settings):
    rng = random.Random(length)
    phrases = [
        "".join(rng.choices("abcé", k=rng.randint(1, length))) for _ in range(25)
    ]
    texts = ["".join(rng.choices(phrases, k=rng.randint(0, 9))) for _ in range(60)]
    rows = assert_matches_reference(texts, length, **settings)
    assert sum(0 < row.n_removed < row.n_bytes for row in rows) > 10


def test_one_task_handles_multiple_merge_groups(spark, monkeypatch):
    rng, group_counts = random.Random(0), []
    phrases = [make_text(n, 15) for n in range(30)]
    texts = ["".join(rng.choices(phrases, k=6)) for _ in range(200)]
    monkeypatch.setattr(
        suffix_dedup, "group_task_count", lambda _, n: group_counts.append(n) or 2
    )
    rows = assert_matches_reference(texts, 21, run_length=50, fan_in=4)
    assert len(group_counts) > 1 and min(group_counts) > 4
    assert any(0 < row.n_removed < row.n_bytes for row in rows)


def test_multi_level_merge_spreads_shuffle_across_actions(spark):
    texts = [make_text(n, 400) + make_text(n % 150 + 0.5, 30) for n in range(300)]
    with measured(spark) as trace:
        assert_matches_reference(texts, 21, run_length=1000, fan_in=3)
    assert (
        max(ExecutionTrace([action]).bytes_shuffled for action in trace.actions)
        < 0.6 * trace.bytes_shuffled
    )


def test_removes_all_occurrences_of_repeats_of_at_least_min_bytes(spark):
    texts = []
    for size in (199, 200, 201, 290, 700):
        passage = make_text(size, size)
        texts += [
            f"{make_text(size / 7, 300)}<{passage}>",
            f"[{passage}]{make_text(size / 9, 300)}",
        ]
    text_to_split = make_text("halves", 300)
    texts += [
        text_to_split[:150],
        text_to_split[150:],
        text_to_split,
        "ab" * 101,
        "cd" * 100 + "c",
    ]
    removed_counts = [row.n_removed for row in assert_matches_reference(texts, 200)]
    assert removed_counts == [
        0,
        0,
        200,
        200,
        201,
        201,
        290,
        290,
        700,
        700,
        0,
        0,
        0,
        202,
        0,
    ]


def test_handles_edge_case_texts_and_repeats_across_chunk_boundaries(spark):
    long_text = make_text("long", CHUNK_BYTES + 9000)
    boundary_texts = [
        long_text[CHUNK_BYTES - shift : CHUNK_BYTES - shift + 200] for shift in (0, 199)
    ]
    assert_matches_reference(
        [
            long_text,
            *boundary_texts,
            *EDGE_CASE_TEXTS,
            "漢" * 67 + "字",
            "漢" * 67 + "孔",
        ],
        200,
    )


def test_frequent_passage_in_varying_contexts_is_spread_across_partitions(
    spark, monkeypatch
):
    passage, plans = make_text("passage", 215), []
    texts = [
        f"{make_text(n, 9)}{passage[n % 17 :]}{make_text(n + 0.5, 9)}"
        for n in range(1, 6000)
    ]
    original_plan = suffix_dedup._plan
    monkeypatch.setattr(
        suffix_dedup,
        "_plan",
        lambda *args: plans.append(original_plan(*args)) or plans[0],
    )
    assert_matches_reference(texts, 200, run_length=1500)

    [sorter], partition_sizes = plans, Counter()
    for suffixes, _, _ in sorter.picker.pick(pa.array(texts)):
        partition_ids = sorter.parts.of(suffixes)
        partition_sizes.update(
            dict(zip(suffixes.keys(partition_ids), partition_ids)).values()
        )
    assert sorter.picker.crowded and max(partition_sizes.values()) < len(texts) * 0.8


def test_sparse_suffix_sample_covers_all_windows():
    text = make_text("sparse", 100_000)
    [(suffixes, _, _)] = SuffixSampler(200).pick(pa.array([text]))
    assert (suffixes.before + suffixes.after - 199).sum() == len(text) - 199
    assert len(suffixes.starts) < len(text) / 70


def test_handles_arbitrary_ids_and_conflicting_columns(spark):
    text = make_text(1, 250)
    other_text = make_text(2, 250)
    rows = [
        ("a", text),
        ("a", text),
        ("a", other_text),
        (None, make_text(3, 250)),
        (None, None),
    ]
    df = frame(rows, "name STRING, body STRING").selectExpr(
        "*",
        "1 AS owner",
        "2 AS found",
        "3 AS whole",
        "4 AS kept",
        "5 AS text",
        "6 AS key",
    )
    result_df = remove_repeated_bytes(df, "name", "body")
    assert result_df.columns == [*df.columns, "spans", "n_bytes", "n_removed"]
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 0, 0, 250, 250]
    assert result_df.select("owner", "found", "whole", "text").distinct().collect() == [
        (1, 2, 3, 5)
    ]
    assert remove_repeated_bytes(df.limit(0), "name", "body").collect() == []


def test_rejects_too_small_min_bytes(spark):
    with pytest.raises(ValueError, match="at least 8 bytes"):
        remove_repeated_bytes(documents([]), min_bytes=7)
