"""Tests for the built-in jobs and the pipeline: SQL parity, edge cases and per-stage output."""

from functools import partial

import duckdb
import pytest

import corpus_pipeline
from boxwright.llm import queries
from boxwright.llm.__main__ import jobs
from boxwright.runtime import run_concurrently, materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, sample_dir
from tests.support.compare import assert_same_rows
from tests.support.made_up import frame

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc id row key label digest score kept matches verdict n_tokens token_ids count".split()
JOBS = {**jobs(), "pipeline": corpus_pipeline.run}


def write_tables(data_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        df = frame(tables.get(name, []), schema).coalesce(1)
        extra_columns = [f"'clash' AS {column}" for column in CONFLICTING_COLUMNS]
        df.selectExpr("*", *extra_columns).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def results(spark, data_dir):
    def run_job(job):
        return job(spark, data_dir).collect()

    return dict(
        zip(
            JOBS,
            run_concurrently(spark, *[partial(run_job, job) for job in JOBS.values()]),
        )
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.repeated_bytes, queries.REPEATED_BYTES_SQL),
        (queries.benchmark_neighbours, queries.BENCHMARK_NEIGHBOURS_SQL),
    ],
    ids=[
        "near_duplicate_groups",
        "repeated_passages",
        "repeated_bytes",
        "benchmark_neighbours",
    ],
)
def test_query_matches_reference_sql(spark, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir()}/{name}.parquet'"
            )
        expected = connection.sql(statement)
        result_df = query(spark, sample_dir())
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_empty_tables_return_empty_results(spark, tmp_path):
    assert results(spark, write_tables(tmp_path)) == dict.fromkeys(JOBS, [])


def test_row_counts_for_edge_case_input(spark, tmp_path):
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None, 3]
    texts = [*EDGE_CASE_TEXTS, None, "no id", EDGE_CASE_TEXTS[3]]
    data_dir = write_tables(
        tmp_path,
        documents=[
            (n, text, [None, "en", "fr"][(n or 0) % 3]) for n, text in zip(ids, texts)
        ],
        labels=[(n, 1) for n in ids] + [(1, None)],
        benchmark=[(None, None), (1, ""), (1, "")],
        pages=[(n, None, text) for n, text in zip(ids, texts)],
    )
    # Jobs that compare documents drop the duplicate row; the pipeline also drops the second "tie" text.
    dropped_counts = {"near_duplicate_groups": 1, "repeated_passages": 1, "pipeline": 2}
    counts = {name: len(rows) for name, rows in results(spark, data_dir).items()}
    assert counts.pop("benchmark_neighbours") == 0
    assert counts == {name: len(ids) - dropped_counts.get(name, 0) for name in counts}


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_docs = [prose(n, 200) for n in range(20)]
    benchmark_item = prose("item", 20)
    texts = dict(enumerate(clean_docs))
    texts |= {
        100 + n: [f"{word.upper()}!!" for word in prose(-n, 50)] for n in range(1, 12)
    }
    texts |= {
        200: clean_docs[0],
        201: [*clean_docs[1][:-1], "changed"],
        300: prose("before", 90) + clean_docs[2][:60] + prose("after", 90),
        301: prose("short", 150) + clean_docs[2][:49],
        400: prose("leak", 150) + benchmark_item,
    }
    texts = {doc_id: " ".join(words) for doc_id, words in texts.items()}
    data_dir = write_tables(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(n, 1) for n in range(10)] + [(101 + n, 0) for n in range(10)],
        benchmark=[(1, " ".join(benchmark_item))],
    )
    docs_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        dropped_ids[name] = {
            row.doc_id
            for row in previous_df.join(docs_df, "doc_id", "left_anti").collect()
        }
    assert list(dropped_ids.values()) == [
        set(range(101, 112)),
        {200, 201},
        set(),
        {400},
        set(),
    ]

    texts[300] = " ".join(prose("before", 90) + prose("after", 90))
    for row in docs_df.collect():
        assert (row.text, row.n_chars) == (texts[row.doc_id], len(texts[row.doc_id]))
        assert row.round_trips and row.n_tokens == len(row.token_ids) > 0
