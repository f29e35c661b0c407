"""Test the predefined queries and the pipeline on the sample corpus and an empty corpus."""

import os
import zlib
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quillrank.llm import queries, sql
from quillrank.llm.corpus import SCHEMAS, Corpus, load_tokenizer
from quillrank.llm.line_dedup import Chunking
from quillrank.workspace import materialize
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support.compare import assert_equi_joins, assert_same, collect_rows, run_sql

COLUMNS = {
    queries.benchmark_contamination: "doc_id bigint, contaminated boolean, overlap_words int, item_ids array<bigint>",
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.page_main_text: "page_id bigint, url string, text string, n_chars bigint, by_site_template boolean",
    queries.document_tokens: "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trip boolean",
    queries.without_repeated_lines: "doc_id bigint, text string, n_chunks_removed bigint, n_lines_removed bigint",
    queries.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.exact_duplicate_groups: (
        "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    ),
    queries.toxicity_severity: (
        "doc_id bigint, severity double, grade int, toxic_probability double, toxic boolean, held_out boolean"
    ),
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string, pattern string",
    corpus_pipeline.run: (
        "doc_id bigint, lang string, source string, n_chars bigint, token_ids array<int>, n_tokens bigint, "
        "round_trip boolean"
    ),
}


def sample_folder():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@cache
def column(table, name):
    """Return a column of a sample table as a dict keyed by row ID."""
    arrow_table = pq.read_table(f"{sample_folder()}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[name].to_pylist()))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def run_all_queries(spark, data_dir):
    """Validate each query's schema and return its rows. Queries run concurrently because they mostly wait on Spark."""

    def run_query(query):
        result_df = query(spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == COLUMNS[query]
        assert_equi_joins(result_df)
        return collect_rows(result_df)

    with ThreadPoolExecutor(max_workers=4) as thread_pool:
        return dict(
            zip(reversed(COLUMNS), thread_pool.map(run_query, reversed(COLUMNS)))
        )


@pytest.fixture(scope="module")
def results(spark):
    return run_all_queries(spark, sample_folder())


def test_empty_corpus_returns_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert not any(run_all_queries(spark, str(tmp_path)).values())


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.repeated_passages,
    ],
)
def test_query_matches_sql_equivalent(results, query):
    column_names, rows = run_sql(sql.get_statement(query.__name__), sample_folder())
    assert column_names == [field.split()[0] for field in COLUMNS[query].split(", ")]
    assert_same(results[query], rows)


def test_benchmark_contamination(results):
    expected = brute_force.overlapping_items(
        column("documents", "text"), column("benchmark", "text")
    )
    actual = [
        (doc_id, contaminated, item_ids)
        for doc_id, contaminated, _, item_ids in results[
            queries.benchmark_contamination
        ]
    ]
    assert any(expected.values())
    assert_same(
        actual,
        [(doc_id, bool(item_ids), item_ids) for doc_id, item_ids in expected.items()],
    )


def test_page_main_text(results):
    texts = {
        page_id: brute_force.article_text(html)
        for page_id, html in column("pages", "html").items()
    }
    expected = [
        (page_id, column("pages", "url")[page_id], text, len(text))
        for page_id, text in texts.items()
    ]
    assert_same([row[:4] for row in results[queries.page_main_text]], expected)


def test_document_tokens(results):
    doc_ids, token_ids, token_counts, round_trip_flags = zip(
        *results[queries.document_tokens]
    )
    assert dict(
        zip(doc_ids, load_tokenizer().decode(pa.array(token_ids)).to_pylist())
    ) == column("documents", "text")
    assert all(round_trip_flags) and token_counts == tuple(map(len, token_ids))


def test_without_repeated_lines(results):
    remaining_lines = {
        doc_id: brute_force.filled_lines(text)
        for doc_id, text, *_ in results[queries.without_repeated_lines]
    }
    assert remaining_lines == brute_force.deduplicated_lines(
        column("documents", "text"), Chunking().chunks
    )


def held_out_recalls(predictions, label_col):
    """Return the recall for classes 0 and 1 on the held-out documents."""
    labels = {
        doc_id: label
        for doc_id, label in column("labels", label_col).items()
        if is_held_out(doc_id)
    }
    return [
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id in labels
                if labels[doc_id] == label
            ]
        )
        for label in (0, 1)
    ]


def test_quality_scores(results):
    rows = results[queries.quality_scores]
    assert_same(
        [row[:2] for row in rows],
        [(doc_id, is_held_out(doc_id)) for doc_id in column("documents", "text")],
    )
    low_quality_recall, high_quality_recall = held_out_recalls(
        {row[0]: row[3] for row in rows}, "quality"
    )
    assert low_quality_recall >= 0.85 and high_quality_recall >= 0.98


def test_training_labels_exclude_held_out_documents(spark):
    training_ids = {
        doc_id
        for doc_id, _ in collect_rows(
            Corpus(spark, sample_folder()).training_labels("quality")
        )
    }
    assert training_ids == {
        doc_id for doc_id in column("labels", "quality") if not is_held_out(doc_id)
    }


def test_toxicity_severity(results):
    rows = results[queries.toxicity_severity]
    assert {row[2] for row in rows} == {0, 1, 2, 3} and all(
        0 <= row[1] <= 3 for row in rows
    )
    non_toxic_recall, toxic_recall = held_out_recalls(
        {row[0]: row[4] for row in rows}, "toxic"
    )
    assert non_toxic_recall >= 0.98 and toxic_recall >= 0.6


def test_url_verdicts(results):
    assert len(results[queries.url_verdicts]) == len(column("pages", "url"))
    for page_id, host, path, rule, verdict, pattern in results[queries.url_verdicts]:
        *expected, rule_verdict = brute_force.site_verdict(
            column("pages", "url")[page_id], queries.SITE_RULES
        )
        assert [host, path, rule] == expected and verdict == (
            rule_verdict or ("block" if pattern else "allow")
        )


def test_pipeline_matches_brute_force_stages(results):
    high_quality = {
        doc_id: column("documents", "text")[doc_id]
        for doc_id, *_, predicted in results[queries.quality_scores]
        if predicted
    }
    line_deduped = brute_force.deduplicated_lines(high_quality, Chunking().chunks)
    line_deduped = {
        doc_id: "\n".join(lines) for doc_id, lines in line_deduped.items() if lines
    }
    near_deduped = {
        doc_id: line_deduped[doc_id]
        for doc_id, (_, _, kept) in brute_force.near_groups(line_deduped).items()
        if kept
    }
    benchmark_overlaps = brute_force.overlapping_items(
        near_deduped, column("benchmark", "text")
    )
    decontaminated = {
        doc_id: text.split("\n")
        for doc_id, text in near_deduped.items()
        if not benchmark_overlaps[doc_id]
    }
    assert (
        len(column("documents", "text"))
        > len(high_quality)
        > len(line_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )

    doc_ids, _, _, char_counts, token_ids, _, round_trip_flags = zip(
        *results[corpus_pipeline.run]
    )
    texts = load_tokenizer().decode(pa.array(token_ids)).to_pylist()
    assert dict(zip(doc_ids, map(brute_force.filled_lines, texts))) == decontaminated
    assert all(round_trip_flags) and char_counts == tuple(map(len, texts))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_rows_and_extra_columns(spark, name, stage):
    text = next(
        text
        for doc_id, text in column("documents", "text").items()
        if column("labels", "quality").get(doc_id)
    )
    rows = [
        (*row, None, None, None)
        for row in [*enumerate(EDGE_CASE_TEXTS), (None, text), (50, text), (50, text)]
    ]
    # Two rows with the same deliberately invalid UTF-8 text.
    invalid_utf8_df = spark.range(60, 62).selectExpr(
        "id", "repeat(string(X'61FF200A62C2'), 40)", "NULL", "NULL", "NULL"
    )
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMAS["documents"])
        .union(invalid_utf8_df)
        .coalesce(2)
    )
    result_df = materialize(stage(spark, docs_df, sample_folder()))
    assert name == "sentencepiece" or result_df.dtypes == docs_df.dtypes
    assert_same(
        collect_rows(
            result_df.filter("doc_id IS NULL OR doc_id = 50").select("doc_id")
        ),
        [(None,), (50,), (50,)],
    )
