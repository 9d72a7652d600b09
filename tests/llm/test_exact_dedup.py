from collections import Counter

import pytest
from pyspark.sql import functions as F

from jewelcase.llm import exact_dedup, frames, queries
from tests.llm.corpus import (
    NO_BROADCAST,
    doc,
    documents,
    edge_case_documents,
    generate_text,
    read_parquet_rows,
)
from tests.support.frames import assert_same_rows, collect_rows, settings


def crowd() -> list[tuple]:
    duplicates = [doc(i, "the same" + " " * (i % 7) + "words") for i in range(400)]
    shared_prefix_docs = [
        doc(1000 + i, f"{generate_text(1, 20)} {i % 150}") for i in range(200)
    ]
    return duplicates + shared_prefix_docs + edge_case_documents()


def test_query_matches_sql(spark, corpus_dir, run_sql):
    expected = run_sql(
        queries.EXACT_COPIES_SQL, read_parquet_rows(corpus_dir, "documents")
    )
    assert_same_rows(queries.exact_copies(spark, corpus_dir), expected)


@pytest.mark.parametrize("ranges, conf", [(1, {}), (16, {}), (5, NO_BROADCAST)])
def test_duplicate_groups_are_independent_of_range_bounds(spark, run_sql, ranges, conf):
    with settings(spark, conf):
        result_df = exact_dedup.find_exact_duplicates(documents(spark, crowd()), ranges)
        assert_same_rows(
            result_df.drop("row_hash"), run_sql(queries.EXACT_COPIES_SQL, crowd())
        )


def test_salting_spreads_large_duplicate_group_across_ranges(spark):
    docs_df = documents(spark, crowd())
    range_id = frames.bucketize(
        F.concat("locator", "salt"),
        exact_dedup._sample_range_bounds(docs_df, 16),
        "string",
    )
    range_sizes = Counter(
        collect_rows(exact_dedup._normalize_docs(docs_df).select(range_id))
    )
    assert len(range_sizes) == 16 and max(range_sizes.values()) < 80


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("0" * 64))
    rows = [doc(i, f"{generate_text(1, 20)} {i % 10}") for i in range(60)]
    result_df = exact_dedup.find_exact_duplicates(documents(spark, rows), 4)
    expected = [(i, i % 10, 6) for i in range(60)]
    assert_same_rows(result_df.select("doc_id", "keep_id", "group_size"), expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        doc(1, "a b"),
        doc(2, "a  b"),
        doc(3, "a  b"),
        doc(4, "c"),
        doc(4, "c"),
        doc(None, "c"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(2, "a  b", "extra"), (4, "c", "extra")]
    assert_same_rows(deduped_df.select("doc_id", "text", "copies"), expected)


def test_empty_input(spark):
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).collect() == []
