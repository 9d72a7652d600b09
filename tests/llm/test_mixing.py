import math
from collections import Counter, defaultdict

import pytest

from jewelcase.llm import mixing, queries
from jewelcase.llm.mixing import MixConfig, named_weights
from tests.llm.corpus import (
    NO_BROADCAST,
    doc,
    documents,
    edge_case_documents,
    generate_text,
    read_parquet_rows,
)
from tests.support.frames import assert_same_rows, collect_rows, settings


def skewed_documents() -> list[tuple]:
    sources = ["big", "big", "big", "mid", "mid", None]
    return [
        doc(i, generate_text(i, 1 + i * i % 97), sources[i % 6]) for i in range(1500)
    ]


def group_by_source(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_targets_match_sql_and_sampled_sizes_are_within_tolerance(
    spark, corpus_dir, run_sql
):
    plan = queries.mix_sources(spark, corpus_dir).collect()
    expected = run_sql(
        queries.MIX_TARGETS_SQL, read_parquet_rows(corpus_dir, "documents")
    )
    assert Counter((*row[:3], round(row[3], 4)) for row in plan) == Counter(
        (*row[:3], round(row[3], 4)) for row in expected
    )
    assert any(row.target == 3 * row.source_size > 0 for row in plan)
    for rows in group_by_source(plan).values():
        assert (
            abs(sum(r.taken for r in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )
        assert all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in rows)


def test_sample_is_optimal_prefix_by_pareto_rank(spark):
    config = MixConfig(
        named_weights({"big": 9, "mid": 7, None: 4}), size_exponent=1.0, seed=5
    )
    plan = mixing.plan_mix(documents(spark, skewed_documents()), config)
    plan = plan.withColumn("rank", mixing._pareto_rank(config.seed)).collect()
    assert any(row.inclusion == 1 for row in plan)
    for rows in group_by_source(plan).values():
        full_epochs, remainder = divmod(rows[0].target, rows[0].source_size)
        assert sum(row.inclusion * row.size for row in rows) == pytest.approx(remainder)
        assert (
            len({round(r.inclusion / r.size, 9) for r in rows if r.inclusion < 1}) == 1
        )
        rows.sort(key=lambda row: row.rank)
        cutoff = min(
            range(len(rows) + 1),
            key=lambda n: abs(sum(r.size for r in rows[:n]) - remainder),
        )
        assert [row.copies - full_epochs for row in rows] == [1] * cutoff + [0] * (
            len(rows) - cutoff
        )


def test_sample_counts_match_inclusion_probabilities(spark):
    rows = [doc(i, "word " * (4 if i % 2 else 36)) for i in range(4000)]
    plan = mixing.plan_mix(
        documents(spark, rows), MixConfig(named_weights({}, 1), 0.5)
    ).collect()
    for size in (4, 36):
        same_size_rows = [row for row in plan if row.size == size]
        expected = sum(row.inclusion for row in same_size_rows)
        assert abs(
            sum(row.copies for row in same_size_rows) - expected
        ) < 4 * math.sqrt(expected)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        skewed_documents()[:200]
        + edge_case_documents()
        + [doc(5000, "a b", "same")] * 41,
    )
    config = MixConfig(named_weights({"same": 0.01, "mid": 0}, default=1), budget=0.2)
    planned_copies = Counter()
    for row in mixing.plan_mix(docs_df, config).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    assert planned_copies[5000, "same"] % 41
    with settings(spark, NO_BROADCAST):
        mixed_df = mixing.mix(docs_df.repartition(7), config)
        assert mixed_df.columns == docs_df.columns
        assert_same_rows(mixed_df.select("doc_id", "source"), planned_copies.elements())


@pytest.mark.parametrize("rows", [[], [doc(1, None), doc(2, " ", None)]])
def test_empty_or_blank_input(spark, rows):
    plan = mixing.plan_mix(documents(spark, rows), queries.MIX_CONFIG)
    assert collect_rows(plan.select("size", "target", "taken")) == [(0, 0.0, 0)] * len(
        rows
    )
