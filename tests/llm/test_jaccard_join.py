import random
import re

import pytest

from jewelcase.llm import buckets, jaccard_join, queries
from jewelcase.llm.components import connected_components
from jewelcase.llm.jaccard_join import SimilarityConfig
from jewelcase.operators.skew import MAX_GROUP_ROWS_KEY
from tests.llm import corpus
from tests.llm.corpus import (
    NO_BROADCAST,
    doc,
    documents,
    edge_case_documents,
    generate_text,
    read_parquet_rows,
)
from tests.support.frames import (
    assert_same_rows,
    final_plan,
    make_df,
    record_plans,
    collect_rows,
    settings,
)

COLUMNS = ["doc_id", "class_id", "n_links"]


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    word_lists = [corpus.split_words(corpus.ascii_lower(row[1] or "")) for row in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]

    def is_linked(a: int, b: int) -> bool:
        overlap = len(shingles[a] & shingles[b])
        return 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)

    return corpus.classes_by_brute_force([row[0] for row in rows], is_linked)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def crowd() -> list[tuple]:
    """Return near-duplicates above and below the threshold, exact duplicates, and a transitive chain."""
    near_duplicates = [
        doc(i, apply_random_edits(generate_text(1, 160), i % 5, i)) for i in range(150)
    ]
    reformatted_texts = [
        row[1].replace("ta", "TA").replace(" ", "\n") for row in near_duplicates[:7]
    ]
    duplicates = [doc(500 + i, reformatted_texts[i % 7]) for i in range(30)]
    chain_words = generate_text(2, 400).split()
    chain = [
        doc(800 - i, " ".join(chain_words[8 * i : 8 * i + 104])) for i in range(30)
    ]
    borderline = [
        doc(900 + size, " ".join(generate_text(3, 60).split()[:size]))
        for size in (43, 44, 54)
    ]
    return near_duplicates + duplicates + chain + borderline + edge_case_documents()


def test_query_matches_brute_force(spark, corpus_dir):
    result_df = queries.similar_documents(spark, corpus_dir)
    assert_same_rows(
        result_df.select(COLUMNS),
        brute_force_classes(read_parquet_rows(corpus_dir, "documents")),
    )


@pytest.mark.parametrize("conf", [{}, {MAX_GROUP_ROWS_KEY: "24"} | NO_BROADCAST])
def test_counts_each_link_once_regardless_of_tile_size(spark, conf):
    with settings(spark, conf):
        result_df = jaccard_join.join_similar(documents(spark, crowd()))
        assert_same_rows(result_df.select(COLUMNS), brute_force_classes(crowd()))


def test_links_large_near_duplicate_group_without_pairwise_comparison(
    spark, monkeypatch
):
    tile_dfs, build_tiles = [], buckets._tiles
    monkeypatch.setattr(
        buckets,
        "_tiles",
        lambda *args: tile_dfs.append(build_tiles(*args)) or tile_dfs[0],
    )
    rows = [
        doc(i, apply_random_edits(generate_text(1, 160), 1, i)) for i in range(2000)
    ]
    with settings(spark, {MAX_GROUP_ROWS_KEY: "100"}):
        result_df = jaccard_join.join_similar(documents(spark, rows))
    assert_same_rows(result_df.select(COLUMNS), [(i, 0, 1999) for i in range(2000)])
    # Pairwise comparison would replicate each (hub, node) row to the tiles of all 20 slices.
    assert (
        tile_dfs[0].count() <= 2 * tile_dfs[0].select("hub", "node").distinct().count()
    )


def test_shared_boilerplate_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    tile_dfs, build_tiles = [], buckets._tiles
    monkeypatch.setattr(
        buckets,
        "_tiles",
        lambda *args: tile_dfs.append(build_tiles(*args)) or tile_dfs[0],
    )
    rows = [
        doc(i, f"{generate_text(0, 100)} {generate_text(1 + i, 40)}")
        for i in range(2000)
    ]
    rows += [doc(2000 + i, f"{rows[i][1]} again") for i in range(20)]
    with settings(spark, {MAX_GROUP_ROWS_KEY: "10"}):
        result_df = jaccard_join.join_similar(documents(spark, rows))
    expected = [(i, i % 2000, int(i % 2000 < 20)) for i in range(2020)]
    assert_same_rows(result_df.select(COLUMNS), expected)
    assert tile_dfs[0].count() < len(rows)


def test_signatures_are_not_rescanned_after_hub_assignment(spark, monkeypatch):
    plans = record_plans(spark, monkeypatch)
    with settings(spark, NO_BROADCAST):
        result_df = jaccard_join.join_similar(documents(spark, edge_case_documents()))
        assert_same_rows(
            result_df.select(COLUMNS), brute_force_classes(edge_case_documents())
        )
    last_use = max(i for i, plan in enumerate(plans) if "posexplode(buckets" in plan)
    assert not re.search(r"\bbuckets#", "".join(plans[last_use + 1 :]))


@pytest.mark.parametrize(
    "conf, hot", [({}, []), ({MAX_GROUP_ROWS_KEY: "50"} | NO_BROADCAST, [(7, 0)])]
)
def test_hot_bucket_handling_preserves_hub_assignment(spark, conf, hot):
    # Nodes 0-199 share one bucket in the first LSH table, collide in pairs in the second, and never in the third.
    rows = [(i, [7, i // 2, i]) for i in range(200)] + [(200, [8, -1, -1])]
    nodes_df = make_df(spark, rows, "node bigint, buckets array<bigint>")
    with settings(spark, conf):
        assert_same_rows(buckets._find_hot_buckets(nodes_df), hot)
        result_df = buckets._find_bucket_hubs(nodes_df).selectExpr(
            "node", "inline(hubs)"
        )
        expected = [
            (i, *hub_entry)
            for i in range(200)
            for hub_entry in ((0, 0), (1, i - i % 2))
        ]
        assert_same_rows(result_df, expected)


def test_non_skewed_buckets_are_shuffled_once(spark):
    nodes_df = spark.range(500).selectExpr(
        "id AS node", "array(id div 2, id) AS buckets"
    )
    plan = final_plan(buckets._find_bucket_hubs(nodes_df))
    assert len(re.findall(r"Exchange hashpartitioning\(.*bucket", plan)) == 1


def test_dedup_keeps_one_row_per_class(spark):
    docs_df = documents(spark, crowd())
    deduped_df = jaccard_join.drop_similar(docs_df)
    assert deduped_df.columns == docs_df.columns
    class_ids = {class_id for _, class_id, _ in brute_force_classes(crowd())}
    # Two unrelated texts share ID 9006, so it appears twice in the output.
    assert_same_rows(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in [*class_ids, 9006]]
    )


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1, 0.9)]
)
def test_banding_meets_target_recall_with_minimum_bands(threshold, recall):
    bands, rows_per_band = SimilarityConfig(
        threshold=threshold, recall=recall
    ).banding()
    p_miss = 1 - threshold**rows_per_band
    assert (
        bands * rows_per_band <= SimilarityConfig.max_hashes
        and p_miss**bands <= 1 - recall < p_miss ** (bands - 1)
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.01, max_hashes=8).banding()


def test_connected_components_of_chain_and_star_across_partitions(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, 1001 + i) for i in range(300)),
        (-5, -6),
        (-6, -5),
    ]
    with settings(spark, {MAX_GROUP_ROWS_KEY: "100"}):
        actual = collect_rows(
            connected_components(make_df(spark, edges, "a bigint, b bigint"))
        )
    components = [
        {node for node, label in actual if label == root}
        for root in {label for _, label in actual}
    ]
    assert len(actual) == 603
    assert sorted(components, key=min) == [
        {-5, -6},
        set(range(300)),
        set(range(1000, 1301)),
    ]


def test_empty_input(spark):
    assert jaccard_join.drop_similar(documents(spark, [])).collect() == []
