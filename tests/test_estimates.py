"""Tests for sketches and similarity search, compared with exact brute-force results."""

import math
import random
from itertools import combinations

import pytest

from jewelcase.operators import similarity, sketches
from jewelcase.plans import statistics
from jewelcase.schema import TRACK
from tests.support.frames import assert_same_rows, make_df, collect_rows
from tests.support.model import normalize_text, group_by, model_of


def groups_by_label(cds: list[tuple]) -> dict:
    return {**group_by(cds, lambda cd: cd[2]), None: cds} if cds else {}


def make_track_rows(title_sets: dict[str, set[str]]) -> list[tuple]:
    return [
        (asin, 1, title, 1) for asin, titles in title_sets.items() for title in titles
    ]


def assert_finds_similar_releases(
    spark, tracks: list[tuple], threshold: float = 0.8
) -> None:
    tracks_by_asin = group_by(tracks, lambda track: track[0])
    title_sets = {
        asin: {normalize_text(track[2]) for track in rows}
        for asin, rows in tracks_by_asin.items()
    }

    def jaccard(a: str, b: str) -> float:
        return len(title_sets[a] & title_sets[b]) / len(title_sets[a] | title_sets[b])

    matches = collect_rows(
        similarity.find_similar_releases(make_df(spark, tracks, TRACK.ddl), threshold)
    )

    assert all(
        a != b and threshold <= score == jaccard(a, b) for a, b, score in matches
    )
    expected_asins = {
        asin
        for pair in combinations(title_sets, 2)
        if jaccard(*pair) >= threshold
        for asin in pair
    }
    assert sorted(row[0] for row in matches) == sorted(expected_asins)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = groups_by_label(model_of(data_dir).table("cd"))
    result = collect_rows(statistics.approx_price_quantiles(spark, data_dir))

    assert len({row[:2] for row in result}) == len(result) == 2 * len(groups)
    for label, price_type, count, *estimates in result:
        prices = sorted(cd[5 if price_type == "new" else 4] for cd in groups[label])
        assert count == len(prices) and estimates == sorted(estimates)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in prices[max(min_rank, 1) - 1 : max_rank]


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    catalog = model_of(data_dir).shelf()
    groups = groups_by_label(list(catalog.cds.values()))
    result = statistics.approx_label_distincts(spark, data_dir).collect()

    assert len(result) == len(groups)
    for label, cd_count, track_count, distinct_artists, distinct_titles in result:
        titles = [track[2] for cd in groups[label] for track in catalog.tracks[cd[0]]]
        assert (cd_count, track_count) == (len(groups[label]), len(titles))
        assert distinct_artists == pytest.approx(
            len({cd[1] for cd in groups[label]}), rel=0.03
        )
        assert distinct_titles == pytest.approx(len(set(titles)), rel=0.03)


@pytest.mark.parametrize("share", [0.01, 0.0001])
def test_finds_frequent_asins_in_long_tail(spark, share):
    asin_expr = "if(id % 3 = 1, 'HOT ', if(id % 300 IN (0, 2, 3), 'EDGE', hex(id)))"
    log_df = spark.range(0, 30_000, numPartitions=7).selectExpr(f"{asin_expr} AS asin")
    assert_same_rows(
        sketches.frequent_asins(log_df, share), [("HOT", 10_000), ("EDGE", 300)]
    )


def test_finds_similar_releases_in_stored_tracks(spark, data_dir):
    assert_finds_similar_releases(spark, model_of(data_dir).table("track"))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_finds_similar_releases_when_all_titles_are_frequent(spark, threshold):
    rng = random.Random(3)
    titles = [f"Song {i}" for i in range(14)]
    title_sets = {
        f"CD{i}": set(rng.sample(titles, rng.randint(3, 10))) for i in range(120)
    }
    assert_finds_similar_releases(spark, make_track_rows(title_sets), threshold)


def test_finds_similar_releases_in_later_search_rounds(spark, monkeypatch):
    monkeypatch.setattr(similarity, "FIRST_WAVE", 1)
    rng = random.Random(4)
    titles = [f"Song {i}" for i in range(24)]
    title_sets = {f"CD{i}": set(rng.sample(titles, 12)) for i in range(300)}
    assert_finds_similar_releases(spark, make_track_rows(title_sets))


@pytest.mark.parametrize("own_titles", [0, 1, 2])
def test_placeholder_track_lists_avoid_all_pairs_comparison(
    spark, monkeypatch, own_titles
):
    cd_count = 600
    pair_counts = []
    original_best_partners = similarity._best_partners

    def best_partners_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_best_partners(pairs_df, *args)

    monkeypatch.setattr(similarity, "_best_partners", best_partners_spy)
    placeholders = {f"Track {i}" for i in range(10)}
    title_sets = {
        f"CD{n}": placeholders | {f"{n}.{k}" for k in range(own_titles)}
        for n in range(cd_count)
    }
    assert_finds_similar_releases(spark, make_track_rows(title_sets))
    assert sum(pair_counts) < 60 * cd_count


def test_comparison_count_grows_subquadratically_with_small_title_vocabulary(
    spark, monkeypatch
):
    rng = random.Random(8)
    titles = [f"Song {i}" for i in range(40)]
    pair_counts = {}
    original_best_partners = similarity._best_partners

    def best_partners_spy(pairs_df, *args):
        pair_counts[cd_count] = pair_counts.get(cd_count, 0) + pairs_df.count()
        return original_best_partners(pairs_df, *args)

    monkeypatch.setattr(similarity, "_best_partners", best_partners_spy)
    for cd_count in (500, 1000):
        title_sets = {f"CD{i}": set(rng.sample(titles, 20)) for i in range(cd_count)}
        title_sets |= {
            f"BONUS{i}": title_sets[f"CD{i}"] | set(rng.sample(titles, 5))
            for i in range(20)
        }
        assert_finds_similar_releases(spark, make_track_rows(title_sets))
    assert pair_counts[1000] < 3 * pair_counts[500]
