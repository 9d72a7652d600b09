"""Tests for release matching on near-identical CDs with synthetic titles."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from jewelcase.catalog import Catalog
from jewelcase.models import release_matching
from jewelcase.operators.skew import MAX_GROUP_ROWS_KEY
from jewelcase.schema import CD, DISC, TRACK
from tests.support.frames import assert_same_rows, make_df, settings

SIZE = 120


@pytest.fixture
def crowd(spark) -> tuple[Catalog, Catalog]:
    """Return (staged, stored) catalogs: CDs differing only by title, each with a staged variant."""
    rng = random.Random(3)
    empty_disc_df = make_df(spark, [], DISC.ddl)
    titles = ["".join(rng.choices("abcdefghijklmnop", k=18)) for _ in range(SIZE)]
    artist_and_label = ("Various Artists", "Harbour")
    prices = (Decimal(1), Decimal(5))
    cds = [
        (f"S{i}", *artist_and_label, title, *prices) for i, title in enumerate(titles)
    ]
    # Every third variant has no tracks, so change only its case to keep it in its CD's block.
    title_variants = [
        f"{title}s" if i % 3 else title.upper() for i, title in enumerate(titles)
    ]
    staged_cds = [
        (i, f"N{i}", *artist_and_label, title, *prices)
        for i, title in enumerate(title_variants)
    ]
    tracks = [(f"S{i}", 1, title, 1) for i, title in enumerate(titles)]
    staged_tracks = [
        (i, f"N{i}", 1, title, 1) for i, title in enumerate(titles) if i % 3
    ]
    staged_cd_df = make_df(spark, staged_cds, CD.staged_ddl)
    return (
        Catalog(
            staged_cd_df, empty_disc_df, make_df(spark, staged_tracks, TRACK.staged_ddl)
        ),
        Catalog(
            make_df(spark, cds, CD.ddl),
            empty_disc_df,
            make_df(spark, tracks, TRACK.ddl),
        ),
    )


def test_prunes_candidate_pairs_and_sub_blocks_before_materializing(crowd, monkeypatch):
    table_sizes, pair_counts = [], []
    original_materialize = release_matching.materialize_as_table
    original_nearest = release_matching._nearest_editions

    def materialize_spy(df):
        table_sizes.append((table := original_materialize(df)).count())
        return table

    def nearest_editions_spy(candidates_df, *args):
        pair_counts.append(candidates_df.count())
        return original_nearest(candidates_df, *args)

    monkeypatch.setattr(release_matching, "materialize_as_table", materialize_spy)
    monkeypatch.setattr(release_matching, "_nearest_editions", nearest_editions_spy)
    matches_df = release_matching.match_releases(*crowd).select("row_id", "stored_asin")

    assert_same_rows(matches_df, [(i, f"S{i}") for i in range(SIZE)])
    assert sum(pair_counts) < 2 * SIZE
    band_count = release_matching.TRACK_BANDS + release_matching.NAME_BANDS
    assert max(table_sizes) <= 2 * SIZE * band_count * release_matching.WAYS


def test_sub_blocks_are_unchanged_when_group_row_limit_is_exceeded(spark):
    rng = random.Random(4)
    member_keys = [(i % 2 == 0, i) for i in range(2 * SIZE)]
    rows = [
        (*key, "Reed", "Bay", "".join(rng.choices("abcdefgh", k=6)), None)
        for key in member_keys
    ]
    key_ddl = "is_staged boolean, member bigint"
    text_ddl = "artist string, label string, title string"
    members_df = make_df(spark, rows, f"{key_ddl}, {text_ddl}, tracks array<bigint>")
    oversized_df = make_df(
        spark, [(*key, 7) for key in member_keys], f"{key_ddl}, block bigint"
    )

    def collect_sub_blocks() -> Counter:
        members_by_block = defaultdict(set)
        for row in release_matching._split_oversized_blocks(
            oversized_df, members_df
        ).collect():
            members_by_block[row.block].add(row.member)
        return Counter(map(frozenset, members_by_block.values()))

    expected = collect_sub_blocks()
    with settings(spark, {MAX_GROUP_ROWS_KEY: "80"}):
        assert expected and collect_sub_blocks() == expected
