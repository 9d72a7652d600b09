"""Tests for the ML models, evaluated on held-out rows."""

import math
import random
from decimal import Decimal
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.models import release_matching, used_price
from jewelcase.operators import items
from jewelcase.plans import quality
from jewelcase.schema import CD, DISC, TRACK
from jewelcase.sources.tables import Tables
from tests.support.feeds import document, make_feed_df, item
from tests.support.frames import assert_same_rows, make_df, collect_rows
from tests.support.model import group_by, model_of


def mean_absolute_log_error(pairs) -> float:
    return mean(
        abs(math.log1p(predicted) - math.log1p(actual)) for predicted, actual in pairs
    )


def test_used_price_model_outperforms_median_baseline(spark, medium_dir):
    result = quality.used_price_model(spark, medium_dir).collect()
    baseline = median(row.low_used_price for row in result)
    error = mean_absolute_log_error(
        (row.predicted_used, row.low_used_price) for row in result
    )
    assert error <= 0.5 * mean_absolute_log_error(
        (baseline, row.low_used_price) for row in result
    )


def test_predicts_valid_used_price_for_every_cd(spark, data_dir):
    result_df = quality.used_price_model(spark, data_dir)
    expected = [
        (cd[0], sum(map(ord, cd[0])) % 5, cd[4])
        for cd in model_of(data_dir).table("cd")
    ]
    assert_same_rows(
        result_df.where("predicted_used >= 0").drop("predicted_used"), expected
    )


def test_cross_validation_has_no_target_leakage(spark, small_dir):
    cd_df = Tables(spark, small_dir)["cd"]
    changed_price = F.when(used_price.fold() == 2, Decimal("777.77")).otherwise(
        cd_df.low_used_price
    )
    before, after = (
        set(
            collect_rows(
                used_price.cross_validate(df).select("fold", "asin", "predicted_used")
            )
        )
        for df in (
            cd_df,
            cd_df.withColumn("low_used_price", changed_price).repartition(3),
        )
    )
    assert {row[0] for row in before - after} == {0, 1, 3, 4}


def test_imputes_missing_used_price_for_every_item_with_tracks(spark, data_dir):
    result_df = quality.estimate_missing_used_prices(spark, data_dir).where(
        "predicted_used >= 0"
    )
    items_missing_price = (
        i for i in model_of(data_dir).items if i.discs and not i.used_amount
    )
    expected = [(*i.position, i.asin, i.new) for i in items_missing_price]
    assert_same_rows(result_df.drop("predicted_used", "basis"), expected)


def test_imputation_falls_back_to_median_without_valid_new_price(spark):
    used_prices = [("Ann", "Quay", 2), ("Bo", "Quay", 8), ("Cy", "Pier", 30)]
    cds = [
        (artist, artist, label, "", Decimal(used), Decimal(40))
        for artist, label, used in used_prices
    ]
    offers = [
        ("Ann", "Pier", None),
        ("Di", "Quay", "-1"),
        ("Di", "Dock", "x"),
        ("Bo", "Quay", "0"),
    ]
    items_missing_price = (
        item(artist=artist, label=label, new=new, used=None)
        for artist, label, new in offers
    )
    feed_df = make_feed_df(spark, document(*items_missing_price))
    imputed_df = used_price.impute_used_prices(
        make_df(spark, cds, CD.ddl), items.parse_feed_items(feed_df)
    )
    assert collect_rows(
        imputed_df.orderBy("item_no").select("basis", "predicted_used")
    ) == [
        ("artist", 2),
        ("label", 5),
        ("catalogue", 8),
        ("new_price", 0),
    ]


def test_flags_confirmed_swaps_without_using_their_feed_evidence(spark, medium_dir):
    result = quality.detect_swapped_fields(spark, medium_dir).collect()
    by_evidence = group_by(result, lambda row: row.evidence)
    assert mean(row.flagged for row in by_evidence["swapped"]) >= 0.8
    assert mean(row.flagged for row in by_evidence["as_stored"]) <= 0.02


def test_swap_score_depends_only_on_label_and_title(spark, data_dir):
    model = model_of(data_dir)
    result = quality.detect_swapped_fields(spark, data_dir).collect()
    fields_by_asin = {cd[0]: cd[2:4] for cd in model.table("cd")}

    assert sorted((row.asin, row.evidence) for row in result) == sorted(
        model.swap_evidence.items()
    )
    assert all(
        0 <= row.swap_score <= 1 and row.flagged == (row.swap_score > 0.5)
        for row in result
    )
    assert len({(fields_by_asin[row.asin], row.swap_score) for row in result}) == len(
        set(fields_by_asin.values())
    )


def test_matches_near_duplicates_but_not_new_releases(spark, medium_dir):
    # The spelling variants are synthetic; the model is trained only on the real staged rows.
    def perturb_text(text: str) -> str:
        index = rng.randrange(len(text))
        return rng.choice(
            [text.upper(), f" {text}", text[:index] + "q" + text[index + 1 :]]
        )

    rng = random.Random(5)
    tables = Tables(spark, medium_dir)
    catalog = model_of(medium_dir).shelf()
    tracks_by_title = group_by(
        model_of(medium_dir).table("track"), lambda track: track[2].lower()
    )
    single_edition_asins = [
        asin
        for asin, tracks in sorted(catalog.tracks.items())
        if mean(len(tracks_by_title[track[2].lower()]) == 1 for track in tracks) > 0.6
    ]
    sampled_asins = rng.sample(single_edition_asins, 300)
    duplicate_asins = sampled_asins[:150]
    held_out_asins = sampled_asins[150:]
    cds, tracks = [], []
    for i, asin in enumerate(sampled_asins):
        _, artist, label, title, used, new = catalog.cds[asin]
        label_and_title = rng.choices(
            [(label, perturb_text(title)), (title, label)], [9, 1]
        )[0]
        cds.append(
            (
                i,
                f"NEW{i}",
                perturb_text(artist),
                *label_and_title,
                used,
                new + rng.choice([0, 0, 1]),
            )
        )
        copied_tracks = rng.choices(
            [catalog.tracks[asin], catalog.tracks[asin][1:], []], [6, 3, 1]
        )[0]
        tracks += [(i, f"NEW{i}", *track[1:]) for track in copied_tracks]
    staged, stored = tables.staged(), tables.catalog()

    matches_df = release_matching.match_releases(
        Catalog(
            staged.cd.union(make_df(spark, cds, CD.staged_ddl)),
            staged.disc,
            staged.track.union(make_df(spark, tracks, TRACK.staged_ddl)),
        ),
        Catalog(
            stored.cd.where(~F.col("asin").isin(held_out_asins)),
            stored.disc,
            stored.track,
        ),
    )

    match_by_asin = {
        sampled_asins[m.row_id]: m.stored_asin
        for m in matches_df.collect()
        if m.row_id < len(sampled_asins)
    }
    assert mean(match_by_asin.get(asin) == asin for asin in duplicate_asins) >= 0.95
    assert mean(asin in match_by_asin for asin in held_out_asins) <= 0.02


def test_matches_near_duplicate_among_many_editions(spark):
    text_fields = ("Reed & Wire", "Harbour", "Low Tide")
    cds = [
        (f"E{i}", *text_fields, Decimal(1), Decimal(500 + i) / 100) for i in range(300)
    ]
    tracks = [(cd[0], 1, title, 1) for cd in cds for title in ("Ebb", "Flood")]
    staged_cd = [
        (1, "NEW", "Reed & Wira", "Harbour", "LOW TIDE", Decimal(1), Decimal("6.005"))
    ]
    staged_tracks = [(1, "NEW", 1, "ebb", 1), (2, "NEW", 1, "flood", 2)]
    empty_disc_df = make_df(spark, [], DISC.ddl)

    matches_df = release_matching.match_releases(
        Catalog(
            make_df(spark, staged_cd, CD.staged_ddl),
            empty_disc_df,
            make_df(spark, staged_tracks, TRACK.staged_ddl),
        ),
        Catalog(
            make_df(spark, cds, CD.ddl),
            empty_disc_df,
            make_df(spark, tracks, TRACK.ddl),
        ),
    )

    assert [match.stored_asin for match in matches_df.collect()] == ["E101"]


def test_splits_oversized_block_without_losing_matches(spark, monkeypatch):
    rng = random.Random(9)
    candidate_counts = {}
    original_candidates = release_matching._candidates

    def candidates_spy(*args):
        candidate_counts[cd_count] = (pairs_df := original_candidates(*args)).count()
        return pairs_df

    monkeypatch.setattr(release_matching, "_candidates", candidates_spy)
    for cd_count in (400, 800):
        titles = [
            "".join(rng.choices("abcdefghijklmnop ", k=18)) for _ in range(cd_count)
        ]
        releases = [
            ("Various Artists", "Harbour", title, Decimal(1), Decimal(5))
            for title in titles
        ]
        cds = [(f"S{i}", *release) for i, release in enumerate(releases)]
        staged_cds = [
            (i, f"N{i}", *r[:2], r[2] + "s", *r[3:]) for i, r in enumerate(releases)
        ]
        tracks = [
            (i, 1, f"Track {track_no}", track_no)
            for i in range(cd_count)
            for track_no in (1, 2, 3)
        ]
        empty_disc_df = make_df(spark, [], DISC.ddl)
        staged_track_df = make_df(
            spark, [(0, f"N{t[0]}", *t[1:]) for t in tracks], TRACK.staged_ddl
        )
        track_df = make_df(spark, [(f"S{t[0]}", *t[1:]) for t in tracks], TRACK.ddl)
        matches_df = release_matching.match_releases(
            Catalog(
                make_df(spark, staged_cds, CD.staged_ddl),
                empty_disc_df,
                staged_track_df,
            ),
            Catalog(make_df(spark, cds, CD.ddl), empty_disc_df, track_df),
        )
        assert_same_rows(
            matches_df.select("row_id", "stored_asin"), enumerate(cd[0] for cd in cds)
        )
    assert candidate_counts[800] < 2.6 * candidate_counts[400]


def test_fit_weights_returns_prior_for_empty_training_set(spark):
    schema = ", ".join(
        f"{name} double" for name in ["is_match", *release_matching.FEATURES]
    )
    weights, intercept = release_matching._fit_weights(make_df(spark, [], schema))
    prior_weights, prior_intercept = release_matching.PRIOR_WEIGHTS
    assert [*weights, intercept] == pytest.approx(
        [*prior_weights, prior_intercept], abs=0.5
    )


def test_matches_link_new_staged_asins_to_stored_cds(spark, data_dir):
    stored_cds = model_of(data_dir).shelf().cds
    matches = quality.match_staged_releases(spark, data_dir).collect()
    assert len({match.row_id for match in matches}) == len(matches)
    for match in matches:
        assert match.staged_asin not in stored_cds and match.stored_asin in stored_cds
        assert 0.5 <= match.match_score <= 1
