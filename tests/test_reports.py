"""Tests for exact report content and ordering, and for single-key lookups."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from jewelcase.catalog import Catalog
from jewelcase.jobs import reports
from jewelcase.operators import admission, items, lookups, nesting, rendering
from jewelcase.operators.skew import MAX_GROUP_ROWS_KEY
from jewelcase.scratch import materialize
from jewelcase.sources.text import read_report_row_count, write_tsv
from tests.support.feeds import document, make_feed_df, item
from tests.support.frames import (
    assert_same_rows,
    make_df,
    collect_rows,
    settings,
    read_text_output,
)
from tests.support.model import model_of

LISTING_HEADER = "ASIN\tARTIST\tCDTITLE\tLABEL\tNEWPRICE\tUSEDPRICE\tDISCCNT\n"
PRICE_STATS_HEADER = "AVG_NEW\tAVG_USED\tMIN_NEW\tMIN_USED\tMAX_NEW\tMAX_USED\n"
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def one_cd(spark) -> Catalog:
    return admission.flatten_to_catalog(
        materialize(items.get_valid_items(make_feed_df(spark, document(item()))))
    )


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "report")


def test_writes_detail_report_for_single_cd(one_cd, folder):
    assert reports.write_details(one_cd, "T000000001 ", folder).first().row_count == 1
    assert read_text_output(folder) == (
        f"{LISTING_HEADER}'T000000001'\t'Reed & Wire'\t'Low Tide'\t'Harbour'\t10.00\t5.05\t2\n"
        "DiscNum: 1\nTRACKNUM\tTRACKTITLE\n1\t'Ebb'\n2\t'It's Late'\n"
        "DiscNum: 2\nTRACKNUM\tTRACKTITLE\n1\t'Flood'\n"
    )


def test_writes_only_header_for_unknown_cd(one_cd, folder):
    assert reports.write_details(one_cd, "' OR 1=1", folder).first().row_count == 0
    assert read_text_output(folder) == LISTING_HEADER


def test_single_key_lookups(one_cd):
    assert lookups.find_cds(one_cd, "T000000001").first().disccnt == 2
    assert lookups.find_cds(one_cd, "t000000001").isEmpty()
    assert_same_rows(
        lookups.find_discs(one_cd, "T000000001").drop("asin"), [(1, 1), (2, 2)]
    )
    track_df = lookups.find_tracks(one_cd, ("T000000001", 2))
    assert collect_rows(track_df) == [("T000000001", 2, 1, 1, "Flood")]


def test_writes_null_stats_for_unknown_artist(one_cd, folder):
    reports.write_artist_prices(one_cd, "Nobody", folder)
    assert (
        read_text_output(folder)
        == f"ARTIST\t{PRICE_STATS_HEADER}'Nobody'" + "\tnull" * 6 + "\n"
    )


def test_average_is_truncated_not_rounded(spark, one_cd, folder):
    price_expr = "cast(if(id = 0, 0.99, 1) AS decimal(6,2))"
    cd_df = spark.range(200_000).selectExpr(
        f"{price_expr} low_new_price", f"{price_expr} low_used_price"
    )
    reports.write_overall_prices(Catalog(cd_df, one_cd.disc, one_cd.track), folder)
    assert (
        read_text_output(folder)
        == f"{PRICE_STATS_HEADER}0.99\t0.99\t0.99\t0.99\t1.00\t1.00\n"
    )


def test_listing_is_sorted_across_part_files_with_single_header(
    awkward, folder, tmp_path
):
    with settings(awkward.spark, NO_COALESCING):
        listing_df = reports.write_listing(awkward.catalog(), folder)
    line_template = "'{1}'\t'{2}'\t'{3}'\t'{4}'\t{5}\t{6}\t{7}\n"
    expected_lines = (
        line_template.format(*row) for row in sorted(collect_rows(listing_df))
    )
    assert len(list(tmp_path.glob("report/part-*"))) > 2
    assert read_text_output(folder) == LISTING_HEADER + "".join(expected_lines)
    assert read_report_row_count(awkward.spark, folder) == listing_df.count()


def test_export_reports_data_row_count(awkward, folder):
    reports.export_table(awkward["staged_cd"], ["row_id"], folder)
    assert read_report_row_count(awkward.spark, folder) == awkward["staged_cd"].count()


@pytest.mark.parametrize("limit", ["7", "500000"])
def test_writes_one_nested_record_per_cd_in_disc_and_track_order(
    awkward, folder, limit
):
    with settings(awkward.spark, {MAX_GROUP_ROWS_KEY: limit}):
        reports.write_nested_details(awkward.catalog(), folder)
    catalog = model_of(awkward.folder).shelf()
    records = pq.read_table(folder).to_pylist()
    assert sorted(r["asin"] for r in records) == sorted(
        a for a in catalog.cds if catalog.discs[a]
    )
    for record in records:
        tracks = sorted((t[1], t[3], t[2]) for t in catalog.tracks[record["asin"]])
        assert record["discs"] == [
            {
                "number": disc_no,
                "tracks": [
                    {"number": n, "title": t} for d, n, t in tracks if d == disc_no
                ],
            }
            for _, disc_no in sorted(catalog.discs[record["asin"]])
        ]


@pytest.mark.parametrize("render", [nesting.details, rendering.items_as_xml])
def test_value_size_error_identifies_oversized_cd(awkward, monkeypatch, render):
    monkeypatch.setattr(nesting, "MAX_VALUE_BYTES", 1000)
    with settings(awkward.spark, {MAX_GROUP_ROWS_KEY: "50"}), pytest.raises(
        ValueError, match="CD '"
    ):
        render(awkward.catalog())


def test_exports_arbitrary_schema_without_scientific_notation(spark, folder):
    rows = [
        ("", Decimal("1e-9"), 1.5e10, True),
        ("null", None, -2.5e-7, None),
        (None, Decimal(0), 12345678.9, False),
    ]
    df = make_df(
        spark, rows, "`a.b` string, tiny decimal(12,10), ratio double, flag boolean"
    )
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert write_tsv(df, folder) == 3
    assert read_text_output(folder).splitlines() == [
        "A.B\tTINY\tRATIO\tFLAG",
        "''\t0.0000000010\t15000000000\ttrue",
        "'null'\tnull\t-0.00000025\tnull",
        "null\t0.0000000000\t12345678.9\tfalse",
    ]


def test_exports_only_header_for_empty_table(spark, folder):
    assert write_tsv(make_df(spark, [], "a int, b string"), folder) == 0
    assert read_text_output(folder) == "A\tB\n"


def test_preview_stops_at_first_invalid_field(spark, folder):
    tracks = [("1", "Ebb"), ("x", "Flood"), ("3", "Unseen")]
    invalid_item = item("PADDED  ", used="-0.4", discs=[("+01", tracks)])
    reports.preview_feed(make_feed_df(spark, document(invalid_item), "<html/>"), folder)
    assert read_text_output(f"{folder}/items") == (
        f"{'-' * 36}\nASIN: PADDED  \nArtist: Reed & Wire\nTitle: Low Tide\nLabel: Harbour\n"
        "LowNewPrice: 10.00\nLowUsedPrice: 0.00\nNumDiscs: 2\n"
        "\tDiscNumber: 1\n\t\tTrack 1: Ebb\nError invalid field in Track\n"
    )
    assert read_text_output(f"{folder}/unreadable_files").endswith(
        "\n2\t'2.xml'\t'wrong_root'\t0\t0\n"
    )


def test_writes_previews_in_file_and_item_order(awkward, folder):
    with settings(awkward.spark, NO_COALESCING):
        previews_df = reports.preview_feed(awkward["feed_files"], folder)
    expected = model_of(awkward.folder).report_xml_preview()
    assert_same_rows(previews_df, expected)
    assert read_text_output(f"{folder}/items") == "".join(
        f"{text}\n" for _, _, text in expected
    )
