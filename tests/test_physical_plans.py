"""Physical plan tests: predicates are pushed down, with no unnecessary scans or shuffles."""

import re

import pytest

from jewelcase.operators import items, lookups, statistics
from jewelcase.plans import browsing, loads
from jewelcase.sources import feed
from tests.support.frames import final_plan, record_plans, settings
from tests.support.queries import QUERIES, assert_result


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Disable broadcast joins to simulate large tables, and avoid truncating plan metadata."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.jewelcase.maxBroadcastBytes": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, conf):
        yield


def test_asin_filter_is_pushed_down_to_all_three_scans(awkward):
    plan = final_plan(lookups.find_details(awkward.catalog(), "HOT  "))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 3
    assert all(re.search(r"EqualTo\((cd_)?asin,HOT\)", scan) for scan in scans)


def test_artist_filter_is_pushed_down_and_columns_are_pruned(awkward):
    plan = final_plan(statistics.artist_price_stats(awkward["cd"], "Echo"))
    assert "EqualTo(artist,Echo)" in plan
    assert (
        "struct<artist:string,low_used_price:decimal(6,2),low_new_price:decimal(6,2)>"
        in plan
    )


def test_disc_count_view_shuffles_each_table_once(spark, awkward_dir):
    assert (
        final_plan(browsing.cd_with_disccnt(spark, awkward_dir)).count("Exchange hash")
        == 2
    )


def test_top_n_per_label_is_limited_before_shuffle(awkward):
    plan = final_plan(statistics.rank_used_bargains(awkward.catalog(), 3))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_feed_is_parsed_once_and_validated_without_shuffle(awkward, monkeypatch):
    monkeypatch.setattr(feed, "SMALL_FEED_BYTES_PER_CORE", 0)
    plan = final_plan(items.get_valid_items(awkward["feed_files"]))
    assert "Exchange" not in plan
    assert plan.count("MapInArrow") == plan.count("slice(discs") == 1


def test_feed_table_with_large_files_is_scanned_once(spark, awkward, monkeypatch):
    monkeypatch.setattr(feed, "LARGE_FILE_BYTES", 1000)
    monkeypatch.setattr(type(awkward["cd"]), "isEmpty", lambda df: not df.count())
    plans = record_plans(spark, monkeypatch)
    assert items.get_valid_items(awkward["feed_files"]).where("is_large").collect()
    assert "".join(plans).count("feed_files.parquet") == 1


def test_detail_report_scans_lookup_requests_once(spark, awkward_dir, monkeypatch):
    plans = record_plans(spark, monkeypatch)
    assert browsing.report_cd_detail(spark, awkward_dir).collect()
    assert "".join(plans).count("lookup_requests.parquet") == 1


def test_refresh_scans_price_changes_twice_and_delete_requests_once(
    spark, awkward_dir, monkeypatch
):
    plans = record_plans(spark, monkeypatch)
    assert_result(
        "catalog_refresh", loads.catalog_refresh(spark, awkward_dir), awkward_dir
    )
    assert "".join(plans).count("price_changes.parquet") == 2
    assert "".join(plans).count("delete_requests.parquet") == 1
    # One query finds the files affected by price updates, another by deletes in all three tables.
    assert sum("AS uri" in plan for plan in plans) == 2


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if not re.search("^stream_|jdbc|database|^approx_hot", name)
    ],
)
def test_plans_avoid_cartesian_product_broadcast_single_partition_and_row_udf(
    spark, awkward_dir, monkeypatch, name
):
    plans = record_plans(spark, monkeypatch)
    QUERIES[name](spark, awkward_dir).collect()
    for plan in plans:
        assert not re.search("Cartesian|Broadcast|BatchEvalPython", plan)
        # Global aggregates may use a single partition: partial aggregation leaves one row per task.
        assert not re.search(r"SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])", plan)
