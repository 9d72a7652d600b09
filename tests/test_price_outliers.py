"""Tests for median-based price outliers: consistent on short and long logs, with few shuffles."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from jewelcase.operators import history, skew
from jewelcase.plans import prices
from tests.support.frames import assert_matches_sql, final_plan, settings, write_tables

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCAST = NO_AUTO_BROADCAST | {skew.MAX_BROADCAST_BYTES_KEY: "-1"}


def make_price_change_log(
    prices_by_asin: dict[str | None, list[str | None]],
) -> list[tuple]:
    """Build a synthetic price change log from each ASIN's requested prices."""
    pairs = [
        (asin, price and Decimal(price))
        for asin in prices_by_asin
        for price in prices_by_asin[asin]
    ]
    return [(i, datetime(2024, 1, 1), *pair) for i, pair in enumerate(pairs)]


@pytest.mark.parametrize("conf", [{}, {skew.MAX_GROUP_ROWS_KEY: "3"} | NO_BROADCAST])
def test_ignores_duplicate_and_invalid_changes(spark, tmp_path, conf):
    log = make_price_change_log(
        {
            "COPIED": ["500", "5", "5.009"],
            "RESENT": ["500", "500", "500", "5", "5"],
            "EVEN": ["1", "2", "30", "40"],
            "EDGE": ["0.99", "1", "10", "100.009", "100.01"],
            "ZERO": ["0", "0", "0.01"],
            "PAD": ["1", None, "-7"],
            "PAD  ": ["9999999999.9999"],
            "": ["1", "11"],
            "ALONE": ["3"],
            None: ["1", "1", "900"],
        }
    )
    data_dir = write_tables(tmp_path, price_changes=log + 4 * log[:1])
    with settings(spark, conf):
        outliers_df = prices.price_change_outliers(spark, data_dir)
        assert_matches_sql(outliers_df, prices.PRICE_CHANGE_OUTLIERS_SQL, data_dir)


def test_short_logs_are_shuffled_and_sorted_once(spark, awkward_dir):
    with settings(spark, NO_BROADCAST):
        plan = final_plan(prices.price_change_outliers(spark, awkward_dir))
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_long_log_uses_broadcast_instead_of_sort_merge_join(spark, tmp_path):
    log = make_price_change_log(
        {
            "HOT": ["5"] * history.MAX_SHORT_LOG_ROWS + ["500", "0.05"],
            "COLD": ["1", "20"],
        }
    )
    data_dir = write_tables(tmp_path, price_changes=log + log[-3:])
    with settings(spark, NO_AUTO_BROADCAST):
        outliers_df = prices.price_change_outliers(spark, data_dir)
        assert_matches_sql(outliers_df, prices.PRICE_CHANGE_OUTLIERS_SQL, data_dir)
        plan = final_plan(outliers_df)
    assert re.search("BroadcastHashJoin .* LeftAnti", plan)
    assert "SortMergeJoin" not in plan
