"""Tests for every query with an exact result, on edge-case, typical and empty tables."""

import pytest

from tests.support.frames import settings
from tests.support.queries import EXACT_QUERIES, QUERIES, assert_result


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_returns_expected_result(spark, data_dir, name):
    assert_result(name, QUERIES[name](spark, data_dir), data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "catalog_as_of",
        "daily_price_stats",
        "export_tsv",
        "extract_prices",
        "feed_file_audit",
        "stream_lookup_hits",
        "unmet_demand",
    ],
)
def test_result_is_independent_of_time_zone_and_ansi_mode(spark, awkward_dir, name):
    conf = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, conf):
        assert_result(name, QUERIES[name](spark, awkward_dir), awkward_dir)
