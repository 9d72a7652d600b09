"""Tests for price updates, deletes and merges of staged rows."""

from datetime import UTC, datetime, timedelta, timezone

import pytest

from jewelcase.jobs import maintenance
from jewelcase.operators import history
from jewelcase.schema import PRICE_CHANGES_SCHEMA
from tests.support.frames import assert_same_rows, collect_rows
from tests.support.queries import assert_result

# (initial new price, requested prices, final new price, final used price); used starts at 5.05.
REPRICING_CASES = {
    "doubled": ("10.00", ["20"], "20.00", "10.10"),
    "same": ("10.00", ["10.009"], "10.00", "5.05"),
    "cut": ("10.00", ["3"], "3.00", "1.51"),
    "and back": ("10.00", ["3", "10"], "10.00", "5.03"),
    "frozen": ("10.00", ["0", "8"], "0.00", "0.00"),
    "negative": ("10.00", ["-1", "20"], "20.00", "10.10"),
    "overflow": ("0.01", ["100"], "0.01", "5.05"),
}


def test_replayed_or_appended_log_applies_each_change_exactly_once(store, awkward):
    store.adopt(awkward)
    changes_df = awkward["price_changes"]
    maintenance.update_prices(
        store, history.filter_as_of(changes_df, "changed_at", datetime(2024, 2, 15))
    )
    maintenance.update_prices(store, changes_df)
    replay_result = maintenance.update_prices(store, changes_df)

    assert replay_result.summary == {"cds_updated": 0, "changes_refused": 0}
    assert_result("update_new_price", replay_result["cd"], awkward.folder)
    outcomes_df = replay_result["price_outcomes"].drop(
        "changed_at", "new_price", "version"
    )
    assert_result("rescale_used_price", outcomes_df, awkward.folder)


def test_timezone_aware_cutoff_is_converted_to_utc(awkward):
    utc_cutoff = datetime(2024, 2, 15, tzinfo=UTC)
    offset_cutoff = utc_cutoff.astimezone(timezone(timedelta(hours=-13)))
    expected_df = history.filter_as_of(
        awkward["price_changes"], "changed_at", utc_cutoff.replace(tzinfo=None)
    )
    actual_df = history.filter_as_of(
        awkward["price_changes"], "changed_at", offset_cutoff
    )
    assert_same_rows(actual_df, collect_rows(expected_df))
