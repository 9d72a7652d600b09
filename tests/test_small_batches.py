"""Tests that feed parsing uses small Arrow batches even if the session is set to use large ones."""

import pytest

from tests.support.feeds import document, item
from tests.support.frames import settings, write_tables
from tests.support.queries import QUERIES

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ITEMS_PER_FILE = [1] * 60 + [60]
POSITIONS = [
    (file_id, i + 1)
    for file_id, count in enumerate(ITEMS_PER_FILE)
    for i in range(count)
]


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory) -> str:
    # Synthetic feed files with padded offers for one CD. The last is large enough to be split.
    documents = (
        document(*[item(after=" " * 200_000)] * count) for count in ITEMS_PER_FILE
    )
    files = [(i, f"{i}.xml", None, xml) for i, xml in enumerate(documents)]
    return write_tables(tmp_path_factory.mktemp("bulky"), feed_files=files)


@pytest.fixture(autouse=True)
def session_with_large_batches(spark, monkeypatch):
    """Set a 64 MB session limit and fail if a batch exceeds about 1 MB excluding its last file."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    batch_count = spark.sparkContext.accumulator(0)

    def check_batch_size(batch):
        batch_count.add(1)
        if batch[:-1].nbytes > 1_100_000:
            raise MemoryError(f"a batch of {len(batch)} files and {batch.nbytes} bytes")
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    with settings(spark, {BATCH_BYTES_KEY: "64m"}):
        yield
        assert spark.conf.get(BATCH_BYTES_KEY) == "64m"
    assert batch_count.value > 1


def test_audits_load_in_small_batches(spark, bulky_dir):
    audit = sorted(QUERIES["load_audit"](spark, bulky_dir).collect())
    assert [(row.file_id, row.item_no) for row in audit] == POSITIONS
    assert [row.status for row in audit] == ["loaded"] + ["rejected"] * (
        len(POSITIONS) - 1
    )


def test_profiles_feed_structure_in_small_batches(spark, bulky_dir):
    stats_by_path = {
        row.path: row
        for row in QUERIES["feed_structure_profile"](spark, bulky_dir).collect()
    }
    item_stats = stats_by_path["/ItemSearchResponse/Items/Item"]
    assert (item_stats.node_count, item_stats.file_count) == (
        len(POSITIONS),
        len(ITEMS_PER_FILE),
    )


def test_scans_items_in_small_batches(spark, bulky_dir):
    rows = sorted(QUERIES["xml_scan_items"](spark, bulky_dir).collect())
    assert [(row.file_id, row.item_no) for row in rows] == POSITIONS
    assert {(row.title, row.has_tracks) for row in rows} == {("Low Tide", True)}


def test_extracts_track_titles_in_small_batches(spark, bulky_dir):
    tracks = sorted(QUERIES["extract_track_title"](spark, bulky_dir).collect())
    assert [track.title for track in tracks] == ["Ebb", "It's Late", "Flood"] * len(
        POSITIONS
    )
