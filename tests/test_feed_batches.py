"""Tests that Arrow batches stay within a few megabytes, however many feed files a task reads."""

import pytest

from jewelcase.sources import feed
from tests.support.feeds import document, item
from tests.support.frames import settings, write_tables
from tests.support.queries import QUERIES

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
FILE_COUNT = 30


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory) -> str:
    # Synthetic feed files, each with one offer for the same CD and padded to 1 MB.
    documents = (
        document(item(new=str(1000 + i)), " " * 1_000_000) for i in range(FILE_COUNT)
    )
    files = [(i, f"{i}.xml", None, xml) for i, xml in enumerate(documents)]
    return write_tables(tmp_path_factory.mktemp("bulky"), feed_files=files)


@pytest.fixture(autouse=True, params=[1_100_000, 8 << 20], ids=["routed", "direct"])
def only_small_batches(spark, monkeypatch, request):
    """Read the whole feed in one task and fail if an Arrow batch sent to Python exceeds 10 MB."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    batch_count = spark.sparkContext.accumulator(0)

    def check_batch_size(batch):
        batch_count.add(1)
        if batch.nbytes > 10_000_000:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(feed, "SMALL_FEED_BYTES_PER_CORE", 0)
    monkeypatch.setattr(feed, "LARGE_FILE_BYTES", request.param)
    with settings(spark, {BATCH_BYTES_KEY: "1"}):
        spark.conf.unset(BATCH_BYTES_KEY)
        yield
    assert batch_count.value > 1


def test_detects_conflicts_across_batches(spark, bulky_dir):
    (conflict,) = QUERIES["feed_asin_conflicts"](spark, bulky_dir).collect()
    assert conflict.item_count == conflict.version_count == FILE_COUNT


def test_audits_load_across_batches(spark, bulky_dir):
    audit = sorted(QUERIES["load_audit"](spark, bulky_dir).collect())
    assert [row.status for row in audit] == ["loaded"] + ["rejected"] * (FILE_COUNT - 1)


def test_scans_items_across_batches(spark, bulky_dir):
    rows = sorted(QUERIES["xml_scan_items"](spark, bulky_dir).collect())
    assert [(row.file_id, row.item_no) for row in rows] == [
        (i, 1) for i in range(FILE_COUNT)
    ]


def test_extracts_track_titles_across_batches(spark, bulky_dir):
    tracks = sorted(QUERIES["extract_track_title"](spark, bulky_dir).collect())
    assert [track.title for track in tracks] == [
        "Ebb",
        "It's Late",
        "Flood",
    ] * FILE_COUNT
