"""Skew tests: a hot key, e.g. a third of all rows, is split across tasks with identical results."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jewelcase.operators import ordered, skew
from jewelcase.operators.components import connected_components, links_by_shared_key
from jewelcase.schema import PRICE_CHANGES_SCHEMA
from jewelcase.sources import feed
from tests.support.frames import (
    assert_same_rows,
    final_plan,
    make_df,
    collect_rows,
    settings,
)
from tests.support.model import clusters, group_by
from tests.support.queries import QUERIES, assert_result

TINY_TASKS = {
    skew.MAX_GROUP_ROWS_KEY: "25",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_rows(df: DataFrame) -> int:
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values())


@pytest.mark.parametrize(
    "name",
    [
        "catalog_gaps",
        "catalog_refresh",
        "cd_detail",
        "discs_of_cd",
        "export_catalog_xml",
        "lookup_price_as_of",
        "price_change_outliers",
        "price_history",
        "report_cd_detail",
        "rescale_used_price",
        "tracks_of_disc",
    ],
)
def test_result_is_unchanged_when_hot_groups_are_sliced(spark, awkward_dir, name):
    with settings(spark, TINY_TASKS):
        assert_result(name, QUERIES[name](spark, awkward_dir), awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "feed_file_audit",
        "feed_structure_profile",
        "unnest_tracks",
        "stream_load_catalog",
    ],
)
def test_result_is_unchanged_when_large_files_are_split(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(feed, "LARGE_FILE_BYTES", 300)
    monkeypatch.setattr(feed, "PIECE_BYTES", 700)
    assert_result(name, QUERIES[name](spark, awkward_dir), awkward_dir)


def test_sliced_windows_match_native_windows_with_hot_null_key(spark):
    rng = random.Random(1)
    keys = ["hot"] * 4 + [None] * 3 + list("abc")
    rows = [(rng.choice(keys), n, rng.choice([None] * 30 + [n])) for n in range(200)]
    df = make_df(spark, rows, "key string, n int, rare int")
    window = Window.partitionBy("key").orderBy("n")
    native_exprs = (
        F.row_number(),
        F.sum("n"),
        F.last("rare", True),
        F.lag("n"),
        F.lead("n"),
    )
    with settings(spark, TINY_TASKS):
        sliced_df = ordered.with_window_measures(
            df,
            ["key"],
            ["n"],
            place=ordered.row_number(),
            total=ordered.running_sum("n"),
            known=ordered.last_non_null("rare"),
            before=ordered.previous_value("n"),
            after=ordered.next_value("n"),
        )
    assert_same_rows(
        sliced_df,
        collect_rows(df.select("*", *(expr.over(window) for expr in native_exprs))),
    )


def test_hot_group_is_partitioned_evenly_when_timestamps_tie(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS time", "id"
    )
    with settings(spark, {skew.MAX_GROUP_ROWS_KEY: "300"}):
        split = skew.split_hot_groups(df, ["key"])
        slices = skew.slice_by_range(split.hot, ["key", "time", "id"], split.hot_rows)
    assert (split.hot_rows, split.ordinary.count()) == (3000, 6000)
    assert max_partition_rows(slices.apart()) < 450


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10000000"])
def test_split_hot_groups_handles_many_hot_keys(spark, broadcast_bytes):
    df = spark.range(90_000).selectExpr("if(id < 60000, id div 2, id) AS key")
    with settings(
        spark,
        {skew.MAX_GROUP_ROWS_KEY: "1", skew.MAX_BROADCAST_BYTES_KEY: broadcast_bytes},
    ):
        split = skew.split_hot_groups(df, ["key"])
    assert (split.hot_rows, split.hot.count(), split.ordinary.count()) == (
        60_000,
        60_000,
        30_000,
    )


def test_lookup_against_aggregate_uses_skew_join(spark):
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(5000).groupBy((F.col("id") % 1000).alias("key")).count()
    totals_df = (
        skew.lookup(df, lookup_df, ["key"], "left").groupBy("key").sum("id", "count")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in final_plan(totals_df)


def test_number_rows_preserves_order_across_partitions(spark):
    with settings(spark, NO_COALESCING):
        numbered_df = ordered.number_rows(
            spark.range(1000).selectExpr("-id AS n"), ["n"], "row_no"
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_rows(numbered_df) == list(enumerate(range(-999, 1), 1))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(400)]
    edges += [("hub", f"spoke{n}") for n in range(300)]
    edges += [tuple(f"node{n}" for n in rng.sample(range(300), 2)) for _ in range(150)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        result = collect_rows(
            connected_components(make_df(spark, edges, "a string, b string"))
        )
    members = group_by(result, lambda row: row[1])
    expected = clusters({node for edge in edges for node in edge}, edges)
    assert {
        node: {member for member, _ in members[component]} for node, component in result
    } == expected


def test_shared_key_produces_linear_edge_count(spark):
    members_df = spark.range(2000).selectExpr("string(id) AS node", "0 AS key")
    assert links_by_shared_key(members_df).count() == 1999
