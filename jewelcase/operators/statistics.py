"""Exact price statistics. All of them support partial aggregation before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.functions.money import divide_toward_zero, to_cents, to_price
from jewelcase.operators import views

# Maps each price_total_exprs column to the function that merges its partial aggregates.
PRICE_MERGE_FUNCTIONS = {
    "cd_count": F.sum,
    "new_cents": F.sum,
    "used_cents": F.sum,
    "min_new": F.min,
    "min_used": F.min,
    "max_new": F.max,
    "max_used": F.max,
}


def price_total_exprs() -> list[Column]:
    """Build the aggregate expressions over CDs that :func:`price_stat_exprs` depends on."""
    agg_exprs = [F.count("*").alias("cd_count")]
    for kind in ("new", "used"):
        price_col = f"low_{kind}_price"
        agg_exprs += [
            F.sum(to_cents(price_col)).alias(f"{kind}_cents"),
            F.min(price_col).alias(f"min_{kind}"),
            F.max(price_col).alias(f"max_{kind}"),
        ]
    return agg_exprs


def price_stat_exprs() -> list[Column | str]:
    """Build average, min and max columns for new and used prices, truncating averages to cents."""
    avg_exprs = [
        to_price(divide_toward_zero(F.col(f"{kind}_cents"), F.col("cd_count"))).alias(
            f"avg_{kind}"
        )
        for kind in ("new", "used")
    ]
    return [*avg_exprs, "min_new", "min_used", "max_new", "max_used"]


def overall_price_stats(cd_df: DataFrame) -> DataFrame:
    """Return one row of price statistics over all CDs, with nulls if there are no CDs."""
    return cd_df.agg(*price_total_exprs()).select(*price_stat_exprs())


def artist_price_stats(cd_df: DataFrame, artists: str | DataFrame) -> DataFrame:
    """Compute price statistics for one artist, or for each in a DataFrame's ``artist`` column.

    Names must match exactly. An artist without CDs gets a row of null statistics.
    """
    if isinstance(artists, str):
        stats_df = overall_price_stats(cd_df.where(F.col("artist") == artists))
        return stats_df.select(F.lit(artists).alias("artist"), "*")
    totals_df = cd_df.groupBy("artist").agg(*price_total_exprs())
    requested_df = artists.select("artist").dropna().distinct()
    return requested_df.join(totals_df, "artist", "left").select(
        "artist", *price_stat_exprs()
    )


def label_artist_cube(catalog: Catalog) -> DataFrame:
    """Compute counts and price stats per label and artist, per label, per artist and overall."""
    scopes = F.array(*map(F.lit, ("label_artist", "label", "artist", "all")))
    totals_df = (
        views.with_disc_and_track_counts(catalog)
        .cube("label", "artist")
        .agg(
            scopes[F.grouping_id().cast("int")].alias("scope"),
            F.sum("disc_count").alias("disc_count"),
            F.sum("track_count").alias("track_count"),
            *price_total_exprs(),
        )
    )
    return totals_df.select(
        "scope",
        "label",
        "artist",
        "cd_count",
        "disc_count",
        "track_count",
        *price_stat_exprs(),
    )


def rank_used_bargains(catalog: Catalog, top_n: int) -> DataFrame:
    """Return each label's ``top_n`` listed CDs, ranked by the saving from buying used.

    Ties are broken by ascending ASIN. Spark applies the rank limit in every task before the
    shuffle, so even the largest label shuffles only ``top_n`` rows per task.
    """
    rank_window = Window.partitionBy("label").orderBy(F.desc("saving"), "asin")
    return (
        views.cd_with_disccnt(catalog)
        .withColumn("saving", F.expr("low_new_price - low_used_price"))
        .where("saving > 0")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_n)
        .select("label", "rank_no", "asin", "artist", "title", "saving")
    )
