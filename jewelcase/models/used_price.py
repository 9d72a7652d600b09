"""Estimate a CD's used price from its new price, label and artist.

The model is additive in ln(1 + price). It starts from the new price and fits one correction per
feature in turn: the median residual of the CDs that share a feature value, shrunk toward zero for
small groups. Medians are robust to placeholder prices such as 0.01 and 9999.99.

Corrections are stored in tables, so the model scales to any number of labels and artists. A single
pass fits each correction once per held-out fold and once on all CDs. Corrections are quantized to
integer steps, which bounds the median's buffer for any group size and makes results deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jewelcase.functions.money import MAX_CENTS, to_cents, to_price
from jewelcase.operators.items import POSITION_COLUMNS
from jewelcase.operators.skew import lookup
from jewelcase.scratch import materialize

NUM_FOLDS = 5
STEPS_PER_LOG_UNIT = 500


@dataclass(frozen=True)
class Feature:
    """A SQL expression to group CDs by. A group of size ``prior_cds`` has its correction halved."""

    expression: str
    prior_cds: float


FEATURES = (
    Feature("floor(log1p(low_new_price))", prior_cds=0.25),
    Feature("label", prior_cds=1),
    Feature("artist", prior_cds=4),
)


@dataclass(frozen=True)
class UsedPriceModel:
    """An additive model with one ``value, corrections`` lookup table for each of ``FEATURES``."""

    tables: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, cd: DataFrame) -> UsedPriceModel:
        log_ratio = f"int(rint((log1p(low_used_price) - log1p(low_new_price)) * {STEPS_PER_LOG_UNIT}))"
        examples = cd.withColumns({"fold": fold(), "gap": F.expr(log_ratio)})
        model = cls()
        for feature in FEATURES:
            groups = model._with_steps(examples).groupBy(
                F.expr(feature.expression).alias("value")
            )
            model = cls(
                (
                    *model.tables,
                    materialize(groups.agg(_out_of_fold_corrections(feature))),
                )
            )
        return model

    def predict(
        self, cds: DataFrame, holdout_fold: Column | int = NUM_FOLDS
    ) -> DataFrame:
        """Add ``predicted_used`` from the fit that excludes ``holdout_fold`` (by default, none)."""
        correction = F.col("steps")[holdout_fold] / STEPS_PER_LOG_UNIT
        cents = F.rint(100 * F.expm1(F.log1p("low_new_price") + correction))
        price = to_price(
            F.least(F.greatest(cents, F.lit(0)), F.lit(MAX_CENTS)).cast("int")
        )
        return self._with_steps(cds).select(*cds.columns, price.alias("predicted_used"))

    def _with_steps(self, cds: DataFrame) -> DataFrame:
        """Add ``steps``, the sum of each CD's corrections. Unseen feature values contribute 0."""
        df = cds.withColumn("steps", F.array_repeat(F.lit(0), NUM_FOLDS + 1))
        corrected = F.expr(
            "ifnull(zip_with(steps, corrections, (a, b) -> a + b), steps)"
        )
        for feature, table in zip(FEATURES, self.tables):
            keyed = df.withColumn("value", F.expr(feature.expression))
            joined = lookup(keyed, table, ["value"], "left")
            df = joined.withColumn("steps", corrected).drop("value", "corrections")
        return df


def fold() -> Column:
    """Assign a cross-validation fold from the sum of the ASIN's code points."""
    characters = F.regexp_extract_all("asin", F.lit("(?s)."), 0)
    return (
        F.aggregate(characters, F.lit(0), lambda acc, char: acc + F.ascii(char))
        % NUM_FOLDS
    )


def cross_validate(cd: DataFrame) -> DataFrame:
    """Return each CD's stored used price with its out-of-fold prediction."""
    predicted = UsedPriceModel.fit(cd).predict(
        cd.withColumn("fold", fold()), F.col("fold")
    )
    return predicted.select("asin", "fold", "low_used_price", "predicted_used")


def impute_used_prices(cd: DataFrame, items: DataFrame) -> DataFrame:
    """Impute the missing used price of feed items with tracks, recording the source in ``basis``.

    The model predicts from the item's ``new_price``. Without a usable one, the estimate falls back
    to the median used price of its ``artist``, then its ``label``, then the ``catalogue``. The
    estimate is null, with basis ``none``, only if the catalogue is also empty.
    """
    missing_used = items.where("has_tracks AND used_error = 'missing_field'")
    df = UsedPriceModel.fit(cd).predict(missing_used)
    median = F.median(to_cents("low_used_price")).cast("int")
    for key in ("artist", "label"):
        df = lookup(
            df, cd.groupBy(key).agg(median.alias(f"{key}_cents")), [key], "left"
        )
    estimates = {
        "new_price": F.when(F.col("low_new_price") >= 0, F.col("predicted_used")),
        "artist": to_price("artist_cents"),
        "label": to_price("label_cents"),
        "catalogue": to_price(F.lit(cd.agg(median).first()[0]).cast("int")),
    }
    basis_exprs = (
        F.when(estimate.isNotNull(), basis) for basis, estimate in estimates.items()
    )
    return df.select(
        *POSITION_COLUMNS,
        "asin",
        "low_new_price",
        F.coalesce(*estimates.values()).alias("predicted_used"),
        F.coalesce(*basis_exprs, F.lit("none")).alias("basis"),
    )


def _out_of_fold_corrections(feature: Feature) -> Column:
    def build_correction_sql(holdout_fold: int) -> str:
        median = f"median(if(fold = {holdout_fold}, NULL, gap - steps[{holdout_fold}]))"
        cd_count = f"count_if(fold <> {holdout_fold})"
        return f"ifnull(int(rint({median} * {cd_count} / ({cd_count} + {feature.prior_cds}))), 0)"

    return F.expr(
        f"array({', '.join(map(build_correction_sql, range(NUM_FOLDS + 1)))}) AS corrections"
    )
