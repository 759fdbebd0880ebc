"""Additive regression model: a global mean plus one learned effect per factor.

Fitting uses grouped sums of the trips, and prediction is a few lookups in generated code. Levels
not seen during training have an effect of 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from farehouse.operators.frames import broadcast_if_small
from farehouse.session import checkpoint_dataframe

# Maps a factor name to its expressions. Each distinct combination of their values is one level.
Factors = Mapping[str, Sequence[Column | str]]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: the target mean and a lookup table of level effects for each factor."""

    factors: Factors
    mean: float
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with the prediction added as ``output_col``."""
        levels = _hash_factor_levels(self.factors)
        scored_df = _with_prediction(
            df.withColumns(levels), self.mean, self.effects, output_col
        )
        return scored_df.drop(*levels)


def fit_additive(
    df: DataFrame, target: Column, *factor_groups: Factors, prior_rows: float = 10
) -> AdditiveModel:
    """Fit factors sequentially, each on the residuals of the preceding factors.

    Each factor group scans the input once and aggregates by the combinations of its factor levels.
    Put factors in separate groups if their combined cardinality is too high for that to pay off.

    An effect is the mean residual of its level, shrunk toward 0 by ``prior_rows`` pseudo-rows with
    zero residual to avoid overfitting rare levels. The target must be finite. A model fitted on
    empty input predicts 0.
    """
    model = AdditiveModel({}, 0.0, {})
    for factors in factor_groups:
        residual = target - col("_fitted")
        stage = _fit_pass(model.predict(df, "_fitted"), residual, factors, prior_rows)
        model = AdditiveModel(
            {**model.factors, **factors},
            model.mean + stage.mean,
            {**model.effects, **stage.effects},
        )
    return model


def _fit_pass(
    df: DataFrame, target: Column, factors: Factors, prior_rows: float
) -> AdditiveModel:
    levels = _hash_factor_levels(factors)
    totals_df = checkpoint_dataframe(
        df.groupBy(*[level.alias(key) for key, level in levels.items()]).agg(
            count("*").alias("rows"), F.sum(target).alias("total")
        )
    )
    mean = totals_df.agg(F.sum("total") / F.sum("rows")).first()[0] or 0.0

    residual = col("total") - col("rows") * col("explained")
    effect = (F.sum(residual) / (F.sum("rows") + prior_rows)).alias("_effect")
    effects: dict[str, DataFrame] = {}
    for key in levels:
        fitted_df = _with_prediction(totals_df, mean, effects, "explained")
        effects[key] = broadcast_if_small(fitted_df.groupBy(key).agg(effect))
    return AdditiveModel(factors, mean, effects)


def _hash_factor_levels(factors: Factors) -> dict[str, Column]:
    # Hashing reduces each level, even one containing nulls, to a single fast numeric join key.
    return {f"_{name}_level": xxhash64(*cols) for name, cols in factors.items()}


def _with_prediction(
    df: DataFrame, mean: float, effects: Mapping[str, DataFrame], output_col: str
) -> DataFrame:
    df = df.withColumn(output_col, lit(mean))
    prediction = col(output_col) + coalesce("_effect", lit(0.0))
    for key, effect_df in effects.items():
        df = (
            df.join(effect_df, key, "left")
            .withColumn(output_col, prediction)
            .drop("_effect")
        )
    return df
