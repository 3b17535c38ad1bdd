"""Model inspection: feature importance, partial dependence and permutation importance."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, MODEL_INPUTS, RAIN_COL, TEMP_COL, YIELD_COL
from furrow.models.base import YieldModel
from furrow.operators.ordering import top_k
from furrow.session import checkpoint
from furrow.settings import SEED, TOP_FEATURES

RANKING_SCHEMA = "rank_no int, feature string, importance double"
WEATHER_GRIDS = {TEMP_COL: range(10, 31), RAIN_COL: range(100, 1051, 50)}

_ROWS_PER_BUCKET = 5_000


def top_features(model: YieldModel, count: int = TOP_FEATURES) -> DataFrame:
    """Return the model's top ``count`` features, ranked by importance."""
    return top_k(model.importances(), "importance", "feature", count)


def partial_dependence(
    model: YieldModel, df: DataFrame, grids: Mapping[str, Sequence[int]] = WEATHER_GRIDS
) -> DataFrame:
    """Compute the mean prediction with one feature at a time fixed to each of its grid values in all rows.

    Rows whose other features are equivalent to the model are scored once and weighted by their row count. The result
    is exact, and for a forest the number of predictions is bounded regardless of the input size.
    """
    class_cols = {f"{name}_class": model.input_class(name) for name in MODEL_INPUTS}
    df = checkpoint(df.select(MODEL_INPUTS).withColumns(class_cols))

    def expand_grid(feature: str) -> DataFrame:
        other_features = [name for name in MODEL_INPUTS if name != feature]
        return (
            df.groupBy(*(f"{name}_class" for name in other_features))
            .agg(
                F.count("*").alias("weight"),
                *(F.min(name).alias(name) for name in other_features),
            )
            .withColumn("grid_value", F.explode(F.lit(list(grids[feature]))))
            .withColumn(feature, F.col("grid_value").cast(df.schema[feature].dataType))
            .select(
                F.lit(feature).alias("feature"), "grid_value", "weight", *MODEL_INPUTS
            )
        )

    return (
        model.score(reduce(DataFrame.union, map(expand_grid, grids)))
        .groupBy("feature", "grid_value")
        .agg(
            F.sum("weight").alias("test_rows"),
            (F.sum(F.col("weight") * F.col("prediction")) / F.sum("weight")).alias(
                "mean_prediction"
            ),
        )
    )


def permutation_importance(
    model: YieldModel, df: DataFrame, num_repeats: int = 2, seed: int = SEED
) -> DataFrame:
    """Compute the baseline mean absolute error (MAE) and the MAE with each feature permuted across rows.

    Rows are hashed into buckets of bounded size and ordered by hash within each bucket. Each repeat cyclically shifts
    the feature values by one more row. Values therefore come from a random other row, the result is deterministic,
    and no global sort is needed.
    """
    df = checkpoint(df.select(*MODEL_INPUTS, YIELD_COL))
    num_buckets = max(1, math.ceil(df.count() / _ROWS_PER_BUCKET))
    row_hash = F.xxhash64(F.lit(seed), *STATE_YEAR_KEY)
    bucket_window = Window.partitionBy("pool").orderBy("draw", *STATE_YEAR_KEY)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucketed = df.withColumns(
        {
            "draw": row_hash,
            "pool": F.pmod(row_hash, F.lit(num_buckets)),
            "donor_0": F.struct(*MODEL_INPUTS),
        }
    )
    for offset in range(num_repeats):
        shifted = F.coalesce(
            F.lead(f"donor_{offset}").over(bucket_window),
            F.first(f"donor_{offset}").over(full_window),
        )
        bucketed = bucketed.withColumn(f"donor_{offset + 1}", shifted)

    def build_variant(permuted_feature: str | None, offset: int) -> Column:
        inputs = (
            F.col(f"donor_{offset if name == permuted_feature else 0}.{name}")
            for name in MODEL_INPUTS
        )
        return F.struct(
            F.lit(permuted_feature).cast("string").alias("shuffled"), *inputs
        )

    def mae_agg(permuted_feature: str | None) -> Column:
        return F.avg(
            F.when(
                F.col("shuffled").eqNullSafe(permuted_feature),
                F.abs(F.col(YIELD_COL) - F.col("prediction")),
            )
        )

    variants = [
        build_variant(None, 0),
        *(
            build_variant(name, offset + 1)
            for name in MODEL_INPUTS
            for offset in range(num_repeats)
        ),
    ]
    errors = model.score(bucketed.select(YIELD_COL, F.inline(F.array(*variants)))).agg(
        F.count_if(F.col("shuffled").isNull()).alias("test_rows"),
        mae_agg(None).alias("base_mae"),
        *(mae_agg(name).alias(name) for name in MODEL_INPUTS),
    )
    return (
        errors.filter(F.col("test_rows") > 0)
        .unpivot(["test_rows", "base_mae"], MODEL_INPUTS, "feature", "shuffled_mae")
        .select("feature", "test_rows", "base_mae", "shuffled_mae")
    )
