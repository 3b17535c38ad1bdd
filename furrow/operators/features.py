"""Build model features from yields and monthly weather."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, MODEL_INPUTS, NUMERIC_INPUTS, YIELD_COL
from furrow.operators.ordering import with_row_index
from furrow.operators.seasons import pivot_months, rain_columns, temp_columns
from furrow.session import checkpoint
from furrow.settings import ALL_MONTHS, GROWING_MONTHS, TRAIN_YEARS, YearRange

STATE_FEATURE_PREFIX = "state="


def encode_sparse_features(
    panel: DataFrame, train: YearRange = TRAIN_YEARS
) -> DataFrame:
    """Encode sparse feature vectors as one row per populated slot: the one-hot state, then the numeric features.

    States unseen in training get no indicator. The vocabulary is joined as a DataFrame rather than held in memory as
    in MLlib's ``StringIndexer``, so it scales to any cardinality.
    """
    panel = checkpoint(panel.select(MODEL_INPUTS))
    vocabulary, vocab_size = with_row_index(
        panel.filter(train.holds()).select("state").distinct(), ["state"], "state_slot"
    )

    def build_entry(slot: Column, feature: Column, value: Column) -> Column:
        return F.struct(
            slot.cast("long").alias("slot"),
            feature.alias("feature"),
            value.cast("double").alias("feature_value"),
        )

    state_entry = build_entry(
        F.col("state_slot"), F.concat(F.lit(STATE_FEATURE_PREFIX), "state"), F.lit(1)
    )
    numeric_entries = [
        build_entry(F.lit(vocab_size + index), F.lit(name), F.col(name))
        for index, name in enumerate(NUMERIC_INPUTS)
    ]
    entries = panel.join(vocabulary, "state", "left").select(
        *STATE_YEAR_KEY, F.inline(F.array(state_entry, *numeric_entries))
    )
    return entries.dropna(subset="slot")


def with_yield_lag_features(yields: DataFrame, lookback_years: int = 5) -> DataFrame:
    """Add per-state lag features: the previous year's yield, and rolling and expanding means over prior years."""
    state_window = Window.partitionBy("state").orderBy(F.col("year").cast("long"))
    lookback_window = state_window.rangeBetween(-lookback_years, -1)
    return yields.select(
        *STATE_YEAR_KEY,
        YIELD_COL,
        F.max(YIELD_COL)
        .over(state_window.rangeBetween(-1, -1))
        .alias("previous_yield"),
        F.count("*").over(lookback_window).cast("int").alias("recent_years"),
        F.avg(YIELD_COL).over(lookback_window).alias("recent_mean"),
        F.avg(YIELD_COL)
        .over(state_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("history_mean"),
    )


def build_monthly_feature_matrix(
    yields: DataFrame,
    monthly_weather: DataFrame,
    months: Sequence[int] = GROWING_MONTHS,
) -> DataFrame:
    """Join each yield to its season's monthly weather and the off-season rainfall since the previous season ended."""
    crop_year = F.try_add("year", (F.col("month") > max(months)).cast("int"))
    off_season_columns = rain_columns(
        [month for month in ALL_MONTHS if month not in months]
    )
    return yields.join(
        pivot_months(monthly_weather, ALL_MONTHS, crop_year), STATE_YEAR_KEY, "left"
    ).select(
        *STATE_YEAR_KEY,
        YIELD_COL,
        *temp_columns(months),
        *rain_columns(months),
        sum(map(F.col, off_season_columns), F.lit(0.0)).alias("off_season_rain"),
    )
