"""Climate normals, season weather estimates and drought regions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, RAIN_COL, TEMP_COL
from furrow.operators.components import connected_components
from furrow.operators.skew import salted_join
from furrow.operators.weather import monthly_mean_aggs, monthly_rain_mm
from furrow.session import checkpoint
from furrow.settings import GROWING_MONTHS, TRAIN_YEARS, YearRange


def compute_normals(
    monthly_weather: DataFrame, baseline: YearRange = TRAIN_YEARS
) -> DataFrame:
    """Compute temperature and rainfall normals and their year-to-year variability per state and calendar month."""
    # Averaging the middle rows keeps the aggregation in codegen; ``median`` would allocate an object per group.
    rain_window = Window.partitionBy("state", "month").orderBy("monthly_rain_mm")
    year_count = F.count("*").over(
        rain_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_median_row = F.abs(F.row_number().over(rain_window) - (year_count + 1) / 2) < 1
    return (
        monthly_weather.filter(baseline.holds())
        .withColumn("middle_rain_mm", F.when(is_median_row, F.col("monthly_rain_mm")))
        .groupBy("state", "month")
        .agg(
            F.count("*").alias("year_count"),
            F.avg("t2m").alias("mean_temp"),
            F.stddev_samp("t2m").alias("std_temp"),
            F.avg("monthly_rain_mm").alias("mean_rain_mm"),
            F.stddev_samp("monthly_rain_mm").alias("std_rain_mm"),
            F.avg("middle_rain_mm").alias("median_rain_mm"),
        )
    )


def estimate_unreported_seasons(
    observations: DataFrame,
    yields: DataFrame,
    months: Sequence[int] = GROWING_MONTHS,
    baseline: YearRange = TRAIN_YEARS,
) -> DataFrame:
    """Estimate season weather for each state and year with full or partial season observations but no yield.

    Missing months are imputed with the state's mean for that calendar month over ``baseline``. Without such a mean,
    the estimate is null. Months are pivoted into one row per year, so the observations are read and shuffled once.
    """
    temp_cols = [f"temp_{month}" for month in months]
    rain_cols = [f"rain_{month}" for month in months]
    mean_aggs = [
        *monthly_mean_aggs(F.col("t2m"), months),
        *monthly_mean_aggs(monthly_rain_mm(), months),
    ]
    in_season = observations.filter(F.col("month").isin(*months))
    pivoted = in_season.groupBy(STATE_YEAR_KEY).agg(
        *(mean.alias(name) for mean, name in zip(mean_aggs, temp_cols + rain_cols))
    )

    def impute(name: str) -> Column:
        return F.coalesce(
            name,
            F.avg(F.when(baseline.holds(), F.col(name))).over(
                Window.partitionBy("state")
            ),
        )

    estimates = pivoted.select(
        *STATE_YEAR_KEY,
        sum(F.col(name).isNotNull().cast("int") for name in temp_cols).alias(
            "observed_months"
        ),
        (sum(map(impute, temp_cols)) / len(months)).alias(TEMP_COL),
        sum(map(impute, rain_cols)).alias(RAIN_COL),
    )
    return estimates.join(yields, STATE_YEAR_KEY, "left_anti")


def find_drought_regions(
    anomalies: DataFrame, neighbors: DataFrame, rain_z_threshold: float = -1.0
) -> DataFrame:
    """Group each year's dry states into regions, the connected components of their adjacency graph.

    Each region is named after its alphabetically first state. A dry state with no dry neighbor forms its own region.
    """
    sorted_dry_states = anomalies.filter(F.col("rain_z") < rain_z_threshold).orderBy(
        "year", "state"
    )
    dry_states = checkpoint(
        sorted_dry_states.select(
            *STATE_YEAR_KEY, F.monotonically_increasing_id().alias("node")
        )
    )
    candidate_edges = checkpoint(
        dry_states.join(neighbors, "state").select(
            "neighbor", "year", F.col("node").alias("source")
        )
    )
    edges = salted_join(
        candidate_edges,
        dry_states.toDF("neighbor", "year", "target"),
        ["neighbor", "year"],
        "source",
        how="inner",
    )
    components = connected_components(edges)

    members = dry_states.join(components, "node", "left").select(
        *STATE_YEAR_KEY, F.coalesce("component", "node").alias("region")
    )
    regions = checkpoint(
        members.groupBy("region").agg(
            F.min("state").alias("region_name"), F.count("*").alias("count")
        )
    )
    labeled = salted_join(
        members, regions, ["region"], spread_by="state", how="inner", key_counts=regions
    )
    return labeled.select(
        *STATE_YEAR_KEY, "region_name", F.col("count").alias("region_size")
    )
