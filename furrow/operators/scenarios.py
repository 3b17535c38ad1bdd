"""Prepare what-if requests in bulk. Requests can be skewed by state, so no join shuffles on state alone."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.columns import (
    STATE_YEAR_KEY,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    RAIN_COL,
    TEMP_COL,
    YIELD_COL,
)
from furrow.functions.text import is_finite, nan_to_null, normalize_key
from furrow.operators.rows import require_columns, with_columns_once
from furrow.operators.seasons import aggregate_raw_and_complete_seasons
from furrow.operators.skew import salted_join
from furrow.session import checkpoint
from furrow.settings import PREFERRED_SCENARIO_YEAR

REQUEST_COLUMNS = ["scenario_id", *MODEL_INPUTS]

# Broadcast defaults up to this size to avoid shuffling the requests.
MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_ENTRY = 64
_ROUNDING_TOLERANCE = 1e-6
_MEAN_WEATHER = {TEMP_COL: "mean_temp", RAIN_COL: "mean_rain"}


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Normalize the state key and convert missing inputs to null."""
    weather_cols = {name: nan_to_null(F.col(name)) for name in (TEMP_COL, RAIN_COL)}
    return requests.withColumns(
        {"state": normalize_key(F.col("state")), **weather_cols}
    )


def deduplicate_requests(scenarios: DataFrame) -> DataFrame:
    """Deduplicate and normalize requests. Resent requests are assumed to be exact duplicates."""
    scenarios = require_columns(scenarios, REQUEST_COLUMNS, "The request table")
    return normalize_requests(scenarios.select(REQUEST_COLUMNS).distinct())


@dataclass(frozen=True)
class ScenarioDefaults:
    """Panel statistics for what-if inputs: mean weather per state and the range of each numeric input."""

    states: DataFrame
    ranges: dict[str, tuple[float, float]]
    size_in_bytes: int

    @classmethod
    def from_panel(cls, panel: DataFrame, **array_aggs: Column) -> "ScenarioDefaults":
        """Compute defaults from a panel in one pass. An empty panel produces no ranges.

        ``array_aggs`` are per-state aggregates that return arrays of small numeric entries. ``fill`` joins them to requests.
        """
        state_stats = checkpoint(
            panel.groupBy("state").agg(
                *(
                    F.avg(name).alias(mean_name)
                    for name, mean_name in _MEAN_WEATHER.items()
                ),
                *(F.min(name).alias(f"min_{name}") for name in NUMERIC_INPUTS),
                *(F.max(name).alias(f"max_{name}") for name in NUMERIC_INPUTS),
                *(aggregate.alias(name) for name, aggregate in array_aggs.items()),
            )
        )
        estimated_bytes, *bounds = state_stats.agg(
            F.sum(
                F.octet_length("state")
                + _BYTES_PER_ENTRY * (1 + sum(map(F.size, array_aggs)))
            ),
            *(
                F.array(F.min(f"min_{name}"), F.max(f"max_{name}"))
                for name in NUMERIC_INPUTS
            ),
        ).first()
        ranges = {
            name: (low, high)
            for name, (low, high) in zip(NUMERIC_INPUTS, bounds)
            if low is not None
        }
        return cls(
            state_stats.select("state", *_MEAN_WEATHER.values(), *array_aggs),
            ranges,
            estimated_bytes or 0,
        )

    def year(self) -> Column:
        """Return the default year for requests that do not specify one."""
        year = (
            min(PREFERRED_SCENARIO_YEAR, self.ranges["year"][1])
            if self.ranges
            else None
        )
        return F.lit(year).cast("int")

    def fill(self, requests: DataFrame) -> DataFrame:
        """Fill the missing inputs of normalized requests; add ``defaults_used``, ``known_state`` and ``in_range``."""
        in_range = F.lit(True)
        for name, (low, high) in self.ranges.items():
            in_range &= F.col(name).isNull() | F.col(name).between(
                low - _ROUNDING_TOLERANCE, high + _ROUNDING_TOLERANCE
            )
        fallbacks = {"year": self.year(), **_MEAN_WEATHER}
        filled_cols = {
            name: F.coalesce(name, fallback).alias(name)
            for name, fallback in fallbacks.items()
        }
        if self.size_in_bytes <= MAX_BROADCAST_BYTES:
            joined_df = requests.join(F.broadcast(self.states), "state", "left")
        else:
            joined_df = salted_join(
                requests, self.states, ["state"], spread_by="scenario_id"
            )
        return joined_df.select(
            *(filled_cols.get(name, name) for name in requests.columns),
            sum(F.col(name).isNull().cast("int") for name in NUMERIC_INPUTS).alias(
                "defaults_used"
            ),
            F.col("mean_temp").isNotNull().alias("known_state"),
            in_range.alias("in_range"),
            *self.states.drop("state", *_MEAN_WEATHER.values()).columns,
        )

    def usual_seasons(self) -> DataFrame:
        """Return one request per state with every input set to its default."""
        mean_cols = (
            F.col(mean_name).alias(name) for name, mean_name in _MEAN_WEATHER.items()
        )
        return self.states.select("state", self.year().alias("year"), *mean_cols)


def expand_weather_scenarios(
    requests: DataFrame, temp_shifts: Sequence[int], rain_percents: Sequence[int]
) -> DataFrame:
    """Apply every combination of ``temp_shift`` (in degrees) and ``rain_percent`` to each request."""
    return (
        requests.withColumn("temp_shift", F.explode(F.lit(list(temp_shifts))))
        .withColumn("rain_percent", F.explode(F.lit(list(rain_percents))))
        .withColumns(
            {
                TEMP_COL: F.col(TEMP_COL) + F.col("temp_shift"),
                RAIN_COL: F.col(RAIN_COL) * (F.col("rain_percent") / 100),
            }
        )
    )


def attach_observations(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Left join requests to the panel's observed weather and yield on state and year."""
    joined_df = salted_join(
        checkpoint(requests.select("scenario_id", *STATE_YEAR_KEY)),
        panel,
        STATE_YEAR_KEY,
        spread_by="scenario_id",
    )
    return joined_df.select(
        "scenario_id",
        *STATE_YEAR_KEY,
        F.col(YIELD_COL).isNotNull().alias("autofilled"),
        TEMP_COL,
        RAIN_COL,
        F.col(YIELD_COL).alias("actual"),
    )


def find_closest_seasons(
    requests: DataFrame,
    yields: DataFrame,
    weather: DataFrame,
    mm_per_degree: float = 100.0,
) -> DataFrame:
    """Fill each request's defaults and find its state's complete season with the most similar weather.

    Ties go to the latest season. Each state's seasons are collected into an array and joined along with its defaults,
    so only one join is needed and each request remains a single row.
    """
    panel = yields.join(aggregate_raw_and_complete_seasons(weather), STATE_YEAR_KEY)
    complete_season = F.when(
        F.col("complete")[TEMP_COL].isNotNull(),
        F.struct("year", YIELD_COL, "complete.*"),
    )
    defaults = ScenarioDefaults.from_panel(
        panel, newest_first=F.sort_array(F.collect_list(complete_season), asc=False)
    )

    def compute_distance(season: Column) -> Column:
        return F.sqrt(
            (season[TEMP_COL] - F.col(TEMP_COL)) ** 2
            + ((season[RAIN_COL] - F.col(RAIN_COL)) / mm_per_degree) ** 2
        )

    search_cols = {
        "distances": F.transform("newest_first", compute_distance),
        "close_enough": F.array_min("distances") + _ROUNDING_TOLERANCE,
        "index": F.array_position(
            F.transform(
                "distances", lambda distance: distance <= F.col("close_enough")
            ),
            True,
        )
        - 1,
    }
    is_matchable = (
        is_finite(F.col(TEMP_COL))
        & is_finite(F.col(RAIN_COL))
        & (F.size("newest_first") > 0)
    )
    closest_index = F.col("index")
    return with_columns_once(
        defaults.fill(requests).filter(is_matchable), search_cols
    ).select(
        "scenario_id",
        "state",
        F.col("newest_first")[closest_index]["year"].alias("analog_year"),
        F.col("newest_first")[closest_index][YIELD_COL].alias("analog_yield"),
        F.col("distances")[closest_index].alias("distance"),
    )
