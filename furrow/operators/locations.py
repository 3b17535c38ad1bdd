"""Match the states in the yield data against the location table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.rows import require_columns
from furrow.operators.spelling import MAX_EDITS, generate_candidate_pairs
from furrow.session import checkpoint

LOCATION_COLUMNS = ["state", "lat", "lon"]


def parse_locations(locations: DataFrame) -> DataFrame:
    """Check the required location columns and cast the coordinates to double. State names are not normalized."""
    locations = require_columns(locations, LOCATION_COLUMNS, "The location table")
    return locations.select(
        "state", *(F.col(name).cast("double").alias(name) for name in ("lat", "lon"))
    )


def wanted_locations(locations: DataFrame, yields: DataFrame | None) -> DataFrame:
    """Return the locations to download weather for: those with yields, or all of them if ``yields`` is None."""
    locations = parse_locations(locations)
    return (
        locations
        if yields is None
        else locations.join(yields.select("state").distinct(), "state", "left_semi")
    )


def find_states_without_coordinates(
    locations: DataFrame, yields: DataFrame
) -> DataFrame:
    """Return the distinct states in ``yields`` that are missing from the location table."""
    return (
        yields.select("state")
        .distinct()
        .join(parse_locations(locations), "state", "left_anti")
    )


def compute_location_coverage(locations: DataFrame, yields: DataFrame) -> DataFrame:
    """Report whether each state in either table has yields, coordinates or both."""
    yield_counts = yields.groupBy("state").agg(F.count("*").alias("years"))
    known_locations = parse_locations(locations).withColumn("listed", F.lit(True))
    status = F.when(F.col("listed").isNull(), "no_coordinates").when(
        F.col("years").isNull(), "no_yield"
    )
    return yield_counts.join(known_locations, "state", "full").select(
        "state",
        status.otherwise("covered").alias("status"),
        "lat",
        "lon",
        F.coalesce("years", F.lit(0)).alias("yield_years"),
    )


def suggest_locations(locations: DataFrame, yields: DataFrame) -> DataFrame:
    """Suggest the closest location name within two edits for each unmatched state, with the number of tied candidates.

    Only names that share a blocking signature are compared. Every pair within two edits does, so no match is missed.
    """
    unmatched_states = checkpoint(find_states_without_coordinates(locations, yields))
    matches = (
        generate_candidate_pairs(unmatched_states, parse_locations(locations))
        .select(
            "state",
            "suggestion",
            F.levenshtein("state", "suggestion", MAX_EDITS).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )
    matches_by_distance = matches.groupBy("state", "distance").agg(
        F.min("suggestion").alias("suggestion"), F.count("*").alias("candidates")
    )
    best_matches = matches_by_distance.groupBy("state").agg(
        F.min(F.struct("distance", "suggestion", "candidates")).alias("best")
    )
    return unmatched_states.join(best_matches, "state", "left").select(
        "state",
        "best.suggestion",
        "best.distance",
        F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
    )
