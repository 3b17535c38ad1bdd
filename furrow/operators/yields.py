"""Clean the yield export and report rejected rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, YIELD_COL, YIELD_COLUMNS
from furrow.functions.text import normalize_key, strip_thousands, to_int, to_number
from furrow.operators.ordering import compute_exact_quantiles
from furrow.operators.rows import keep_first, require_columns, with_columns_once
from furrow.operators.skew import salted_join
from furrow.session import checkpoint

EXPORT_COLUMNS = ["year", "state", "value"]

_ROUNDING_TOLERANCE = 1e-6


def parse_export(export: DataFrame, strict: bool = False) -> DataFrame:
    """Normalize ``state``, parse ``year`` as an integer and parse ``value`` as the yield. Invalid values become null.

    With ``strict``, a fractional year fails the job instead of being truncated.
    """
    export = require_columns(export, EXPORT_COLUMNS, "The yield export")
    parsed_cols = {
        "year": to_int(F.col("year"), strict),
        YIELD_COL: to_number(strip_thousands(F.col("value"))),
        "state": normalize_key(F.col("state")),
    }
    if ("year", "int") in export.dtypes:
        del parsed_cols["year"]
    return with_columns_once(export, parsed_cols)


def get_valid_yields(export: DataFrame, strict: bool = False) -> DataFrame:
    """Return the parsed export rows with a non-null state, year and yield."""
    return parse_export(export, strict).dropna(subset=YIELD_COLUMNS)


def get_first_valid_yields(export: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid row with the lowest ``line_no`` for each state and year. Supports streaming input."""
    export = require_columns(export, [*EXPORT_COLUMNS, "line_no"], "The yield export")
    return keep_first(
        get_valid_yields(export, strict).select(*YIELD_COLUMNS, "line_no"),
        STATE_YEAR_KEY,
        ["line_no"],
    )


def clean_yields(export: DataFrame, strict: bool = False) -> DataFrame:
    """Parse and deduplicate the export, keeping the first valid yield per state and year."""
    return get_first_valid_yields(export, strict).drop("line_no")


def get_rejected_rows(export: DataFrame) -> DataFrame:
    """Return the raw rows dropped by cleaning, with the rejection reason and, for duplicates, the retained line number."""
    export = require_columns(export, [*EXPORT_COLUMNS, "line_no"], "The yield export")
    first_valid_lines = checkpoint(
        get_valid_yields(export)
        .groupBy(STATE_YEAR_KEY)
        .agg(F.min("line_no").alias("kept_line_no"), F.count("*").alias("count"))
    )
    rejection_reason = (
        F.when(F.col("state").isNull(), "missing_state")
        .when(F.col("year").isNull(), "bad_year")
        .when(F.col(YIELD_COL).isNull(), "bad_value")
    )
    parsed_df = parse_export(
        export.withColumn("stored", F.struct(*EXPORT_COLUMNS))
    ).select(
        "line_no",
        "stored",
        "year",
        F.when(rejection_reason.isNull(), F.col("state")).alias("state"),
        rejection_reason.alias("defect"),
    )
    joined_df = salted_join(
        parsed_df,
        first_valid_lines.drop("count"),
        STATE_YEAR_KEY,
        spread_by="line_no",
        key_counts=first_valid_lines,
    )
    return joined_df.filter(~F.col("line_no").eqNullSafe(F.col("kept_line_no"))).select(
        "line_no",
        "stored.*",
        F.coalesce("defect", F.lit("duplicate")).alias("reason"),
        "kept_line_no",
    )


def find_conflicting_yields(export: DataFrame) -> DataFrame:
    """Find state-year keys with conflicting valid yields, and report the retained, minimum and maximum values."""
    value_counts = (
        get_valid_yields(export)
        .groupBy(*STATE_YEAR_KEY, YIELD_COL)
        .agg(F.count("*").alias("rows"), F.min("line_no").alias("line_no"))
    )
    key_stats = value_counts.groupBy(STATE_YEAR_KEY).agg(
        F.sum("rows").alias("valid_rows"),
        F.count("*").alias("distinct_yields"),
        F.min("line_no").alias("kept_line_no"),
        F.min_by(YIELD_COL, "line_no").alias("kept_yield"),
        F.min(YIELD_COL).alias("min_yield"),
        F.max(YIELD_COL).alias("max_yield"),
    )
    return key_stats.filter(F.col("distinct_yields") > 1)


def flag_suspect_units(yields: DataFrame, median_fraction: float = 0.25) -> DataFrame:
    """Flag states whose maximum yield is below ``median_fraction`` of the median across all states and years."""
    yields = checkpoint(yields.select("state", YIELD_COL))
    overall_median = compute_exact_quantiles(yields, [], YIELD_COL, {"median": 0.5})
    state_stats = yields.groupBy("state").agg(
        F.count("*").alias("year_count"),
        F.median(YIELD_COL).alias("median_yield"),
        F.max(YIELD_COL).alias("max_yield"),
    )
    return state_stats.withColumn("overall_median", overall_median.scalar()).withColumn(
        "suspect", F.col("max_yield") < median_fraction * F.col("overall_median")
    )


def find_yield_outliers(
    yields: DataFrame, mad_threshold: float = 5.0, min_years: int = 5
) -> DataFrame:
    """Find yields more than ``mad_threshold`` median absolute deviations (MAD) from their state's median."""
    state_window = Window.partitionBy("state")
    deviation = F.col(YIELD_COL) - F.col("median_yield")
    return (
        yields.withColumns(
            {
                "years": F.count("*").over(state_window),
                "median_yield": F.median(YIELD_COL).over(state_window),
            }
        )
        .filter(F.col("years") >= min_years)
        .withColumn("mad", F.median(F.abs(deviation)).over(state_window))
        .filter(F.abs(deviation) - mad_threshold * F.col("mad") > _ROUNDING_TOLERANCE)
        .select(
            *STATE_YEAR_KEY,
            YIELD_COL,
            "median_yield",
            "mad",
            F.when(deviation < 0, "low").otherwise("high").alias("direction")
        )
    )
