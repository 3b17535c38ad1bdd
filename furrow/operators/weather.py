"""Clean and audit the monthly weather archive, and impute missing months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, MONTH_KEY, WEATHER_COLUMNS, WEATHER_MEASURES
from furrow.functions.periods import (
    days_in_month,
    explode_months,
    period_key,
    rate_to_total,
)
from furrow.functions.text import finite_or_null, normalize_key, to_int, to_number
from furrow.operators.rows import require_columns, with_columns_once
from furrow.settings import (
    ALL_MONTHS,
    FILL_VALUE,
    TRAIN_YEARS,
    WEATHER_YEARS,
    YearRange,
)


def monthly_rain_mm() -> Column:
    """Convert a weather row's daily rain rate to a monthly total in millimeters."""
    return rate_to_total(F.col("prectotcorr"), F.col("year"), F.col("month"))


def is_calendar_month() -> Column:
    """Return true for months 1 to 12. Archives also store the annual mean as month 13."""
    return F.col("month").between(1, 12)


def is_measured() -> Column:
    """Return true if both measures are present and neither is the fill value."""
    return (F.col("t2m") != FILL_VALUE) & (F.col("prectotcorr") != FILL_VALUE)


def month_mask(month: Column) -> Column:
    """Aggregate calendar months into a bitmask where bit m is set if month m is present."""
    return F.coalesce(F.bit_or(F.call_function("shiftleft", F.lit(1), month)), F.lit(0))


def count_distinct_months(month: Column) -> Column:
    """Count the distinct calendar months of a group, without the extra shuffle of a distinct count."""
    return F.bit_count(month_mask(month))


def monthly_mean_aggs(
    value: Column, months: Sequence[int], month: Column | None = None
) -> list[Column]:
    """Build a mean aggregate for each of ``months``, so that a year's months can be shuffled as a single row."""
    month = F.col("month") if month is None else month
    return [F.avg(F.when(month == target_month, value)) for target_month in months]


def parse_weather(archive: DataFrame) -> DataFrame:
    """Normalize the state and parse the period and measures. Invalid values become null; other columns pass through."""
    archive = require_columns(archive, WEATHER_COLUMNS, "The monthly weather")
    # Parse the period columns first, so rows dropped by a later filter on them skip the remaining parsing.
    # Leave integer period columns unchanged, so their filters can be pushed down to the scan.
    dtypes = dict(archive.dtypes)
    period_cols = {
        name: to_int(F.col(name)) for name in ("month", "year") if dtypes[name] != "int"
    }
    parsers = {
        name: finite_or_null if dtypes[name] == "double" else to_number
        for name in WEATHER_MEASURES
    }
    measure_cols = {name: parse(F.col(name)) for name, parse in parsers.items()}
    return with_columns_once(
        archive, {**period_cols, **measure_cols, "state": normalize_key(F.col("state"))}
    )


def get_complete_rows(archive: DataFrame) -> DataFrame:
    """Parse the archive and drop rows with a null in any weather column. Duplicates and fill values are kept."""
    return parse_weather(archive).dropna(subset=WEATHER_COLUMNS)


def with_monthly_rain(weather: DataFrame) -> DataFrame:
    """Return the parsed weather columns plus each month's day count and total rainfall in millimeters."""
    return weather.select(
        *WEATHER_COLUMNS,
        days_in_month(F.col("year"), F.col("month")).alias("days_in_month"),
        monthly_rain_mm().alias("monthly_rain_mm"),
    )


def filter_measured_rows(weather: DataFrame) -> DataFrame:
    """Filter parsed weather to calendar months where both measurements are valid. Duplicates are kept."""
    return weather.filter(is_calendar_month() & is_measured())


def monthly_series(measurements: DataFrame) -> DataFrame:
    """Average measurements into one row per state and month."""
    monthly_df = measurements.groupBy(MONTH_KEY).agg(
        *(F.avg(name).alias(name) for name in WEATHER_MEASURES),
        F.count("*").alias("source_rows"),
    )
    return monthly_df.select(
        *WEATHER_COLUMNS, monthly_rain_mm().alias("monthly_rain_mm"), "source_rows"
    )


def audit_weather_quality(archive: DataFrame) -> DataFrame:
    """Count each state's archive rows by the first quality check they fail. A null state is reported as an empty string."""
    is_complete = F.lit(True)
    for name in WEATHER_COLUMNS:
        is_complete &= F.col(name).isNotNull()
    failure_conditions = {
        "incomplete_rows": ~is_complete,
        "bad_month_rows": is_complete & ~is_calendar_month(),
        "fill_rows": is_complete & is_calendar_month() & ~is_measured(),
    }
    is_usable = is_complete & is_calendar_month() & is_measured()
    yearly_counts = (
        parse_weather(archive)
        .groupBy(F.coalesce("state", F.lit("")).alias("state"), "year")
        .agg(
            F.count("*").alias("raw_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
            count_distinct_months(F.when(is_usable, F.col("month"))).alias(
                "usable_months"
            ),
        )
    )
    category_cols = [*failure_conditions, "usable_months"]
    state_counts = yearly_counts.groupBy("state").agg(
        *(F.sum(name).alias(name) for name in ["raw_rows", *category_cols])
    )
    return state_counts.withColumn(
        "surplus_rows", F.col("raw_rows") - sum(map(F.col, category_cols))
    )


def find_longest_gaps(
    measurements: DataFrame, years: YearRange = WEATHER_YEARS
) -> DataFrame:
    """Find every maximal run of consecutive months without measurements, per state and within ``years``."""
    masks = measurements.groupBy(STATE_YEAR_KEY).agg(
        month_mask(F.col("month")).alias("mask")
    )
    missing_months = (
        masks.repartition("state")
        .groupBy("state")
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(years.holds(), F.struct("year", "mask")))
            ).alias("masks")
        )
        .withColumn("year", years.each())
        .withColumn("mask", F.coalesce(F.try_element_at("masks", "year"), F.lit(0)))
        .filter(F.bit_count("mask") < 12)
        .select(*STATE_YEAR_KEY, "mask", explode_months().alias("month"))
        .filter(F.bit_get("mask", "month") == 0)
        .select("state", (F.col("year") * 12 + F.col("month") - 1).alias("serial"))
    )

    def to_period_key(month_index: Column) -> Column:
        return period_key(F.floor(month_index / 12), month_index % 12 + 1)

    # Gaps and islands: the month index minus the row number is constant within a run of consecutive months.
    run_id = F.col("serial") - F.row_number().over(
        Window.partitionBy("state").orderBy("serial")
    )
    return (
        missing_months.withColumn("run", run_id)
        .groupBy("state", "run")
        .agg(
            to_period_key(F.min("serial")).alias("first_period"),
            to_period_key(F.max("serial")).alias("last_period"),
            F.count("*").cast("int").alias("gap_months"),
        )
        .drop("run")
    )


def find_years_to_refetch(
    target_states: DataFrame, measurements: DataFrame, years: YearRange = WEATHER_YEARS
) -> DataFrame:
    """For each target state with missing months, return their count and the smallest year range that covers them."""
    month_counts = (
        measurements.filter(years.holds())
        .groupBy(STATE_YEAR_KEY)
        .agg(count_distinct_months(F.col("month")).alias("months"))
    )
    return (
        target_states.select("state", years.each().alias("year"))
        .join(month_counts.hint("merge"), STATE_YEAR_KEY, "left")
        .withColumn("missing", 12 - F.coalesce("months", F.lit(0)))
        .filter(F.col("missing") > 0)
        .groupBy("state")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("missing").alias("missing_months"),
        )
    )


def fill_gaps(
    measurements: DataFrame,
    years: YearRange = WEATHER_YEARS,
    baseline: YearRange = TRAIN_YEARS,
) -> DataFrame:
    """Build the monthly series for ``years``, imputing gaps with the state's baseline mean for that calendar month."""
    yearly_df = measurements.groupBy(STATE_YEAR_KEY).agg(
        *(
            F.array(*monthly_mean_aggs(F.col(name), ALL_MONTHS)).alias(name)
            for name in WEATHER_MEASURES
        )
    )

    def compute_monthly_normals(name: str) -> Column:
        return F.array(
            *(F.avg(F.col(f"usual.{name}")[index]) for index in range(12))
        ).alias(name)

    monthly_values = F.struct(*WEATHER_MEASURES)
    state_df = (
        yearly_df.repartition("state")
        .withColumn("usual", F.when(baseline.holds(), monthly_values))
        .groupBy("state")
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(years.holds(), F.struct("year", monthly_values)))
            ).alias("by_year"),
            F.struct(*map(compute_monthly_normals, WEATHER_MEASURES)).alias("normal"),
        )
    )
    month_spine = (
        state_df.withColumn("year", years.each())
        .withColumn("observed", F.try_element_at("by_year", "year"))
        .withColumn("month", explode_months())
    )

    def get_month_value(origin: str, name: str) -> Column:
        return F.try_element_at(f"{origin}.{name}", "month")

    origins = ["observed", "normal"]
    origin_labels = [
        F.when(get_month_value(origin, "t2m").isNotNull(), origin) for origin in origins
    ]
    return month_spine.select(
        *MONTH_KEY,
        *(
            F.coalesce(*(get_month_value(origin, name) for origin in origins)).alias(
                name
            )
            for name in WEATHER_MEASURES
        ),
        F.coalesce(*origin_labels, F.lit("missing")).alias("origin"),
    )


def reconcile_weather(
    download: DataFrame, series: DataFrame, years: YearRange = WEATHER_YEARS
) -> DataFrame:
    """Compare a download with a monthly series, reporting month overlap and absolute differences per state."""
    temp_diff, rate_diff = (
        F.abs(F.col(f"new_{name}") - F.col(name)) for name in WEATHER_MEASURES
    )
    return (
        _outer_join_download(series.filter(years.holds()), download)
        .groupBy("state")
        .agg(
            F.count(temp_diff).alias("shared_months"),
            F.count_if(F.col("t2m").isNull()).alias("download_only"),
            F.count_if(F.col("new_t2m").isNull()).alias("archive_only"),
            F.avg(temp_diff).alias("mean_temp_gap"),
            F.max(temp_diff).alias("max_temp_gap"),
            F.avg(rate_diff).alias("mean_rate_gap"),
            F.max(rate_diff).alias("max_rate_gap"),
        )
    )


def merge_download(series: DataFrame, download: DataFrame) -> DataFrame:
    """Upsert a download's measured months into a stored series. Gaps and fill values never overwrite existing data.

    ``origin`` is relative to the original archive, so a month inserted by a download stays ``inserted`` when updated.
    """
    origin = (
        F.when(F.col("new_t2m").isNull(), F.col("origin"))
        .when(F.col("origin") != "inserted", "replaced")
        .otherwise("inserted")
    )
    return _outer_join_download(series, download).select(
        *MONTH_KEY,
        *(F.coalesce(f"new_{name}", name).alias(name) for name in WEATHER_MEASURES),
        origin.alias("origin"),
    )


def _outer_join_download(series: DataFrame, download: DataFrame) -> DataFrame:
    """Full outer join a series to a download's measured months, prefixing the downloaded measures with ``new_``."""
    updates = filter_measured_rows(download).select(
        *MONTH_KEY, *(F.col(name).alias(f"new_{name}") for name in WEATHER_MEASURES)
    )
    return series.join(updates, MONTH_KEY, "full")
