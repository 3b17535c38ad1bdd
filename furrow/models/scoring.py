"""Model scoring: holdout evaluation, backtests, what-if scenarios and baseline comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, NUMERIC_INPUTS, RAIN_COL, TEMP_COL, YIELD_COL
from furrow.models.base import YieldModel
from furrow.operators.evaluation import error_metric_aggs
from furrow.operators.panel import split_label
from furrow.operators.scenarios import ScenarioDefaults, expand_weather_scenarios
from furrow.operators.skew import salted_join
from furrow.session import checkpoint
from furrow.settings import TEST_YEARS, TRAIN_YEARS, YearRange


def score_holdout(
    model: YieldModel, panel: DataFrame, test_years: YearRange = TEST_YEARS
) -> DataFrame:
    """Return the actual and predicted yield for each test row. ``residual`` is actual minus predicted."""
    return model.score(panel.filter(test_years.holds())).select(
        *STATE_YEAR_KEY,
        F.col(YIELD_COL).alias("actual"),
        "prediction",
        (F.col(YIELD_COL) - F.col("prediction")).alias("residual"),
    )


def backtest_points(
    model: YieldModel, panel: DataFrame, test_years: YearRange = TEST_YEARS
) -> DataFrame:
    """Predict each state's latest test year, falling back to the first test year and the state's mean weather."""
    test_year = F.when(test_years.holds(), F.col("year"))
    points = panel.groupBy("state").agg(
        F.coalesce(F.max(test_year), F.lit(test_years.first)).alias("year"),
        *(
            F.coalesce(F.max_by(name, test_year), F.avg(name)).alias(name)
            for name in (TEMP_COL, RAIN_COL)
        ),
        F.max(test_year).isNotNull().alias("autofilled"),
        F.max_by(YIELD_COL, test_year).alias("actual"),
    )
    return model.score(points).withColumn(
        "abs_error", F.abs(F.col("prediction") - F.col("actual"))
    )


def backtest_requests(
    model: YieldModel,
    requests: DataFrame,
    panel: DataFrame,
    test_years: YearRange = TEST_YEARS,
) -> DataFrame:
    """Return observed weather, actual yield, prediction and error for each normalized request's state and test year.

    A null year defaults to the state's latest test year. ``status`` is ``observed``, ``unknown_state``,
    ``year_unavailable`` or ``no_test_years``. In the last case, the first test year is predicted from the state's mean
    weather. Each state and year is scored once, regardless of how many requests refer to it.
    """
    state_window = Window.partitionBy("state")
    has_test_rows = F.bool_or(test_years.holds()).over(state_window)
    points = panel.select(
        "state",
        F.when(has_test_rows, F.col("year")).otherwise(test_years.first).alias("year"),
        *(
            F.when(has_test_rows, F.col(name))
            .otherwise(F.avg(name).over(state_window))
            .alias(name)
            for name in (TEMP_COL, RAIN_COL)
        ),
        F.when(has_test_rows, F.col(YIELD_COL)).alias("actual"),
        F.when(has_test_rows, test_years.holds())
        .otherwise(F.col("year") == F.min("year").over(state_window))
        .alias("is_point"),
    )
    state_predictions = (
        model.score(points.filter("is_point"))
        .groupBy("state")
        .agg(
            F.collect_list(
                F.struct("year", TEMP_COL, RAIN_COL, "actual", "prediction")
            ).alias("points"),
            F.max("year").alias("latest"),
            F.count("actual").alias("test_years"),
        )
    )
    resolved_year = F.when(F.col("test_years") == 0, F.col("latest")).otherwise(
        F.coalesce("year", "latest")
    )
    status = (
        F.when(F.col("points").isNull(), "unknown_state")
        .when(F.col("test_years") == 0, "no_test_years")
        .when(F.col("point").isNull(), "year_unavailable")
        .otherwise("observed")
    )
    return (
        salted_join(
            checkpoint(requests.select("scenario_id", *STATE_YEAR_KEY)),
            state_predictions,
            ["state"],
            spread_by="scenario_id",
        )
        .withColumn("year", resolved_year)
        .withColumn(
            "point",
            F.get(F.filter("points", lambda point: point["year"] == F.col("year")), 0),
        )
        .withColumn("point", F.col("point").dropFields("year"))
        .select("scenario_id", *STATE_YEAR_KEY, status.alias("status"), "point.*")
        .withColumn("abs_error", F.abs(F.col("prediction") - F.col("actual")))
    )


def score_requests(
    model: YieldModel,
    requests: DataFrame,
    defaults: ScenarioDefaults,
    test_years: YearRange = TEST_YEARS,
) -> DataFrame:
    """Fill in defaults and score normalized what-if requests. Out-of-range requests are scored unchanged."""
    scored = model.score(defaults.fill(requests))
    return scored.select(
        *requests.columns,
        "in_range",
        split_label(test_years).alias("split_label"),
        "prediction",
    )


def what_if_grid(
    model: YieldModel,
    panel: DataFrame,
    temp_shifts: Sequence[int] = (-2, -1, 0, 1, 2),
    rain_percents: Sequence[int] = (60, 80, 100, 120, 140),
) -> DataFrame:
    """Score a grid of temperature and rainfall scenarios per state, alongside the prediction for its typical season."""
    baseline = model.score(ScenarioDefaults.from_panel(panel).usual_seasons())
    scenarios = expand_weather_scenarios(
        baseline.withColumnRenamed("prediction", "base_prediction"),
        temp_shifts,
        rain_percents,
    )
    return model.score(scenarios).select(
        "state",
        "temp_shift",
        "rain_percent",
        *NUMERIC_INPUTS,
        "prediction",
        "base_prediction",
    )


def compare_with_baselines(
    model: YieldModel,
    panel: DataFrame,
    train_years: YearRange = TRAIN_YEARS,
    test_years: YearRange = TEST_YEARS,
    model_name: str = "saved_forest",
) -> DataFrame:
    """Compute test metrics for a model and three yield-only baselines: overall mean, state mean and last yield."""
    state_window = Window.partitionBy("state")
    training_yield = F.when(train_years.holds(), F.col(YIELD_COL))
    baselines = {
        "state_mean": F.avg(training_yield).over(state_window),
        "last_known": F.lag(YIELD_COL).over(state_window.orderBy("year")),
    }
    with_baselines = checkpoint(panel.withColumns(baselines))
    overall_mean = F.lit(with_baselines.agg(F.avg(training_yield)).first()[0]).cast(
        "double"
    )
    predictions = model.score(
        with_baselines.filter(test_years.holds() & overall_mean.isNotNull())
    ).select(
        F.col(YIELD_COL).alias("actual"),
        F.col("prediction").alias(model_name),
        overall_mean.alias("overall_mean"),
        *(F.coalesce(name, overall_mean).alias(name) for name in baselines),
    )
    return (
        predictions.unpivot("actual", None, "predictor", "prediction")
        .groupBy("predictor")
        .agg(F.count("*").alias("test_rows"), *error_metric_aggs())
    )
