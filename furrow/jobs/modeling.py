"""Model training, evaluation and scoring jobs for a saved panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, YIELD_COL
from furrow.functions.text import normalize_key
from furrow.jobs import Report
from furrow.jobs.inputs import (
    read_backtest_requests,
    read_model,
    read_modeling_panel,
    read_requests,
    read_yields,
)
from furrow.models import experiments, inspection, scoring
from furrow.models.base import NoImportancesError
from furrow.models.trained import (
    FOREST_DEPTH,
    FOREST_TREES,
    TrainedModel,
    TrainingSet,
    random_forest,
)
from furrow.operators import climate, evaluation, profiling, weather
from furrow.operators.scenarios import ScenarioDefaults, deduplicate_requests
from furrow.session import checkpoint
from furrow.settings import GROWING_MONTHS, TEST_YEARS, TRAIN_YEARS, YearRange
from furrow.sources.tables import read_path, create_small_dataframe, write_parquet


def evaluate_model(
    spark: SparkSession,
    panel_path: str,
    model_path: str,
    output: str,
    test_years: YearRange = TEST_YEARS,
) -> Report:
    """Score the test years with a saved model, and save the metrics and diagnostic chart data."""
    panel = read_modeling_panel(spark, panel_path)
    model = read_model(spark, model_path)
    scored = write_parquet(
        scoring.score_holdout(model, panel, test_years), f"{output}/scored"
    )
    write_parquet(evaluation.build_scatter_grid(scored), f"{output}/scatter")
    report: Report = {
        "panel": profiling.panel_overview(panel),
        "metrics": write_parquet(
            evaluation.compute_pooled_metrics(scored), f"{output}/metrics"
        ),
        "residuals": write_parquet(
            evaluation.summarize_residuals_by_bin(scored), f"{output}/residuals"
        ).orderBy("bin_no"),
    }
    try:
        importances, message = (
            inspection.top_features(model),
            "The model has no split that lowers its error.",
        )
    except NoImportancesError as exc:
        importances, message = create_small_dataframe(
            spark, [], inspection.RANKING_SCHEMA
        ), str(exc)
    importances = write_parquet(importances, f"{output}/importances")
    report["importances"] = (
        message if importances.isEmpty() else importances.orderBy("rank_no")
    )
    return report


def answer_scenarios(
    spark: SparkSession,
    requests_path: str,
    panel_path: str,
    model_path: str,
    output: str,
    test_years: YearRange = TEST_YEARS,
) -> Report:
    """Apply defaults to what-if requests, score them with a saved model, and save the results as Parquet."""
    requests = deduplicate_requests(read_requests(spark, requests_path))
    defaults = ScenarioDefaults.from_panel(read_modeling_panel(spark, panel_path))
    results = scoring.score_requests(
        read_model(spark, model_path), requests, defaults, test_years
    )
    counts = write_parquet(results, output).agg(
        F.count("*").alias("requests"),
        F.count("prediction").alias("answered"),
        F.count_if(~F.col("in_range")).alias("out_of_range"),
    )
    return {"answers": counts}


def backtest(
    spark: SparkSession,
    requests_path: str,
    panel_path: str,
    model_path: str,
    output: str,
    test_years: YearRange = TEST_YEARS,
) -> Report:
    """Backtest a saved model on each request's state and test year, and save the results as Parquet."""
    model = read_model(spark, model_path)
    panel = read_modeling_panel(spark, panel_path)
    results = scoring.backtest_requests(
        model, read_backtest_requests(spark, requests_path), panel, test_years
    )
    by_status = write_parquet(results, output).groupBy("status")
    return {
        "requests": by_status.agg(
            F.count("*").alias("count"), F.avg("abs_error").alias("mae")
        ).orderBy("status")
    }


def backtest_state(
    spark: SparkSession,
    panel_path: str,
    model_path: str,
    state: str,
    year: int | None = None,
    test_years: YearRange = TEST_YEARS,
) -> Report:
    """Show one state's weather, yield, prediction and error for a test year, defaulting to its latest."""
    model = read_model(spark, model_path)
    panel = profiling.only_state(read_modeling_panel(spark, panel_path), state)
    request = create_small_dataframe(
        spark, [(0, state, year)], "scenario_id long, state string, year int"
    )
    request = request.withColumn("state", normalize_key(F.col("state")))
    return {
        "backtest": scoring.backtest_requests(model, request, panel, test_years).drop(
            "scenario_id"
        )
    }


def forecast(
    spark: SparkSession,
    yields_path: str,
    weather_path: str,
    model_path: str,
    output: str,
    months: Sequence[int] = GROWING_MONTHS,
    train_years: YearRange = TRAIN_YEARS,
) -> Report:
    """Use a saved model to forecast seasons with weather data but no reported yield, and save them as Parquet."""
    weather_df = weather.filter_measured_rows(
        weather.get_complete_rows(read_path(spark, weather_path))
    )
    features_df = climate.estimate_unreported_seasons(
        weather_df, read_yields(spark, yields_path), months, train_years
    )
    forecasts = write_parquet(read_model(spark, model_path).score(features_df), output)
    return {
        "forecasts": profiling.table_shape(
            forecasts, F.count("prediction").alias("predicted")
        )
    }


def train_model(
    spark: SparkSession,
    panel_path: str,
    model_path: str,
    train_years: YearRange = TRAIN_YEARS,
    test_years: YearRange = TEST_YEARS,
    trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
) -> Report:
    """Train a random forest, save it with its feature encoding, and report its metrics on the test years."""
    panel = read_modeling_panel(spark, panel_path)
    if panel.filter(train_years.holds()).isEmpty():
        raise ValueError(f"The panel has no rows in the training years {train_years}.")
    predictions = train_and_verify(
        panel, model_path, train_years, test_years, trees, max_depth
    )
    return {"metrics": evaluation.compute_pooled_metrics(predictions)}


def train_and_verify(
    panel: DataFrame,
    model_path: str,
    train_years: YearRange = TRAIN_YEARS,
    test_years: YearRange = TEST_YEARS,
    trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Fit a random forest and return its test predictions, verifying they match after a save/load round trip.

    If the training set is empty, save nothing and return an empty DataFrame.
    """
    spark = panel.sparkSession
    train_df, test_df = experiments.materialize_train_test_split(
        panel, train_years, test_years
    )
    training_set = TrainingSet.of(train_df)
    if not training_set.target.rows:
        return create_small_dataframe(
            spark, [], "state string, year int, actual double, prediction double"
        )
    model = training_set.fit(random_forest(trees, max_depth))
    model.save(model_path)

    pre_save_df = model.score_panel(test_df).withColumnRenamed(
        "prediction", "before_saving"
    )
    comparison_df = checkpoint(
        TrainedModel.load(spark, model_path).score_panel(pre_save_df)
    )
    mismatch_count = comparison_df.filter(
        ~F.col("prediction").eqNullSafe(F.col("before_saving"))
    ).count()
    if mismatch_count:
        raise RuntimeError(
            f"The model reloaded from {model_path} predicts {mismatch_count} test rows differently."
        )
    return comparison_df.select(
        *STATE_YEAR_KEY, F.col(YIELD_COL).alias("actual"), "prediction"
    )


def tune_model(
    spark: SparkSession,
    panel_path: str,
    model_path: str,
    depths: Sequence[int] = experiments.DEPTHS,
    train_years: YearRange = TRAIN_YEARS,
    test_years: YearRange = TEST_YEARS,
) -> Report:
    """Tune tree depth using the last training years for validation, then refit and save the forest at that depth."""
    panel = read_modeling_panel(spark, panel_path)
    return {
        "depths": experiments.tune_depth(
            panel, model_path, depths, train_years, test_years
        )
    }
