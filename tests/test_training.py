"""Tests for trained models: accuracy on held-out years and absence of data leakage from those years."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, PANEL_COLUMNS, RAIN_COL, TEMP_COL, YIELD_COL
from furrow.jobs.modeling import train_and_verify
from furrow.models import experiments
from furrow.models.base import NoImportancesError
from furrow.models.trained import (
    TrainedModel,
    TrainingSet,
    _with_features,
    linear_model,
    random_forest,
)
from furrow.plans import training
from furrow.settings import YearRange
from furrow.sources.tables import create_small_dataframe
from tests.support import (
    MONTHLY_WEATHER_SCHEMA,
    PANEL_SCHEMA,
    assert_same_rows,
    collect_tuples,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def small_panel(spark):
    """Build a panel of 12 states with distinct base yields and a rainfall effect, plus one test-only state."""
    rng = np.random.default_rng(14)
    keys = [(year, n) for n in range(12) for year in range(1999, 2027)] + [(2021, 99)]
    rainfall = rng.normal(500, 90, len(keys)).tolist()
    rows = [
        (
            year,
            f"S{n}",
            60 + 10 * (n % 12) + rain / 9 + rng.normal(0, 4),
            rng.normal(20, 2),
            rain,
        )
        for (year, n), rain in zip(keys, rainfall)
    ]
    return create_small_dataframe(spark, rows, PANEL_SCHEMA)


def split(query_name, data_dir):
    panel = pd.DataFrame(
        run_reference_sql(query_name, data_dir).fetchall(), columns=PANEL_COLUMNS
    )
    return panel[panel.year.between(2000, 2019)], panel[panel.year.between(2020, 2025)]


def assert_beats_mean_baseline(predictions, train, test):
    assert_same_rows(
        predictions[[*STATE_YEAR_KEY, "actual"]].itertuples(index=False),
        test[[*STATE_YEAR_KEY, YIELD_COL]].itertuples(index=False),
    )
    assert predictions.prediction.between(
        train[YIELD_COL].min(), train[YIELD_COL].max()
    ).all()
    baseline_mae = (predictions.actual - train[YIELD_COL].mean()).abs().mean()
    assert (
        predictions.actual - predictions.prediction
    ).abs().mean() <= 0.9 * baseline_mae


def perturb_panel(panel, condition):
    """Negate the yield in rows matching the condition, then change the partitioning and row order."""
    perturbed_df = panel.withColumn(
        YIELD_COL,
        F.when(F.expr(condition), -F.col(YIELD_COL)).otherwise(F.col(YIELD_COL)),
    )
    return perturbed_df.repartition(3).sortWithinPartitions(RAIN_COL)


def test_fit_depends_only_on_training_years(small_panel, tmp_path):
    original_predictions = train_and_verify(small_panel, str(tmp_path), max_depth=4)
    perturbed_predictions = train_and_verify(
        perturb_panel(small_panel, "year < 2000 OR year > 2019"),
        str(tmp_path),
        max_depth=4,
    )
    assert original_predictions.filter("state = 'S99'").first().prediction is not None
    assert_same_rows(
        original_predictions.drop("actual"), perturbed_predictions.drop("actual")
    )


def test_unclipped_forest_predictions_stay_within_training_range(small_panel):
    training_set = TrainingSet.of(small_panel)
    model = training_set.fit(random_forest(trees=3, max_depth=4))
    extreme_rain_df = _with_features(
        training_set.encoded.withColumn(RAIN_COL, (F.col(RAIN_COL) - 500) * 1000),
        model.inputs,
    )
    min_prediction, max_prediction = (
        model.regressor.transform(extreme_rain_df)
        .agg(F.min("prediction"), F.max("prediction"))
        .first()
    )
    assert (
        model.target.lowest <= min_prediction < max_prediction <= model.target.highest
    )


def test_training_partition_count_is_independent_of_default_parallelism(
    spark, monkeypatch
):
    measure_exprs = (f"1d {name}" for name in (YIELD_COL, TEMP_COL, RAIN_COL))
    panel = spark.range(35_000).selectExpr(
        "string(id) state", "2010 year", *measure_exprs
    )
    for parallelism in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        assert TrainingSet.of(panel).encoded.rdd.getNumPartitions() == 3


def test_training_handles_single_row_with_constant_target(spark, tmp_path):
    panel = create_small_dataframe(
        spark,
        [(2010, "A", 0.1, 20.0, 500.0), (2020, "B", 7.0, 25.0, 100.0)],
        PANEL_SCHEMA,
    )
    assert collect_tuples(train_and_verify(panel, str(tmp_path))) == [
        ("B", 2020, 7.0, 0.1)
    ]
    assert collect_tuples(experiments.prediction_intervals(panel)) == [
        ("B", 2020, 7.0, 0.1, 0.1, 0.1)
    ]
    assert [row.mae for row in experiments.compare_regressors(panel).collect()] == [
        6.9
    ] * 3
    assert collect_tuples(experiments.tune_depth(panel, str(tmp_path))) == []


def test_score_returns_null_for_missing_features(spark, small_panel):
    model = TrainingSet.of(small_panel).fit(linear_model())
    requests = [
        ("S1", 2020, 20.0, 500.0),
        ("NEW", 2020, 20.0, 1e9),
        (None, 2020, 20.0, 500.0),
        ("S1", 2021, None, 1.0),
    ]
    scored_df = model.score(
        create_small_dataframe(
            spark,
            requests,
            f"state string, year int, {TEMP_COL} double, {RAIN_COL} double",
        )
    )
    assert_same_rows(
        scored_df.dropna(subset="prediction").drop("prediction"), requests[:2]
    )
    with pytest.raises(NoImportancesError):
        model.importances()


def test_feature_importances_are_ranked_and_sum_to_one(spark, sample_dir):
    ranking = (
        training.retrained_importance(spark, sample_dir)
        .toPandas()
        .sort_values("rank_no")
    )
    assert list(ranking.rank_no) == [1, 2, 3, 4] and set(ranking.feature) == {
        "state",
        "year",
        TEMP_COL,
        RAIN_COL,
    }
    assert ranking.importance.is_monotonic_decreasing and ranking.importance.min() > 0
    assert ranking.importance.sum() == pytest.approx(1)


def test_tuning_ignores_test_years_and_saves_refitted_model(
    spark, small_panel, tmp_path
):
    perturbed_trials = experiments.tune_depth(
        perturb_panel(small_panel, "year > 2019"),
        str(tmp_path / "other"),
        depths=[1, 4],
    )
    trials = experiments.tune_depth(small_panel, str(tmp_path / "model"), depths=[1, 4])
    assert_same_rows(trials.drop("test_mae"), perturbed_trials.drop("test_mae"))
    saved_model = TrainedModel.load(spark, str(tmp_path / "model"))
    test_mae = experiments.evaluate_on_panel(
        saved_model, small_panel.filter("year BETWEEN 2020 AND 2025")
    ).mae
    assert (saved_model.target.rows, test_mae) == pytest.approx(
        (240, trials.filter("chosen").first().test_mae)
    )


def test_backtest_does_not_leak_target_year(small_panel):
    original_predictions, perturbed_predictions = (
        experiments.rolling_backtest(
            panel, first_year=2020, test=YearRange(2020, 2021)
        ).drop("actual")
        for panel in (small_panel, perturb_panel(small_panel, "year >= 2021"))
    )
    assert_same_rows(original_predictions, perturbed_predictions)
    assert {
        row[2:] for row in collect_tuples(original_predictions.filter("year = 2020"))
    } == {(0, None, None)}


def test_every_regressor_beats_mean_baseline(spark, sample_dir):
    train, test = split("screened_panel", sample_dir)
    baseline_mae = (test[YIELD_COL] - train[YIELD_COL].mean()).abs().mean()
    metrics = training.compare_regressors(spark, sample_dir).collect()
    assert [row.model_name for row in metrics] == [
        "random_forest",
        "boosted_trees",
        "linear",
    ]
    for row in metrics:
        assert (row.train_rows, row.test_rows, row.baseline_mae) == pytest.approx(
            (len(train), len(test), baseline_mae)
        )
        assert row.mae <= 0.9 * baseline_mae and row.r2 == pytest.approx(
            1 - row.rmse**2 / test[YIELD_COL].var(ddof=0)
        )


def test_every_forecast_month_beats_mean_baseline(spark, sample_dir):
    forecasts = training.in_season_forecast(spark, sample_dir).toPandas()
    assert set(forecasts.through_month) == {5, 7, 9}
    for _, month_forecasts in forecasts.groupby("through_month"):
        assert_beats_mean_baseline(
            month_forecasts, *split("screened_panel", sample_dir)
        )


def test_forecast_ignores_months_after_cutoff_and_test_yields(spark, small_panel):
    rng = np.random.default_rng(15)
    keys = collect_tuples(small_panel.select(STATE_YEAR_KEY))
    rows = [
        (*key, month, rng.normal(20, 2), rng.uniform(1, 5))
        for key in keys
        for month in range(4, 10)
    ]
    weather_df = create_small_dataframe(spark, rows, MONTHLY_WEATHER_SCHEMA)
    perturbed_weather_df = weather_df.withColumn(
        "t2m", F.when(F.col("month") > 5, F.sin("t2m")).otherwise(F.col("t2m"))
    )
    original_forecasts = experiments.in_season_forecasts(small_panel, weather_df, [5])
    perturbed_forecasts = experiments.in_season_forecasts(
        perturb_panel(small_panel, "year > 2019"), perturbed_weather_df, [5]
    )
    assert_same_rows(
        original_forecasts.drop("actual"), perturbed_forecasts.drop("actual")
    )


def test_prediction_intervals_ignore_test_yields(small_panel):
    panels = small_panel, perturb_panel(small_panel, "year > 2019")
    assert_same_rows(
        *(experiments.prediction_intervals(panel).drop("actual") for panel in panels)
    )
