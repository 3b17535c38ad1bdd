"""Queries that evaluate and explain the saved forest on the test years.

``jobs.modeling`` runs the full evaluation for any saved panel and model.
"""

from pyspark.sql import DataFrame, SparkSession

from furrow.columns import STATE_YEAR_KEY
from furrow.models import inspection, scoring
from furrow.models.saved_forest import EXPLANATION_COLUMNS
from furrow.operators import climate, evaluation
from furrow.plans.dataset import Dataset
from furrow.settings import TEST_YEARS


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved forest's prediction and residual for every test-year row of the panel."""
    dataset = Dataset(spark, data_dir)
    return scoring.score_holdout(dataset.forest(), dataset.panel())


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved forest's MAE, RMSE and R squared, pooled over the test rows."""
    return evaluation.compute_pooled_metrics(score_holdout(spark, data_dir))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors by state and by year, since pooled metrics can hide underperforming groups."""
    return evaluation.compute_metrics_by_group(score_holdout(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin actual and predicted yields into a 2D histogram that is small enough to plot at any data volume."""
    return evaluation.build_scatter_grid(score_holdout(spark, data_dir))


def residual_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals by prediction decile to check for systematic bias."""
    return evaluation.summarize_residuals_by_bin(score_holdout(spark, data_dir))


def sample_holdout_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 scored rows per test year for scatter and residual plots."""
    return evaluation.sample_by_year(score_holdout(spark, data_dir))


def backtest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved forest against every state's latest test year."""
    dataset = Dataset(spark, data_dir)
    return scoring.backtest_points(dataset.forest(), dataset.panel())


def backtest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved forest against the state and test year that each request chooses."""
    dataset = Dataset(spark, data_dir)
    return scoring.backtest_requests(
        dataset.forest(), dataset.requests(), dataset.panel()
    )


def forecast_unreported_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seasons with weather data but no reported yield, imputing remaining months with climate normals."""
    dataset = Dataset(spark, data_dir)
    return dataset.forest().score(
        climate.estimate_unreported_seasons(
            dataset.measured_weather(), dataset.yields()
        )
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved forest with naive baselines that use no weather features."""
    dataset = Dataset(spark, data_dir)
    return scoring.compare_with_baselines(dataset.forest(), dataset.panel())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved forest's fifteen most important features, with each state's indicator on its own."""
    return inspection.top_features(Dataset(spark, data_dir).forest())


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the saved forest's test error when each feature is permuted."""
    dataset = Dataset(spark, data_dir)
    return inspection.permutation_importance(
        dataset.forest(), dataset.panel().filter(TEST_YEARS.holds())
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's partial dependence on seasonal temperature and on rainfall over the test set."""
    dataset = Dataset(spark, data_dir)
    return inspection.partial_dependence(
        dataset.forest(), dataset.panel().filter(TEST_YEARS.holds())
    )


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test prediction into a base value and state, year, temperature and rainfall contributions."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset.forest()
        .explain(dataset.panel().filter(TEST_YEARS.holds()))
        .select(*STATE_YEAR_KEY, *EXPLANATION_COLUMNS)
    )
