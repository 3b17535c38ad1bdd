"""Queries over the raw yield export and the delivered revision files.

``jobs.preparation`` runs the cleaning, quarantine and scan steps with configurable CSV input and output paths.
"""

from pyspark.sql import DataFrame, SparkSession

from furrow.columns import STATE_YEAR_KEY
from furrow.jobs.updates import upsert_deliveries
from furrow.models.fixed_effects import fit_state_and_year_effects
from furrow.operators import deliveries, trends, yields
from furrow.plans.dataset import Dataset
from furrow.session import make_scratch_path
from furrow.sources.stored_table import StoredTable
from furrow.sources.tables import read_table


def clean_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed yields deduplicated by state and year, keeping the first valid export row."""
    return Dataset(spark, data_dir).yields()


def yield_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows rejected during cleaning, with the reason, so that none are dropped silently."""
    return yields.get_rejected_rows(read_table(spark, data_dir, "yield_raw"))


def yield_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state-year keys with conflicting valid yields, where keep-first deduplication determines the result."""
    return yields.find_conflicting_yields(read_table(spark, data_dir, "yield_raw"))


def yield_unit_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag states whose yields are all low enough to suggest a unit mismatch."""
    return yields.flag_suspect_units(Dataset(spark, data_dir).yields())


def yield_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yields far from their state's median, such as crop failures and misplaced decimal points."""
    return yields.find_yield_outliers(Dataset(spark, data_dir).yields())


def state_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each state's long-term linear yield trend by least squares."""
    return trends.fit_least_squares_trends(Dataset(spark, data_dir).yields())


def robust_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each state's yield trend by Huber regression, which is robust to crop failures and data entry errors."""
    return trends.fit_robust_trends(Dataset(spark, data_dir).yields())


def state_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yields into state and year fixed effects."""
    return fit_state_and_year_effects(Dataset(spark, data_dir).yields())


def validate_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for the required columns and report which columns are missing and present."""
    return deliveries.check_headers(read_table(spark, data_dir, "yield_files"))


def scan_yield_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all accepted files into one table, resolving columns by name and numbering records in file order."""
    return deliveries.scan_records(read_table(spark, data_dir, "yield_files"))


def yield_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered version of each yield with its validity period (SCD Type 2)."""
    return deliveries.build_revision_history(
        deliveries.extract_delivered_yields(read_table(spark, data_dir, "yield_files"))
    )


def upsert_yield_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned yields, upsert the latest delivered record for each key, and return the table."""
    dataset = Dataset(spark, data_dir)
    table = StoredTable(
        spark, make_scratch_path(spark, "revised-yields"), STATE_YEAR_KEY
    )
    table.replace(deliveries.init_revised_yields(dataset.yields()))
    upsert_deliveries(table, dataset.table("yield_files"))
    return table.read().drop("source_received_at", "source_file_path")
