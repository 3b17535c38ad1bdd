"""Least-squares regression with state fixed effects.

Demeaning by state (the within transformation) eliminates the state intercepts, regardless of the number of states.
This leaves one unknown per weather term or year, and Spark aggregates the normal equations.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, RAIN_COL, TEMP_COL, YIELD_COL
from furrow.session import checkpoint
from furrow.settings import TRAIN_YEARS, YearRange
from furrow.sources.tables import create_small_dataframe

# Up to this many years across all distinct patterns (about 16 MB), collecting once is cheaper than a job per iteration.
MAX_COLLECTED_YEARS = 1_000_000

_RANK_TOLERANCE = 1e-11
_RESIDUAL_TOLERANCE = 1e-13


def fit_weather_response(panel: DataFrame, train: YearRange = TRAIN_YEARS) -> DataFrame:
    """Regress yield on a linear year trend and quadratic temperature and rainfall terms.

    Coefficients are in bushels. Temperature is centered at 20 degrees, and rainfall at 500 mm in units of 100 mm.
    All coefficients are null if the system is rank deficient.
    """
    temp = F.col(TEMP_COL) - 20
    rain = (F.col(RAIN_COL) - 500) / 100
    terms = {
        "year": F.col("year"),
        "temp": temp,
        "temp_squared": temp**2,
        "rain": rain,
        "rain_squared": rain**2,
    }
    names = [*terms, YIELD_COL]
    state_window = Window.partitionBy("state")
    train_df = panel.filter(train.holds()).withColumns(
        {name: term.cast("double") for name, term in terms.items()}
    )
    centered_df = train_df.withColumns(
        {
            f"{name}_centered": F.col(name) - F.avg(name).over(state_window)
            for name in names
        }
    )
    row_count, cross_products, sums_of_squares = centered_df.agg(
        F.count("*"),
        F.array(
            *(
                F.expr(f"sum({term}_centered * {other}_centered)")
                for term in terms
                for other in names
            )
        ),
        F.array(*(F.sum(F.col(term) ** 2) for term in terms)),
    ).first()

    coefficients = [None] * len(terms)
    if row_count:
        augmented_matrix = np.reshape(cross_products, (len(terms), len(names)))
        gram_matrix = augmented_matrix[:, :-1]
        rhs = augmented_matrix[:, -1]
        if _has_full_rank(gram_matrix, np.array(sums_of_squares)):
            coefficients = np.linalg.solve(gram_matrix, rhs).tolist()
    rows = [
        (term, coefficient, row_count) for term, coefficient in zip(terms, coefficients)
    ]
    return create_small_dataframe(
        panel.sparkSession, rows, "term string, coefficient double, train_rows long"
    )


def _has_full_rank(gram_matrix: np.ndarray, sums_of_squares: np.ndarray) -> bool:
    """Return whether every term varies by more than rounding error and no terms are collinear."""
    diagonal = np.diag(gram_matrix)
    if (
        not np.isfinite(gram_matrix).all()
        or (diagonal <= _RANK_TOLERANCE**2 * sums_of_squares).any()
    ):
        return False
    correlations = gram_matrix / np.sqrt(np.outer(diagonal, diagonal))
    return np.linalg.eigvalsh(correlations)[0] > _RANK_TOLERANCE


def fit_state_and_year_effects(
    yields: DataFrame, max_collected_years: int = MAX_COLLECTED_YEARS
) -> DataFrame:
    """Fit two-way state and year fixed effects to yields. The solution is exact even for an unbalanced panel.

    The year effects average zero over all rows. They are solved with matrix-free conjugate gradients, which store only
    a few values per distinct year and so scale to any number of years.
    """
    state_window = Window.partitionBy("state")
    centered_df = checkpoint(
        yields.select(
            *STATE_YEAR_KEY,
            YIELD_COL,
            (F.col(YIELD_COL) - F.avg(YIELD_COL).over(state_window)).alias("centered"),
        )
    )
    year_stats = centered_df.groupBy("year").agg(
        F.count("*"), F.sum("centered"), F.max(F.abs(YIELD_COL))
    )
    years, counts, centered_sums, max_abs_yields = (
        column.to_numpy() for column in year_stats.toArrow().sort_by("year")
    )

    effects = np.zeros(0)
    if len(years):
        matvec = _build_normal_operator(centered_df, years, max_collected_years)
        effects = _conjugate_gradients(
            matvec, centered_sums, counts, _RESIDUAL_TOLERANCE * max_abs_yields.max()
        )
        effects -= np.average(effects, weights=counts)
    effects_df = create_small_dataframe(
        centered_df.sparkSession,
        list(zip(years.tolist(), effects.tolist())),
        "year int, year_effect double",
    )
    return (
        centered_df.join(
            (
                F.broadcast(effects_df)
                if len(years) <= max_collected_years
                else effects_df
            ),
            "year",
        )
        .withColumn(
            "state_level",
            F.avg(F.col(YIELD_COL) - F.col("year_effect")).over(state_window),
        )
        .withColumn("fitted", F.col("state_level") + F.col("year_effect"))
        .select(
            *STATE_YEAR_KEY,
            F.col(YIELD_COL).alias("actual"),
            "state_level",
            "year_effect",
            "fitted",
        )
    )


def _build_normal_operator(
    df: DataFrame, years: np.ndarray, max_collected_years: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build the matrix-vector product for the normal equations, which sums the state-demeaned effects by year.

    States that cover the same years contribute equally, so they are grouped into one *pattern* with a count.
    """
    years_by_state = df.groupBy("state").agg(
        F.sort_array(F.collect_list("year")).alias("years")
    )
    patterns = checkpoint(years_by_state.groupBy("years").count())

    def multiply_batch(batch: pa.RecordBatch, effects: np.ndarray) -> np.ndarray:
        sizes = batch["years"].value_lengths().to_numpy()
        pattern_idx = np.repeat(np.arange(len(sizes)), sizes)
        year_idx = np.searchsorted(years, batch["years"].flatten().to_numpy())
        centered = (
            effects[year_idx]
            - (np.bincount(pattern_idx, effects[year_idx]) / sizes)[pattern_idx]
        )
        return np.bincount(
            year_idx, centered * batch["count"].to_numpy()[pattern_idx], len(years)
        )

    def multiply_distributed(effects: np.ndarray) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (multiply_batch(batch, effects) for batch in batches),
                np.zeros(len(years)),
            )
            yield pa.record_batch(
                {"place": np.flatnonzero(total), "amount": total[total != 0]}
            )

        sums = (
            patterns.mapInArrow(sum_partition, "place long, amount double")
            .groupBy("place")
            .sum("amount")
            .toArrow()
        )
        return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(years))

    if patterns.agg(F.sum(F.size("years"))).first()[0] > max_collected_years:
        return multiply_distributed
    collected_batches = patterns.toArrow().to_batches()
    return lambda effects: sum(
        multiply_batch(batch, effects) for batch in collected_batches
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    counts: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Iterate until no year's mean residual exceeds ``tolerance``, using the row counts as the preconditioner."""
    solution = np.zeros(len(counts))
    direction = np.zeros(len(counts))
    residual = rhs
    prev_rho = 1.0
    for _ in range(100 + 10 * len(counts)):
        mean_residuals = residual / counts
        if np.abs(mean_residuals).max() <= tolerance:
            return solution
        rho = residual @ mean_residuals
        direction = mean_residuals + rho / prev_rho * direction
        prev_rho = rho
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
    raise ArithmeticError("The year effects have not converged.")
