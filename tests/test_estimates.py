"""Check fits and approximations that SQL cannot express against dense or brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from furrow.models import fixed_effects, zones
from furrow.operators import trends
from furrow.plans import yields
from furrow.sources.tables import create_small_dataframe
from tests.support import PANEL_SCHEMA, YIELD_SCHEMA, assert_same_rows, collect_tuples

SEASON_SCHEMA = (
    "state string, year int, avg_temp_growing double, total_rain_growing double"
)


def one_hot_encode(labels):
    return pd.get_dummies(pd.Series(labels)).to_numpy(float)


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 15, abs_residuals**2 / 2, 15 * (abs_residuals - 7.5)
    ).sum(axis=-1)


def find_min_huber_loss(x, y):
    """Return the minimum Huber loss by refining a grid of slopes and finding each intercept by bisection."""
    slopes = np.linspace(-3000, 3000, 41)
    for _ in range(9):
        detrended = y - slopes[:, None] * x
        low = detrended.min(axis=1)
        high = detrended.max(axis=1)
        for _ in range(50):
            intercepts = (low + high) / 2
            too_low = np.clip(detrended - intercepts[:, None], -15, 15).sum(axis=1) > 0
            low = np.where(too_low, intercepts, low)
            high = np.where(too_low, high, intercepts)
        losses = huber_loss(detrended - intercepts[:, None])
        slopes = slopes[losses.argmin()] + np.linspace(-1, 1, 41) * (
            slopes[1] - slopes[0]
        )
    return losses.min()


def test_robust_trends_minimize_huber_loss(spark):
    rng = np.random.default_rng(10)
    series = {
        "FLAT": (np.arange(6), np.full(6, 0.1)),
        "ZIGZAG": (np.arange(6), np.array([0.0, 1000] * 3)),
    }
    for i in range(150):
        x = np.sort(rng.choice(27, rng.integers(5, 12 if i % 2 else 27), replace=False))
        y = 150 + 2 * x + rng.normal(0, rng.choice([1, 20, 300, 3000]), len(x))
        series[f"S{i}"] = x, y * rng.choice([1, 0, 10], len(x), p=[0.8, 0.1, 0.1])
    rows = [
        (2000 + int(offset), state, float(value))
        for state, (x, y) in series.items()
        for offset, value in zip(x, y)
    ]
    rows += [(2000 + n, "SHORT", 1.0) for n in range(4)]

    fits = trends.fit_robust_trends(
        create_small_dataframe(spark, rows, YIELD_SCHEMA)
    ).collect()
    assert {fit.state for fit in fits} == set(series)
    for fit in fits:
        x, y = series[fit.state]
        assert fit.year_count == len(x)
        assert fit.total_loss == pytest.approx(
            huber_loss(y - fit.level_2000 - fit.slope * x)
        )
        assert fit.total_loss <= find_min_huber_loss(x, y) * (1 + 1e-8) + 1e-12


@pytest.mark.parametrize(
    ("layout", "max_fetched_years"),
    [
        ("ragged", 1000),
        ("two eras", 1000),
        ("two eras", 0),
        ("chain", 1000),
        ("single years", 1000),
    ],
)
def test_state_and_year_effects_match_dense_fit(spark, layout, max_fetched_years):
    rng = np.random.default_rng(11)
    get_years = {
        "ragged": lambda n: rng.choice(12, rng.integers(1, 12), replace=False),
        "two eras": lambda n: np.arange(3) + 10 * (n % 2),
        "chain": lambda n: [n, n + 1],
        "single years": lambda n: [n % 3],
    }[layout]
    rows = [
        (2000 + int(year), f"S{n}", rng.normal(150, 40))
        for n in range(25)
        for year in get_years(n)
    ]
    result = fixed_effects.fit_state_and_year_effects(
        create_small_dataframe(spark, rows, YIELD_SCHEMA), max_fetched_years
    ).toPandas()

    design_matrix = np.hstack(
        [one_hot_encode(result.state), one_hot_encode(result.year)]
    )
    assert_same_rows(result[["year", "state", "actual"]].itertuples(index=False), rows)
    assert result.fitted.to_numpy() == pytest.approx(
        design_matrix @ np.linalg.lstsq(design_matrix, result.actual)[0], abs=1e-8
    )
    assert result.fitted.to_numpy() == pytest.approx(
        result.state_level + result.year_effect
    )
    assert result.year_effect.mean() == pytest.approx(0, abs=1e-9)
    assert (
        result.groupby("state").state_level.nunique().max()
        == result.groupby("year").year_effect.nunique().max()
        == 1
    )


def test_fixed_effects_converge_on_3000_year_chain(spark):
    rng = np.random.default_rng(15)
    rows = [
        (n + offset, f"S{n}", rng.normal(150, 40))
        for n in range(2999)
        for offset in (0, 1)
    ]
    result = fixed_effects.fit_state_and_year_effects(
        create_small_dataframe(spark, rows, YIELD_SCHEMA)
    ).toPandas()
    # A chain has as many free parameters as rows, so the fit is exact.
    assert (
        result.year.nunique() == 3000
        and (result.actual - result.fitted).abs().max() < 1e-7
    )


def test_huber_fit_raises_if_not_converged(monkeypatch):
    monkeypatch.setattr(trends, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError):
        trends._fit_huber_lines(
            np.array([5]), np.arange(5.0), np.array([1.0, 2, 900, 4, 500]), 15.0
        )


def test_fixed_effects_residuals_have_zero_mean_per_state_and_year(spark, data_root):
    result = yields.state_year_effects(spark, str(data_root / "sf0.01")).toPandas()
    for group_key in (result.state, result.year):
        assert (result.actual - result.fitted).groupby(
            group_key
        ).mean().abs().max() < 1e-8


def test_weather_response_matches_dense_fit(spark):
    rng = np.random.default_rng(12)
    rows = [
        (
            year,
            f"S{n}",
            rng.normal(100 + 30 * n, 20),
            rng.normal(20, 2),
            rng.normal(500, 90),
        )
        for n in range(8)
        for year in range(1998 + 2 * n, 2022)
    ]
    train_rows = [row for row in rows if 2000 <= row[0] <= 2019]
    year, state, corn_yield, temp, rain = map(np.array, zip(*train_rows))
    temp, rain = temp - 20, (rain - 500) / 100
    design_matrix = np.column_stack(
        [year - 2000, temp, temp**2, rain, rain**2, one_hot_encode(state)]
    )
    terms = ["year", "temp", "temp_squared", "rain", "rain_squared"]
    expected = [
        (term, value, len(train_rows))
        for term, value in zip(terms, np.linalg.lstsq(design_matrix, corn_yield)[0])
    ]
    assert_same_rows(
        fixed_effects.fit_weather_response(
            create_small_dataframe(spark, rows, PANEL_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "temperature",
    [
        lambda n, year: 20.1 + n / 3,
        lambda n, year: n + year / 70,
        lambda n, year: 18.3 + year % 2,
    ],
    ids=["constant in each state", "moves with the year", "two values only"],
)
def test_weather_response_is_null_for_collinear_features(spark, temperature):
    rng = np.random.default_rng(13)
    keys = [(n, year) for n in range(5) for year in range(2000, 2011)]
    rows = [
        (year, f"S{n}", rng.normal(150, 9), temperature(n, year), rng.normal(500, 90))
        for n, year in keys
    ]
    assert {
        row[1:]
        for row in collect_tuples(
            fixed_effects.fit_weather_response(
                create_small_dataframe(spark, rows, PANEL_SCHEMA)
            )
        )
    } == {(None, 55)}


def test_assigns_one_zone_per_climate_when_few_are_distinct(spark):
    temperatures = [10.1] * 200 + [10.2, 30.0]
    rows = [
        (f"S{n}", 2010, temperature, 0.1) for n, temperature in enumerate(temperatures)
    ]
    zones_df = (
        zones.assign_climate_zones(create_small_dataframe(spark, rows, SEASON_SCHEMA))
        .select("mean_temp", "zone_no", "distance")
        .distinct()
    )
    assert_same_rows(zones_df, [(10.1, 1, 0.0), (10.2, 2, 0.0), (30.0, 3, 0.0)])
