"""Check what-if scenario requests against hand-computed results."""

import pytest

from furrow.operators import scenarios
from furrow.sources.tables import create_small_dataframe
from tests.support import (
    MONTHLY_WEATHER_SCHEMA,
    PANEL_SCHEMA,
    YIELD_SCHEMA,
    assert_same_rows,
    get_physical_plan,
)

REQUEST_SCHEMA = "scenario_id long, state string, year int, avg_temp_growing double, total_rain_growing double"


@pytest.fixture(params=["broadcast", "salted"])
def join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(scenarios, "MAX_BROADCAST_BYTES", 10)
    return request.param


def test_fills_missing_inputs_and_validates_supplied_inputs(spark, join):
    panel = [
        (2019, "A", 1.0, 18.0, 400.0),
        (2021, "A", 1.0, 20.0, 600.0),
        (2010, "B", 1.0, 25.0, 100.0),
    ]
    requests = [
        *[(1, " a", None, float("nan"), None)] * 3,
        (2, "A", 2010, 25.0000005, 100.0),
        (3, "A", 2022, None, 500.0),
        (4, "NEW", None, 26.0, None),
        (5, " ", 2015, None, None),
    ]
    expected = [
        (1, "A", 2021, 19.0, 500.0, 3, True, True),
        (2, "A", 2010, 25.0000005, 100.0, 0, True, True),
        (3, "A", 2022, 19.0, 500.0, 1, True, False),
        (4, "NEW", 2021, 26.0, None, 2, False, False),
        (5, None, 2015, None, None, 2, False, True),
    ]
    defaults = scenarios.ScenarioDefaults.from_panel(
        create_small_dataframe(spark, panel, PANEL_SCHEMA)
    )
    filled_df = defaults.fill(
        scenarios.deduplicate_requests(
            create_small_dataframe(spark, requests, REQUEST_SCHEMA)
        )
    )
    assert ("_salt" in get_physical_plan(filled_df)) == (join == "salted")
    assert_same_rows(filled_df, expected)


@pytest.mark.usefixtures("join")
def test_selects_closest_complete_season_and_breaks_ties_by_latest_year(spark):
    temperatures = {2001: 18.0, 2002: 22.0000005, 2003: 30.0, 2004: 20.0}
    yield_rows = [(year, "A", float(year)) for year in temperatures] + [
        (2001, "B", 1.0)
    ]
    weather_rows = [
        ("A", year, month, temp, 0.0)
        for year, temp in temperatures.items()
        for month in range(4, 10)
    ]
    weather_rows = [*weather_rows[:-1], ("B", 2001, 4, 20.0, 0.0)]
    requests = [
        (1, "A", None, 20.0, 0.0),
        (2, "A", None, 15.0, 400.0),
        (3, "B", None, 20.0, 0.0),
    ]
    closest_df = scenarios.find_closest_seasons(
        create_small_dataframe(spark, requests, REQUEST_SCHEMA),
        create_small_dataframe(spark, yield_rows, YIELD_SCHEMA),
        create_small_dataframe(spark, weather_rows, MONTHLY_WEATHER_SCHEMA),
    )
    assert_same_rows(
        closest_df, [(1, "A", 2002, 2002.0, 2.0000005), (2, "A", 2001, 2001.0, 5.0)]
    )
