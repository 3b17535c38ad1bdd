"""Check the physical plans of the main jobs for unnecessary scans and shuffles."""

import re

import pytest

from furrow.operators.seasons import season_totals
from furrow.operators.weather import get_complete_rows
from furrow.plans import download, forest, panels
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def plan_of(spark, data_root):
    return lambda query: get_physical_plan(query(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "query", [panels.build_panel, panels.screened_panel, forest.score_holdout]
)
def test_panel_shuffles_each_input_once_after_partial_aggregation(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == plan.count("Exchange") == 2
    assert len(re.findall(r"Exchange .*\n.*HashAggregate.*partial_", plan)) == 2


def test_panel_prunes_unused_columns(plan_of):
    assert set(
        re.findall(r"ReadSchema: struct<(.*)>", plan_of(panels.build_panel))
    ) == {
        "line_no:bigint,year:string,state:string,value:string",
        "state:string,year:string,month:string,t2m:string,prectotcorr:string",
    }


def test_holdout_year_filter_runs_before_parsing_other_columns(plan_of):
    assert (
        len(
            re.findall(
                r"Filter .*>= 2020.*\n.*Generate stack.*\[year#\d+\]\n",
                plan_of(forest.score_holdout),
            )
        )
        == 2
    )


def test_response_is_parsed_once_without_python_udfs(plan_of):
    plan = plan_of(download.ingest_weather)
    assert plan.count("from_json") == 1 and "Python" not in plan
