"""The stacked dashboard output holds exactly the rows of each standalone dataset."""

import json

import pandas as pd
import pytest

from tests.compare import assert_same
from tripmart.plans import jobs

STANDALONE = {
    "hourly_series": jobs.hourly_series,
    "hourly_moving_average": jobs.hourly_moving_average,
    "hourly_correlation_matrix": jobs.hourly_correlation_matrix,
    "trips_temperature_trendline": jobs.trips_temperature_trendline,
    "hour_of_day_profile": jobs.hour_of_day_profile,
    "borough_share": jobs.borough_share,
    "max_borough_total": jobs.max_borough_total,
    "dashboard_summary": jobs.dashboard_summary,
}


@pytest.fixture(scope="module")
def stacked(spark, data_root):
    return jobs.dashboard_datasets(spark, f"{data_root}/sf0.01").toPandas()


@pytest.mark.parametrize("name", sorted(STANDALONE))
def test_stacked_dataset_round_trips(spark, data_root, stacked, name):
    expected = STANDALONE[name](spark, f"{data_root}/sf0.01").toPandas()
    rows = [json.loads(r) for r in stacked.loc[stacked["dataset"] == name, "row"]]
    got = pd.DataFrame(rows, columns=list(expected.columns))
    for col in expected.columns:
        if pd.api.types.is_datetime64_any_dtype(expected[col]):
            got[col] = pd.to_datetime(got[col])
    assert_same(got, expected)


def test_every_dataset_is_present(stacked):
    assert set(stacked["dataset"]) == set(STANDALONE)
