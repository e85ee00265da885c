"""End-to-end tests from sample sites to a saved model, using recorded API responses."""

import numpy as np
import pandas as pd
import pytest

from furrowcast.columns import PROXY_FEATURES, SITE_DAY, TARGET
from furrowcast.jobs.feature_search import SearchSettings
from furrowcast.jobs.final_model import build_final_model, search_and_predict
from furrowcast.plans.model_tables_sql import PROXY_TABLE_FROM_SITES_SQL
from furrowcast.plans.selection import sites_to_final_model
from furrowcast.sources.tables import create_local_df
from furrowcast.sources.transport import HttpTransport
from tests.support import nth_day, collect_sorted_rows, to_pandas, make_weather_body

SITE_SCHEMA = """
    site_id long, latitude double, longitude double, timezone string, start_date date, end_date date
"""


def test_predictions_match_best_feature_set_refit_on_sql_table(spark, data_dir, duck):
    actual = to_pandas(sites_to_final_model(spark, data_dir), *SITE_DAY)
    reference = duck.sql(PROXY_TABLE_FROM_SITES_SQL).df().sort_values(SITE_DAY)
    assert actual.site_id.tolist() == reference.site_id.tolist()
    assert actual.date.tolist() == reference.date.dt.date.tolist()
    np.testing.assert_allclose(actual.actual_irrigation, reference[TARGET])

    (best_features,) = set(actual.features)
    design_matrix = (
        reference[best_features.split(", ")].astype(float).assign(intercept=1.0)
    )
    is_complete = reference[PROXY_FEATURES].notna().all(axis=1)
    weights = np.linalg.lstsq(
        design_matrix[is_complete], reference[TARGET][is_complete]
    )[0]
    np.testing.assert_allclose(
        actual.predicted_irrigation, (design_matrix @ weights).clip(0), atol=1e-8
    )
    np.testing.assert_allclose(
        actual.error, actual.predicted_irrigation - actual.actual_irrigation
    )


def test_pipeline_reports_failures_and_resumes_from_fetch_or_search(spark, tmp_path):
    def make_response_body(n_days):
        days = [str(nth_day(n)) for n in range(n_days)]
        max_temps = [60.0 + n * 7 % 11 for n in range(n_days)]
        overrides = {
            "temperature_2m_max": max_temps,
            "et0_fao_evapotranspiration": [t / 10 for t in max_temps],
        }
        return make_weather_body(
            days, [f"{day}T12:00" for day in days], **overrides
        ).encode()

    def make_transport(*responses):
        return HttpTransport(
            1, get=lambda url, _: responses[int(url.split("latitude=")[1][0])]
        )

    latitudes = enumerate([0, 1, 2, 99])
    rows = [
        (site_id, latitude, 0, "UTC", nth_day(0), nth_day(9))
        for site_id, latitude in latitudes
    ]
    sites_df = create_local_df(spark, rows, SITE_SCHEMA)
    output_dir = str(tmp_path)
    settings = SearchSettings(max_features=1)
    with pytest.raises(ValueError, match="complete rows"):
        build_final_model(
            sites_df,
            output_dir,
            make_transport((200, make_response_body(9)), (503, b""), (200, b"<html>")),
        )
    failed_sites = pd.read_parquet(tmp_path / "failed_sites")
    assert dict(zip(failed_sites.site_id, failed_sites.status)) == {
        1: "http_error",
        3: "invalid_site",
    }
    assert pd.read_parquet(tmp_path / "refused_responses").site_id.tolist() == [2]

    predictions = collect_sorted_rows(
        build_final_model(
            sites_df,
            output_dir,
            make_transport(None, (200, make_response_body(10))),
            settings,
        )
    )
    assert len(predictions) == 19 and {row[2] for row in predictions} == {"max_temp_f"}
    assert [
        row[:4]
        for row in collect_sorted_rows(search_and_predict(spark, output_dir, settings))
    ] == [row[:4] for row in predictions]
