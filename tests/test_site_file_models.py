"""End-to-end test from site files to trained models and their residuals."""

import math

import numpy as np

from furrowcast.columns import TARGET, WEATHER_FEATURES
from furrowcast.plans import site_files
from tests.brute_force import fit_least_squares
from tests.support import to_pandas

ROW_KEY = ["site_id", "position"]


def test_trains_two_models_per_target_type_with_shared_test_set(spark, data_dir):
    table = to_pandas(
        site_files.model_dataset_from_files(spark, data_dir), *ROW_KEY
    ).set_index(ROW_KEY)
    residuals = to_pandas(
        site_files.site_files_to_residuals(spark, data_dir), *ROW_KEY
    ).set_index(ROW_KEY)
    assert residuals.target_type.nunique() == 2
    for target_type, rows in table.dropna(subset=WEATHER_FEATURES).groupby(
        "target_type"
    ):
        (_, linear), (_, neural) = residuals[
            residuals.target_type == target_type
        ].groupby("model_name")
        assert linear.index.equals(neural.index) and len(linear) == math.ceil(
            len(rows) / 4
        )
        test = rows.loc[linear.index]
        train = rows.drop(linear.index)
        expected = fit_least_squares(train, WEATHER_FEATURES)(test).clip(0)
        np.testing.assert_allclose(linear.predicted_irrigation, expected, atol=1e-6)
        if len(rows) >= 400:
            assert (
                neural.error.abs().mean()
                < (test[TARGET] - train[TARGET].median()).abs().mean()
            )
