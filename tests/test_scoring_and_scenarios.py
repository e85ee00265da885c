"""Tests for scoring with saved models and generating what-if scenario rows."""

import numpy as np
import pytest

from furrowcast.learning.model import (
    IRRIGATION,
    Layer,
    Model,
    load_model,
    read_catalogue,
    save_models,
)
from furrowcast.learning.scoring import (
    MAX_UNROLLED_WEIGHTS,
    PREDICTED,
    predict_with_models,
    with_outputs,
)
from furrowcast.operators import scenarios
from furrowcast.sources.tables import create_local_df
from tests.support import nth_day, collect_sorted_rows


@pytest.mark.parametrize("width", [3, MAX_UNROLLED_WEIGHTS])
def test_layers_of_any_width_are_applied_in_order(spark, width):
    rng = np.random.default_rng(0)
    shapes = {"relu": (width, 3), "sigmoid": (2, width), "linear": (1, 2)}
    w1, w2, w3 = weights = [rng.normal(0, 0.3, shape) for shape in shapes.values()]
    layers = [
        Layer(activation, w.tolist(), [0.1] * len(w))
        for activation, w in zip(shapes, weights)
    ]
    model = Model(
        "deep",
        IRRIGATION,
        layers,
        ["b", "absent", "a"],
        [1.0, 7.0, 2.0],
        [2.0, 1.0, 4.0],
    )
    df = create_local_df(spark, [(1, -3.0), (2, None)], "a int, b double")

    hidden = np.maximum(w1 @ [-2, 0, -0.25] + 0.1, 0)
    (expected,) = w3 @ (1 / (1 + np.exp(-(w2 @ hidden + 0.1)))) + 0.1
    scored_df = with_outputs(df, {"y": model})
    assert collect_sorted_rows(scored_df) == [
        (1, -3, pytest.approx(expected)),
        (2, None, None),
    ]


def test_predictions_are_clipped_at_zero_and_flag_noise_features(spark):
    def make_model(feature, weight):
        return Model(
            feature,
            IRRIGATION,
            [Layer("linear", [[weight]], [0.5])],
            [feature],
            [0.0],
            [1.0],
        )

    df = create_local_df(spark, [(2.0, None)], "heat double, wind double")
    predictions = predict_with_models(
        df,
        [
            make_model("heat", -1.0),
            make_model("wind", 1.0),
            make_model("dice_roll", 9.0),
        ],
    )
    assert collect_sorted_rows(predictions, "model_name", PREDICTED, "uses_noise") == [
        ("dice_roll", 0.5, True),
        ("heat", 0.0, False),
        ("wind", None, False),
    ]


def test_missing_models_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="saved models"):
        read_catalogue(spark, str(tmp_path / "models"))
    save_models(spark, [Model("other", IRRIGATION, [])], str(tmp_path / "models"))
    with pytest.raises(ValueError, match="no saved model named 'crop_head'"):
        load_model(read_catalogue(spark, str(tmp_path / "models")), "crop_head")


@pytest.mark.parametrize("count", [3, 2 * scenarios.SCENARIOS_PER_BATCH])
def test_generates_one_row_per_site_and_scenario(spark, count):
    features_df = create_local_df(
        spark,
        [
            (1, nth_day(0), 70, 1, 60),
            (1, nth_day(4), 71, None, 61),
            (2, nth_day(2), 72, 3, 62),
        ],
        "site_id long, date date, max_temp_f double, precip_in double, temp_3day_avg_f double",
    )
    scenarios_df = spark.range(count).selectExpr("double(id) AS max_temp_f")
    result = scenarios.scenario_rows(features_df, scenarios_df.union(scenarios_df))
    assert collect_sorted_rows(
        result, "site_id", "max_temp_f", "temp_3day_avg_f", "base_date", "precip_in"
    ) == [
        (site_id, max_temp, max_temp - 10, nth_day(latest_day), precip)
        for site_id, latest_day, precip in [(1, 4, None), (2, 2, 3)]
        for max_temp in range(count)
    ]
