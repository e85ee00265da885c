"""Edge case tests for column expressions."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from furrowcast.functions import dates, draws, metrics, names, numbers
from furrowcast.sources.tables import create_local_df
from tests.support import NAN, day, parse_timestamp, evaluate_expression


def assert_expression_results(spark, data_type, expression, cases):
    assert evaluate_expression(spark, list(cases), data_type, expression) == list(
        cases.values()
    )


def test_round_half_even_matches_numpy_on_ties(spark):
    ties = [(2 * n + 1) / 20_000 for n in range(-500, 500)]
    rounded = evaluate_expression(
        spark, ties, "double", numbers.round_half_even("x", 4)
    )
    assert rounded == np.round(ties, 4).tolist()


def test_nan_becomes_null_and_floor_at_zero_preserves_nulls(spark):
    assert_expression_results(
        spark, "double", numbers.nan_to_null("x"), {NAN: None, None: None, 1.5: 1.5}
    )
    assert_expression_results(
        spark,
        "double",
        numbers.floor_at_zero(col("x")),
        {-1.0: 0.0, None: None, 2.0: 2.0},
    )


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid = {"2024-02-29": day("2024-02-29"), "3/7/2022": day("2022-03-07")}
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "13/1/2022",
        "3/7/22",
        "2024-02-09 ",
        "2024-02-09\n",
        "2024",
        "",
    ]
    assert_expression_results(
        spark,
        "string",
        dates.parse_date(col("x")),
        valid | dict.fromkeys([*invalid, None]),
    )


def test_local_times_ignore_daylight_saving(spark):
    cases = {
        "2024-03-10T02:30": parse_timestamp("2024-03-10T02:30"),
        "2024-03-10T24:00": None,
    }
    cases |= dict.fromkeys(
        ["2024-03-10 02:30", "2024-03-10T02:30:00", "2024-03-10T02:30Z"]
    )
    assert_expression_results(spark, "string", dates.parse_local_time(col("x")), cases)


def test_normalize_name_trims_before_replacing_separators(spark):
    cases = {
        " Garbanzo-Beans\t": "garbanzo beans",
        "_alfalfa": " alfalfa",
        "\u00a0A_B": "a b",
    }
    assert_expression_results(spark, "string", names.normalize_name(col("x")), cases)


def test_url_file_name_uses_extension_from_url_path(spark):
    paths = {
        "/a/b.JPG?x=1.png": "7.JPG",
        "/a.d/b": "7.jpg",
        "": "7.jpg",
        ":8443/b.tar.gz#c.png": "7.gz",
        "/a;v=1.x/b.png;size=2.5": "7.png",
        "/b.png;x/": "7.png;x",
        "/field edge ñ.webp//": "7.webp",
        "/.png": "7.jpg",
        "/scan.": "7.jpg",
        "/b%2Epng": "7.jpg",
        "?file=/b.png": "7.jpg",
    }
    cases = {f"https://photos.example{path}": name for path, name in paths.items()}
    assert_expression_results(
        spark, "string", names.url_file_name(lit(7), col("x")), cases
    )


def test_prepared_path_zero_pads_index_without_truncating(spark):
    path = names.prepared_path(lit("val"), lit("oat"), col("x"))
    assert_expression_results(
        spark, "long", path, {3: "val/oat/oat_0003.jpg", 12345: "val/oat/oat_12345.jpg"}
    )


def test_format_feature_list_decodes_bitmask_in_order(spark):
    feature_list = names.format_feature_list(col("x"), ["rain", "heat", "wind"])
    assert_expression_results(
        spark, "long", feature_list, {1: "rain", 6: "heat, wind", 7: "rain, heat, wind"}
    )


def test_shuffle_key_matches_md5_digest(spark):
    digest = hashlib.md5(b"42:2024-01-05").hexdigest()
    assert_expression_results(
        spark, "date", draws.shuffle_key(42, ["x"]), {day("2024-01-05"): digest}
    )


def regression_metrics(spark, pairs):
    df = create_local_df(spark, pairs, "actual double, predicted double")
    metric_exprs = metrics.regression_metrics(col("actual"), col("predicted"))
    return df.agg(*metrics.named(metric_exprs)).first().asDict()


def test_regression_metrics(spark):
    rmsle = math.sqrt(
        (math.log(2) ** 2 + math.log(2 / 3) ** 2 + math.log(5 / 4) ** 2) / 4
    )
    expected = dict(
        mae=0.75, mse=0.75, rmse=0.75**0.5, r2=0.4, rmsle=rmsle, mape=5 / 18
    )
    assert regression_metrics(
        spark, [(0, -1), (1, 1), (2, 1), (3, 4)]
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("pairs", "r2"),
    [
        ([(1, 2)], None),
        ([(0.1, 0.1)] * 3, 1.0),
        ([(0.1, 0.1), (0.1, 0.1), (0.1, 0.2)], 0.0),
    ],
)
def test_r2_handles_zero_variance(spark, pairs, r2):
    assert regression_metrics(spark, pairs)["r2"] == r2


def test_classification_metrics_clip_probabilities_for_log_loss(spark):
    df = create_local_df(
        spark, [(1, 0.5), (0, 0.5), (1, 0.0), (0, 0.0)], "label int, p double"
    )
    metric_exprs = metrics.classification_metrics(col("label"), col("p"))
    loss = -(2 * math.log(0.5) + math.log(1e-7) + math.log(1 - 1e-7)) / 4
    assert tuple(df.agg(*metrics.named(metric_exprs)).first()) == pytest.approx(
        (4, 1, 1, 0.5, loss)
    )


def test_binary_decision_assigns_ties_to_positive_class(spark):
    decision = struct(*metrics.binary_decision(col("x"), ["oat", "rye"]).values())
    cases = {
        0.25: ("oat", 0.75),
        0.5: ("rye", 0.5),
        0.9: ("rye", 0.9),
        None: (None, None),
    }
    assert_expression_results(spark, "double", decision, cases)
