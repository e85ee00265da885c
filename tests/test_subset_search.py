"""Tests that moment-based subset search matches a brute-force refit per subset and fold."""

import itertools

import numpy as np
import pandas as pd
import pytest

from furrowcast.columns import LOGGED_FEATURES, PROXY_FEATURES, SITE_DAY, TARGET
from furrowcast.jobs.feature_search import SearchSettings, search_features
from furrowcast.learning.linear import WITH_INTERCEPT
from furrowcast.learning.model import linear_terms, read_catalogue
from furrowcast.learning.subset_search import (
    SCORES,
    enumerate_subsets,
    score_subsets,
    size_range,
)
from furrowcast.operators.model_table import with_prior_irrigation
from furrowcast.plans import selection
from furrowcast.plans.model_tables import build_logged_table, proxy_table
from furrowcast.sources.model_tables import write_model_table
from tests.brute_force import fit_least_squares, shuffled, rank_subsets, subset_scores
from tests.support import collect_sorted_rows, to_pandas


@pytest.fixture(scope="module")
def complete(farm_table):
    return shuffled(farm_table.dropna(subset=PROXY_FEATURES))


@pytest.mark.parametrize(
    ("n_features", "smallest", "largest"), [(6, 0, 0), (6, 2, 9), (40, 2, 3)]
)
def test_enumerates_each_subset_in_size_range_once(
    spark, n_features, smallest, largest
):
    sizes = size_range(n_features, smallest, largest)
    feature_masks = [1 << i for i in range(n_features)]
    expected = sorted(
        (sum(subset),)
        for size in sizes
        for subset in itertools.combinations(feature_masks, size)
    )
    assert collect_sorted_rows(enumerate_subsets(spark, n_features, sizes)) == expected


def test_constant_and_collinear_features_use_minimum_norm_solution(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(5, [1, 30, 1], (60, 3)), columns=["a", "b", TARGET])
    pdf["fold"] = pdf.index % 3
    # `triple` is collinear with `a`, and `rare` is constant, only when fold 0 is held out.
    pdf = pdf.assign(
        total=pdf.a + pdf.b,
        flat=0.1,
        triple=3 * pdf.a + (pdf.fold == 0),
        rare=pdf.index == 3,
    )
    pdf = pdf.assign(rare=pdf.rare * 2.0, **{TARGET: pdf[TARGET] + pdf.a - 0.1 * pdf.b})
    features = ["a", "b", "total", "flat", "triple", "rare"]
    actual = to_pandas(score_subsets(spark.createDataFrame(pdf), features), "features")
    expected = sorted(rank_subsets(pdf, pdf.fold, features, 6))
    assert actual.features.tolist() == [names for names, _ in expected]
    np.testing.assert_allclose(
        actual[SCORES], [scores for _, scores in expected], atol=1e-8
    )


def test_rejects_too_few_rows_per_fold(spark):
    df = spark.range(9).selectExpr("id % 5 AS fold", "id AS x", f"id * id AS {TARGET}")
    with pytest.raises(ValueError, match="rows per fold"):
        score_subsets(df, ["x"])


def test_search_job_ranks_subsets_and_saves_best_model(
    spark, farm_dir, complete, tmp_path
):
    write_model_table(proxy_table(spark, farm_dir), str(tmp_path))
    result = search_features(
        spark, str(tmp_path), str(tmp_path), SearchSettings(1, 2, folds=3)
    )
    expected = rank_subsets(complete, complete.index % 3, PROXY_FEATURES, 2)
    part_files = sorted((tmp_path / "feature_search_results.csv").glob("*.csv"))
    actual = pd.concat(map(pd.read_csv, part_files))
    assert actual["rank"].tolist() == list(range(1, 154))
    assert actual.features.tolist() == [names for names, _ in expected]
    np.testing.assert_allclose(
        actual[SCORES], [scores for _, scores in expected], atol=1e-10
    )

    assert result.tuning.choice == WITH_INTERCEPT and result.tuning.report.count() == 14
    catalogue = read_catalogue(spark, str(tmp_path / "saved_models.parquet"))
    terms = to_pandas(linear_terms(catalogue), "term").set_index("term")
    feature_terms = terms.loc[expected[0][0].split(", ")]
    scaled = (
        complete[feature_terms.index] - feature_terms.feature_mean
    ) / feature_terms.feature_scale
    np.testing.assert_allclose(scaled.std(ddof=0), 1)
    np.testing.assert_allclose(
        terms.coefficient["intercept"] + scaled @ feature_terms.coefficient,
        fit_least_squares(complete, result.winner)(complete),
    )


def test_exhaustive_search_ranks_all_subsets(spark, farm_dir, complete):
    ranking = to_pandas(selection.best_subset_search(spark, farm_dir), "rank")
    assert (
        ranking["rank"].tolist() == list(range(1, 2**17)) and ranking.features.is_unique
    )
    assert ranking.cv_r2_mean.round(9).is_monotonic_decreasing
    for _, subset in ranking[::5000].iterrows():
        expected = subset_scores(
            complete, complete.index % 5, subset.features.split(", ")
        )
        assert subset[SCORES].tolist() == pytest.approx(expected, abs=1e-9)


def test_final_model_refits_selected_features_on_all_rows(spark, farm_dir, complete):
    terms = to_pandas(selection.tune_and_finalize(spark, farm_dir), "term").set_index(
        "term"
    )
    feature_terms = terms.drop("intercept")
    intercept = terms.coefficient["intercept"]
    scaled = (
        complete[feature_terms.index] - feature_terms.feature_mean
    ) / feature_terms.feature_scale
    assert intercept == pytest.approx(complete[TARGET].mean())
    expected = fit_least_squares(complete, feature_terms.index)(complete)
    np.testing.assert_allclose(
        intercept + scaled @ feature_terms.coefficient, expected, atol=1e-9
    )


def test_ranks_top_subsets_for_logged_irrigation(spark, farm_dir):
    pdf = to_pandas(build_logged_table(spark, farm_dir), "log_id").dropna(
        subset=LOGGED_FEATURES
    )
    pdf = shuffled(pdf, ["log_id"])
    top_subsets = to_pandas(selection.top_subsets_logged(spark, farm_dir), "rank")
    assert (
        top_subsets["rank"].tolist() == list(range(1, 16))
        and top_subsets.n_features.max() <= 5
    )
    assert top_subsets.cv_r2_mean.round(9).is_monotonic_decreasing
    assert (
        top_subsets.cv_r2_mean[0]
        >= rank_subsets(pdf, pdf.index % 5, LOGGED_FEATURES, 2)[0][1][0]
    )
    for _, subset in top_subsets.iterrows():
        expected = subset_scores(pdf, pdf.index % 5, subset.features.split(", "))
        assert subset[SCORES].tolist() == pytest.approx(expected, abs=1e-9)


def test_leak_free_search_uses_consecutive_folds(spark, farm_dir):
    features = selection.LEAK_FREE_FEATURES
    model_df = with_prior_irrigation(proxy_table(spark, farm_dir))
    pdf = to_pandas(model_df, *SITE_DAY[::-1]).dropna(subset=features)
    fold_indices = np.array_split(np.arange(len(pdf)), 5)
    folds = np.repeat(range(5), [len(indices) for indices in fold_indices])
    best_subsets = to_pandas(
        selection.leak_free_subset_search(spark, farm_dir), "n_features"
    )
    assert best_subsets.n_features.tolist() == list(range(1, 18))
    assert best_subsets.features[1] == rank_subsets(pdf, folds, features, 2)[0][0]
    assert best_subsets.loc[16, SCORES].tolist() == pytest.approx(
        subset_scores(pdf, folds, features)
    )


def test_selects_best_subset_per_site(spark, farm_dir, complete):
    best_subsets = collect_sorted_rows(selection.site_best_subset(spark, farm_dir))
    assert [row[0] for row in best_subsets] == [1, 2, 3]
    for site_id, n_rows, features, _, r2, rmse in best_subsets:
        site_pdf = complete[complete.site_id == site_id]
        names, scores = rank_subsets(
            site_pdf, np.arange(len(site_pdf)) % 5, PROXY_FEATURES, 3
        )[0]
        assert (n_rows, features) == (len(site_pdf), names)
        assert [r2, rmse] == pytest.approx(scores[::2])
