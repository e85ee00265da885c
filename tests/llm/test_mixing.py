import logging
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from furrowcast.llm import queries
from furrowcast.llm.domains import fit_domain_classifier
from furrowcast.llm.mixing import MixSettings, fit_rates, mixing_rates, repeat_rows
from furrowcast.llm.softmax import RegressionSettings, fit_softmax, probabilities
from furrowcast.sources.tables import create_local_df, read_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, domain string"
# Three synthetic sources, each in a different language.
LANGUAGES = {"crawl": "en", "books": "de", "news": "fr"}
SOURCES = ["crawl"] * 7 + ["books"] * 2 + ["news"]
ROWS = [
    (n, generate_text(n, 30 + n % 50, LANGUAGES[SOURCES[n % 10]])) for n in range(600)
]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(n, SOURCES[n % 10]) for n in range(300)]
    labels += [
        (1, "crawl"),
        (2, None),
        (3, "other"),
        (None, "news"),
        (9000, "news"),
        (77777, "news"),
    ]
    docs_df = documents(spark, [*ROWS, *edge_case_rows()])
    return fit_domain_classifier(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA), [*LANGUAGES], 200
    )


def domain_shares(rows, weight_column):
    domain_tokens = sum(
        row[weight_column] * row.n_tokens * np.array(row.posteriors) for row in rows
    )
    return domain_tokens / sum(row.n_tokens for row in rows)


def test_classifier_predicts_held_out_sources_and_splits_posterior_for_mixed_text(
    classifier,
):
    _, posteriors = classifier.classify(pa.array([text for _, text in ROWS[300:]]))
    assert [classifier.domains[k] for k in posteriors.argmax(axis=1)] == SOURCES * 30
    _, (mixed_posterior,) = classifier.classify(
        pa.array([f"{generate_text(0, 90, 'de')} {generate_text(0, 90, 'fr')}"])
    )
    assert mixed_posterior[0] < 0.02 and min(mixed_posterior[1:]) > 0.1


def test_classifier_retains_toxic_features_of_minority_language(spark):
    # The toxicity markers are synthetic. English has 48, each of which is more frequent
    # than any Spanish marker.
    def make_text(n, lang, toxic):
        english_markers = [f"{(n + 4 * k) % 48}grr" for k in range(12)]
        markers = english_markers if lang == "en" else [f"bufido{n}", f"bufido{n}s"]
        return " ".join([generate_text(n, 40, lang), *markers * toxic])

    doc_specs = (
        [("en", False)] * 200
        + [("en", True)] * 100
        + [("es", False)] * 40
        + [("es", True)] * 8
    )
    domains = ["toxic" if toxic else lang for lang, toxic in doc_specs]
    docs_df = documents(
        spark, [(n, make_text(n, *spec)) for n, spec in enumerate(doc_specs)]
    )
    labels_df = create_local_df(spark, enumerate(domains), LABEL_SCHEMA)
    model = fit_domain_classifier(docs_df, labels_df, ["en", "es", "toxic"])
    _, held_out_posteriors = model.classify(
        pa.array([make_text(n, *spec) for n, spec in enumerate(doc_specs, 1000)])
    )
    assert [model.domains[k] for k in held_out_posteriors.argmax(axis=1)] == domains


def test_softmax_regression_matches_gradient_descent_on_selected_features(spark):
    rng = np.random.default_rng(1)
    has_feature = rng.random((400, 40)) < 0.02
    labels = rng.choice([0, 1, 3], 400)
    has_feature[np.arange(400), labels] |= rng.random(400) < 0.7
    feature_indices = [np.flatnonzero(row).tolist() for row in has_feature]
    rows = zip(range(400), labels.tolist(), feature_indices)
    examples_df = create_local_df(spark, rows, "key long, label long, has array<int>")
    features, weights = fit_softmax(
        examples_df, 4, RegressionSettings(8.0, 1.0, features_per_round=1)
    )
    assert features.tolist() == [0, 1, 3]

    inputs = np.column_stack([has_feature[:, features], np.ones(400)])
    reference_weights = np.zeros((4, 3))
    for _ in range(5000):
        expected = np.exp(inputs @ reference_weights) / np.exp(
            inputs @ reference_weights
        ).sum(axis=1, keepdims=True)
        gradient = inputs.T @ (expected - (labels[:, None] == features))
        reference_weights -= 0.003 * (
            gradient + reference_weights * [[1], [1], [1], [0]]
        )
    actual = probabilities(pa.array(feature_indices), features, weights)
    np.testing.assert_allclose(actual, np.insert(expected, 2, 0, axis=1), atol=2e-3)


def test_distributed_fit_matches_projected_gradient_on_full_matrix(spark):
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.9, 0.4, 0.2], 400)
    rows = zip(tokens.tolist(), posteriors.tolist())
    posteriors_df = create_local_df(
        spark, rows, "n_tokens long, posteriors array<double>"
    ).repartition(3)
    target_shares = np.array([0.2, 0.4, 0.4])
    settings = MixSettings(budget=0.5, max_rate=2, tolerance=1e-3)
    descent = fit_rates(posteriors_df, target_shares, settings)

    matrix = (posteriors * tokens[:, None]).T
    target_tokens = target_shares * tokens.sum() * settings.budget
    scale = np.maximum(matrix.sum(axis=1), target_tokens / settings.budget)
    rates = lookahead = np.full(400, settings.budget)
    for step in range(len(descent.residuals)):
        gradient = matrix.T @ ((matrix @ lookahead - target_tokens) / scale)
        previous_rates = rates
        rates = np.clip(lookahead - gradient / tokens, 0, settings.max_rate)
        lookahead = rates + step / (step + 3) * (rates - previous_rates)
    np.testing.assert_allclose(descent.replay(posteriors)[0], rates, atol=1e-9)
    assert rates.min() == 0 and rates.max() == 2

    # The targets are slightly infeasible, so compare with the optimum from unaccelerated descent.
    optimal_rates = np.full(400, settings.budget)
    for _ in range(20_000):
        optimal_rates = np.clip(
            optimal_rates
            - posteriors @ ((matrix @ optimal_rates - target_tokens) / scale),
            0,
            settings.max_rate,
        )
    np.testing.assert_allclose(
        matrix @ rates, matrix @ optimal_rates, atol=1e-3 * target_tokens.sum()
    )


def test_mix_meets_targets_with_edge_cases_regardless_of_partitioning(
    spark, classifier
):
    targets = {"crawl": 2, "books": 1, "news": 1}
    rows = [*ROWS, *edge_case_rows()[:5], *edge_case_rows()[6:]]
    docs_df = documents(spark, rows).withColumn("rate", lit("stale"))
    rates_df = mixing_rates(docs_df, classifier, targets)
    rate_rows = rates_df.collect()
    assert len(rate_rows) == len(rows)
    assert_extra_columns_preserved(rates_df, rate_rows[0])
    np.testing.assert_allclose(
        domain_shares(rate_rows, "rate"), [0.5, 0.25, 0.25], atol=0.005
    )
    np.testing.assert_allclose(
        domain_shares(rate_rows, "n_copies"), [0.5, 0.25, 0.25], atol=0.05
    )
    assert {row.n_copies for row in rate_rows if not row.n_tokens} == {0}

    mixed_df = repeat_rows(
        mixing_rates(documents(spark, rows[::-1], 1), classifier, targets)
    )
    expected = Counter(row.doc_id for row in rate_rows for _ in range(row.n_copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_rates_are_capped_at_max_rate_for_infeasible_target(spark, classifier, caplog):
    docs_df = documents(spark, [*ROWS, *edge_case_rows()])
    with caplog.at_level(logging.WARNING):
        rates_df = mixing_rates(
            docs_df, classifier, {"news": 1}, MixSettings(max_rate=4)
        )
    rates = {
        (row.domain == "news", round(row.rate, 1))
        for row in rates_df.filter("n_tokens > 9").collect()
    }
    assert rates == {(True, 4.0), (False, 0.0)} and "closest mix" in caplog.text
    rate_rows = rates_df.collect()
    assert rate_rows[0].target_miss == pytest.approx(
        1 - domain_shares(rate_rows, "rate")[2]
    )


def test_rates_are_unbounded_by_default_and_strict_fit_raises_on_missed_target(spark):
    rows = [(95, [1.0, 0.0, 0.0]), (5, [0.0, 1.0, 0.0])]
    posteriors_df = create_local_df(
        spark, rows, "n_tokens long, posteriors array<double>"
    )
    descent = fit_rates(
        posteriors_df, np.array([0.5, 0.5, 0]), MixSettings(strict=True)
    )
    assert (
        descent.replay(np.eye(3))[0, 1] == pytest.approx(10, abs=0.1)
        and descent.miss <= 0.005
    )
    with pytest.raises(ValueError, match="misses a domain's share by 0.450"):
        fit_rates(posteriors_df, np.array([0.5, 0.05, 0.45]), MixSettings(strict=True))


def test_handles_empty_inputs_and_rejects_invalid_targets(spark, classifier):
    assert mixing_rates(documents(spark, []), classifier, {"news": 1}).collect() == []
    docs_df = documents(spark, ROWS[:3])
    uniform_classifier = fit_domain_classifier(
        docs_df, create_local_df(spark, [], LABEL_SCHEMA), ["a", "b"]
    )
    rate_rows = mixing_rates(docs_df, uniform_classifier, {"a": 1, "b": 1}).collect()
    assert [(row.posteriors, row.n_copies) for row in rate_rows] == [
        ([0.5, 0.5], 1)
    ] * 3
    for targets in ({"radio": 1}, {"news": -1}, {}):
        with pytest.raises(ValueError):
            mixing_rates(docs_df, classifier, targets)


def test_query_meets_targets_and_excludes_toxic_documents(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels")
    rate_rows = (
        queries.domain_mix(spark, data_dir).join(labels_df, "doc_id", "left").collect()
    )
    target_shares = [*queries.TARGET_WEIGHTS.values()]
    np.testing.assert_allclose(
        domain_shares(rate_rows, "rate"), target_shares, atol=0.005
    )
    assert np.mean([row.n_copies for row in rate_rows if row.toxic == 1]) < 0.05
    assert (
        np.mean(
            [
                row.n_copies > 0
                for row in rate_rows
                if (row.quality, row.toxic) == (1, 0)
            ]
        )
        > 0.9
    )
