"""Per-site models, trained independently and in parallel.

Inputs have one row per site and date, so the date range bounds each site's row count. Each task
holds only a bounded number of sites in memory at a time.
"""

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from furrowcast.columns import DEFAULT_SEED, SITE_DAY
from furrowcast.functions.expressions import quoted
from furrowcast.functions.names import FEATURE_SEPARATOR
from furrowcast.learning.dataset import ModelDataset
from furrowcast.learning.learners import ReluRegressor, initial_state, run_epochs
from furrowcast.learning.least_squares import CrossValidation, fit_slopes
from furrowcast.learning.moments import Moments
from furrowcast.learning.neural import EPOCHS
from furrowcast.learning.scoring import PREDICTED, residuals
from furrowcast.learning.subset_search import SCORE_DECIMALS, size_range
from furrowcast.operators.ranking import SHUFFLE_KEY, with_shuffle_key
from furrowcast.operators.splits import FOLDS, VALIDATION_FRACTION, holdout_sizes
from furrowcast.sources.tables import to_struct_type, get_shuffle_task_count

SITES_PER_BATCH = 512


@dataclass(frozen=True)
class Site:
    """A site's shuffled rows (feature columns first, target last) and their dates."""

    site_id: int
    rows: np.ndarray
    dates: np.ndarray


def _iter_sites(batches: Iterable[pa.RecordBatch]) -> Iterator[Site]:
    """Yield each site from batches of (site_id, date, values...) that are sorted by site."""

    def iter_site_chunks() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            ids, dates, *numeric_columns = (
                column.to_numpy(False) for column in batch.columns
            )
            site_ids, offsets = np.unique(ids, return_index=True)
            rows = np.split(np.column_stack(numeric_columns), offsets[1:])
            yield from zip(site_ids.tolist(), rows, np.split(dates, offsets[1:]))

    for site_id, chunks in itertools.groupby(
        iter_site_chunks(), key=lambda chunk: chunk[0]
    ):
        _, rows, dates = zip(*chunks)
        yield Site(site_id, np.concatenate(rows), np.concatenate(dates))


def _map_sites(
    dataset: ModelDataset,
    min_rows: int,
    seed: int,
    fit_fn: Callable[[Sequence[Site]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `fit_fn` to all sites with at least `min_rows` rows and return its output rows."""
    if dataset.ids != SITE_DAY:
        raise ValueError("Models per site need a table with one row per site and date")
    result_type = pa.struct(to_arrow_schema(to_struct_type(schema)))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eligible_sites = (
            site for site in _iter_sites(batches) if len(site.rows) >= min_rows
        )
        for sites in itertools.batched(eligible_sites, SITES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(fit_fn(sites)), result_type)
            )

    numeric_exprs = [
        f"double({quoted(name)})" for name in [*dataset.features, dataset.target]
    ]
    # Fitting is compute-heavy relative to the data size. Using a different partition count stops
    # Spark from coalescing these partitions along with those of an earlier shuffle by site.
    partitioned_df = dataset.rows.repartition(
        2 * get_shuffle_task_count(dataset.rows.sparkSession), "site_id"
    )
    return (
        with_shuffle_key(partitioned_df, SITE_DAY, seed)
        .sortWithinPartitions("site_id", SHUFFLE_KEY)
        .selectExpr(*SITE_DAY, *numeric_exprs)
        .mapInArrow(fit_partition, schema)
    )


def _r2(actual: np.ndarray, predicted: np.ndarray) -> float:
    if actual.min() == actual.max():
        return float(np.array_equal(actual, predicted))
    return 1 - np.mean((predicted - actual) ** 2) / actual.var()


def fit_site_linear_models(
    dataset: ModelDataset, min_rows: int = 30, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a linear model per site and return its coefficients and holdout metrics.

    Coefficients apply to features standardised within each site.
    """
    feature_indices = np.arange(len(dataset.features))[None]

    def fit_sites(sites: Sequence[Site]) -> Iterator[tuple]:
        for site in sites:
            n_test, n_train = holdout_sizes(len(site.rows))
            test = site.rows[:n_test]
            moments = Moments.of(site.rows[n_test:])
            intercept, (weights,) = moments.mean[-1], fit_slopes(
                moments, feature_indices, standardised=True
            )
            inputs = ((test - moments.mean) / moments.scale)[:, :-1]
            actual = test[:, -1]
            predicted = np.maximum(intercept + inputs @ weights, 0.0)
            metrics = np.abs(predicted - actual).mean(), _r2(actual, predicted)
            yield site.site_id, n_train, n_test, intercept, *weights, *metrics

    coef_fields = ", ".join(
        f"{quoted('coef_' + name)} double" for name in dataset.features
    )
    schema = f"""
        site_id long, n_train long, n_test long, intercept double, {coef_fields},
        mae double, r2 double
    """
    return _map_sites(dataset, min_rows, seed, fit_sites, schema)


def find_site_best_subsets(
    dataset: ModelDataset,
    max_size: int = 3,
    min_rows: int = 30,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select each site's best subset of up to `max_size` features by per-site cross-validation."""
    features = dataset.features
    subsets_by_size = [
        np.array(list(itertools.combinations(range(len(features)), size)))
        for size in size_range(len(features), max_size=max_size)
    ]
    subsets = [subset for group in subsets_by_size for subset in group]
    names = [
        FEATURE_SEPARATOR.join(features[index] for index in subset)
        for subset in subsets
    ]
    sizes = [len(subset) for subset in subsets]
    tie_break = np.argsort(np.lexsort([names, sizes]))

    def fit_sites(sites: Sequence[Site]) -> Iterator[tuple]:
        for site in sites:
            cv = CrossValidation(
                [Moments.of(site.rows[k::folds]) for k in range(folds)]
            )
            scores = [cv.scores(group) for group in subsets_by_size]
            r2 = np.concatenate([score["cv_r2_mean"] for score in scores])
            rmse = np.concatenate([score["cv_rmse_mean"] for score in scores])
            best = np.lexsort(
                [tie_break, rmse.round(SCORE_DECIMALS), -r2.round(SCORE_DECIMALS)]
            )[0]
            yield site.site_id, len(site.rows), names[best], sizes[best], r2[
                best
            ], rmse[best]

    schema = """
        site_id long, n_rows long, features string, n_features int,
        cv_r2_mean double, cv_rmse_mean double
    """
    return _map_sites(dataset, min_rows, seed, fit_sites, schema)


def evaluate_site_networks(
    dataset: ModelDataset,
    learner: ReluRegressor = ReluRegressor(),
    epochs: int = EPOCHS,
    min_rows: int = 100,
) -> DataFrame:
    """Train a separate network per site and return the residuals on that site's test rows."""

    def fit_sites(sites: Sequence[Site]) -> Iterator[tuple]:
        site_moments, test_sets, train_sets = zip(*map(_split_and_scale, sites))
        site_parameters = _train_stacked_networks(learner, train_sets, epochs)
        for site, moments, test, parameters in zip(
            sites, site_moments, test_sets, site_parameters
        ):
            output = moments.mean[-1] + moments.scale[-1] * learner.output(
                parameters, test[:, :-1]
            )
            dates = site.dates[: len(test)].tolist()
            actual = site.rows[: len(test), -1]
            yield site.site_id, dates, actual, output.clip(0)

    fields = f"date array<date>, {quoted(dataset.target)} array<double>, {PREDICTED} array<double>"
    per_site_df = _map_sites(
        dataset, min_rows, learner.seed, fit_sites, f"site_id long, {fields}"
    )
    explode_expr = f"inline(arrays_zip(date, {quoted(dataset.target)}, {PREDICTED}))"
    return residuals(
        per_site_df.selectExpr("site_id", explode_expr), SITE_DAY, dataset.target
    )


def _split_and_scale(site: Site) -> tuple[Moments, np.ndarray, np.ndarray]:
    """Return a site's non-test moments, and its test and train rows standardised with them."""
    n_test, n_train = holdout_sizes(
        len(site.rows), validation_fraction=VALIDATION_FRACTION
    )
    moments = Moments.of(site.rows[n_test:])
    scaled = (site.rows - moments.mean) / moments.scale
    return moments, scaled[:n_test], scaled[n_test : n_test + n_train]


def _train_stacked_networks(
    learner: ReluRegressor, train_sets: Sequence[np.ndarray], epochs: int
) -> list[np.ndarray]:
    """Train one network per matrix of features and target, and return the final parameters.

    A single network is too small to vectorise efficiently. Matrices are therefore padded to a
    multiple of the batch size with NaN-target rows, and those of equal length train as one stack.
    """
    indices_by_length = defaultdict(list)
    for index, matrix in enumerate(train_sets):
        indices_by_length[len(matrix) + -len(matrix) % learner.batch_size].append(index)

    parameters_by_index = {}
    n_columns = train_sets[0].shape[1]
    for length, indices in indices_by_length.items():
        x = np.zeros((len(indices), length, n_columns - 1))
        y = np.full((len(indices), length), np.nan)
        for inputs, targets, matrix in zip(
            x, y, (train_sets[index] for index in indices)
        ):
            inputs[: len(matrix)], targets[: len(matrix)] = (
                matrix[:, :-1],
                matrix[:, -1],
            )
        states = initial_state(learner, n_columns - 1)[:, None].repeat(
            len(indices), axis=1
        )
        parameters, *_ = run_epochs(learner, states, x, y, range(epochs))
        parameters_by_index.update(zip(indices, parameters))
    return [parameters_by_index[index] for index in range(len(train_sets))]
