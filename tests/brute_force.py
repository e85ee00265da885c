"""Brute-force reference implementations of the feature and model code."""

import hashlib
import itertools
import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from furrowcast.columns import TARGET


def shuffled(
    df: pd.DataFrame, id_columns: Sequence[str] = ("site_id", "date")
) -> pd.DataFrame:
    keys = [
        ":".join(map(str, (42, *values)))
        for values in zip(*[df[name] for name in id_columns])
    ]
    order = np.argsort([hashlib.md5(key.encode()).hexdigest() for key in keys])
    return df.iloc[order].reset_index(drop=True)


def split_holdout(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split into (test, train), holding out the first quarter of the rows, rounded up."""
    n_test = math.ceil(len(df) / 4)
    return df[:n_test], df[n_test:]


def _fit(x: np.ndarray, y: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    centred = (x - x.mean(axis=0)) * (np.ptp(x, axis=0) > 0)
    coefficients = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-10)[0]
    return lambda x_new: (x_new - x.mean(axis=0)) @ coefficients + y.mean()


def fit_least_squares(
    train: pd.DataFrame, features: Sequence[str]
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit a minimum-norm least squares model and return its unclipped prediction function."""
    predict = _fit(train[list(features)].to_numpy(float), train[TARGET].to_numpy())
    return lambda df: predict(df[list(features)].to_numpy(float))


def r2(actual: pd.Series | np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((predicted - actual) ** 2) / np.var(np.asarray(actual))


def subset_scores(
    df: pd.DataFrame, folds: np.ndarray, features: Sequence[str]
) -> list[float]:
    """Return the mean and standard deviation of R2, then of RMSE, refitting for each fold."""
    x = df[list(features)].to_numpy(float)
    y = df[TARGET].to_numpy()
    r2_scores, rmse_scores = [], []
    for test_mask in np.unique(folds)[:, None] == np.asarray(folds):
        predicted = _fit(x[~test_mask], y[~test_mask])(x[test_mask])
        r2_scores.append(r2(y[test_mask], predicted))
        rmse_scores.append(math.sqrt(np.mean((predicted - y[test_mask]) ** 2)))
    return [
        np.mean(r2_scores),
        np.std(r2_scores),
        np.mean(rmse_scores),
        np.std(rmse_scores),
    ]


def rank_subsets(
    df: pd.DataFrame, folds: np.ndarray, features: Sequence[str], max_size: int
) -> list[tuple[str, list[float]]]:
    """Return the names and scores of all feature subsets up to `max_size`, best first."""
    scored = [
        (", ".join(subset), subset_scores(df, folds, subset))
        for size in range(1, max_size + 1)
        for subset in itertools.combinations(features, size)
    ]

    def sort_key(entry: tuple[str, list[float]]) -> tuple:
        names, scores = entry
        return -round(scores[0], 9), round(scores[2], 9), names.count(","), names

    return sorted(scored, key=sort_key)
