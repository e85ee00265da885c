"""Least squares from moments, vectorised over feature subsets. The target is the last column."""

from collections.abc import Sequence

import numpy as np

from furrowcast.learning.moments import Moments

# Use the faster normal equations only if at least this fraction of each feature's variance is
# unexplained by the other features.
_MIN_UNEXPLAINED_VARIANCE = 1e-5
# Singular values below this fraction of the largest are treated as exact linear dependence.
_RANK_TOLERANCE = 1e-10
_PIVOT_FLOOR = 1e-12


def training_moments(folds: Sequence[Moments]) -> list[Moments]:
    """For each fold, return the pooled moments of all other folds."""
    return [Moments.pooled([*folds[:i], *folds[i + 1 :]]) for i in range(len(folds))]


def _is_well_conditioned(correlations: np.ndarray) -> np.ndarray:
    factors = np.linalg.cholesky(
        correlations + _PIVOT_FLOOR * np.eye(correlations.shape[-1])
    )
    return np.linalg.diagonal(factors).min(axis=-1) ** 2 > _MIN_UNEXPLAINED_VARIANCE


def fit_slopes(
    train: Moments, subsets: np.ndarray, standardised: bool = False
) -> np.ndarray:
    """Return the slopes of a fit with an intercept for each row of feature indices in `subsets`.

    Slopes apply to the raw features unless `standardised` is set. Rank-deficient fits use the
    minimum-norm solution on that scale, so a constant feature gets a slope of exactly 0.
    """
    r_factor = train.root / np.sqrt(train.count)
    scale, target = train.scale[:-1], r_factor[:, -1]
    scaled = r_factor[:, :-1] / scale
    divisors = np.ones_like(scale) if standardised else scale
    correlation = scaled.T @ scaled
    np.fill_diagonal(correlation, 1.0)
    lhs = correlation[subsets[:, :, None], subsets[:, None, :]]
    rhs = (target @ scaled)[subsets][:, :, None]
    if _is_well_conditioned(correlation):
        return np.linalg.solve(lhs, rhs)[:, :, 0] / divisors[subsets]

    stable = _is_well_conditioned(lhs)
    slopes = np.empty(subsets.shape)
    slopes[stable] = (
        np.linalg.solve(lhs[stable], rhs[stable])[:, :, 0] / divisors[subsets[stable]]
    )
    design_matrices = (scaled * divisors).T[subsets[~stable]].mT
    slopes[~stable] = np.linalg.pinv(design_matrices, rtol=_RANK_TOLERANCE) @ target
    return np.where(train.constant[subsets], 0.0, slopes)


def held_out_scores(
    train: Moments, held_out: Moments, subsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each subset on `train` and return R2 and RMSE of unclipped predictions on `held_out`."""
    residual_coefs = np.zeros((len(subsets), len(train.mean)))
    np.put_along_axis(residual_coefs, subsets, -fit_slopes(train, subsets), axis=1)
    residual_coefs[:, -1] = 1.0
    variance = np.square(residual_coefs @ held_out.root.T).sum(axis=1) / held_out.count
    mse = variance + np.square(residual_coefs @ (held_out.mean - train.mean))
    r2 = (
        (mse == 0).astype(float)
        if held_out.constant[-1]
        else 1 - mse / held_out.scale[-1] ** 2
    )
    return r2, np.sqrt(mse)


class CrossValidation:
    """K-fold cross-validation of feature subsets, computed from per-fold moments."""

    def __init__(self, folds: Sequence[Moments]):
        self._turns = list(zip(training_moments(folds), folds))

    def scores(self, subsets: np.ndarray) -> dict[str, np.ndarray]:
        """Return each subset's unweighted mean and population std of R2 and RMSE across folds."""
        r2, rmse = np.stack(
            [held_out_scores(*split, subsets) for split in self._turns], axis=1
        )
        return {
            "cv_r2_mean": r2.mean(axis=0),
            "cv_r2_std": r2.std(axis=0),
            "cv_rmse_mean": rmse.mean(axis=0),
            "cv_rmse_std": rmse.std(axis=0),
        }
