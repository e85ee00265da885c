"""Singular values and right singular vectors of a small square matrix via bidiagonalisation.

Values are computed with dqds (Fernando and Parlett, 1994) and vectors with twisted factorisations
(Dhillon and Parlett, 2004). Both operate directly on the entries of the bidiagonal B and never form
B.T @ B, which would lose the small singular values.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

EPSILON = float(np.finfo(float).eps)

# Eigenvalues with a smaller relative gap are clustered: their vectors cannot be found separately.
_CLUSTER_GAP = 1e-6
_CLUSTER_ITERATIONS = 4


@dataclass(frozen=True)
class Bidiagonal:
    """Factorisation `scale` * U @ B @ `basis`.T, with B stored as `diagonal` and `upper` bands."""

    diagonal: np.ndarray
    upper: np.ndarray
    basis: np.ndarray
    scale: float

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Bidiagonal":
        """Bidiagonalise a square matrix by alternating left and right Householder reflections."""
        scale = float(np.abs(matrix).max(initial=0)) or 1.0
        reduced = matrix / scale
        basis = np.eye(len(matrix))
        for i in range(len(matrix) - 1):
            _apply_householder(reduced[i:, i:].T, _householder_vector(reduced[i:, i]))
            reflector = _householder_vector(reduced[i, i + 1 :])
            _apply_householder(reduced[i:, i + 1 :], reflector)
            _apply_householder(basis[:, i + 1 :], reflector)
        return cls(np.diag(reduced), np.diag(reduced, 1), basis, scale)

    def singular_values(self) -> np.ndarray:
        """Return all singular values in descending order, as accurately as B's entries allow."""
        eigenvalues = _dqds((self.diagonal**2).tolist(), (self.upper**2).tolist())
        return self.scale * np.sqrt(sorted(eigenvalues, reverse=True))

    def right_vectors(self, singular_values: np.ndarray) -> np.ndarray:
        """Return the right singular vectors of the leading singular values as orthonormal columns.

        The values must be nonzero. An isolated value needs one solve with the twisted factors.
        Clustered values use the same factors for inverse iteration, reorthogonalising against the
        vectors already computed.
        """
        eigenvalues = ((singular_values / self.scale) ** 2).tolist()
        vectors = np.zeros((len(eigenvalues), len(self.diagonal)))
        rng = np.random.default_rng(0)
        for i, eigenvalue in enumerate(eigenvalues):
            is_clustered = i > 0 and eigenvalues[i - 1] < eigenvalue * (
                1 + _CLUSTER_GAP
            )
            # Perturb the shift so that all eigenvectors of a repeated value are amplified equally.
            twist, solve = self._twisted(
                eigenvalue * (1 + 1000 * EPSILON * is_clustered)
            )
            vector = rng.standard_normal(vectors.shape[1]) * is_clustered
            vector[twist] += 1
            for _ in range(_CLUSTER_ITERATIONS if is_clustered else 1):
                vector = solve(vector)
                vector /= np.abs(vector).max()
                for _ in range(2):
                    vector -= vectors[:i] @ vector @ vectors[:i]
                vector /= np.linalg.norm(vector)
            vectors[i] = vector
        return self.basis @ vectors.T

    def _twisted(self, shift: float) -> tuple[int, Callable[[np.ndarray], np.ndarray]]:
        """Compute the twisted factorisation of B.T @ B - `shift` * I.

        Returns the twist index (the row with the smallest absolute pivot) and a solver for the
        factored system.
        """
        q = (self.diagonal**2).tolist()
        e = (self.upper**2).tolist()
        n, pivmin = len(q), EPSILON * shift
        s, p = [-shift] * n, [q[-1] - shift] * n
        d_plus, d_minus = [1.0] * n, [1.0] * n
        for i in range(n - 1):
            d_plus[i] = q[i] + s[i] or EPSILON * q[i] + pivmin
            s[i + 1] = e[i] * (s[i] / d_plus[i]) - shift
        for i in reversed(range(n - 1)):
            d_minus[i + 1] = e[i] + p[i + 1] or EPSILON * e[i] + pivmin
            p[i] = q[i] * (p[i + 1] / d_minus[i + 1]) - shift
        gamma = np.add(s, p) + shift
        twist = int(np.abs(gamma).argmin())
        pivots = np.array(
            [*d_plus[:twist], gamma[twist] or pivmin, *d_minus[twist + 1 :]]
        )

        # Eliminate from both ends towards the twist index, each row updating its inner neighbour.
        off_diag = (self.diagonal[:-1] * self.upper).tolist()
        row_ops = [(i, i + 1, off_diag[i] / d_plus[i]) for i in range(twist)]
        row_ops += [
            (i, i - 1, off_diag[i - 1] / d_minus[i]) for i in range(n - 1, twist, -1)
        ]

        def solve(rhs: np.ndarray) -> np.ndarray:
            solution = rhs.tolist()
            for outer, inner, multiplier in row_ops:
                solution[inner] -= multiplier * solution[outer]
            solution = (solution / pivots).tolist()
            for outer, inner, multiplier in reversed(row_ops):
                solution[outer] -= multiplier * solution[inner]
            return np.array(solution)

        return twist, solve


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that reflects `vector` onto the first axis.

    Returns zeros if `vector` is zero.
    """
    normal = vector / (np.abs(vector).max() or 1)
    normal[0] += math.copysign(np.linalg.norm(normal), normal[0])
    return normal / (np.linalg.norm(normal) or 1)


def _apply_householder(matrix: np.ndarray, reflector: np.ndarray) -> None:
    matrix -= np.outer(matrix @ reflector, 2 * reflector)


def _dqds(q: list[float], e: list[float]) -> list[float]:
    """Return the squared singular values of the bidiagonal with squared entries `q` and `e`.

    Shifts drive the smallest value towards zero until an entry of `e` is negligible relative to the
    accumulated shift. The array is split there, and this repeats until every block has one entry.
    """
    eigenvalues = []
    blocks = [(q, e, 0.0)] if q else []
    while blocks:
        q, e, total_shift = blocks.pop()
        while e and min(e) > EPSILON**2 * total_shift:
            for shift in _candidate_shifts(q, e):
                if transformed := _dqds_step(q, e, shift):
                    (q, e), total_shift = transformed, total_shift + shift
                    break
        if e:
            k = e.index(min(e))
            blocks += [
                (q[: k + 1], e[:k], total_shift),
                (q[k + 1 :], e[k + 1 :], total_shift),
            ]
        else:
            eigenvalues.append(total_shift + q[0])
    return eigenvalues


def _candidate_shifts(q: list[float], e: list[float]) -> list[float]:
    """Return shifts to try, largest first. The zero-shift pivots bracket the smallest value."""
    pivots = [q[0]]
    for e_i, q_next in zip(e, q[1:]):
        pivots.append(q_next * (pivots[-1] / (pivots[-1] + e_i)))
    if not (upper_bound := min(pivots)):
        return [0.0]
    ratio = 1 / sum(upper_bound / pivot for pivot in pivots)
    return [
        upper_bound * ratio**0.5,
        upper_bound * ratio * (1 - 4 * len(q) * EPSILON),
        0.0,
    ]


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list, list] | None:
    """Apply one dqds transform, or return None if `shift` exceeds the smallest eigenvalue."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q_i = pivot + e_i
        new_q.append(new_q_i)
        new_e.append(q_next * (e_i / new_q_i))
        pivot = q_next * (pivot / new_q_i) - shift
    return ([*new_q, pivot], new_e) if pivot >= 0 else None
