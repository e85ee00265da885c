"""Arrow batches as NumPy matrices, and dense layers applied to them inside a task."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from furrowcast.learning.model import Layer


def arrow_to_matrix(vectors: pa.Array) -> np.ndarray:
    """An Arrow array of equally long lists as a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow array of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


_ACTIVATIONS = {
    "linear": lambda x: x,
    "relu": lambda x: np.maximum(x, 0),
    "sigmoid": sigmoid,
}


def build_forward_fn(
    layers: Sequence[Layer], dtype: type = np.float64
) -> Callable[[np.ndarray], np.ndarray]:
    """The layers as a function from rows of inputs to rows of outputs."""
    steps = [
        (
            np.array(layer.weights, dtype).T,
            np.array(layer.bias, dtype),
            layer.activation,
        )
        for layer in layers
    ]

    def apply(values: np.ndarray) -> np.ndarray:
        for weights, bias, activation in steps:
            values = values @ weights
            values += bias
            values = _ACTIVATIONS[activation](values)
        return values

    return apply
