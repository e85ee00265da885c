"""Frozen backbone networks that compute image embeddings."""

import hashlib
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from furrowcast.learning.matrices import build_forward_fn
from furrowcast.learning.model import Model
from furrowcast.operators.photos import IMAGE_SIZE
from furrowcast.sources.task_files import resolve_file_system

# Maps (n, size, size, 3) float32 images with values in [-1, 1] to n embeddings.
Embedder = Callable[[np.ndarray], np.ndarray]


class Backbone(Protocol):
    """A picklable specification of a network that takes `image_size` x `image_size` images."""

    image_size: int

    @property
    def sha256(self) -> str:
        """A digest of the weights, used to match a head to the backbone it was trained on."""

    def load(self) -> Embedder:
        """Load the network in the current process and return its embedding function."""


@dataclass(frozen=True)
class PatchBackbone:
    """Applies a saved model to non-overlapping square patches and averages the outputs.

    Patches are flattened in row, column, channel order. The patch size is inferred from the
    model's input dimension.
    """

    model: Model
    image_size: int = IMAGE_SIZE

    @property
    def sha256(self) -> str:
        digest = hashlib.sha256()
        for layer in self.model.layers:
            digest.update(layer.activation.encode())
            digest.update(
                np.column_stack([layer.weights, layer.bias]).astype("<f8").tobytes()
            )
        return digest.hexdigest()

    def load(self) -> Embedder:
        forward = build_forward_fn(self.model.layers, np.float32)
        patch_size = math.isqrt(len(self.model.layers[0].weights[0]) // 3)

        def embed(images: np.ndarray) -> np.ndarray:
            n_images = len(images)
            grid_size = images.shape[1] // patch_size
            patches = images.reshape(
                n_images, grid_size, patch_size, grid_size, -1
            ).swapaxes(2, 3)
            return forward(patches.reshape(n_images, grid_size * grid_size, -1)).mean(
                axis=1
            )

        return embed


@dataclass(frozen=True)
class OnnxBackbone:
    """A pretrained network without its top layer, stored as ONNX bytes in `content`.

    Supports channels-first and channels-last inputs. Feature maps are reduced by global average
    pooling.
    """

    content: bytes = field(repr=False)
    image_size: int = IMAGE_SIZE

    @classmethod
    def from_file(cls, uri: str, image_size: int = IMAGE_SIZE) -> "OnnxBackbone":
        """Read a backbone from an ONNX file, which only the submitting machine needs to access."""
        file_system, path = resolve_file_system(uri)
        with file_system.open_input_file(path) as file:
            return cls(file.read(), image_size)

    @classmethod
    def from_table(cls, backbones_df: DataFrame, name: str) -> "OnnxBackbone":
        """Look up a backbone by name in a table of backbone_name, image_size and content."""
        row = backbones_df.filter(col("backbone_name") == name).first()
        if row is None:
            raise ValueError(f"There is no pretrained backbone named '{name}'")
        return cls(bytes(row.content), row.image_size)

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.content).hexdigest()

    def load(self) -> Embedder:
        """Load the network, caching it in the Python worker for reuse across tasks."""
        from pyspark.ml.model_cache import ModelCache

        cache_key = uuid.UUID(self.sha256[:32])
        if not ModelCache.get(cache_key):
            ModelCache.add(cache_key, self._started())
        return ModelCache.get(cache_key)

    def _started(self) -> Embedder:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            self.content, options, ["CPUExecutionProvider"]
        )
        (input_spec,) = session.get_inputs()
        channel_axis = 1 if input_spec.shape[1] == 3 else -1

        def embed(images: np.ndarray) -> np.ndarray:
            inputs = np.ascontiguousarray(np.moveaxis(images, -1, channel_axis))
            # Some networks are exported with a fixed batch size of 1.
            batches = inputs[:, None] if input_spec.shape[0] == 1 else [inputs]
            outputs = np.concatenate(
                [session.run(None, {input_spec.name: x})[0] for x in batches]
            )
            channels_first = np.moveaxis(outputs, channel_axis, 1)
            return channels_first.reshape(*channels_first.shape[:2], -1).mean(axis=2)

        return embed
