"""Neural irrigation models, trained on pooled data from all sites."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from furrowcast.functions.draws import random_bits
from furrowcast.learning.dataset import ModelDataset
from furrowcast.learning.learners import ReluRegressor
from furrowcast.learning.matrices import arrow_to_matrix
from furrowcast.learning.model import IRRIGATION, Model
from furrowcast.learning.scaling import Scaling
from furrowcast.learning.sharded_training import SHARD_ROWS, train_sharded

NEURAL_MODEL = "irrigation_neural"
EPOCHS = 80


@dataclass(frozen=True)
class TrainedNetwork:
    """A network's per-epoch parameter history, with its feature and target scaling."""

    learner: ReluRegressor
    scaling: Scaling
    history: np.ndarray

    def model(self, name: str = NEURAL_MODEL, epochs: int | None = None) -> Model:
        """Build a model from the parameters after `epochs` epochs (default: the final epoch)."""
        *features, _ = self.scaling.columns
        *means, target_mean = self.scaling.means
        *scales, target_scale = self.scaling.scales
        parameters = self.history[epochs - 1 if epochs else -1]
        layers = self.learner.layers(parameters, target_mean, target_scale)
        return Model(name, IRRIGATION, layers, features, means, scales)


def _build_examples(
    df: DataFrame, scaling: Scaling, *extra_columns: Column | str
) -> DataFrame:
    *inputs, target = scaling.z_scores().values()
    return df.select(*extra_columns, array(*inputs).alias("x"), target.alias("y"))


def train_networks(
    dataset: ModelDataset,
    learners: Sequence[ReluRegressor],
    epochs: int = EPOCHS,
    shard_rows: int = SHARD_ROWS,
) -> list[TrainedNetwork]:
    """Train each learner on the 'train' split, with scaling fitted on all splits except 'test'.

    The target is also standardised, so the same learning rate works for any unit of irrigation.
    """
    df = dataset.rows
    non_test_df = df.filter("split != 'test'")
    scaling = Scaling.fit(non_test_df, [*dataset.features, dataset.target]).repeatable()
    shard_key = random_bits(learners[0].seed, "shard", dataset.ids).alias("key")
    examples_df = _build_examples(df.filter("split = 'train'"), scaling, shard_key)
    histories = train_sharded(examples_df, learners, epochs, shard_rows)
    return [
        TrainedNetwork(learner, scaling, history)
        for learner, history in zip(learners, histories)
    ]


def learning_curve(df: DataFrame, network: TrainedNetwork) -> DataFrame:
    """Compute the per-epoch MAE of unclipped predictions on the 'train' and 'val' splits.

    All rows are scored with every epoch's parameters in a single pass.
    """
    learner = network.learner
    history = network.history
    target_scale = network.scaling.scales[-1]

    def sum_batch_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in pc.unique(batch["split"]):
                split_batch = batch.filter(pc.equal(batch["split"], split))
                x, y = arrow_to_matrix(split_batch["x"]), split_batch["y"].to_numpy()
                errors = [
                    np.abs(learner.output(parameters, x) - y).sum()
                    for parameters in history
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "epoch": np.arange(1, len(history) + 1, dtype=np.int32),
                        "split": pa.repeat(split, len(history)),
                        "n_rows": np.full(len(history), len(y)),
                        "error": np.multiply(errors, target_scale),
                    }
                )

    def sum_sql(column: str, split: str) -> str:
        return f"sum(if(split = '{split}', {column}, 0))"

    splits = ("train", "val")
    counts = [f"{sum_sql('n_rows', split)} AS n_{split}" for split in splits]
    losses = [
        f"try_divide({sum_sql('error', s)}, {sum_sql('n_rows', s)}) AS {s}_loss"
        for s in splits
    ]
    return (
        _build_examples(df.filter(col("split").isin(*splits)), network.scaling, "split")
        .mapInArrow(
            sum_batch_errors, "epoch int, split string, n_rows long, error double"
        )
        .groupBy("epoch")
        .agg(*map(expr, [*counts, *losses]))
    )
