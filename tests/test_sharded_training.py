"""Compare both learning curves, epoch by epoch, with a reference loop over the same batches."""

import math
from unittest.mock import Mock, patch

import numpy as np
import pyarrow as pa
import pytest

from furrowcast.functions.draws import random_bits
from furrowcast.learning import classifier, neural, sharded_training
from furrowcast.learning.dataset import ModelDataset
from furrowcast.learning.learners import (
    ReluRegressor,
    SigmoidUnit,
    initial_state,
    run_epochs,
)
from furrowcast.session import session_setting
from furrowcast.sources.tables import SHUFFLE_SETTING, create_local_df
from tests.support import to_pandas

EPOCHS, N_ROWS = 4, 300
X = np.random.default_rng(0).normal(2, 3, (N_ROWS, 2)).astype(np.float32).astype(float)
EMBEDDING_SCHEMA = """
    path string, copy_no int, split string, class_name string, readable boolean,
    embedding array<float>
"""


def train_reference_model(learner, keys, x, y, shard_rows):
    """Run Adam (batch size 32) on each shard, averaging weights and moments after every epoch."""
    n_shards = math.ceil(len(y) / shard_rows)
    weights = learner.initial(x.shape[-1])
    x_by_epoch = np.broadcast_to(x, (EPOCHS, *x.shape[-2:]))
    state = np.array([weights, 0 * weights, 0 * weights])
    for epoch in range(EPOCHS):
        weighted_sum = 0
        for shard in range(n_shards):
            indices = np.array(
                [i for i in np.argsort(keys) if keys[i] % n_shards == shard]
            )
            rng = np.random.default_rng([learner.seed, shard, epoch])
            batches = np.split(
                indices[rng.permutation(len(indices))], range(32, len(indices), 32)
            )
            w, m, v = state
            for t, batch in enumerate(batches, epoch * len(batches) + 1):
                g = learner.gradient(w, x_by_epoch[epoch, batch], y[batch], rng)
                m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
                step_size = (
                    learner.learning_rate * math.sqrt(1 - 0.999**t) / (1 - 0.9**t)
                )
                w = w - step_size * m / (np.sqrt(v) + 1e-7)
            weighted_sum = weighted_sum + len(indices) * np.array([w, m, v])
        state = weighted_sum / len(y)
        yield state[0]


def collect_shard_keys(df, id_cols):
    return np.array(
        [row[0] for row in df.select(random_bits(42, "shard", id_cols)).collect()]
    )


def z_scores(values):
    return (values - values.mean(axis=0)) / values.std(axis=0)


@pytest.mark.parametrize("shard_rows", [N_ROWS, 50])
def test_network_learning_curve_matches_reference(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(sharded_training, "_SUMS_PER_TASK", 2)
    y = np.abs(X[:, 0] - X[:, 1])
    learner = ReluRegressor()
    rows = [
        (n, "train", *row) for n, row in enumerate(np.column_stack([X, y]).tolist())
    ]
    df = create_local_df(
        spark, rows, "log_id long, split string, a double, b double, y double"
    )
    dataset = ModelDataset.of(df, ["a", "b"], "y", keep=["split"])
    (network,) = neural.train_networks(dataset, [learner], EPOCHS, shard_rows)

    inputs, target = z_scores(X), z_scores(y)
    reference_weights = train_reference_model(
        learner, collect_shard_keys(df, ["log_id"]), inputs, target, shard_rows
    )
    expected = [
        y.std() * np.abs(learner.output(w, inputs) - target).mean()
        for w in reference_weights
    ]
    curve = to_pandas(neural.learning_curve(dataset.rows, network), "epoch")
    np.testing.assert_allclose(curve.train_loss, expected, rtol=1e-5)


@pytest.mark.parametrize(
    ("shard_rows", "standardise"), [(N_ROWS, False), (70, False), (70, True)]
)
def test_classifier_learning_curve_matches_reference(spark, shard_rows, standardise):
    y = (X[:, 0] > X[:, 1]).astype(int)
    learner = SigmoidUnit(learning_rate=0.02)
    rows = [
        (str(n), 0, "train", "ab"[y[n]], True, X[n].tolist()) for n in range(N_ROWS)
    ]
    df = create_local_df(spark, rows, EMBEDDING_SCHEMA)
    (history,) = classifier.train_units(
        df, ["a", "b"], [learner], EPOCHS, standardise, shard_rows
    )

    inputs = z_scores(X) if standardise else X
    reference_weights = train_reference_model(
        learner, collect_shard_keys(df, ["path", "copy_no"]), inputs, y, shard_rows
    )
    expected = [
        np.logaddexp(0, (1 - 2 * y) * (inputs @ w[:-1] + w[-1])).mean()
        for w in reference_weights
    ]
    curve = to_pandas(classifier.learning_curve(df, ["a", "b"], history), "epoch")
    np.testing.assert_allclose(curve.log_loss, expected, rtol=1e-5)


def test_trains_on_separate_augmented_copy_per_epoch(spark):
    y = (X[:, 0] > X[:, 1]).astype(int)
    learner = SigmoidUnit(learning_rate=0.02)
    augmented = np.float32(
        X + np.random.default_rng(1).normal(size=(EPOCHS, *X.shape))
    ).astype(float)
    rows = [
        (str(n), epoch + 1, "train", "ab"[y[n]], True, augmented[epoch, n].tolist())
        for epoch in range(EPOCHS)
        for n in range(N_ROWS)
    ]
    df = create_local_df(spark, rows, EMBEDDING_SCHEMA)
    (history,) = classifier.train_units(
        df,
        ["a", "b"],
        [learner],
        EPOCHS,
        standardise=False,
        shard_rows=70,
        copy_per_epoch=True,
    )
    keys = collect_shard_keys(df.where("copy_no = 1"), ["path"])
    np.testing.assert_allclose(
        history, [*train_reference_model(learner, keys, augmented, y, 70)], rtol=1e-5
    )


def test_vectorised_shard_training_matches_per_shard_training():
    learner = ReluRegressor()
    rng = np.random.default_rng(2)
    sizes = [5, 64, 70, 96, 101] * 20
    state = initial_state(learner, 2)
    matrices = [rng.normal(size=(size, 3)).astype(np.float32) for size in sizes]
    packed_shards = {
        "shard": range(100),
        "n_rows": sizes,
        "matrix": [m.tobytes() for m in matrices],
    }
    single_partition_df = Mock(
        mapInArrow=lambda train, _: list(train(iter([pa.record_batch(packed_shards)])))
    )
    with patch.object(
        ReluRegressor, "gradient", wraps=learner.gradient
    ) as gradient_spy:
        (sums,) = sharded_training._trained(single_partition_df, [learner], [state], 3)
    assert gradient_spy.call_count == 5

    expected = sum(
        len(rows)
        * run_epochs(learner, state, rows[:, :-1], rows[:, -1], range(3, 4), shard)
        for shard, rows in enumerate(map(np.float64, matrices))
    )
    high, low = np.frombuffer(sums["total"][0].as_py(), np.int64).reshape(2, 3, -1)
    np.testing.assert_allclose(
        (high + low / 2**30) / 2**10, expected, rtol=0, atol=1e-9
    )


def test_tasks_per_epoch_scale_with_data_size(spark, monkeypatch):
    examples = spark.range(400).selectExpr(
        "id AS key", "array(sin(id)) AS x", "cos(id) AS y"
    )
    n_cores = spark.sparkContext.defaultParallelism
    epoch_spy = Mock(wraps=sharded_training._trained)
    monkeypatch.setattr(sharded_training, "_trained", epoch_spy)

    def run_training():
        with session_setting(spark, SHUFFLE_SETTING, "200"):
            (history,) = sharded_training.train_sharded(
                examples, [ReluRegressor()], 1, 10
            )
        return epoch_spy.call_args.args[0].rdd.getNumPartitions(), history.tolist()

    n_tasks, weights = run_training()
    assert n_tasks == n_cores
    monkeypatch.setattr(sharded_training, "_VALUES_PER_TASK", 400 // n_cores)
    assert run_training() == (2 * n_cores, weights)
