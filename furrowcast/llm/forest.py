"""Random forests trained with Spark ML and scored with plain SQL expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, expr, lit

from furrowcast.columns import DEFAULT_SEED
from furrowcast.functions.expressions import quoted, sql_double
from furrowcast.sources.files import join_path
from furrowcast.sources.scratch import scratch_path


@dataclass(frozen=True)
class Forest:
    """Random forest whose trees are SQL expressions computing P(True) from feature columns."""

    trees: tuple[str, ...]

    def probability(self) -> Column:
        """Return the positive-class probability averaged over all trees."""
        tree_probs = array(*map(expr, self.trees))
        return aggregate(tree_probs, lit(0.0), lambda acc, x: acc + x) / len(self.trees)


def fit_forest(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    n_trees: int,
    max_depth: int,
    seed: int = DEFAULT_SEED,
) -> Forest:
    """Train on materialized rows with numeric `features` and a boolean `label`, all non-null.

    If only one class is present, the forest always predicts it. With no examples, it predicts True.
    """
    min_label, max_label = examples.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return Forest((sql_double(max_label is not False),))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    target = col(label).cast("double").alias("label")
    estimator = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)
    model = estimator.fit(vectors.select("features", target))

    model_path = scratch_path(examples.sparkSession, "forest")
    model.save(model_path)
    node_rows = examples.sparkSession.read.parquet(
        join_path(model_path, "data")
    ).collect()
    nodes = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in node_rows
    }
    return Forest(
        tuple(_tree_to_sql(nodes, tree_id, 0, features) for tree_id in range(n_trees))
    )


def _tree_to_sql(
    nodes: Mapping[tuple, Row], tree_id: int, node_id: int, features: Sequence[str]
) -> str:
    node = nodes[tree_id, node_id]
    if node["leftChild"] < 0:
        n_false, n_true = node["impurityStats"]
        return sql_double(n_true / (n_false + n_true) if n_false + n_true else 0.5)
    feature = quoted(features[node["split"]["featureIndex"]])
    threshold = sql_double(node["split"]["leftCategoriesOrThreshold"][0])
    left, right = (
        _tree_to_sql(nodes, tree_id, node[side], features)
        for side in ("leftChild", "rightChild")
    )
    return f"IF({feature} <= {threshold}, {left}, {right})"
