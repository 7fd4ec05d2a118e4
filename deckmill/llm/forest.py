"""A random forest trained with MLlib and compiled to SQL for inference.

As an SQL expression, the forest can score array elements within their row, which avoids an
explode, shuffle and re-aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Split:
    """A decision node: `low` if feature <= threshold, else `high`. Leaves are predicted classes."""

    feature: int
    threshold: float
    low: Split | int
    high: Split | int


@dataclass(frozen=True)
class Forest:
    trees: Sequence[Split | int]

    @classmethod
    def train(
        cls, examples: DataFrame, num_trees: int, max_depth: int, seed: int
    ) -> Forest:
        """Train on an array of doubles, `features`, and a boolean `label`."""
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
        model = classifier.fit(
            examples.select(
                array_to_vector(examples["features"]).alias("features"),
                examples["label"].cast("double").alias("label"),
            )
        )
        return cls(
            tuple(
                _parse_tree(_NODE_PATTERN.finditer(tree.toDebugString))
                for tree in model.trees
            )
        )

    def vote_share(self, features: str) -> str:
        """Return SQL for the fraction of trees that predict positive for the named feature array."""
        votes = " + ".join(_tree_to_sql(tree, features) for tree in self.trees)
        return f"({votes}) / {len(self.trees)}"


def _parse_tree(nodes: Iterator[re.Match]) -> Split | int:
    """Parse the next subtree from an iterator of nodes in preorder."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return int(float(prediction))
    return Split(int(feature), float(threshold), _parse_tree(nodes), _parse_tree(nodes))


def _tree_to_sql(tree: Split | int, features: str) -> str:
    if not isinstance(tree, Split):
        return str(tree)
    condition = f"{features}[{tree.feature}] <= {tree.threshold!r}D"
    return f"if({condition}, {_tree_to_sql(tree.low, features)}, {_tree_to_sql(tree.high, features)})"
