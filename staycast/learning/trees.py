"""Utilities for MLlib tree ensembles: reading saved node tables and combining forests into one model."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import groupby
from typing import ClassVar, Self

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import DataFrame, SparkSession

# The subset of fields read from the Parquet table of a saved MLlib ensemble.
_NODES_SCHEMA = "treeID int, nodeData struct<id: int, prediction: double, leftChild: int, split: struct<featureIndex: int>>"


class LazyEnsemble:
    """Mixin that defers wrapping an MLlib model's JVM trees until they are accessed.

    PySpark's own classes eagerly wrap every tree on model creation, at about a hundred JVM calls per tree.
    """

    jvm_class: ClassVar[str]

    @property
    def trees(self) -> list:
        """The individual decision tree models."""
        return super().trees

    @classmethod
    def fitted(cls, estimator: JavaEstimator, train_df: DataFrame) -> Self:
        """Fit a model like ``estimator.fit``, but return it as an instance of this class."""
        return estimator._copyValues(cls(estimator._fit_java(train_df)))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        model = cls(getattr(SparkSession.active()._jvm, cls.jvm_class).load(path))
        model._transfer_params_from_java()
        return model


class RegressionForest(LazyEnsemble, RandomForestRegressionModel):
    """A random forest regression model with lazily wrapped trees."""

    jvm_class = "org.apache.spark.ml.regression.RandomForestRegressionModel"


class ClassForest(LazyEnsemble, RandomForestClassificationModel):
    """A random forest classification model with lazily wrapped trees."""

    jvm_class = "org.apache.spark.ml.classification.RandomForestClassificationModel"


class TreeSum(LazyEnsemble, GBTRegressionModel):
    """An ensemble that predicts the weighted sum of its trees' predictions."""

    jvm_class = "org.apache.spark.ml.regression.GBTRegressionModel"


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved ensemble's nodes as ``tree``, ``node``, ``value`` and ``feature`` (null for leaves)."""
    nodes_df = (
        spark.read.schema(_NODES_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )
    feature_expr = "if(leftChild < 0, NULL, split.featureIndex) AS feature"
    return nodes_df.selectExpr(
        "treeID AS tree", "id AS node", "prediction AS value", feature_expr
    )


def split_counts(spark: SparkSession, path: str) -> Counter[int]:
    """Count a saved ensemble's splits by feature index. Only one count per feature is collected to the driver."""
    return Counter(
        dict(
            read_nodes(spark, path)
            .where("feature IS NOT NULL")
            .groupBy("feature")
            .count()
            .collect()
        )
    )


def leaf_values(spark: SparkSession, path: str) -> list[list[float]]:
    """Collect the leaf predictions of each tree in a small saved ensemble, in MLlib's leaf index order."""
    leaves = sorted(
        read_nodes(spark, path)
        .where("feature IS NULL")
        .select("tree", "node", "value")
        .collect()
    )
    return [
        [leaf.value for leaf in tree_leaves]
        for _, tree_leaves in groupby(leaves, lambda leaf: leaf.tree)
    ]


def combine_forests(
    forests: Iterable[RegressionForest], n_trees: int, weight: float
) -> TreeSum:
    """Combine the first ``n_trees`` trees from ``forests`` into one additive model, each scaled by ``weight``.

    ``forests`` is consumed only as far as needed. The constructor that takes trees exists only in Spark's JVM API.
    """
    jvm, n_copied = SparkSession.active()._jvm, 0
    new_array = jvm.java.lang.reflect.Array.newInstance
    regression = jvm.org.apache.spark.ml.regression
    trees = new_array(regression.DecisionTreeRegressionModel._java_lang_class, n_trees)
    weights = new_array(jvm.java.lang.Double.TYPE, n_trees)
    jvm.java.util.Arrays.fill(weights, float(weight))
    for forest in forests:
        n_to_copy = min(forest.getNumTrees, n_trees - n_copied)
        jvm.java.lang.System.arraycopy(
            forest._java_obj.trees(), 0, trees, n_copied, n_to_copy
        )
        if (n_copied := n_copied + n_to_copy) == n_trees:
            return TreeSum(
                regression.GBTRegressionModel(f"{forest.uid}_{n_trees}", trees, weights)
            )
    raise ValueError(f"The forests have only {n_copied} of {n_trees} trees.")
