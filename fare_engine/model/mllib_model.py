"""Convert trained trees to an MLlib model so all forests share the same scoring and persistence code."""

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession

from fare_engine.model.binning import Bins
from fare_engine.model.growing import TreeNode
from fare_engine.session import new_work_folder, create_small_df
from fare_engine.sources import files

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Sequence[TreeNode]],
    bins: Bins,
    regressor: RandomForestRegressor,
) -> RandomForestRegressionModel:
    """Write the trees in MLlib's format, truncated to the regressor's depth and with its parameters, then load them."""
    model_dir = new_work_folder(spark, "trees")
    max_depth = regressor.getMaxDepth()
    node_records = [
        {
            "treeID": tree_id,
            "nodeData": {"id": node_id, **_build_node_data(node, bins, max_depth)},
        }
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
        if node.depth <= max_depth
    ]
    tree_records = [
        {
            "treeID": tree_id,
            "metadata": _build_metadata_json(
                spark, "DecisionTree", {"maxDepth": max_depth}
            ),
            "weights": 1.0,
        }
        for tree_id in range(len(trees))
    ]
    create_small_df(spark, node_records, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{model_dir}/data"
    )
    create_small_df(spark, tree_records, _TREE_SCHEMA).coalesce(1).write.parquet(
        f"{model_dir}/treesMetadata"
    )
    params = {param.name: value for param, value in regressor.extractParamMap().items()}
    extra_metadata = {
        "numFeatures": sum(bins.feature_counts.values()),
        "numTrees": len(trees),
    }
    files.write_text(
        spark,
        f"{model_dir}/metadata/part-00000",
        _build_metadata_json(spark, "RandomForest", params, **extra_metadata),
    )
    return RandomForestRegressionModel.load(model_dir)


def _build_node_data(node: TreeNode, bins: Bins, max_depth: int) -> dict:
    """Build an MLlib node record. Impurity is NaN: predictions use only the mean, importances only gain and weight."""
    is_leaf = node.left is None or node.depth == max_depth
    feature, *threshold = (
        (-1,) if is_leaf else bins.feature_and_threshold(node.column, node.bin)
    )
    return {
        "prediction": node.total / node.weight if node.weight else 0.0,
        "impurity": float("nan"),
        "impurityStats": [node.weight, node.total, float("nan")],
        "rawCount": int(node.weight),
        "gain": -1.0 if is_leaf else node.gain,
        "leftChild": -1 if is_leaf else node.left,
        "rightChild": -1 if is_leaf else node.left + 1,
        "split": {
            "featureIndex": feature,
            "leftCategoriesOrThreshold": threshold,
            "numCategories": -1,
        },
    }


def _build_metadata_json(
    spark: SparkSession, kind: str, params: dict, **extra_metadata: int
) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.regression.{kind}RegressionModel",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"{kind}Regressor_{uuid.uuid4().hex[:12]}",
            "paramMap": params,
            "defaultParamMap": {},
            **extra_metadata,
        }
    )
