"""Convert trained trees to an MLlib model for JVM-only scoring and standard persistence."""

import json
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from regulars.churn.boosting import BoostSettings, Node
from regulars.sources.local import local_frame
from regulars.sources.scratch import scratch_path

_NODE_SCHEMA = """id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"""


def as_mllib_model(
    spark: SparkSession, trees: Sequence[Node], settings: BoostSettings, features: int
) -> GBTClassificationModel:
    """Write the trees in MLlib's persistence format and load them as a model."""

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": class_name,
            "timestamp": 0,
        }
        config = {
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(header | config | sizes)

    params = {
        "labelCol": "churn",
        "impurity": "variance",
        "maxIter": settings.trees,
        "maxDepth": settings.max_depth,
        "stepSize": float(settings.learning_rate),
        "minInstancesPerNode": settings.min_leaf_weight,
        "subsamplingRate": float(settings.row_share),
        "featureSubsetStrategy": str(float(settings.column_share)),
    }
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        params,
        numFeatures=features,
        numTrees=len(trees),
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    rows = [
        (
            i,
            tree_metadata,
            float(settings.tree_weight(i)),
            json.dumps(_flatten_tree(tree, 0)),
        )
        for i, tree in enumerate(trees)
    ]
    trees_df = local_frame(
        spark, rows, "treeID int, metadata string, weights double, nodes string"
    )
    trees_df = trees_df.coalesce(1)
    model_path = scratch_path(spark, "ensemble")
    nodes = F.explode(F.from_json("nodes", f"array<struct<{_NODE_SCHEMA}>>")).alias(
        "nodeData"
    )
    trees_df.select("treeID", nodes).write.parquet(f"{model_path}/data")
    trees_df.drop("nodes").write.parquet(f"{model_path}/treesMetadata")
    trees_df.filter("treeID = 0").select(F.lit(model_metadata)).write.text(
        f"{model_path}/metadata"
    )
    return GBTClassificationModel.load(model_path)


def _flatten_tree(node: Node, node_id: int) -> list[dict]:
    """Flatten a subtree into pre-order records. A node's impurity is the variance of its leaves."""
    descendants: list[dict] = []
    child_ids = [-1, -1]
    sum_squares = 0.0 if node.children else node.weight * node.value**2
    for i, child in enumerate(node.children):
        child_ids[i] = node_id + 1 + len(descendants)
        child_records = _flatten_tree(child, child_ids[i])
        sum_squares += child_records[0]["impurityStats"][2]
        descendants += child_records
    record = {
        "id": node_id,
        "prediction": node.value,
        "impurity": max(0.0, sum_squares / (node.weight or 1) - node.value**2),
        "impurityStats": [node.weight, node.weight * node.value, sum_squares],
        "rawCount": node.users,
        "gain": node.gain,
        "leftChild": child_ids[0],
        "rightChild": child_ids[1],
        "split": {
            "featureIndex": node.column,
            "leftCategoriesOrThreshold": [node.cut] if node.children else [],
            "numCategories": -1,
        },
    }
    return [record, *descendants]
