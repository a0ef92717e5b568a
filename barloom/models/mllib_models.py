"""Build MLlib models from fitted parameters, so scoring and persistence work the same however a model was trained.

These models have no public constructor, so they are written to a scratch directory in MLlib's format and loaded back.
"""

import json
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barloom.reporting import create_small_df
from barloom.sources.files import HadoopFileSystem
from barloom.workspace import new_scratch_path


def build_mlp_model(
    spark: SparkSession, layers: Sequence[int], weights: np.ndarray
) -> Model:
    """Build an MLP model from flat ``weights``: each layer's (inputs, units) matrix followed by its biases."""
    weights_df = spark.createDataFrame([Row(weights=DenseVector(weights))])
    return _load_model(
        spark,
        MultilayerPerceptronClassificationModel,
        {"layers": list(layers)},
        {"data": weights_df},
    )


def build_logistic_model(
    spark: SparkSession, intercept: float, coefficients: np.ndarray
) -> Model:
    """Build a binary logistic regression model."""
    row = Row(
        numClasses=2,
        numFeatures=len(coefficients),
        interceptVector=DenseVector([intercept]),
        coefficientMatrix=DenseMatrix(
            1, len(coefficients), coefficients, isTransposed=True
        ),
        isMultinomial=False,
    )
    sizes = {name: F.col(name).cast("int") for name in ("numClasses", "numFeatures")}
    return _load_model(
        spark,
        LogisticRegressionModel,
        {},
        {"data": spark.createDataFrame([row]).withColumns(sizes)},
    )


def build_random_forest_model(
    spark: SparkSession, trees: Sequence[np.ndarray], n_features: int
) -> Model:
    """Build a random forest model from ``trees``, where each node's ``total`` is its positive-class count."""
    positive_rate = F.col("total") / F.col("count")
    nodes_df = _build_node_table(spark, trees).withColumns(
        {
            "prediction": (positive_rate > 0.5).cast("double"),
            "impurity": 2 * positive_rate * (1 - positive_rate),
            "impurityStats": F.array(F.col("count") - F.col("total"), "total"),
            # The Gini impurity of two classes is twice the variance of the label.
            "gain": 2 * F.col("gain"),
        }
    )
    tables = _build_ensemble_tables(
        nodes_df, "classification.DecisionTreeClassificationModel", [1.0] * len(trees)
    )
    params = {"impurity": "gini", "numTrees": len(trees)}
    sizes = {"numFeatures": n_features, "numTrees": len(trees)}
    return _load_model(
        spark, RandomForestClassificationModel, params, tables, numClasses=2, **sizes
    )


def build_gbt_model(
    spark: SparkSession,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    n_features: int,
) -> Model:
    """Build a GBT model from ``trees`` whose totals are residual sums. Split gains are known, but impurity is NaN."""
    nan = F.lit(float("nan"))
    nodes_df = _build_node_table(spark, trees).withColumns(
        {
            "prediction": F.col("total") / F.col("count"),
            "impurity": nan,
            "impurityStats": F.array("count", "total", nan),
        }
    )
    tables = _build_ensemble_tables(
        nodes_df, "regression.DecisionTreeRegressionModel", weights
    )
    params = {"impurity": "variance", "maxIter": len(trees)}
    return _load_model(
        spark,
        GBTClassificationModel,
        params,
        tables,
        numFeatures=n_features,
        numTrees=len(trees),
    )


def _build_node_table(spark: SparkSession, trees: Sequence[np.ndarray]) -> DataFrame:
    """Return a DataFrame of reachable nodes, with IDs assigned in breadth-first order within each tree."""
    tables = []
    for tree_id, tree in enumerate(trees):
        is_split = tree["gain"] > 0
        indices = np.r_[1, np.flatnonzero(is_split.repeat(2))]
        left_ids = np.where(
            is_split[indices], np.searchsorted(indices, 2 * indices), -1
        )
        id_columns = {
            "treeID": np.full(len(indices), tree_id),
            "id": np.arange(len(indices)),
            "leftChild": left_ids,
        }
        columns = {
            name: tree[name][indices]
            for name in ("input", "threshold", "gain", "count", "total")
        }
        tables.append(
            pa.table(
                columns
                | {name: values.astype(np.int32) for name, values in id_columns.items()}
            )
        )
    return spark.createDataFrame(pa.concat_tables(tables).combine_chunks())


def _build_ensemble_tables(
    nodes_df: DataFrame, tree_class: str, weights: Sequence[float]
) -> dict[str, DataFrame]:
    spark = nodes_df.sparkSession
    is_split = F.col("leftChild") >= 0
    split = F.struct(
        F.when(is_split, F.col("input")).otherwise(-1).alias("featureIndex"),
        F.when(is_split, F.array("threshold"))
        .otherwise(F.array())
        .alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        "id",
        "prediction",
        "impurity",
        "impurityStats",
        F.col("count").cast("long").alias("rawCount"),
        F.when(is_split, F.col("gain")).otherwise(-1.0).alias("gain"),
        "leftChild",
        F.when(is_split, F.col("leftChild") + 1).otherwise(-1).alias("rightChild"),
        split.alias("split"),
    )
    metadata = [
        (tree_id, _build_metadata_json(spark, tree_class, {}), float(weight))
        for tree_id, weight in enumerate(weights)
    ]
    return {
        "data": nodes_df.select("treeID", node.alias("nodeData")),
        "treesMetadata": create_small_df(
            spark, metadata, "treeID int, metadata string, weights double"
        ),
    }


def _load_model(
    spark: SparkSession,
    kind: type,
    params: dict,
    tables: Mapping[str, DataFrame],
    **sizes: int,
) -> Model:
    path = new_scratch_path(spark, "model")
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    metadata_json = _build_metadata_json(
        spark, f"classification.{kind.__name__}", params, **sizes
    )
    HadoopFileSystem(spark, path).publish_text(
        f"{path}/metadata/part-00000", metadata_json
    )
    return kind.load(path)


def _build_metadata_json(
    spark: SparkSession, name: str, params: dict, **sizes: int
) -> str:
    base_metadata = {
        "class": f"org.apache.spark.ml.{name}",
        "uid": uuid.uuid4().hex,
        "sparkVersion": spark.version,
    }
    return json.dumps(
        {
            **base_metadata,
            "timestamp": 0,
            "paramMap": params,
            "defaultParamMap": {},
            **sizes,
        }
    )
