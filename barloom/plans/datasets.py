"""Queries that label, split and scale datasets for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.models.scaling import standardize
from barloom.operators import datasets, splits
from barloom.operators.features import MODEL_INPUTS, WEEK
from barloom.operators.metrics import scorecard
from barloom.plans.inputs import load_close_panel, examples
from barloom.workspace import checkpoint

SPLIT_COLUMNS = ("ticker", "trade_date", "split", "target")


def labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten features per ticker and day, labelled by whether the next close is higher."""
    return datasets.build_dataset(load_close_panel(spark, data_dir))


def continuous_target_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten features per ticker and day, with the five-day forward return as the target."""
    dataset = datasets.build_dataset(
        load_close_panel(spark, data_dir), horizon=WEEK, target_type="continuous"
    )
    return dataset.drop("forward_return")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count up and down labels per ticker and add the up ratio of the whole dataset."""
    balance_df = checkpoint(
        datasets.compute_class_balance(_load_labels(spark, data_dir), by=["ticker"])
    )
    return balance_df.withColumn(
        "overall_up_ratio",
        balance_df.selectExpr("sum(n_up) / sum(n_up + n_down)").scalar(),
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows into train (the first 80% of the dates) and test (the rest)."""
    return splits.split_dataset(
        checkpoint(_load_labels(spark, data_dir)), method="time"
    ).select(*SPLIT_COLUMNS)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows, holding out a reproducible random 20% for testing."""
    return splits.split_dataset(_load_labels(spark, data_dir), method="random").select(
        *SPLIT_COLUMNS
    )


def walk_forward_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to five rolling folds, each training on 60% of the dates and testing on the next 10%."""
    dataset = checkpoint(_load_labels(spark, data_dir))
    return splits.assign_folds(
        dataset, splits.build_walk_forward_folds(dataset)
    ).select("fold", *SPLIT_COLUMNS)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the model inputs using statistics from the training rows only."""
    dataset = splits.time_split(labelled_dataset(spark, data_dir))
    return standardize(dataset, MODEL_INPUTS).select(*SPLIT_COLUMNS, *MODEL_INPUTS)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for a fixed rule that predicts an up day after a down week."""
    score = -F.col("mom_5d")
    dataset = splits.time_split(checkpoint(_load_labels(spark, data_dir, "mom_5d")))
    return scorecard(
        dataset.withColumns({"score": score, "predicted": (score > 0).cast("int")}),
        score="score",
    )


def _load_labels(spark: SparkSession, data_dir: str, *shown: str) -> DataFrame:
    """Load the rows of ``labelled_dataset``, selecting only the keys, the target and the ``shown`` columns."""
    return examples(spark, data_dir).select("ticker", "trade_date", "target", *shown)
