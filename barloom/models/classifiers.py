"""MLlib-based direction classifiers, trained on data pooled across all instruments.

A classifier is an immutable configuration. ``fit`` returns a fitted copy, so one classifier can be fitted to
several folds concurrently. ``CustomClassifier`` wraps any other MLlib classifier.

MLlib's per-row time and cache overhead is too high for large training sets. Above ``MAX_ESTIMATOR_ROWS``, the same
models are fitted on array blocks, still using every row. Their random draws differ from those of the MLlib estimators.
"""

import dataclasses
import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.errors import NotFittedError
from barloom.functions.numeric import finite
from barloom.models import mllib_models
from barloom.models.logistic import fit_logistic
from barloom.models.network import fit_network, network_margin
from barloom.models.scaling import Scaler, TrainingSet
from barloom.models.trees import MAX_DEPTH, fit_boosted_trees, fit_random_forest
from barloom.operators.splits import SEED
from barloom.workspace import get_shared_dir

log = logging.getLogger(__name__)

MAX_TREE_DEPTH = 30
MAX_ESTIMATOR_ROWS = 500_000

# Modulus applied to seeds, since NumPy rejects negative ones.
_SEEDS = 2**64


@dataclass(frozen=True, kw_only=True)
class Classifier(ABC):
    """Base class that wraps an MLlib estimator with feature scaling, fitting and scoring."""

    scale_inputs: bool = True
    scaler: Scaler | None = field(default=None, repr=False)
    model: Model | None = field(default=None, repr=False)

    @abstractmethod
    def estimator(self, training: TrainingSet) -> Estimator:
        """Return the estimator to fit, which reads MLlib's default ``features`` and ``label`` columns."""

    def fit(self, training: TrainingSet) -> Self:
        """Return a copy of this classifier fitted on all rows of ``training``."""
        if not training.has_both_classes:
            raise ValueError("Training rows must include both up and down labels")
        with_scaler = dataclasses.replace(self, scaler=training.scaler)
        is_large = training.n_rows > MAX_ESTIMATOR_ROWS
        fitted = (
            is_large and with_scaler._fit_on_blocks(training)
        ) or with_scaler._fit_estimator(training)
        log.info("Fitted %r on %d rows", self, training.n_rows)
        return fitted

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` of an up move and the ``predicted`` label; both are null if a feature is missing."""
        scored = self._transform(self._fitted_model(), rows)
        is_complete = ~F.exists(F.array(*map(finite, self.scaler.inputs)), F.isnull)
        probability = F.when(is_complete, self._up_probability())
        return scored.select(
            *rows.columns, probability.alias("probability")
        ).withColumn("predicted", self.calls_up(F.col("probability")).cast("int"))

    def calls_up(self, probability: Column) -> Column:
        """Apply the decision threshold, returning true where ``probability`` predicts an up move."""
        return probability > 0.5

    def _fit_estimator(self, training: TrainingSet) -> Self:
        spark = training.rows.sparkSession
        # Tree ensembles truncate their own lineage once the session has a checkpoint directory.
        get_shared_dir(spark)
        # Set the feature and class counts in the metadata so MLlib doesn't need extra passes to infer them.
        examples = training.rows.select(
            self._vector().alias(
                "features",
                metadata={"ml_attr": {"num_attrs": len(training.scaler.inputs)}},
            ),
            F.col("target")
            .cast("double")
            .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}),
        )
        model = self.estimator(training).fit(examples)
        fitted = self._with_model(model)
        if isinstance(model, HasTrainingSummary):
            # Drop the summary: its session would be shipped with every scoring task and is not always serializable.
            model._java_obj.setSummary(spark._jvm.scala.Option.empty())
        return fitted

    def _fit_on_blocks(self, training: TrainingSet) -> Self | None:
        """Fit a large training set on array blocks, or return None to fall back to the MLlib estimator."""
        return None

    def _examples(self, training: TrainingSet) -> DataFrame:
        """Select the features, scaled if configured, followed by the target."""
        return training.rows.select(
            *(column.cast("double") for column in (*self._inputs(), F.col("target")))
        )

    def _transform(self, model: Model, rows: DataFrame) -> DataFrame:
        """Add the columns required by ``_up_probability`` to ``rows``."""
        return model.transform(rows.withColumn("features", self._vector()))

    def _up_probability(self) -> Column:
        return vector_to_array(F.col("probability"))[1]

    def _with_model(self, model: Model) -> Self:
        return dataclasses.replace(self, model=model)

    def _fitted_model(self) -> Model:
        if self.model is None:
            raise NotFittedError(
                f"{type(self).__name__} has not been fitted; use the classifier that fit() returns"
            )
        return self.model

    def _inputs(self) -> list[Column]:
        return list(
            self.scaler.columns().values()
            if self.scale_inputs
            else map(F.col, self.scaler.inputs)
        )

    def _vector(self) -> Column:
        return array_to_vector(F.array(*self._inputs()))

    def _by_input(self, values: Sequence[float]) -> dict[str, float]:
        return dict(zip(self.scaler.inputs, map(float, values), strict=True))


@dataclass(frozen=True, kw_only=True)
class Logistic(Classifier):
    """Logistic regression minimizing ``c * summed log loss + l1_ratio * |w|_1 + (1 - l1_ratio) / 2 * |w|_2 ** 2``.

    The intercept is not penalized, and an infinite ``c`` disables regularization.
    """

    c: float = 1.0
    l1_ratio: float = 0.0
    max_iterations: int = 1000
    tolerance: float = 1e-12

    def __post_init__(self) -> None:
        if not (self.c > 0 and 0 <= self.l1_ratio <= 1):
            raise ValueError("c must be positive and l1_ratio between 0 and 1")

    def estimator(self, training: TrainingSet) -> Estimator:
        """Build the estimator. MLlib uses mean rather than summed loss, so ``regParam`` is divided by the row count."""
        return LogisticRegression(
            regParam=0.0 if math.isinf(self.c) else 1 / (self.c * training.n_rows),
            elasticNetParam=self.l1_ratio,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )

    def coefficients(self) -> dict[str, float]:
        """Return the fitted coefficients by feature name."""
        model = self._fitted_model()
        if not self.scale_inputs:
            log.warning(
                "The inputs were not scaled, so the size of a coefficient says nothing about its importance"
            )
        return self._by_input(model.coefficients.toArray())

    def _fit_on_blocks(self, training: TrainingSet) -> Self | None:
        if not self.scale_inputs:
            return None
        examples = self._examples(training)
        params = fit_logistic(
            examples,
            training.n_rows,
            self.c,
            self.l1_ratio,
            self.max_iterations,
            self.tolerance,
        )
        return self._with_model(
            mllib_models.build_logistic_model(examples.sparkSession, *params)
        )

    def _transform(self, model: Model, rows: DataFrame) -> DataFrame:
        return rows

    def _up_probability(self) -> Column:
        """Compute the probability as a column expression, avoiding MLlib's per-row vector allocation."""
        terms = zip(
            self._inputs(), self.model.coefficients.toArray().tolist(), strict=True
        )
        return 1 / (
            1
            + F.exp(
                -(sum(value * weight for value, weight in terms) + self.model.intercept)
            )
        )


@dataclass(frozen=True, kw_only=True)
class TreeEnsemble(Classifier):
    """Base class for random forests and gradient boosting. ``max_depth=None`` uses MLlib's maximum depth."""

    scale_inputs: bool = False
    trees: int = 100
    max_depth: int | None = 5
    min_leaf_rows: int = 50
    seed: int = SEED

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total impurity reduction; all zeros if no tree has a split."""
        return self._by_input(self._fitted_model().featureImportances.toArray())

    def _suits_blocks(self) -> bool:
        """Check whether block training applies. It allocates every node of a level, which is wasteful in deep trees."""
        return (
            self.max_depth in range(1, MAX_DEPTH + 1)
            and min(self.trees, self.min_leaf_rows) >= 1
        )

    def _tree_settings(self) -> dict[str, int]:
        depth = MAX_TREE_DEPTH if self.max_depth is None else self.max_depth
        return {
            "maxDepth": depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": self.seed,
        }


@dataclass(frozen=True, kw_only=True)
class RandomForest(TreeEnsemble):
    """Bagged trees that consider ``sqrt(n_features)`` features at each split."""

    def estimator(self, training: TrainingSet) -> Estimator:
        """Build an estimator that grows all trees in one pass per level, caching node IDs to avoid re-traversal."""
        return RandomForestClassifier(
            numTrees=self.trees,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            **self._tree_settings(),
        )

    def _fit_on_blocks(self, training: TrainingSet) -> Self | None:
        if not self._suits_blocks():
            return None
        examples = self._examples(training)
        seed = self.seed % _SEEDS
        trees = fit_random_forest(
            examples,
            training.n_rows,
            self.trees,
            self.max_depth,
            self.min_leaf_rows,
            seed,
        )
        return self._with_model(
            mllib_models.build_random_forest_model(
                examples.sparkSession, trees, len(self.scaler.inputs)
            )
        )


@dataclass(frozen=True, kw_only=True)
class GradientBoosting(TreeEnsemble):
    """Shallow trees fitted sequentially to the gradient of the logistic loss."""

    max_depth: int | None = 3
    learning_rate: float = 0.1

    def estimator(self, training: TrainingSet) -> Estimator:
        """Build an estimator that makes one pass over the data per level of each tree."""
        return GBTClassifier(
            maxIter=self.trees, stepSize=self.learning_rate, **self._tree_settings()
        )

    def _fit_on_blocks(self, training: TrainingSet) -> Self | None:
        if not (self._suits_blocks() and 0 < self.learning_rate <= 1):
            return None
        examples = self._examples(training)
        weights = [1.0] + [self.learning_rate] * (self.trees - 1)
        trees = fit_boosted_trees(
            examples, training.n_rows, weights, self.max_depth, self.min_leaf_rows
        )
        model = mllib_models.build_gbt_model(
            examples.sparkSession, trees, weights, len(self.scaler.inputs)
        )
        return self._with_model(model)


@dataclass(frozen=True, kw_only=True)
class NeuralNet(Classifier):
    """A feed-forward network with sigmoid activations, trained with full-batch L-BFGS.

    Training stops early once the relative improvement in loss falls below ``tolerance``.
    """

    hidden_layers: tuple[int, ...] = (32, 16)
    max_iterations: int = 100
    tolerance: float = 1e-6
    seed: int = SEED
    losses: tuple[float, ...] = field(default=(), repr=False)

    def estimator(self, training: TrainingSet) -> Estimator:
        """Build a multilayer perceptron with a softmax output over the down and up classes."""
        layers = [len(training.scaler.inputs), *self.hidden_layers, 2]
        return MultilayerPerceptronClassifier(
            layers=layers,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            seed=self.seed,
        )

    def calls_up(self, probability: Column) -> Column:
        """Apply an inclusive threshold, so a probability of exactly 0.5 predicts an up move."""
        return probability >= 0.5

    def loss_history(self) -> list[float]:
        """Return the mean training log loss after each iteration."""
        self._fitted_model()
        return list(self.losses)

    def _fit_on_blocks(self, training: TrainingSet) -> Self:
        layers = self.estimator(training).getLayers()
        examples = self._examples(training)
        solver_args = (self.max_iterations, self.tolerance, self.seed % _SEEDS)
        weights, losses = fit_network(examples, training.n_rows, layers, *solver_args)
        model = mllib_models.build_mlp_model(examples.sparkSession, layers, weights)
        return dataclasses.replace(self, model=model, losses=tuple(losses))

    def _transform(self, model: Model, rows: DataFrame) -> DataFrame:
        return rows

    def _up_probability(self) -> Column:
        """Compute the probability directly from the weights, since MLlib would rebuild its matrices for every row."""
        margin = network_margin(
            self.model.getLayers(), self.model.weights.toArray(), self._inputs()
        )
        return 1 / (1 + F.exp(-margin))

    def _with_model(self, model: Model) -> Self:
        # Skip the first entry of MLlib's objective history, which is the loss before training.
        return dataclasses.replace(
            self, model=model, losses=tuple(model.summary().objectiveHistory[1:])
        )


@dataclass(frozen=True, kw_only=True)
class CustomClassifier(Classifier):
    """Wrapper for any MLlib classifier that uses the default column names.

    Classifiers without a probability output, such as a linear SVM, are scored by applying the logistic function to the
    decision value. This preserves their predictions and AUC, but is not a calibrated probability.
    """

    prototype: Estimator

    def estimator(self, training: TrainingSet) -> Estimator:
        """Return a copy of ``prototype`` so that fits can run concurrently."""
        return self.prototype.copy()

    def _up_probability(self) -> Column:
        if self.prototype.hasParam("probabilityCol"):
            return super()._up_probability()
        return 1 / (1 + F.exp(-vector_to_array(F.col("rawPrediction"))[1]))
