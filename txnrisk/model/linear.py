"""Logistic regression, used as an interpretable baseline for the random forest."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, lit

from txnrisk import folders
from txnrisk.functions.features import TYPE_CODES, bounded, model_inputs
from txnrisk.functions.numbers import signed_log
from txnrisk.model.sampling import balanced_class_weights
from txnrisk.session import cached
from txnrisk.sinks.snapshots import SnapshotStore

RIDGE_PENALTY = 0.005

# Training stops once a step's predicted loss reduction falls below this tolerance.
_CONVERGENCE_TOLERANCE = 1e-12
_MAX_ITERATIONS = 200


def linear_terms() -> dict[str, Column]:
    """Return the one-hot encoded type (first category dropped) and the signed log of every other feature."""
    features = model_inputs()
    type_code = features.pop("type_enc")
    indicators = {
        f"is_{name.lower()}": (type_code == code).cast("double")
        for name, code in TYPE_CODES.items()
        if code
    }
    return indicators | {
        f"log_{name}": signed_log(bounded(value)) for name, value in features.items()
    }


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a coefficient for each of the `linear_terms`. Scoring uses native Spark SQL expressions."""

    intercept: float
    coefficients: Mapping[str, float]

    def fraud_score(self) -> Column:
        """Return the sigmoid of the intercept plus the weighted terms."""
        weighted_terms = (
            self.coefficients[name] * term for name, term in linear_terms().items()
        )
        return 1 / (1 + exp(-sum(weighted_terms, lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish this model as the current version at `path`."""
        SnapshotStore(spark, path).publish(
            lambda folder: folders.write_json(
                spark, f"{folder}/linear.json", asdict(self)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the current model at `path`."""
        return cls(
            **folders.read_json(
                spark, f"{SnapshotStore(spark, path).current()}/linear.json"
            )
        )


def _partial_sums(
    batches: Iterator[pa.RecordBatch], parameters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the weight, log loss, gradient and Hessian over one partition, flattened into (index, value) rows."""
    sums = np.zeros(2 + len(parameters) + len(parameters) ** 2)
    for batch in batches:
        label, weight, *terms = (column.to_numpy() for column in batch.columns)
        design = np.stack([np.ones(len(label)), *terms])
        margin = np.einsum("i,ir->r", parameters, design)
        softplus = np.logaddexp(0, margin)
        probability = np.exp(margin - softplus)
        sums += np.r_[
            weight.sum(),
            (weight * (softplus - label * margin)).sum(),
            np.einsum("ir,r->i", design, weight * (probability - label)),
            np.einsum(
                "ir,jr->ij", design * weight * probability * (1 - probability), design
            ).ravel(),
        ]
    yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})


def _mean_loss(
    examples: DataFrame, parameters: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the weighted mean log loss, its gradient and its Hessian in one pass over the examples."""
    partials = examples.mapInArrow(
        partial(_partial_sums, parameters=parameters), "cell long, value double"
    )
    total_weight, *sums = (
        value for _, value in sorted(partials.groupBy("cell").sum("value").collect())
    )
    loss, gradient, hessian = np.split(
        np.array(sums) / total_weight, [1, 1 + len(parameters)]
    )
    return loss[0], gradient, hessian.reshape(len(parameters), -1)


def train_linear(df: DataFrame, penalty: float = RIDGE_PENALTY) -> LinearModel:
    """Minimize the class-balanced log loss plus `penalty` times the sum of the squared coefficients.

    The features are few and highly correlated. Newton's method converges in about ten passes over the data,
    whereas a first-order method would need many times more.
    """
    terms = linear_terms()
    ridge = np.r_[0, np.full(len(terms), penalty)]
    best_params = np.zeros(len(ridge))
    best_loss = math.inf
    step = np.zeros(len(ridge))
    feature_columns = (term.alias(name) for name, term in terms.items())
    with cached(
        balanced_class_weights(df).select("isfraud", "weight", *feature_columns)
    ) as examples:
        for _ in range(_MAX_ITERATIONS):
            trial_params = best_params + step
            loss, gradient, hessian = _mean_loss(examples, trial_params)
            loss, gradient = (
                loss + ridge @ trial_params**2,
                gradient + 2 * ridge * trial_params,
            )
            if loss > best_loss + _CONVERGENCE_TOLERANCE:
                step /= 2
                continue
            best_params, best_loss, step = (
                trial_params,
                loss,
                -np.linalg.solve(hessian + np.diag(2 * ridge), gradient),
            )
            if -gradient @ step < _CONVERGENCE_TOLERANCE:
                intercept, *coefficients = (best_params + step).tolist()
                return LinearModel(intercept, dict(zip(terms, coefficients)))
    raise RuntimeError(f"the regression did not settle in {_MAX_ITERATIONS} passes")
