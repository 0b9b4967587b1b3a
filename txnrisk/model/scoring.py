"""Batch and streaming scoring. A model is broadcast once; scoring itself needs no shuffle."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, pandas_udf, struct

from txnrisk import folders
from txnrisk.functions.features import (
    MODEL_INPUTS,
    TYPE_CODES,
    feature_vector,
    model_inputs,
)
from txnrisk.model.forest import (
    Forest,
    compile_forest,
    compute_path_contributions,
    find_leaf_nodes,
)
from txnrisk.operators.alerts import flag_fraud, select_scored_records
from txnrisk.operators.events import deduplicate_events, with_event_time
from txnrisk.schemas import FOREST_NODE, SCORING_FIELDS, wire_name
from txnrisk.settings import ALERT_THRESHOLD

# 200 complete trees of depth 12 have 1.6 million nodes, regardless of training set size.
MAX_FOREST_NODES = 4_000_000
MAX_MODEL_BYTES = 512 << 20

# Small enough for the rows-by-trees arrays to fit in the CPU cache.
_BLOCK_ROWS = 256


class Model(Protocol):
    """Interface for models that score a transfer from its raw fields."""

    def fraud_score(self) -> Column:
        """Return the fraud probability, from 0 to 1."""


def _mean_over_trees(
    forest: Forest, vectors: pa.ListArray, node_values: np.ndarray
) -> np.ndarray:
    features = vectors.flatten().to_numpy().reshape(-1, len(forest.cuts))
    blocks = np.array_split(features, len(features) // _BLOCK_ROWS + 1)
    return np.concatenate(
        [
            node_values.take(find_leaf_nodes(forest, block), 0).mean(1)
            for block in blocks
        ]
    )


def _mark_nondeterministic(udf: Any) -> Callable[..., Column]:
    """Mark a UDF as nondeterministic so Spark does not re-evaluate it for every filter on its result."""
    return udf.asNondeterministic()


@dataclass(frozen=True)
class ForestModel:
    """A random forest with the input features and type codes it was trained on."""

    arrays: Broadcast
    base_score: float
    inputs: Sequence[str]
    type_codes: Mapping[str, int]

    @classmethod
    def from_nodes(
        cls,
        nodes: DataFrame,
        inputs: Sequence[str] = MODEL_INPUTS,
        type_codes: Mapping[str, int] = TYPE_CODES,
    ) -> Self:
        """Load a single forest from a table with the `schemas.FOREST_NODE` columns."""
        table = nodes.select(*FOREST_NODE.names).limit(MAX_FOREST_NODES + 1).toArrow()
        if not 0 < table.num_rows <= MAX_FOREST_NODES:
            raise ValueError(
                f"a forest must have between 1 and {MAX_FOREST_NODES} nodes"
            )
        forest = compile_forest(table, len(inputs))
        arrays = nodes.sparkSession.sparkContext.broadcast(tuple(forest))
        return cls(
            arrays,
            float(forest.fraud_share[forest.roots].mean()),
            tuple(inputs),
            dict(type_codes),
        )

    def fraud_score(self) -> Column:
        """Return a transfer's leaf fraud probability, averaged over all trees."""
        return self.score_vector(feature_vector(self.inputs, self.type_codes))

    def score_vector(self, vector: Column) -> Column:
        """Score an array of zero-filled features in `inputs` order."""
        arrays = self.arrays

        @arrow_udf("double")
        def forest_score(vectors: pa.Array) -> pa.Array:
            forest = Forest(*arrays.value)
            return pa.array(_mean_over_trees(forest, vectors, forest.fraud_share))

        return _mark_nondeterministic(forest_score)(vector)

    def contributions(self) -> Column:
        """Return each feature's contribution to the score relative to `base_score`, in `inputs` order."""
        arrays = self.arrays

        @arrow_udf("array<double>")
        def forest_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            forest = Forest(*arrays.value)
            path_contributions = compute_path_contributions(forest)
            for vectors in batches:
                means = _mean_over_trees(forest, vectors, path_contributions)
                yield pa.ListArray.from_arrays(
                    np.arange(0, means.size + 1, means.shape[1]), means.ravel()
                )

        return _mark_nondeterministic(forest_contributions)(
            feature_vector(self.inputs, self.type_codes)
        )


class Estimator(Protocol):
    """An externally trained model with a scikit-learn-style interface."""

    def predict_proba(self, inputs: pd.DataFrame) -> Any:
        """Return the (legitimate, fraud) probabilities for each row of named features."""


def _check_model_size(size: int) -> None:
    if size > MAX_MODEL_BYTES:
        raise ValueError(
            f"the model takes {size} bytes; at most {MAX_MODEL_BYTES} are broadcast"
        )


@dataclass(frozen=True)
class PythonModel:
    """Serves any `Estimator`, which is broadcast once and unpickled once per task.

    `column_names` lists the names the estimator expects for the nine features.
    """

    pickled: Broadcast
    type_codes: Mapping[str, int]
    column_names: Sequence[str]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        estimator: Estimator,
        type_codes: Mapping[str, int] = TYPE_CODES,
        column_names: Sequence[str] = MODEL_INPUTS,
    ) -> Self:
        """Pickle and broadcast an in-memory estimator."""
        pickled = cloudpickle.dumps(estimator)
        _check_model_size(len(pickled))
        return cls(spark.sparkContext.broadcast(pickled), type_codes, column_names)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, type_codes: Mapping[str, int] = TYPE_CODES
    ) -> Self:
        """Load a pickled model trained on historical CSV data, whose feature names match the CSV headers.

        Unpickling runs code from the file on the executors, so load only files that you trust.
        """
        _check_model_size(folders.size_in_bytes(spark, path))
        pickled = spark.sparkContext.broadcast(folders.read_bytes(spark, path))
        return cls(pickled, type_codes, [wire_name(name) for name in MODEL_INPUTS])

    def fraud_score(self) -> Column:
        """Return the estimator's positive-class probability for the zero-filled features."""
        pickled = self.pickled

        @pandas_udf("double")
        def estimator_score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            estimator = cloudpickle.loads(pickled.value)
            for batch in batches:
                yield pd.Series(np.asarray(estimator.predict_proba(batch), float)[:, 1])

        values = model_inputs(type_codes=self.type_codes).values()
        feature_columns = (
            value.alias(name)
            for name, value in zip(self.column_names, values, strict=True)
        )
        return _mark_nondeterministic(estimator_score)(struct(*feature_columns))


def score_transactions(
    transfers: DataFrame, model: Model, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Add `fraud_score` and `is_fraud_pred`. Missing values are treated as 0, but the source columns are unchanged."""
    return flag_fraud(
        transfers.withColumn("fraud_score", model.fraud_score()), threshold
    )


def build_record_scorer(
    model: Model, threshold: float, keep: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform from events to scored records plus the `keep` columns. It is built only once per stream."""
    score = model.fraud_score()

    def score_records(events: DataFrame) -> DataFrame:
        return select_scored_records(
            flag_fraud(
                with_event_time(events).withColumn("fraud_score", score), threshold
            ),
            *keep,
        )

    return score_records


def score_first_deliveries(
    events: DataFrame,
    model: Model,
    threshold: float = ALERT_THRESHOLD,
    keep: Sequence[str] = ("msg_offset",),
) -> DataFrame:
    """Apply `deduplicate_events` to a batch DataFrame and return the scored records plus the `keep` columns."""
    return deduplicate_events(events, *SCORING_FIELDS, *keep).transform(
        build_record_scorer(model, threshold, keep)
    )
