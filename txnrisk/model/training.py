"""Train, save and load class-balanced random forests."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, ceil, col, get, log1p

from txnrisk import folders
from txnrisk.functions.features import MODEL_INPUTS, TYPE_CODES, bounded, model_inputs
from txnrisk.functions.numbers import finite, zero_if_null
from txnrisk.model.growing import grow_forest
from txnrisk.model.sampling import balanced_class_weights, class_sizes
from txnrisk.model.scoring import ForestModel
from txnrisk.schemas import FOREST_NODE, MONEY_COLUMNS
from txnrisk.session import cached, core_count
from txnrisk.settings import ForestSettings
from txnrisk.sinks.snapshots import SnapshotStore

# MLlib caches a sample count and node id per row and tree, and reads them at every level: 2.7 KB/row for 200 trees.
_MAX_MLLIB_ROWS = 100_000
_SMALL_TASK_ROWS = 2_000
_MAX_CONCURRENT_FITS = 3

Item = TypeVar("Item")
Result = TypeVar("Result")


def _bounded_inputs(inputs: Sequence[str], type_codes: Mapping[str, int]) -> Column:
    return array(*map(bounded, model_inputs(inputs, type_codes).values()))


def _with_feature_vector(
    df: DataFrame, inputs: Sequence[str], type_codes: Mapping[str, int]
) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(_bounded_inputs(inputs, type_codes))
    )


def _prepare_training_set(
    df: DataFrame, id_column: str, class_counts: tuple[int, int]
) -> DataFrame:
    """Add a class-balancing `weight`, then repartition and sort the labelled rows deterministically.

    MLlib draws bootstrap samples by row position, so a partition recomputed after executor loss must have the
    same row order. Similar transfers are sorted together because they update the same tree nodes.
    """
    num_partitions = min(
        core_count(df.sparkSession), math.ceil(sum(class_counts) / _SMALL_TASK_ROWS)
    )
    magnitudes = (
        ceil(log1p(finite(name)) / width)
        for width in (100, 2)
        for name in MONEY_COLUMNS
    )
    partitioned = balanced_class_weights(df, class_counts).repartition(
        num_partitions, id_column
    )
    return partitioned.sortWithinPartitions("type", *magnitudes, id_column)


@dataclass(frozen=True)
class FittedForest:
    """A newly trained forest, with the input features and type codes it must always be served with.

    `trees` is either an MLlib model or a table with the `FOREST_NODE` columns.
    """

    trees: RandomForestClassificationModel | DataFrame
    inputs: Sequence[str]
    type_codes: Mapping[str, int]

    def score(self, transfers: DataFrame) -> DataFrame:
        """Add `fraud_score`. Scores are the same after saving and reloading the model."""
        if isinstance(self.trees, DataFrame):
            model = ForestModel.from_nodes(self.trees, self.inputs, self.type_codes)
            return transfers.withColumn("fraud_score", model.fraud_score())
        scored = self.trees.transform(
            _with_feature_vector(transfers, self.inputs, self.type_codes)
        )
        fraud_probability = zero_if_null(get(vector_to_array(col("probability")), 1))
        return scored.select(*transfers.columns, fraud_probability.alias("fraud_score"))


def train_forest(
    df: DataFrame,
    id_column: str,
    settings: ForestSettings = ForestSettings(),
    inputs: Sequence[str] = MODEL_INPUTS,
    type_codes: Mapping[str, int] = TYPE_CODES,
) -> FittedForest:
    """Fit a class-balanced forest with bootstrap sampling, Gini impurity and sqrt feature subsampling per split.

    Small datasets use MLlib. Larger ones use `grow_forest`, which applies the same rules with its own random sampling.
    """
    class_counts = class_sizes(df)
    if not any(class_counts):
        raise ValueError("there are no labelled rows to train on")
    if sum(class_counts) > _MAX_MLLIB_ROWS:
        examples = df.select(
            id_column, _bounded_inputs(inputs, type_codes), col("isfraud").cast("int")
        )
        return FittedForest(
            grow_forest(
                examples.toDF("id", "inputs", "isfraud"), class_counts, settings
            ),
            inputs,
            type_codes,
        )
    classifier = RandomForestClassifier(
        labelCol="isfraud",
        weightCol="weight",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
        bootstrap=True,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
    )
    training_df = _with_feature_vector(
        _prepare_training_set(df, id_column, class_counts), inputs, type_codes
    )
    with cached(training_df.select("features", "isfraud", "weight")) as examples:
        model = classifier.fit(examples)
    # Disable unused output columns, since each costs another traversal of every tree.
    return FittedForest(
        model.setRawPredictionCol("").setPredictionCol(""), inputs, type_codes
    )


def _to_node_table(saved_trees: DataFrame) -> DataFrame:
    """Convert trees saved by MLlib to the `FOREST_NODE` schema."""
    node = col("nodeData")
    return saved_trees.select(
        "treeID",
        node["id"],
        node["split"]["featureIndex"],
        zero_if_null(get(node["split"]["leftCategoriesOrThreshold"], 0)),
        node["leftChild"],
        node["rightChild"],
        *(zero_if_null(get(node["impurityStats"], label)) for label in (0, 1)),
    ).toDF(*FOREST_NODE.names)


def _publish_model(
    spark: SparkSession,
    path: str,
    write_trees: Callable[[str], None],
    inputs: Sequence[str],
    type_codes: Mapping[str, int],
) -> None:
    def write_snapshot(folder: str) -> None:
        write_trees(folder)
        folders.write_json(
            spark,
            f"{folder}/inputs.json",
            {"inputs": list(inputs), "type_codes": dict(type_codes)},
        )

    SnapshotStore(spark, path).publish(write_snapshot)


def save_model(spark: SparkSession, forest: FittedForest, path: str) -> None:
    """Atomically publish the forest as the current model at `path`. Concurrent readers get the previous version."""
    if isinstance(forest.trees, DataFrame):
        import_model(forest.trees, path, forest.inputs, forest.type_codes)
        return
    writer = forest.trees.write().session(spark)
    _publish_model(
        spark,
        path,
        lambda folder: writer.save(f"{folder}/mllib"),
        forest.inputs,
        forest.type_codes,
    )


def import_model(
    nodes: DataFrame,
    path: str,
    inputs: Sequence[str] = MODEL_INPUTS,
    type_codes: Mapping[str, int] = TYPE_CODES,
) -> None:
    """Like `save_model`, but for an externally trained forest given as a table with the `FOREST_NODE` columns."""
    trees = nodes.select(*FOREST_NODE.names)
    _publish_model(
        nodes.sparkSession,
        path,
        lambda folder: trees.write.parquet(f"{folder}/nodes"),
        inputs,
        type_codes,
    )


def load_model(
    spark: SparkSession, path: str, version: int | None = None
) -> ForestModel:
    """Load the current model at `path`, or an earlier `version`, with its saved input features and type codes."""
    folder = SnapshotStore(spark, path).folder(version)
    if folders.exists(spark, f"{folder}/nodes"):
        nodes = spark.read.parquet(f"{folder}/nodes")
    else:
        nodes = _to_node_table(spark.read.parquet(f"{folder}/mllib/data"))
    return ForestModel.from_nodes(
        nodes, **folders.read_json(spark, f"{folder}/inputs.json")
    )


def fit_concurrently(
    spark: SparkSession, fit: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `fit` on the items concurrently, since a single fit leaves the cluster idle between its many short jobs."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), item) for item in items
        ]
        return [future.result() for future in futures]
