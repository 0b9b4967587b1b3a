"""Standard training pipeline: split, fit, save, and evaluate the saved model on a holdout set."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from txnrisk.functions.features import TYPE_CODES
from txnrisk.model.evaluation import classification_report, roc_auc
from txnrisk.model.sampling import stratified_split
from txnrisk.model.scoring import ForestModel, score_transactions
from txnrisk.model.training import load_model, save_model, train_forest
from txnrisk.scratch import ScratchSpace
from txnrisk.settings import ForestSettings
from txnrisk.sinks.snapshots import SnapshotStore

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """The reloaded `model`, the `rows` with their train/test assignment, and the test set `report`."""

    model: ForestModel
    rows: DataFrame
    report: DataFrame


def train_and_report(
    labelled: DataFrame,
    id_column: str,
    model_path: str,
    report_path: str,
    settings: ForestSettings = ForestSettings(),
    type_codes: Mapping[str, int] = TYPE_CODES,
) -> TrainingRun:
    """Fit a forest using a stratified 80/20 train/test split, save it, and write its test metrics.

    The report is a `classification_report` with an added `roc_auc` column, rounded to four decimals.
    """
    spark = labelled.sparkSession
    split_df = stratified_split(labelled, id_column, seed=settings.seed)
    is_test = col("split") == "test"
    save_model(
        spark,
        train_forest(
            split_df.filter(~is_test), id_column, settings, type_codes=type_codes
        ),
        model_path,
    )
    model = load_model(spark, model_path)
    with ScratchSpace(spark) as scratch:
        predictions = scratch.save(
            score_transactions(split_df.filter(is_test), model).select(
                "isfraud", "fraud_score"
            )
        )
        auc = roc_auc(predictions).select(F.round("auc", 4)).first()[0]
        report = classification_report(predictions).withColumn(
            "roc_auc", lit(auc).cast("double")
        )
        _log.info(
            "saved the model at %s; area under the ROC curve on held-out rows: %s",
            model_path,
            auc,
        )
        return TrainingRun(
            model, split_df, SnapshotStore(spark, report_path).replace(report)
        )
