"""Evaluate training configurations with cross-validation and walk-forward backtests."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from txnrisk.functions.numbers import integer_divide
from txnrisk.model.evaluation import roc_auc
from txnrisk.model.sampling import class_sizes, stratified_folds
from txnrisk.model.training import fit_concurrently, train_forest
from txnrisk.scratch import ScratchSpace, materialize
from txnrisk.settings import ForestSettings

CANDIDATE_FORESTS = (
    ForestSettings(50, 4),
    ForestSettings(50, 8),
    ForestSettings(200, 12),
)


@dataclass(frozen=True)
class Trial:
    """Cross-validation results for one candidate. The AUCs are None if no fold contains both classes."""

    settings: ForestSettings
    tested_rows: int
    tested_frauds: int
    mean_auc: float | None
    min_auc: float | None


def _summarize_trial(settings: ForestSettings, fold_metrics: list[Row]) -> Trial:
    aucs = [fold.auc for fold in fold_metrics if fold.auc is not None]
    fraud_count = sum(fold.positives for fold in fold_metrics)
    row_count = fraud_count + sum(fold.negatives for fold in fold_metrics)
    return Trial(
        settings,
        row_count,
        fraud_count,
        fmean(aucs) if aucs else None,
        min(aucs, default=None),
    )


def cross_validate(
    df: DataFrame,
    id_column: str,
    candidates: Sequence[ForestSettings] = CANDIDATE_FORESTS,
    num_folds: int = 3,
) -> list[Trial]:
    """Run stratified k-fold cross-validation, using the same folds for every candidate."""
    spark = df.sparkSession
    folds = stratified_folds(df, id_column, num_folds)
    with ScratchSpace(spark) as scratch:

        def score_fold(run: tuple[int, int]) -> DataFrame:
            candidate, fold = run
            is_test = col("fold") == fold
            scored = train_forest(
                folds.filter(~is_test), id_column, candidates[candidate]
            ).score(folds.filter(is_test))
            return scratch.save(
                scored.select(
                    lit(candidate).alias("candidate"), "fold", "isfraud", "fraud_score"
                )
            )

        runs = [
            (candidate, fold)
            for candidate in range(len(candidates))
            for fold in range(num_folds)
        ]
        scores = reduce(DataFrame.union, fit_concurrently(spark, score_fold, runs))
        metrics = roc_auc(scores, ["candidate", "fold"]).collect()
    return [
        _summarize_trial(settings, [row for row in metrics if row.candidate == i])
        for i, settings in enumerate(candidates)
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean AUC, breaking ties by the lowest `max_depth`."""
    return max(
        trials, key=lambda trial: (trial.mean_auc or 0.0, -trial.settings.max_depth)
    )


def walk_forward_validate(
    df: DataFrame,
    id_column: str,
    num_periods: int = 4,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Split labelled history into equal periods by `step` and score each with a forest trained on earlier periods.

    The first period produces no rows. Scores are null when the earlier periods do not contain both classes.
    """
    history = df.filter(col("step") >= 1)
    last_step = history.select(F.max("step")).first()[0] or 1
    period_no = integer_divide(
        num_periods * col("step").cast("long") + (last_step - 1), last_step
    )
    history = history.withColumn("period_no", period_no.cast("int"))

    def score_period(period: int) -> DataFrame:
        train_df = history.filter(col("period_no") < period)
        test_df = history.filter(col("period_no") == period)
        class_counts = class_sizes(train_df)
        if all(class_counts):
            scored = train_forest(train_df, id_column, settings).score(test_df)
        else:
            scored = test_df.withColumn("fraud_score", lit(None).cast("double"))
        train_rows = lit(sum(class_counts)).cast("long").alias("train_rows")
        return materialize(
            scored.select(id_column, "isfraud", "period_no", train_rows, "fraud_score")
        )

    return reduce(
        DataFrame.union,
        fit_concurrently(df.sparkSession, score_period, range(2, num_periods + 1)),
    )
