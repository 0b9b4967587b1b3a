"""Model promotion: replace the live model only if a candidate outperforms it on events held out from both."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnrisk import folders
from txnrisk.model.evaluation import roc_auc
from txnrisk.model.scoring import Model
from txnrisk.model.training import FittedForest, load_model, save_model
from txnrisk.scratch import materialize
from txnrisk.sinks.snapshots import SnapshotStore


class ReleaseDecision(NamedTuple):
    """Each model's exact ROC AUC (None if a class is absent) and whether the candidate was promoted."""

    live_auc: float | None
    candidate_auc: float | None
    promoted: bool


def release_if_better(
    candidate: FittedForest,
    live_model: Model,
    holdout_events: DataFrame,
    candidates_path: str,
    model_path: str,
) -> tuple[DataFrame, ReleaseDecision]:
    """Save and evaluate the candidate, store the decision with it, and promote it to `model_path` if its AUC is higher.

    Returns the labelled `holdout_events` with their `live_score` and `candidate_score`, and the decision.
    """
    spark = holdout_events.sparkSession
    save_model(spark, candidate, candidates_path)
    scores = {
        "live_score": live_model.fraud_score(),
        "candidate_score": load_model(spark, candidates_path).fraud_score(),
    }
    scored = materialize(holdout_events.withColumns(scores))
    predictions = scored.unpivot("isfraud", list(scores), "model", "fraud_score")
    aucs = dict(
        roc_auc(predictions, ["model"])
        .filter(col("auc").isNotNull())
        .select("model", "auc")
        .collect()
    )
    decision = ReleaseDecision(
        *map(aucs.get, scores),
        bool(aucs) and aucs["candidate_score"] > aucs["live_score"],
    )
    folders.write_json(
        spark,
        f"{SnapshotStore(spark, candidates_path).current()}/decision.json",
        decision._asdict(),
    )
    if decision.promoted:
        save_model(spark, candidate, model_path)
    return scored, decision
