"""Batch scoring of stored transactions and diagnostics for the saved random forest models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.functions.features import TYPE_CODES
from txnrisk.model import diagnostics
from txnrisk.model.rules import AccountDrainScorecard
from txnrisk.model.scoring import (
    Estimator,
    PythonModel,
    score_first_deliveries,
    score_transactions,
)
from txnrisk.operators import alerts
from txnrisk.operators.features import filter_labelled
from txnrisk.operators.messages import parse_transactions
from txnrisk.plans.common import (
    CHALLENGER,
    resolve_job_folder,
    load_saved_forest,
    read_unique_events,
)
from txnrisk.schemas import MODEL_FIELDS
from txnrisk.scratch import materialize
from txnrisk.sinks.snapshots import SnapshotStore
from txnrisk.sources.tables import read_table


def select_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, deduplicate and score the archived raw messages in one batch, and return the resulting alerts."""
    events = parse_transactions(read_table(spark, data_dir, "txn_messages"))
    return alerts.select_alerts(
        score_first_deliveries(events, load_saved_forest(spark, data_dir))
    )


def score_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the full transaction history with the live model, overwriting any previous output."""
    scored = score_transactions(
        read_table(spark, data_dir, "txn_history"), load_saved_forest(spark, data_dir)
    )
    table = SnapshotStore(
        spark, f"{resolve_job_folder(spark, out_dir, 'history-scores')}/history_scores"
    )
    return table.replace(
        scored.select("row_id", "amount", "isfraud", "fraud_score", "is_fraud_pred")
    )


def score_with_external_model(
    spark: SparkSession, data_dir: str, estimator: Estimator = AccountDrainScorecard()
) -> DataFrame:
    """Score every delivered transaction with an external estimator, by default a rule-based scorecard."""
    scored = score_transactions(
        read_table(spark, data_dir, "txn_events"), PythonModel.of(spark, estimator)
    )
    return scored.select(
        "msg_offset", "event_id", "amount", "fraud_score", "is_fraud_pred"
    )


def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score events with the live and challenger models, write their disagreements, and summarize agreement by label."""
    live = load_saved_forest(spark, data_dir)
    challenger = load_saved_forest(spark, data_dir, CHALLENGER)
    events = read_unique_events(spark, data_dir, "isfraud", *MODEL_FIELDS)
    scored = materialize(
        diagnostics.score_live_and_challenger(events, live, challenger)
    )
    disagreements = SnapshotStore(
        spark, f"{resolve_job_folder(spark, out_dir, 'comparison')}/disagreements"
    )
    disagreements.replace(scored.filter(col("live_pred") != col("challenger_pred")))
    return diagnostics.summarize_model_agreement(scored)


def type_code_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew by counting live predictions that change with incorrect alphabetical type codes."""
    alphabetical_codes = {name: code for code, name in enumerate(sorted(TYPE_CODES))}
    events = read_table(spark, data_dir, "txn_events")
    return diagnostics.measure_type_code_skew(
        events, load_saved_forest(spark, data_dir), alphabetical_codes
    )


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature score contributions for every alert raised by the live model."""
    return diagnostics.explain_alerts(
        read_unique_events(spark, data_dir, *MODEL_FIELDS),
        load_saved_forest(spark, data_dir),
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the live model's error on labelled history when each feature is permuted."""
    history = filter_labelled(read_table(spark, data_dir, "txn_history"))
    return diagnostics.permutation_importance(
        history, "row_id", load_saved_forest(spark, data_dir)
    )
