"""Model training, tuning and backtesting jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from txnrisk.functions.features import MODEL_INPUTS, model_inputs
from txnrisk.model.evaluation import compute_metrics_by_group
from txnrisk.model.holdout import train_and_report
from txnrisk.model.linear import train_linear
from txnrisk.model.release import release_if_better
from txnrisk.model.sampling import class_sizes
from txnrisk.model.scoring import score_transactions
from txnrisk.model.training import import_model, load_model, save_model, train_forest
from txnrisk.model.validation import (
    select_best_trial,
    cross_validate,
    walk_forward_validate,
)
from txnrisk.operators.alerts import flag_fraud
from txnrisk.operators.features import filter_labelled
from txnrisk.operators.velocity import VELOCITY_INPUTS, with_counts_on_arrival
from txnrisk.plans.common import (
    forest_nodes,
    resolve_job_folder,
    load_history_store,
    read_unique_events,
)
from txnrisk.schemas import MODEL_FIELDS
from txnrisk.scratch import materialize
from txnrisk.sinks.snapshots import SnapshotStore
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.streaming.job import StreamJob

LAST_TRAINING_BATCH = 4

_TRIAL_SCHEMA = "trees int, max_depth int, tested_rows long, tested_frauds long, mean_auc double, min_auc double, chosen boolean"
_PREDICTION_COLUMNS = ("fraud_score", "is_fraud_pred")


def _read_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(read_table(spark, data_dir, "txn_history"))


def train_fraud_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv: str | None = None,
) -> DataFrame:
    """Train a random forest on the CSV history, save it with its holdout report, and score every record.

    `csv` optionally specifies files to train on instead of `history_lines`.
    """
    folder = resolve_job_folder(spark, out_dir, "training")
    records = load_history_store(spark, data_dir, folder, csv).valid()
    run = train_and_report(records, "line_id", f"{folder}/model", f"{folder}/report")
    return score_transactions(run.rows, run.model).select(
        "line_id", "isfraud", "split", *_PREDICTION_COLUMNS
    )


def train_and_serve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a random forest on the typed history, save it, then load it in a streaming job to score live events."""
    folder = resolve_job_folder(spark, out_dir, "train-and-serve")
    train_and_report(
        _read_labelled_history(spark, data_dir),
        "row_id",
        f"{folder}/model",
        f"{folder}/report",
    )

    with StreamJob(spark, f"{folder}/serving") as job:
        model = load_model(spark, f"{folder}/model")
        type_enc = (
            model_inputs(type_codes=model.type_codes)["type_enc"]
            .cast("int")
            .alias("type_enc")
        )
        scored = score_transactions(stream_table(spark, data_dir, "txn_events"), model)
        scores = job.append(
            "scores",
            scored.select(
                "msg_offset", "event_id", "isfraud", type_enc, *_PREDICTION_COLUMNS
            ),
        )
        job.catch_up()
    return scores.read()


def train_with_velocity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain with added sender velocity features on batches through `LAST_TRAINING_BATCH`, then score later ones."""
    path = f"{resolve_job_folder(spark, out_dir, 'velocity-model')}/model"
    fields = (
        "msg_offset",
        "batch_no",
        "nameorig",
        "timestamp_ms",
        "isfraud",
        *MODEL_FIELDS,
    )
    events = materialize(
        with_counts_on_arrival(
            materialize(read_unique_events(spark, data_dir, *fields))
        )
    )
    is_train = col("batch_no") <= LAST_TRAINING_BATCH
    inputs = (*MODEL_INPUTS, *VELOCITY_INPUTS)
    save_model(
        spark,
        train_forest(
            filter_labelled(events.filter(is_train)), "msg_offset", inputs=inputs
        ),
        path,
    )
    scored = score_transactions(events.filter(~is_train), load_model(spark, path))
    return scored.select("event_id", "isfraud", *VELOCITY_INPUTS, "fraud_score")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a candidate on history plus early batches; promote it only if it beats the live model on later batches.

    The served model is stored in `model`, initialized from the 'live' forest. Later runs are evaluated against it.
    """
    folder = resolve_job_folder(spark, out_dir, "release")
    if not SnapshotStore(spark, serving_path := f"{folder}/model").exists():
        import_model(forest_nodes(spark, data_dir), serving_path)
    events = materialize(
        filter_labelled(
            read_unique_events(spark, data_dir, "batch_no", "isfraud", *MODEL_FIELDS)
        )
    )
    is_train = col("batch_no") <= LAST_TRAINING_BATCH
    history, recent_events = (
        df.select(
            concat(lit(f"{key}="), key).alias("example_id"), "isfraud", *MODEL_FIELDS
        )
        for df, key in (
            (_read_labelled_history(spark, data_dir), "row_id"),
            (events.filter(is_train), "event_id"),
        )
    )
    candidate = train_forest(history.union(recent_events), "example_id")
    live_model = load_model(spark, serving_path)
    scored, decision = release_if_better(
        candidate,
        live_model,
        events.filter(~is_train),
        f"{folder}/candidates",
        serving_path,
    )
    return scored.select(
        "event_id",
        "isfraud",
        "live_score",
        "candidate_score",
        lit(decision.live_auc).cast("double").alias("live_auc"),
        lit(decision.candidate_auc).cast("double").alias("candidate_auc"),
        lit(decision.promoted).alias("promoted"),
        load_model(spark, serving_path).fraud_score().alias("served_score"),
    )


def train_logistic_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression baseline, then score the history. Scores are null if a class is missing."""
    history = _read_labelled_history(spark, data_dir)
    score = lit(None).cast("double")
    if all(class_sizes(history)):
        model = train_linear(history)
        model.save(spark, f"{resolve_job_folder(spark, out_dir, 'baseline')}/model")
        score = model.fraud_score()
    return history.select("row_id", "isfraud", score.alias("fraud_score"))


def tune_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune tree count and depth by cross-validation, then refit the best model on the full history and save it."""
    history = _read_labelled_history(spark, data_dir)
    trials = cross_validate(history, "row_id")
    best = select_best_trial(trials)
    save_model(
        spark,
        train_forest(history, "row_id", best.settings),
        f"{resolve_job_folder(spark, out_dir, 'tuning')}/model",
    )
    rows = [
        (
            t.settings.trees,
            t.settings.max_depth,
            t.tested_rows,
            t.tested_frauds,
            t.mean_auc,
            t.min_auc,
            t is best,
        )
        for t in trials
    ]
    return spark.createDataFrame(rows, _TRIAL_SCHEMA)


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each quarter of the history with a forest trained only on earlier ones, and write per-period metrics."""
    scores = walk_forward_validate(_read_labelled_history(spark, data_dir), "row_id")
    report = compute_metrics_by_group(
        flag_fraud(scores.dropna(subset=["fraud_score"])), ["period_no"]
    )
    SnapshotStore(
        spark, f"{resolve_job_folder(spark, out_dir, 'backtest')}/report"
    ).replace(report)
    return scores
