"""Tests for train/test splits and model training, persistence and evaluation."""

import json
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, when

from tests.odd_tables import transfer
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    frame,
    pairwise_auc,
    records,
    run_sql,
    write_tables,
)
from txnrisk.functions.features import MODEL_INPUTS
from txnrisk.model.evaluation import classification_report, roc_auc
from txnrisk.model.holdout import train_and_report
from txnrisk.model.linear import LinearModel
from txnrisk.model.sampling import stratified_folds, stratified_split
from txnrisk.model.scoring import score_transactions
from txnrisk.model.training import (
    fit_concurrently,
    load_model,
    save_model,
    train_forest,
)
from txnrisk.model.type_codes import codes_for_model, learn_type_codes
from txnrisk.model.validation import Trial, select_best_trial, walk_forward_validate
from txnrisk.operators.features import build_input_table, filter_labelled
from txnrisk.plans import features, training, training_sql
from txnrisk.settings import ForestSettings
from txnrisk.sinks.snapshots import SnapshotStore
from txnrisk.sources.tables import read_table

SMALL_FOREST = ForestSettings(trees=5, max_depth=5)


@pytest.fixture
def odd_history(spark, odd_data_dir):
    return filter_labelled(read_table(spark, odd_data_dir, "txn_history"))


def make_labeled_rows(spark, legit_count, fraud_count):
    return spark.range(legit_count + fraud_count).select(
        "id", (col("id") >= legit_count).cast("int").alias("isfraud")
    )


@pytest.mark.parametrize(("legit", "frauds"), [(0, 0), (2, 0), (3, 1), (60_013, 2002)])
def test_stratified_split_holds_out_20_percent_of_each_class(spark, legit, frauds):
    test_rows = records(
        stratified_split(make_labeled_rows(spark, legit, frauds), "id").where(
            col("split") == "test"
        )
    )
    assert Counter(row["isfraud"] for row in test_rows) == Counter(
        {0: round(legit / 5), 1: round(frauds / 5)}
    )


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    def get_test_ids(df, seed):
        return {
            row.id
            for row in stratified_split(df, "id", seed=seed)
            .where(col("split") == "test")
            .collect()
        }

    df = make_labeled_rows(spark, 5000, 0)
    test_ids = get_test_ids(df, 42)
    assert test_ids == get_test_ids(df.repartition(7), 42) != get_test_ids(df, 43)
    assert 450 < sum(row_id < 2500 for row_id in test_ids) < 550


def test_split_is_written_as_train_and_test_partitions(
    spark, odd_data_dir, odd_history, tmp_path
):
    split_df = features.stratified_split(spark, odd_data_dir, str(tmp_path))
    assert_tables_equal(split_df.drop("split"), odd_history.select("row_id", "isfraud"))
    assert sorted(path.name for path in tmp_path.glob("split/*/split=*")) == [
        "split=test",
        "split=train",
    ]


def test_leakage_audit_counts_test_rows_duplicated_in_training_set(spark, tmp_path):
    rng = Random(0)
    originals = [transfer(rng) for _ in range(80)]
    source_ids = [
        rng.choice([0, rng.randrange(80), rng.randrange(80)]) for _ in range(300)
    ]
    rows = [
        originals[source_id] | {"row_id": i, "isfraud": int(rng.random() < 0.3)}
        for i, source_id in enumerate(source_ids)
    ]
    data_dir = write_tables(tmp_path, txn_history=rows)
    split_rows = records(features.stratified_split(spark, data_dir))
    train_pairs = {
        (source_ids[row["row_id"]], row["isfraud"])
        for row in split_rows
        if row["split"] == "train"
    }
    expected = []
    for label in (0, 1):
        test_ids = [
            source_ids[row["row_id"]]
            for row in split_rows
            if (row["split"], row["isfraud"]) == ("test", label)
        ]
        leak_counts = (
            sum((source_id, train_label) in train_pairs for source_id in test_ids)
            for train_label in (label, 1 - label)
        )
        expected.append((label, len(test_ids), *leak_counts))
    assert_rows_equal(features.split_leakage_audit(spark, data_dir), expected)


def test_folds_differ_by_at_most_one_row_per_class(spark):
    fold_sizes = (
        stratified_folds(make_labeled_rows(spark, 10_001, 2), "id", 3)
        .groupBy("isfraud", "fold")
        .count()
    )
    assert sorted(row["count"] for row in fold_sizes.collect()) == [
        1,
        1,
        3333,
        3334,
        3334,
    ]


def test_evaluation_metrics_match_known_values(spark):
    scored_df = frame(
        spark,
        "isfraud int, fraud_score double",
        zip([0, 0, 0, 1, 1], [0.1, 0.5, 0.8, 0.5, 0.9]),
    )
    assert_rows_equal(roc_auc(scored_df), [(2, 3, 0.75)])
    assert_rows_equal(roc_auc(scored_df.where(col("isfraud") == 0)), [(0, 3, None)])
    expected = [
        ("0", *[2 / 3] * 3, 3),
        ("1", 0.5, 0.5, 0.5, 2),
        ("accuracy", None, None, 0.6, 5),
    ]
    expected += [("macro avg", *[7 / 12] * 3, 5), ("weighted avg", 0.6, 0.6, 0.6, 5)]
    assert_rows_equal(classification_report(scored_df), expected)


def test_saved_model_replaces_previous_and_scores_identically_after_load(
    spark, odd_history, tmp_path
):
    save_model(
        spark, train_forest(odd_history, "row_id", ForestSettings(1, 1)), str(tmp_path)
    )
    type_codes = codes_for_model(learn_type_codes(odd_history))
    fitted = train_forest(
        odd_history, "row_id", SMALL_FOREST, (*MODEL_INPUTS, "step"), type_codes
    )
    save_model(spark, fitted, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.type_codes == type_codes
    assert_tables_equal(
        score_transactions(odd_history, loaded).drop("is_fraud_pred"),
        fitted.score(odd_history),
    )


def test_holdout_rows_do_not_influence_model(odd_history, tmp_path):
    def train(df):
        return train_and_report(
            df, "row_id", f"{tmp_path}/model", f"{tmp_path}/report", SMALL_FOREST
        )

    first_run = train(odd_history)
    perturbed_amount = when(col("split") == "test", 1e9 * col("isfraud")).otherwise(
        col("amount")
    )
    second_run = train(
        first_run.rows.withColumn("amount", perturbed_amount).drop("split")
    )
    assert_tables_equal(
        score_transactions(odd_history, first_run.model),
        score_transactions(odd_history, second_run.model),
    )


@pytest.mark.parametrize("label", [0, 1])
def test_forest_trained_on_single_class_always_predicts_it(
    spark, odd_history, tmp_path, label
):
    save_model(
        spark,
        train_forest(
            odd_history.where(col("isfraud") == label), "row_id", SMALL_FOREST
        ),
        str(tmp_path),
    )
    scores = odd_history.select(
        load_model(spark, str(tmp_path)).fraud_score()
    ).distinct()
    assert_rows_equal(scores, [(float(label),)])


def test_training_from_csv_reports_holdout_metrics(spark, data_dir, tmp_path):
    rows = records(training.train_fraud_model(spark, data_dir, str(tmp_path)))
    test_rows = [row for row in rows if row["split"] == "test"]
    report = {
        row["report_row"]: row
        for row in records(SnapshotStore(spark, f"{tmp_path}/report").read())
    }
    assert report["1"]["support"] == round(sum(row["isfraud"] for row in rows) / 5)
    assert report["1"]["roc_auc"] == round(pairwise_auc(test_rows), 4) >= 0.8


def test_model_trained_on_history_meets_min_auc_on_live_events(spark, data_dir):
    scored_df = training.train_and_serve(spark, data_dir)
    events_df = read_table(spark, data_dir, "txn_events")
    passthrough_columns = ["msg_offset", "event_id", "isfraud"]
    expected_df = build_input_table(events_df, *passthrough_columns).select(
        *passthrough_columns, col("type_enc").cast("int")
    )
    assert_tables_equal(scored_df.select(*expected_df.columns), expected_df)
    assert pairwise_auc(records(scored_df)) >= 0.85


def test_model_with_velocity_features_meets_min_auc_on_later_batches(
    spark, data_dir, tmp_path
):
    scored_df = training.train_with_velocity(spark, data_dir, str(tmp_path))
    assert_tables_equal(
        scored_df.drop("fraud_score"), run_sql(training_sql.COUNTS_ON_ARRIVAL, data_dir)
    )
    assert load_model(spark, f"{tmp_path}/model").inputs == (
        *MODEL_INPUTS,
        "count_30s",
        "count_60s",
    )
    assert pairwise_auc(records(scored_df)) >= 0.82


def test_backtest_scores_each_period_using_earlier_periods(spark, data_dir, tmp_path):
    scored_df = training.walk_forward_backtest(spark, data_dir, str(tmp_path))
    assert_tables_equal(
        scored_df.drop("fraud_score"), run_sql(training_sql.BACKTEST_PERIODS, data_dir)
    )
    assert_rows_equal(
        SnapshotStore(spark, f"{tmp_path}/report").read().select("period_no"),
        [(2,), (3,), (4,)],
    )
    assert pairwise_auc(records(scored_df)) >= 0.85


def test_backtest_scores_are_null_when_training_data_has_single_class(spark):
    labels = {1: 0, 2: 1, 4: 0}
    rows = [
        {"row_id": step, "step": step, "isfraud": label, "amount": 1.0 + label}
        for step, label in labels.items()
    ]
    scored_df = walk_forward_validate(
        frame(spark, "txn_history", rows), "row_id", settings=SMALL_FOREST
    )
    assert_rows_equal(
        scored_df.select("period_no", "train_rows", isnull("fraud_score")),
        [(2, 1, True), (4, 2, False)],
    )


def test_tuning_evaluates_every_row_once_and_saves_best_model(
    spark, data_dir, tmp_path
):
    trials = records(training.tune_forest(spark, data_dir, str(tmp_path)))
    history = records(filter_labelled(read_table(spark, data_dir, "txn_history")))
    expected_counts = len(history), sum(row["isfraud"] for row in history)
    assert [(trial["tested_rows"], trial["tested_frauds"]) for trial in trials] == [
        expected_counts
    ] * 3
    (best_trial,) = (trial for trial in trials if trial["chosen"])
    assert best_trial["mean_auc"] == max(trial["mean_auc"] for trial in trials) >= 0.9
    assert load_model(spark, f"{tmp_path}/model").inputs == MODEL_INPUTS


def test_forests_meet_higher_min_auc_with_many_fraud_examples(spark, large_data_dir):
    def compute_auc(job):
        result_df = job(spark, large_data_dir)
        if job is training.tune_forest:
            return result_df.where("chosen").first()["mean_auc"]
        return pairwise_auc(
            [row for row in records(result_df) if row.get("split") != "train"]
        )

    jobs = [
        training.train_fraud_model,
        training.train_and_serve,
        training.train_with_velocity,
    ]
    assert (
        min(
            fit_concurrently(
                spark,
                compute_auc,
                [training.tune_forest, training.walk_forward_backtest, *jobs],
            )
        )
        >= 0.95
    )


def test_candidate_is_promoted_only_if_it_outperforms_live_model(spark, tmp_path):
    rows = [
        {"amount": 10.0 + i % 7 + 100 * (i % 5 == 0), "isfraud": int(i % 5 == 0)}
        for i in range(120)
    ]
    events = [
        row | {"msg_offset": i, "batch_no": i // 20 + 1, "event_id": f"e{i}"}
        for i, row in enumerate(rows)
    ]
    constant_score_forest = [(0, "live", 0, 0, -1, 0.0, -1, -1, 1.0, 1.0)]
    history = [row | {"row_id": i} for i, row in enumerate(rows)]
    data_dir = write_tables(
        tmp_path / "data",
        txn_history=history,
        txn_events=events,
        forest_nodes=constant_score_forest,
    )
    for version, (live_auc, promoted, score_column) in enumerate(
        [(0.5, True, "candidate_score"), (1.0, False, "live_score")], 1
    ):
        scored_rows = records(
            training.retrain_and_promote(spark, data_dir, str(tmp_path))
        )
        assert sorted(row["event_id"] for row in scored_rows) == sorted(
            f"e{i}" for i in range(80, 120)
        )
        decision = {"live_auc": live_auc, "candidate_auc": 1.0, "promoted": promoted}
        assert all(
            decision.items() <= row.items() and row["served_score"] == row[score_column]
            for row in scored_rows
        )
        assert (
            json.loads(
                (tmp_path / f"candidates/version={version}/decision.json").read_text()
            )
            == decision
        )
    assert SnapshotStore(spark, f"{tmp_path}/model").current().endswith("version=2")
    assert load_model(spark, f"{tmp_path}/model", version=1).base_score == 0.5


def test_live_and_candidate_models_meet_min_auc_on_later_events(spark, data_dir):
    scored_rows = records(training.retrain_and_promote(spark, data_dir))
    for model in ("live", "candidate"):
        auc = pairwise_auc(
            [row | {"fraud_score": row[f"{model}_score"]} for row in scored_rows]
        )
        assert scored_rows[0][f"{model}_auc"] == pytest.approx(auc) and auc >= 0.85


def test_best_trial_breaks_ties_by_smallest_max_depth():
    trials = [Trial(ForestSettings(50, depth), 9, 3, 1.0, 1.0) for depth in (8, 4, 12)]
    assert select_best_trial(trials).settings.max_depth == 4


@pytest.mark.parametrize("folder", ["data_dir", "odd_data_dir"])
def test_logistic_baseline_converges_to_minimum_loss(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    scored_pdf = (
        training.train_logistic_baseline(spark, data_dir, str(tmp_path))
        .orderBy("row_id")
        .toPandas()
    )
    features_pdf = (
        build_input_table(
            filter_labelled(read_table(spark, data_dir, "txn_history")), "row_id"
        )
        .orderBy("row_id")
        .toPandas()
    )
    numeric = features_pdf[list(MODEL_INPUTS[1:])].clip(-1e300, 1e300).to_numpy()
    indicators = [features_pdf["type_enc"] == code for code in (1, 2, 3, 4)]
    design_matrix = np.column_stack(
        [
            np.ones(len(features_pdf)),
            *indicators,
            np.sign(numeric) * np.log1p(abs(numeric)),
        ]
    )
    errors = scored_pdf["fraud_score"] - scored_pdf["isfraud"]
    class_sizes = scored_pdf.groupby("isfraud")["row_id"].transform("size")
    coefficients = LinearModel.load(spark, f"{tmp_path}/model").coefficients.values()
    gradient = design_matrix.T @ (errors / class_sizes / 2) + 2 * 0.005 * np.array(
        [0, *coefficients]
    )
    assert abs(gradient).max() < 1e-9


def test_logistic_baseline_requires_both_classes(spark, empty_data_dir):
    assert_rows_equal(training.train_logistic_baseline(spark, empty_data_dir), [])
