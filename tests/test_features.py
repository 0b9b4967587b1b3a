"""Test derived features, model inputs and model scoring on manually verified rows."""

import pickle
from random import Random

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from tests.odd_tables import generate_forest_nodes
from tests.support import (
    NAN,
    assert_rows_equal,
    assert_tables_equal,
    frame,
    get_physical_plan,
    records,
)
from txnrisk.functions.features import MODEL_INPUTS, derived_features
from txnrisk.model import scoring
from txnrisk.model.rules import AccountDrainScorecard
from txnrisk.model.scoring import ForestModel, PythonModel, score_transactions
from txnrisk.operators.alerts import is_flagged
from txnrisk.operators.features import add_features, build_input_table
from txnrisk.schemas import FOREST_NODE, MONEY_COLUMNS
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.streaming.job import StreamJob


@pytest.fixture
def edge_rows(spark):
    schema = ", ".join(
        ["name string", "type string", *(f"{name} double" for name in MONEY_COLUMNS)]
    )
    rows = [
        ("nearly all", "TRANSFER", 9999.99, 10000, 0.01, 0, 9999.99),
        ("drain", "CASH_OUT", 200, 200, 0, 50, 250),
        ("empty account", "PAYMENT", 50, 0, 0, 0, 0),
        ("on threshold", "DEBIT", 50, 50, 0, 0, 50),
        ("wrong case", "transfer", 25, 100, 75, 0, 25),
        ("nulls", None, None, None, None, None, None),
        ("not a number", "DEBIT", NAN, 5, NAN, 1, NAN),
        ("zero divisor", "CASH_IN", 1, -0.000001, 1, 1, 0),
    ]
    return frame(spark, schema, rows)


def test_derived_features_propagate_nulls_and_nans(edge_rows):
    expected = [
        ("nearly all", 1, 9999.99, 9999.99, 0.9999989999, 0, 0),
        ("drain", 2, 200.0, 200.0, 0.999999995, 1, 0),
        ("empty account", 0, 0.0, 0.0, 5e7, 1, 1),
        ("on threshold", 3, 50.0, 50.0, 0.99999998, 1, 0),
        ("wrong case", None, 25.0, 25.0, 0.2499999975, 0, 0),
        ("nulls", None, None, None, None, None, None),
        ("not a number", 3, NAN, NAN, NAN, 0, 0),
        ("zero divisor", 4, -1.000001, -1.0, None, 0, 1),
    ]
    assert_rows_equal(
        add_features(edge_rows).select("name", *derived_features()), expected
    )


def test_missing_values_are_imputed_after_deriving_features(edge_rows):
    inputs_df = build_input_table(edge_rows.filter(col("name") == "not a number"))
    assert_rows_equal(inputs_df, [(3.0, 0.0, 5.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 6)])


def test_score_equal_to_threshold_is_not_flagged(spark, edge_rows):
    scored_df = score_transactions(
        edge_rows, PythonModel.of(spark, AccountDrainScorecard())
    )
    predictions = {
        row["name"]: (row["fraud_score"], row["is_fraud_pred"])
        for row in records(scored_df)
    }
    assert [predictions[name] for name in ("drain", "on threshold", "nulls")] == [
        (0.875, 1),
        (0.5, 0),
        (0.25, 0),
    ]


def test_pickled_model_receives_source_column_names_and_custom_type_encoding(
    spark, edge_rows, tmp_path
):
    class StubClassifier:
        def predict_proba(self, inputs):
            fraud_proba = (
                inputs["type_enc"] / 10 + (inputs["oldbalanceOrg"] > 100) / 100
            )
            return np.column_stack([1 - fraud_proba, fraud_proba])

    (tmp_path / "model.pkl").write_bytes(cloudpickle.dumps(StubClassifier()))
    model = PythonModel.load(spark, str(tmp_path / "model.pkl"), {"CASH_OUT": 7})
    assert_rows_equal(
        score_transactions(edge_rows, model).filter(is_flagged()).select("fraud_score"),
        [(0.71,)],
    )


def test_oversized_models_are_not_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_MODEL_BYTES", 10)
    monkeypatch.setattr(scoring, "MAX_FOREST_NODES", 10)
    (tmp_path / "model.pkl").write_bytes(pickle.dumps(AccountDrainScorecard()))
    with pytest.raises(ValueError, match="bytes"):
        PythonModel.load(spark, str(tmp_path / "model.pkl"))
    with pytest.raises(ValueError, match="nodes"):
        ForestModel.from_nodes(
            frame(spark, FOREST_NODE, generate_forest_nodes(Random(0), 5, 5))
        )


def test_streaming_features_and_scores_match_batch(spark, odd_data_dir, tmp_path):
    model = PythonModel.of(spark, AccountDrainScorecard())
    stream_df, batch_df = (
        read(spark, odd_data_dir, "txn_events") for read in (stream_table, read_table)
    )
    with StreamJob(spark, str(tmp_path)) as job:
        sink = job.append("scores", score_transactions(add_features(stream_df), model))
        job.catch_up()
    assert_tables_equal(sink.read(), score_transactions(add_features(batch_df), model))


def reference_forest_score(nodes, inputs):
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    tree_scores = []
    for node in (node for node in nodes if node["node_no"] == 0):
        while node["input_no"] >= 0:
            child_field = (
                "left_no"
                if inputs[node["input_no"]] <= node["threshold"]
                else "right_no"
            )
            node = nodes_by_key[node["tree_no"], node[child_field]]
        tree_scores.append(
            node["fraud_weight"] / (node["legit_weight"] + node["fraud_weight"])
        )
    return np.mean(tree_scores)


@pytest.mark.parametrize("depth", [0, 1, 11])
def test_forest_scores_match_reference_and_contributions_are_additive(
    spark, odd_data_dir, depth
):
    nodes = generate_forest_nodes(Random(depth), 4, depth)
    model = ForestModel.from_nodes(frame(spark, FOREST_NODE, reversed(nodes)))
    history_df = read_table(spark, odd_data_dir, "txn_history")
    scored_df = score_transactions(history_df, model).withColumn(
        "parts", model.contributions()
    )
    for row in records(build_input_table(scored_df, "fraud_score", "parts")):
        assert row["fraud_score"] == pytest.approx(
            reference_forest_score(nodes, [row[name] for name in MODEL_INPUTS])
        )
        assert row["fraud_score"] == pytest.approx(model.base_score + sum(row["parts"]))


def test_flagging_scores_once_without_shuffle_and_prunes_unused_columns(
    spark, odd_data_dir
):
    model = ForestModel.from_nodes(
        frame(spark, FOREST_NODE, generate_forest_nodes(Random(0), 2, 2))
    )
    scored_df = score_transactions(
        read_table(spark, odd_data_dir, "txn_history"), model
    )
    plan = get_physical_plan(scored_df.filter(is_flagged()).select("fraud_score"))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan and "nameorig" not in plan
