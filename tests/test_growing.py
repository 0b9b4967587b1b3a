"""Tests for random forest training on large tables. All transfers are synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    floor,
    get,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tests.support import INF, NAN, assert_rows_equal, assert_tables_equal, frame
from txnrisk.model import growing
from txnrisk.model.sampling import balanced_class_weights, class_sizes
from txnrisk.model.scoring import ForestModel
from txnrisk.model.training import load_model, save_model, train_forest
from txnrisk.plans import training
from txnrisk.schemas import LABELLED_TRANSFER, wire_name
from txnrisk.settings import ForestSettings


def draw(salt, cardinality):
    return pmod(xxhash64(lit(salt), "id"), lit(cardinality)).cast("double")


def make_noisy_examples(spark, num_rows):
    a = draw("a", 12)
    b = draw("b", 9)
    c = draw("c", 5)
    is_fraud = draw("label", 200) < 3 + a * b / 8 + 25 * (
        floor(a / 4 + b / 3 + c / 2) % 2
    )
    return spark.range(num_rows).select(
        "id", array(a, b, c).alias("inputs"), is_fraud.cast("int").alias("isfraud")
    )


def fit_forest(examples_df, settings):
    return growing.grow_forest(examples_df, class_sizes(examples_df), settings)


def test_tree_scores_match_mllib_without_random_sampling(spark, monkeypatch):
    class UnsampledGrowth(growing._Growth):
        def bootstrap(self, tree_no, block_no, rows):
            return rows

        def candidates(self, tree_no, depth, num_nodes):
            return np.tile(np.arange(len(self.borders)), (num_nodes, 1))

    monkeypatch.setattr(growing, "_Growth", UnsampledGrowth)
    monkeypatch.setattr(growing, "_BLOCK_CELLS", 300)
    examples_df = make_noisy_examples(spark, 30_000)
    nodes_df = fit_forest(examples_df, ForestSettings(trees=1, max_depth=5))
    weighted_df = balanced_class_weights(examples_df).withColumn(
        "features", array_to_vector("inputs")
    )
    mllib_tree = DecisionTreeClassifier(
        labelCol="isfraud", weightCol="weight", maxDepth=5
    ).fit(weighted_df)
    score_diff = (
        ForestModel.from_nodes(nodes_df, "abc").score_vector(col("inputs"))
        - vector_to_array("probability")[1]
    )
    assert nodes_df.count() == mllib_tree.numNodes > 15
    assert (
        mllib_tree.transform(weighted_df)
        .select(F.abs(score_diff).alias("gap"))
        .agg(F.max("gap"))
        .first()[0]
        < 1e-9
    )


def test_each_tree_uses_row_level_bootstrap_sampling(spark):
    label_col = (col("id") < 400).cast("int").alias("isfraud")
    constant_feature_df = spark.range(40_400).select(
        "id", array(lit(1.0)).alias("inputs"), label_col
    )
    roots = fit_forest(constant_feature_df, ForestSettings()).toPandas()
    assert sorted(roots["tree_no"]) == list(range(200))
    for column, class_size in (("legit_weight", 40_000), ("fraud_weight", 400)):
        z_scores = (roots[column] * class_size / 20_200 - class_size) / class_size**0.5
        assert abs(z_scores.mean()) < 0.25 and 0.8 < z_scores.std() < 1.2


def test_forest_depends_on_seed_but_not_partitioning_or_core_count(spark, monkeypatch):
    monkeypatch.setattr(growing, "_BLOCK_CELLS", 600)
    examples_df = make_noisy_examples(spark, 30_000)
    baseline, reseeded = (
        fit_forest(examples_df, ForestSettings(4, 2, seed)).toArrow()
        for seed in (42, 43)
    )
    monkeypatch.setattr(growing, "core_count", lambda _: 1)
    assert (
        baseline
        == fit_forest(examples_df.repartition(7), ForestSettings(4, 2)).toArrow()
        != reseeded
    )


def test_bins_have_equal_weight_after_class_balancing(spark):
    label_col = (col("id") >= 900).cast("int").alias("isfraud")
    examples_df = spark.range(1000).select(
        "id", array(col("id").cast("double")).alias("inputs"), label_col
    )
    (bin_edges,) = growing._build_training_plan(
        examples_df, (900, 100), ForestSettings(max_bins=4)
    ).borders
    assert list(bin_edges) == [449.5, 899.5, 949.5]


def test_feature_supports_more_than_256_bins(spark):
    feature_col = (col("id") % 1000).cast("double")
    label_col = (feature_col >= 900).cast("int").alias("isfraud")
    examples_df = spark.range(30_000).select(
        "id", array(feature_col).alias("inputs"), label_col
    )
    nodes_df = fit_forest(examples_df, ForestSettings(trees=1, max_bins=1000))
    assert_rows_equal(
        nodes_df.where(col("input_no") == 0).select("threshold"), [(899.5,)]
    )


@pytest.mark.parametrize("label", [0, 1])
def test_forest_trained_on_single_class_always_predicts_that_class(spark, label):
    examples_df = make_noisy_examples(spark, 500).withColumn("isfraud", lit(label))
    model = ForestModel.from_nodes(fit_forest(examples_df, ForestSettings(3, 3)), "abc")
    assert_rows_equal(
        examples_df.select(model.score_vector(col("inputs"))).distinct(),
        [(float(label),)],
    )


def transfers(spark, num_rows):
    """Generate transfers where every 50th row is a fraud that empties a high-balance account."""
    is_fraud = col("id") % 50 == 0
    amount = draw("amount", 10) + when(is_fraud, 500).otherwise(1)
    remaining_balance = when(is_fraud, 0.0).otherwise(draw("left", 10) + 20)
    return spark.range(num_rows).withColumns(
        {
            "row_id": col("id"),
            "step": (col("id") * 100 / num_rows + 1).cast("int"),
            "type": when(is_fraud, "TRANSFER").otherwise("PAYMENT"),
            "amount": amount,
            "oldbalanceorg": amount + remaining_balance,
            "newbalanceorig": remaining_balance,
            "oldbalancedest": lit(0.0),
            "newbalancedest": amount,
            "isfraud": is_fraud.cast("int"),
        }
    )


def test_save_and_load_preserves_scores_on_large_table_with_null_and_non_finite_values(
    spark, tmp_path
):
    edge_case_amount = get(
        array(*map(lit, (NAN, INF, -INF, None)), "amount"),
        least(col("id") % 97, lit(4)).cast("int"),
    )
    train_df = transfers(spark, 120_000).withColumn("amount", edge_case_amount)
    model = train_forest(train_df, "row_id", ForestSettings(3, 3), ("amount", "step"))
    save_model(spark, model, str(tmp_path))
    sample_df = train_df.where(col("id") < 500)
    assert np.isfinite(model.trees.toPandas().to_numpy()).all()
    assert_tables_equal(
        sample_df.withColumn(
            "fraud_score", load_model(spark, str(tmp_path)).fraud_score()
        ),
        model.score(sample_df),
    )


@pytest.fixture
def no_state_per_row_and_tree(monkeypatch):
    def fail_on_fit(*_):
        raise AssertionError(
            "MLlib's forest would cache a draw and a node for every row and tree of a large table"
        )

    monkeypatch.setattr(RandomForestClassifier, "fit", fail_on_fit)


def write_history(spark, num_rows, data_dir):
    transfers(spark, num_rows).write.parquet(f"{data_dir}/txn_history.parquet")
    return str(data_dir)


def test_tuning_on_large_history_evaluates_every_row(
    spark, tmp_path, no_state_per_row_and_tree
):
    trials_df = training.tune_forest(
        spark, write_history(spark, 160_000, tmp_path), f"{tmp_path}/out"
    )
    candidates = [(50, 4), (50, 8), (200, 12)]
    assert_rows_equal(
        trials_df,
        [
            (num_trees, depth, 160_000, 3_200, 1.0, 1.0, depth == 4)
            for num_trees, depth in candidates
        ],
    )
    assert load_model(spark, f"{tmp_path}/out/model").base_score == pytest.approx(
        0.5, abs=0.01
    )


def write_events(spark, num_rows, data_dir):
    """Write events to Parquet, with 1% in batch 5 and the rest in batch 1."""
    envelope = {
        "msg_offset": col("id"),
        "batch_no": when(col("step") == 100, 5).otherwise(1),
        "event_id": concat(lit("e"), "id"),
        "nameorig": concat(lit("C"), "id"),
        "timestamp_ms": col("id"),
    }
    transfers(spark, num_rows).withColumns(envelope).write.parquet(
        f"{data_dir}/txn_events.parquet"
    )
    return str(data_dir)


def assert_classes_separated(
    scored_df, legit_count, fraud_count, score_col="fraud_score"
):
    assert_rows_equal(
        scored_df.groupBy("isfraud", col(score_col) > 0.5).count(),
        [(0, False, legit_count), (1, True, fraud_count)],
    )


def test_trains_with_velocity_features_on_large_event_log(
    spark, tmp_path, no_state_per_row_and_tree
):
    scored_df = training.train_with_velocity(
        spark, write_events(spark, 110_000, tmp_path), f"{tmp_path}/out"
    )
    assert_classes_separated(scored_df, 1078, 22)
    assert load_model(spark, f"{tmp_path}/out/model").inputs[-2:] == (
        "count_30s",
        "count_60s",
    )


def test_promotes_candidate_trained_on_large_history(
    spark, tmp_path, no_state_per_row_and_tree
):
    constant_model_df = frame(
        spark, "forest_nodes", [(0, "live", 0, 0, -1, 0.0, -1, -1, 1.0, 1.0)]
    )
    constant_model_df.write.parquet(
        f"{write_events(spark, 10_000, tmp_path)}/forest_nodes.parquet"
    )
    scored_df = training.retrain_and_promote(
        spark, write_history(spark, 100_000, tmp_path)
    )
    assert_classes_separated(
        scored_df.where("promoted AND served_score = candidate_score"),
        98,
        2,
        "served_score",
    )


def test_backtest_on_large_history_trains_on_all_prior_rows(
    spark, tmp_path, no_state_per_row_and_tree
):
    scored_df = training.walk_forward_backtest(
        spark, write_history(spark, 440_000, tmp_path)
    )
    assert_rows_equal(
        scored_df.select("period_no", "train_rows").distinct(),
        [(2, 110_000), (3, 220_000), (4, 330_000)],
    )
    assert_classes_separated(scored_df, 323_400, 6_600)


def test_stream_serves_forest_trained_on_large_history(
    spark, tmp_path, no_state_per_row_and_tree
):
    write_events(spark, 1000, tmp_path)
    assert_classes_separated(
        training.train_and_serve(spark, write_history(spark, 130_000, tmp_path)),
        980,
        20,
    )


def test_training_from_large_csv_scores_every_record(
    spark, tmp_path, no_state_per_row_and_tree
):
    transfers_df = transfers(spark, 130_000).withColumns(
        {"nameorig": lit("C1"), "namedest": lit("C2")}
    )
    transfers_df.select(*map(wire_name, LABELLED_TRANSFER.names)).write.csv(
        f"{tmp_path}/csv", header=True
    )
    assert_classes_separated(
        training.train_fraud_model(spark, str(tmp_path), csv=f"{tmp_path}/csv"),
        127_400,
        2_600,
    )
