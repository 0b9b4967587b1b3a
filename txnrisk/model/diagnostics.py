"""Model diagnostics: challenger comparison, training-serving skew, alert explanations and feature importance."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
)

from txnrisk.functions.features import feature_vector
from txnrisk.functions.numbers import sum_finite, integer_divide
from txnrisk.model.scoring import ForestModel, Model, score_transactions
from txnrisk.operators.alerts import fraud_decision, is_flagged
from txnrisk.operators.ordered import with_row_position
from txnrisk.scratch import materialize


def score_live_and_challenger(
    transactions_df: DataFrame, live_model: Model, challenger_model: Model
) -> DataFrame:
    """Add both models' scores and predictions in a single pass through the Python workers."""
    scored_df = transactions_df.withColumns(
        {
            "live_score": live_model.fraud_score(),
            "challenger_score": challenger_model.fraud_score(),
        }
    )
    return scored_df.withColumns(
        {
            "live_pred": fraud_decision("live_score"),
            "challenger_pred": fraud_decision("challenger_score"),
        }
    )


def summarize_model_agreement(scored_df: DataFrame) -> DataFrame:
    """Aggregate counts, amounts and mean scores from `score_live_and_challenger` by label and both predictions."""
    return scored_df.groupBy("isfraud", "live_pred", "challenger_pred").agg(
        count("*").alias("txn_count"),
        sum_finite("amount").alias("total_amount"),
        avg("live_score").alias("mean_live_score"),
        avg("challenger_score").alias("mean_challenger_score"),
    )


def measure_type_code_skew(
    transactions_df: DataFrame, model: ForestModel, serving_codes: Mapping[str, int]
) -> DataFrame:
    """Count alerts lost and added per known type when `model` uses `serving_codes` instead of its training codes."""
    is_baseline_alert = fraud_decision("proper") == 1
    is_skewed_alert = fraud_decision("skewed") == 1
    return (
        transactions_df.filter(col("type").isin(*model.type_codes))
        .withColumns(
            {
                "proper": model.fraud_score(),
                "skewed": replace(model, type_codes=serving_codes).fraud_score(),
            }
        )
        .groupBy("type")
        .agg(
            count("*").alias("txn_count"),
            count_if(is_baseline_alert).alias("proper_alerts"),
            count_if(is_skewed_alert).alias("skewed_alerts"),
            count_if(is_baseline_alert & ~is_skewed_alert).alias("lost_alerts"),
            count_if(
                is_baseline_alert & ~is_skewed_alert & (col("isfraud") == 1)
            ).alias("lost_frauds"),
            count_if(is_skewed_alert & ~is_baseline_alert).alias("added_alerts"),
            avg(F.abs(col("proper") - col("skewed"))).alias("mean_abs_change"),
        )
    )


def _input_name(model: ForestModel) -> Column:
    return get(lit(list(model.inputs)), col("input_no")).alias("input_name")


def explain_alerts(events_df: DataFrame, model: ForestModel) -> DataFrame:
    """Return each feature's `contribution` per alert. The contributions plus `base_score` sum to the alert's score."""
    base_score = lit(model.base_score).alias("base_score")
    return (
        score_transactions(events_df, model)
        .filter(is_flagged())
        .select("event_id", "fraud_score", model.contributions().alias("contributions"))
        .select("*", posexplode("contributions").alias("input_no", "contribution"))
        .select(
            "event_id", _input_name(model), "contribution", base_score, "fraud_score"
        )
    )


def permutation_importance(
    df: DataFrame, id_column: str, model: ForestModel
) -> DataFrame:
    """Compute the mean squared error and number of changed predictions when each feature is permuted.

    The permutation is a circular shift by half the row count in ID order, so the result is deterministic and one
    join covers all features. Derived features are not recomputed.
    """
    vectors_df = df.select(
        id_column,
        "isfraud",
        feature_vector(model.inputs, model.type_codes).alias("own"),
    )
    numbered_df = materialize(with_row_position(vectors_df, [id_column]))
    shifted_position = pmod(
        col("position") - integer_divide(col("group_rows"), 2), "group_rows"
    )
    shifted_df = numbered_df.select(
        shifted_position.alias("position"), col("own").alias("lent")
    )
    feature_indices = range(len(model.inputs))

    def permute_feature(feature_idx: int) -> Column:
        return array(
            *(col("lent" if i == feature_idx else "own")[i] for i in feature_indices)
        )

    def mean_squared_error(score_column: str) -> Column:
        return avg((col(score_column) - col("isfraud")) ** 2)

    def summarize_feature(feature_idx: int) -> Column:
        return struct(
            lit(feature_idx).alias("input_no"),
            lit(model.inputs[feature_idx]).alias("input_name"),
            mean_squared_error("base").alias("base_error"),
            mean_squared_error(f"without_{feature_idx}").alias("permuted_error"),
            count_if(
                fraud_decision(f"without_{feature_idx}") != fraud_decision("base")
            ).alias("changed_decisions"),
        )

    permuted_scores = {
        f"without_{i}": model.score_vector(permute_feature(i)) for i in feature_indices
    }
    return (
        numbered_df.join(shifted_df, "position")
        .withColumns({"base": model.score_vector(col("own")), **permuted_scores})
        .agg(array(*map(summarize_feature, feature_indices)).alias("findings"))
        .select(inline("findings"))
    )
