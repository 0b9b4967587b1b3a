"""Feature tables, distribution statistics and drift metrics for transfers."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    from_json,
    get,
    lit,
    log,
    posexplode,
    sequence,
    size,
    stddev_samp,
    try_divide,
)

from txnrisk.functions.features import (
    MODEL_INPUTS,
    TYPE_CODES,
    derived_features,
    feature_vector,
    impute_features,
    is_missing,
    raw_inputs,
)
from txnrisk.functions.numbers import finite, zero_if_null
from txnrisk.operators.percentiles import (
    approx_percentiles,
    median,
    median_positions,
    rank_percentile,
    rank_values_near,
)

_DECILES = range(10, 100, 10)


def filter_labelled(transfers: DataFrame) -> DataFrame:
    """Keep transfers whose label is 0 or 1."""
    return transfers.filter(col("isfraud").isin(0, 1))


def add_features(
    transfers: DataFrame, type_codes: Mapping[str, int] = TYPE_CODES
) -> DataFrame:
    """Append the six derived features to a table or stream. Missing values are not imputed."""
    return transfers.withColumns(derived_features(type_codes))


def build_input_table(transfers: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `passthrough_columns`, the zero-filled model inputs in order, and the imputed count (`filled_inputs`)."""
    raw_features = raw_inputs()
    return transfers.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in impute_features(raw_features).items()),
        sum(is_missing(value).cast("int") for value in raw_features.values()).alias(
            "filled_inputs"
        ),
    )


def input_name() -> Column:
    """Return the name of the default model input at index `input_no`."""
    return get(lit(list(MODEL_INPUTS)), col("input_no")).alias("input_name")


def _unpivot_inputs(
    transfers: DataFrame, inputs: Column, *passthrough_columns: str | Column
) -> DataFrame:
    return transfers.select(
        *passthrough_columns, posexplode(inputs).alias("input_no", "value")
    )


def statistics_by_label(transfers: DataFrame) -> DataFrame:
    """Compute finite, missing and zero counts per model input and label, plus exact statistics of finite values."""
    group_keys = ["input_no", "isfraud"]
    values = _unpivot_inputs(
        filter_labelled(transfers),
        array(*map(finite, raw_inputs().values())),
        "isfraud",
    )
    median_candidates = rank_values_near(
        values, group_keys, "value", median_positions()
    )
    medians = median_candidates.groupBy(*group_keys).agg(
        median("value").alias("median_value")
    )
    stats = values.groupBy(*group_keys).agg(
        count("value").alias("finite_count"),
        count_if(col("value").isNull()).alias("missing_count"),
        count_if(col("value") == 0).alias("zero_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("stddev_value"),
    )
    return stats.join(medians, group_keys, "left").select(
        input_name(),
        "isfraud",
        "finite_count",
        "missing_count",
        "zero_count",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
        "stddev_value",
    )


def input_quantiles(transfers: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 for every zero-filled model input except the type code."""
    values = _unpivot_inputs(transfers, feature_vector()).filter(
        input_name() != "type_enc"
    )
    return approx_percentiles(values, ["input_no"], "value", range(1, 100)).select(
        input_name(), "pct", "n", col("value").alias("quantile_value")
    )


def _compute_decile_edges(history: DataFrame) -> list[list[float]]:
    """Return the distinct exact deciles of each input, at most nine values per input."""
    values = _unpivot_inputs(history, feature_vector())
    deciles = rank_percentile(values, ["input_no"], "value", _DECILES).collect()
    return [
        sorted({row.value for row in deciles if row.input_no == i})
        for i in range(len(MODEL_INPUTS))
    ]


def population_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the population stability index (`psi`) of each model input, with `bins` based on historical deciles.

    Add-one smoothing is applied to both distributions to keep the index finite when a bin is empty.
    """
    bin_edges = _compute_decile_edges(history)
    input_edges = from_json(lit(json.dumps(bin_edges)), "array<array<double>>")[
        col("input_no")
    ]
    bin_no = sum(
        zero_if_null((get(input_edges, i) < col("value")).cast("int"))
        for i in range(len(_DECILES))
    )

    def build_counts(history_count: int, live_count: int) -> list[Column]:
        return [lit(history_count).alias("history"), lit(live_count).alias("live")]

    def assign_bins(df: DataFrame, *counts: int) -> DataFrame:
        return _unpivot_inputs(df, feature_vector()).select(
            "input_no", bin_no.alias("bin_no"), *build_counts(*counts)
        )

    inputs = history.sparkSession.range(len(bin_edges), numPartitions=1).select(
        col("id").cast("int").alias("input_no")
    )
    all_bins = explode(sequence(lit(0), size(input_edges))).alias("bin_no")
    window = Window.partitionBy("input_no")
    expected, actual = col("history"), col("live")
    return (
        inputs.select("input_no", all_bins, *build_counts(1, 1))
        .union(assign_bins(history, 1, 0))
        .union(assign_bins(live, 0, 1))
        .groupBy("input_no", "bin_no")
        .agg(F.sum(expected).alias("history"), F.sum(actual).alias("live"))
        .withColumns(
            {
                "history": expected / F.sum(expected).over(window),
                "live": actual / F.sum(actual).over(window),
            }
        )
        .groupBy("input_no")
        .agg(
            count("*").cast("int").alias("bins"),
            F.sum((actual - expected) * log(actual / expected)).alias("psi"),
        )
        .select("input_no", input_name(), "bins", "psi")
    )


def zero_balance_rates(transfers: DataFrame) -> DataFrame:
    """Compute the fraud rate and its `lift` over the overall rate by transfer type and the two zero-balance flags."""
    labelled_transfers = filter_labelled(transfers)
    overall_rate = labelled_transfers.agg(avg("isfraud")).scalar()
    return (
        add_features(labelled_transfers)
        .groupBy("type", "orig_balance_zero", "dest_balance_zero")
        .agg(count("*").alias("txn_count"), F.sum("isfraud").alias("fraud_count"))
        .withColumn("fraud_rate", col("fraud_count") / col("txn_count"))
        .withColumn("lift", try_divide("fraud_rate", overall_rate))
    )
