"""Feature expressions for transactions, shared by training and scoring to prevent training/serving skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnan,
    least,
    lit,
    map_from_arrays,
    nanvl,
    try_divide,
    try_element_at,
)

# Default integer encoding of the transaction types.
TYPE_CODES = {"PAYMENT": 0, "TRANSFER": 1, "CASH_OUT": 2, "DEBIT": 3, "CASH_IN": 4}

# Default model inputs, in feature index order.
MODEL_INPUTS = (
    "type_enc",
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
    "balance_diff_orig",
    "balance_diff_dest",
    "amount_ratio",
)

# Added to the opening balance so that a zero balance yields a very large ratio instead of null.
BALANCE_EPSILON = 1e-6

# Replaces infinity in training, because a midpoint with infinity is not a usable split threshold.
_MAX_INPUT_VALUE = 1e300


def encode_type(type_codes: Mapping[str, int] = TYPE_CODES) -> Column:
    """Map `type` to its integer code by exact match, returning null for unknown types."""
    code_map = map_from_arrays(
        lit(list(type_codes)).cast("array<string>"),
        lit(list(type_codes.values())).cast("array<int>"),
    )
    return try_element_at(code_map, col("type"))


def balance_diff_orig() -> Column:
    """Return the decrease in the sender's balance."""
    return col("oldbalanceorg") - col("newbalanceorig")


def balance_diff_dest() -> Column:
    """Return the increase in the receiver's balance."""
    return col("newbalancedest") - col("oldbalancedest")


def amount_ratio() -> Column:
    """Return the ratio of the amount to the sender's opening balance, or null if the divisor is exactly 0."""
    return try_divide(col("amount"), col("oldbalanceorg") + BALANCE_EPSILON)


def _zero_flag(balance: str) -> Column:
    return (col(balance) == 0).cast("int")


def orig_balance_zero() -> Column:
    """Return 1 if the sender's closing balance is exactly 0."""
    return _zero_flag("newbalanceorig")


def dest_balance_zero() -> Column:
    """Return 1 if the receiver's closing balance is exactly 0."""
    return _zero_flag("newbalancedest")


def derived_features(type_codes: Mapping[str, int] = TYPE_CODES) -> dict[str, Column]:
    """Return the six features derived from a transaction's own fields, keyed by name."""
    return {
        "type_enc": encode_type(type_codes),
        "balance_diff_orig": balance_diff_orig(),
        "balance_diff_dest": balance_diff_dest(),
        "amount_ratio": amount_ratio(),
        "orig_balance_zero": orig_balance_zero(),
        "dest_balance_zero": dest_balance_zero(),
    }


def raw_inputs(
    feature_names: Sequence[str] = MODEL_INPUTS,
    type_codes: Mapping[str, int] = TYPE_CODES,
) -> dict[str, Column]:
    """Return unimputed model inputs as doubles. Names that are not derived features are read as columns."""
    derived = derived_features(type_codes)
    return {name: derived.get(name, col(name)).cast("double") for name in feature_names}


def is_missing(value: Column) -> Column:
    """Return whether a value is null or NaN."""
    return value.isNull() | isnan(value)


def impute_features(features: Mapping[str, Column]) -> dict[str, Column]:
    """Replace null and NaN feature values with 0."""
    zero = lit(0.0)
    return {
        name: coalesce(nanvl(value, zero), zero) for name, value in features.items()
    }


def bounded(value: Column) -> Column:
    """Clip an imputed feature to +/-`_MAX_INPUT_VALUE` to remove infinities."""
    return greatest(least(value, lit(_MAX_INPUT_VALUE)), lit(-_MAX_INPUT_VALUE))


def model_inputs(
    feature_names: Sequence[str] = MODEL_INPUTS,
    type_codes: Mapping[str, int] = TYPE_CODES,
) -> dict[str, Column]:
    """Return model inputs by name. Imputation runs last, so features derived from a missing balance are all 0."""
    return impute_features(raw_inputs(feature_names, type_codes))


def feature_vector(
    feature_names: Sequence[str] = MODEL_INPUTS,
    type_codes: Mapping[str, int] = TYPE_CODES,
) -> Column:
    """Assemble the zero-imputed model inputs into an ordered array."""
    return array(*model_inputs(feature_names, type_codes).values())
