"""Learn integer codes for transfer types from the data instead of using the defaults."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from txnrisk.operators.joins import join_lookup
from txnrisk.operators.ordered import with_row_position
from txnrisk.scratch import materialize

MAX_MODEL_TYPES = 1000


def learn_type_codes(transfers: DataFrame) -> DataFrame:
    """Assign each distinct non-null `type` a zero-based `type_code` in code-point order."""
    types = transfers.select("type").dropna().distinct().orderBy("type")
    # After a distributed sort, these IDs increase with the type but have gaps between partitions.
    sorted_types = materialize(
        types.withColumn("sort_id", monotonically_increasing_id())
    )
    return with_row_position(sorted_types, ["sort_id"]).select(
        "type", col("position").cast("int").alias("type_code")
    )


def label_encode(transfers: DataFrame, codes: DataFrame) -> DataFrame:
    """Add `type_code` from a saved code table. Null or unseen types get a null code."""
    return join_lookup(transfers, codes, ["type"], "left").select(
        *transfers.columns, "type_code"
    )


def codes_for_model(codes: DataFrame) -> dict[str, int]:
    """Collect a code table into the mapping used for training and saved with the model."""
    rows = codes.select("type", "type_code").take(MAX_MODEL_TYPES + 1)
    if len(rows) > MAX_MODEL_TYPES:
        raise ValueError(
            f"a model holds at most {MAX_MODEL_TYPES} type codes; clean the type column first"
        )
    return dict(sorted(rows))
