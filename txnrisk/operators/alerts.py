"""Convert fraud scores to predictions, alerts and stored records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from txnrisk.schemas import ALERT, SCORED_RECORD
from txnrisk.settings import ALERT_THRESHOLD


def fraud_decision(
    score_column: str = "fraud_score", threshold: float = ALERT_THRESHOLD
) -> Column:
    """Return 1 for a score strictly above the threshold, otherwise 0."""
    return (col(score_column) > threshold).cast("int")


def flag_fraud(scored: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Add `is_fraud_pred` by applying the threshold to `fraud_score`."""
    return scored.withColumn("is_fraud_pred", fraud_decision(threshold=threshold))


def is_flagged() -> Column:
    """Check whether a scored row triggers an alert."""
    return col("is_fraud_pred") == 1


def select_alerts(scored: DataFrame) -> DataFrame:
    """Filter to flagged events and select the alert columns."""
    return scored.filter(is_flagged()).select(*ALERT.names)


def select_scored_records(scored: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select the score table columns and any `extra_columns` for all scored events, flagged or not."""
    return scored.select(*SCORED_RECORD.names, *extra_columns)
