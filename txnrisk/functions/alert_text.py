"""Alert message formatting for logs and chat channels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, struct, to_json, when

from txnrisk.functions.numbers import format_fixed_point, is_finite

# Log searches and chat channels depend on these formats. Placeholders: sender, receiver, amount, score.
LOG_FORMAT = "[FRAUD ALERT] %s → %s | amount=%s | score=%s"
CHAT_FORMAT = ":rotating_light: *FRAUD DETECTED*\nAccount `%s` → `%s`\nAmount: *$%s*  |  Score: *%s*"


def is_reportable() -> Column:
    """Return whether an alert has a non-null sender and receiver and a finite amount and score."""
    has_accounts = col("nameorig").isNotNull() & col("namedest").isNotNull()
    return has_accounts & is_finite("amount") & is_finite("fraud_score")


def _format_alert(template: str, amount: Column) -> Column:
    text = format_string(
        template, "nameorig", "namedest", amount, format_fixed_point("fraud_score", 3)
    )
    return when(is_reportable(), text)


def alert_log_line() -> Column:
    """Format an alert as a single log line, or null if it is not reportable."""
    return _format_alert(LOG_FORMAT, format_fixed_point("amount", 2))


def alert_chat_text() -> Column:
    """Format an alert as a three-line chat message, or null if it is not reportable."""
    return _format_alert(CHAT_FORMAT, format_fixed_point("amount", 2, grouped=True))


def alert_webhook_payload(text: Column) -> Column:
    """Build the chat webhook's JSON payload for `text`."""
    return to_json(struct(text.alias("text")))
