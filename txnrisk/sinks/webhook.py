"""Log alerts and send them to a chat webhook from the executors."""

import logging
import math
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from txnrisk.functions.alert_text import alert_webhook_payload
from txnrisk.settings import CONCURRENT_SENDS

SEND_TIMEOUT_S = 3.0
ALERT_LOGGER = "txnrisk.alerts"

_SENDS_PER_TASK = 8

# Takes a JSON body and a timeout in seconds, and raises if the send fails. Must be thread-safe.
Sender = Callable[[str, float], None]


@dataclass(frozen=True)
class WebhookSender:
    """A sender that POSTs each body to a URL and raises on a timeout or HTTP error status."""

    url: str

    def __call__(self, body: str, timeout_s: float) -> None:
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        urllib.request.urlopen(request, timeout=timeout_s).close()


def send_nowhere(body: str, timeout_s: float) -> None:
    """No-op sender for dry runs: alerts are logged and recorded, but not delivered."""


def announce(log_line: str, body: str, sender: Sender) -> str | None:
    """Log an alert and send it without retrying. Send errors are logged and returned, never raised."""
    logger = logging.getLogger(ALERT_LOGGER)
    logger.warning("%s", log_line)
    try:
        sender(body, SEND_TIMEOUT_S)
    except Exception as error:
        logger.error("could not send the alert: %r", error)
        return repr(error)
    return None


def _send_alert_batches(
    batches: Iterator[pa.RecordBatch], sender: Sender, threads: int
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            log_lines, bodies = batch["log_line"].to_pylist(), batch["body"].to_pylist()
            errors = pool.map(partial(announce, sender=sender), log_lines, bodies)
            yield batch.append_column("send_error", pa.array(list(errors), pa.string()))


def send_alerts(
    alerts: DataFrame, sender: Sender, concurrency: int = CONCURRENT_SENDS
) -> DataFrame:
    """Lazily log each row's `log_line`, send its `webhook_text`, and add a `send_error` column.

    Rows are repartitioned by `msg_offset` across tasks with small thread pools, so up to `concurrency` requests are in
    flight and a slow one blocks few others. Evaluate the result only once. A retried Spark task resends its alerts.
    """
    num_tasks = math.ceil(concurrency / _SENDS_PER_TASK)
    payloads = alerts.repartition(num_tasks, "msg_offset").withColumn(
        "body", alert_webhook_payload(col("webhook_text"))
    )
    schema = StructType(list(payloads.schema)).add("send_error", "string")
    send_partition = partial(
        _send_alert_batches, sender=sender, threads=concurrency // num_tasks
    )
    return payloads.mapInArrow(send_partition, schema).drop("body")
