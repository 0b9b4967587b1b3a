"""Fixtures for the text-corpus operator tests."""

from collections.abc import Iterator

import pytest

from txnrisk.operators.joins import BROADCAST_LIMIT_SETTING
from txnrisk.operators.ordered import SLICE_ROWS_SETTING
from txnrisk.session import session_options

_LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    SLICE_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark) -> Iterator[None]:
    """Run a test with broadcast joins, and with the salted joins used when lookups are too large to broadcast."""
    with session_options(spark, _LARGE_SCALE_CONF if request.param == "salted" else {}):
        yield
