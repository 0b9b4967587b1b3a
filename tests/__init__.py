"""Test suite for txnrisk."""

import pytest

pytest.register_assert_rewrite("tests.support")
