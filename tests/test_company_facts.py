"""Test company fact tables against a page-by-page reference implementation in plain Python."""

from __future__ import annotations

import json

import pytest

from skerry.plans.company import lookups
from tests.support import column_values, stored


def test_unhealthy_symbols_are_listed(spark, odd, output):
    lookups.symbol_health_check(spark, odd, output)
    assert column_values(
        stored(spark, output, "unhealthy_symbols", "symbol"), "symbol"
    ) == ["B.B", "BBB", "CCC", "DDD", "^IX"]
