"""The scheduled load reloads what changed, once."""

import datetime as dt
from aerolake.plans.oracle_sql import LOAD_CHANGED_DAYS_SQL
from aerolake.plans.scheduled_load import load_changed_days
from tests.oracle import assert_same


def test_matches_sql(spark, small, odd):
    for root in (small, odd):
        assert assert_same(load_changed_days(spark, root), root, LOAD_CHANGED_DAYS_SQL) > 0


def hour(day, hour):
    return dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)
