"""A table that takes new fields from the records, and records that share an array with something else."""

import datetime as dt
import json
from aerolake.plans.growing_table import GrowingTable, load_added_fields
from aerolake.plans.oracle_sql import LOAD_ADDED_FIELDS_SQL
from aerolake.sources.tables import API_RESPONSES
from tests.oracle import assert_same

NOON = dt.datetime(2025, 1, 1, 12)


def test_matches_sql(spark, small, odd):
    for root in (small, odd):
        assert assert_same(load_added_fields(spark, root), root, LOAD_ADDED_FIELDS_SQL) > 0


def responses(spark, *bodies, first=1):
    """One successful made-up response per (day, station, records), each newer than the one before."""
    return spark.createDataFrame(
        [(first + at, "run", None, day, station, 1, NOON + dt.timedelta(minutes=first + at), 200, 5, json.dumps(body))
         for at, (day, station, body) in enumerate(bodies)], API_RESPONSES)


def record(value, **fields):
    return {"station_number": 1, "formula": "O3", "timestamp_measured": "2025-01-01T10:00:00Z", "value": value} | fields


def test_columns_are_added_and_conflicting_loads_left_out(spark, tmp_path):
    table = GrowingTable(spark, str(tmp_path / "table"))
    table.load(responses(spark, ("d1", 1, [record(1), record(1)]), ("d2", 1, [record(2, unit="ppb", note=None), record(None)]),
                         ("d3", 1, [record(3, unit=7)]), ("d4", 1, []), ("d5", 1, [record("high")]),
                         ("d6", 1, [record(6.5, unit="ppm", flags={"a": [1]}, depth=2, valid=True)])))

    def held():
        return sorted((x.partition_key, x.value, x.unit, x.flags, x.depth, x.valid) for x in table.read().collect() if x.value)

    kept = [("d1", 1.0, None, None, None, None)] * 2 + [("d2", 2.0, "ppb", None, None, None)]
    last = ("d6", 6.5, "ppm", '{"a":[1]}', 2.0, True)
    assert held() == [*kept, last] and table.read().count() == 5
    loads = {x.partition_key: (len(json.loads(x.columns)), x.conflicts) for x in table.loads().collect()}
    assert loads == {"d1": (4, []), "d2": (5, []), "d3": (5, ["unit"]), "d4": (5, []), "d5": (5, ["value"]), "d6": (8, [])}

    table.load(responses(spark, ("d1", 1, []), ("d3", 1, [record(3, unit="m")]), ("d6", 1, [record(1, depth="deep")]), first=9))
    assert held() == [kept[-1], ("d3", 3.0, "m", None, None, None), last]
