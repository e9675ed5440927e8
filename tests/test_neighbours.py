import datetime as dt
import math

from aerolake.operators.neighbours import estimated_gaps

DAY = dt.date(2025, 1, 1)


def test_gaps_of_dense_stations_are_estimated_without_a_row_per_pair(spark):
    stations = spark.range(40).selectExpr(
        "id as station_number", "52 + id / 100 as latitude", "if(id = 39, null, 5.0) as longitude", "array('NO2') as components",
        "date'2020-01-01' as opened_on", "cast(null as date) as closed_on")
    means = spark.range(1, 39).selectExpr("date'2025-01-01' as measurement_date", "id as station_number", "'NO2' as formula",
                                          "if(id = 38, double('inf'), double(id)) as avg_value")
    found = estimated_gaps(means, stations, DAY, DAY)
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().optimizedPlan().toString()
    near = [x for x in range(1, 38) if x * math.radians(0.01) * 6371 <= 25]
    own, unplaced = sorted(found.collect(), key=lambda x: x.station_number)
    assert (own.station_number, own.n_neighbours) == (0, len(near))
    assert math.isclose(own.est_value, sum(1 / x for x in near) / sum(1 / x**2 for x in near), rel_tol=1e-6)
    assert tuple(unplaced) == (DAY, 39, "NO2", 0, None)
