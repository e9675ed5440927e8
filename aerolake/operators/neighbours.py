"""Values borrowed from nearby stations where a station's own are missing.

Space is cut into cubes. The gaps of a cube's stations meet the means of all
stations in the cube and within the search radius around it, wherever on Earth
they are. There, weights times means are summed as a matrix product. So what
crosses the network grows with the means, not with the pairs of stations, and a
task holds the stations of one cube and formula.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import settled

EARTH_KM = 6371.0
GAP = ["measurement_date", "station_number", "formula"]
#: Width of a cube in search radii, and distances computed at once.
CUBE, BLOCK = 2, 2_000_000
ESTIMATES = "measurement_date date, station_number long, formula string, n_neighbours long, est_value double"


def placed_stations(stations: DataFrame, radius_km: float, reach_km: float = 0.0) -> DataFrame:
    """``station_number``, ``latitude``, ``longitude`` and ``cube``, a row for each cube within ``reach_km`` along the axes.

    Stations that lack a coordinate are left out.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    place = F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)
    cell = lambda x, step: F.floor((x * EARTH_KM + step) / (CUBE * radius_km))
    cells = [F.sequence(cell(x, -reach_km), cell(x, reach_km)).alias(axis) for axis, x in zip("xyz", place, strict=True)]
    placed = stations.where("latitude is not null and longitude is not null").select(
        "station_number", F.col("latitude").cast("double"), F.col("longitude").cast("double"), *cells)
    for axis in "xyz":
        placed = placed.withColumn(axis, F.explode(axis))
    return placed.select("station_number", "latitude", "longitude", F.concat_ws(" ", "x", "y", "z").alias("cube"))


def distance_km(latitude: np.ndarray, longitude: np.ndarray, other_latitude: np.ndarray, other_longitude: np.ndarray) -> np.ndarray:
    """Great-circle distances in a row per place and a column per other one, by the haversine formula.

    It is exact enough for stations metres apart.
    """
    half = lambda a, b: np.sin(np.radians(b - a[:, None]) / 2) ** 2
    chord = half(latitude, other_latitude) + (
        np.cos(np.radians(latitude))[:, None] * np.cos(np.radians(other_latitude)) * half(longitude, other_longitude))
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(chord, 1.0)))


def expected_means(stations: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """A row per day from ``first`` to ``last``, station in service that day, and formula that it measures."""
    start, stop = F.greatest("opened_on", F.lit(first)), F.least(F.coalesce("closed_on", F.lit(last)), F.lit(last))
    days = F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 DAY")))
    return (stations.select("station_number", F.explode(F.array_distinct("components")).alias("formula"), days.alias("days"))
            .where("formula is not null")
            .select(F.explode("days").alias("measurement_date"), "station_number", "formula"))


def _weighted_sums(weights: np.ndarray, means: np.ndarray) -> np.ndarray:
    """``weights @ means``, where a mean that isn't finite only counts if it has a weight."""
    sums = weights @ np.where(np.isfinite(means), means, 0.0)
    for odd, places in (np.inf, means == np.inf), (-np.inf, means == -np.inf), (np.nan, np.isnan(means)):
        if places.any():
            sums = sums + np.where((weights > 0).astype(float) @ places > 0, odd, 0.0)
    return sums


def _estimates(gaps: pa.Table, others: pa.Table, first: int, n_days: int, radius_km: float, least_km: float) -> pa.Table:
    """The estimates for the gaps of one cube and formula, from the stations in and around the cube."""
    gaps, others = gaps.combine_chunks(), others.combine_chunks()
    flat = lambda table, name: np.concatenate([np.empty(0, int), *(x.flatten().to_numpy() for x in table[name].chunks)])
    owners = lambda table: np.repeat(np.arange(len(table)), [len(x) for x in table["days"]])
    means, known = np.zeros((len(others), n_days)), np.zeros((len(others), n_days))
    place = owners(others), flat(others, "days").astype(int) - first
    means[place], known[place] = flat(others, "means"), 1.0
    station, latitude, longitude = (gaps[x].to_numpy() for x in ("station_number", "latitude", "longitude"))
    other_station, *other_place = (others[x].to_numpy() for x in ("station_number", "latitude", "longitude"))
    sums, weights, count = (np.zeros((len(gaps), n_days)) for _ in range(3))
    step = max(1, BLOCK // max(1, len(others)))
    for at in range(0, len(gaps), step):
        rows = slice(at, at + step)
        km = distance_km(latitude[rows], longitude[rows], *other_place)
        near = (km <= radius_km) & (station[rows, None] != other_station)
        weight = np.where(near, 1 / np.maximum(km, least_km) ** 2, 0.0)
        sums[rows], weights[rows], count[rows] = _weighted_sums(weight, means), weight @ known, near.astype(float) @ known
    row, day = owners(gaps), flat(gaps, "days").astype(int)
    found = row, day - first
    n = np.rint(count[found]).astype(np.int64)
    value = np.divide(sums[found], weights[found], out=np.zeros(len(row)), where=n > 0)
    return pa.table({"measurement_date": pa.array(day.astype(np.int32)).cast(pa.date32()), "station_number": station[row],
                     "formula": gaps["formula"].take(pa.array(row)), "n_neighbours": n, "est_value": pa.array(value, mask=n == 0)})


def estimated_gaps(means: DataFrame, stations: DataFrame, first: dt.date, last: dt.date,
                   radius_km: float = 25.0, least_km: float = 0.1) -> DataFrame:
    """Every missing daily mean with an estimate from the stations around it.

    ``means`` has ``measurement_date``, ``station_number``, ``formula`` and
    ``avg_value``, one row for each of the first three; a null average counts as
    missing. Neighbours within the radius that have the day's mean of the formula
    weigh in by the inverse square of their distance, ``least_km`` at least.
    Returns the gap's key, ``n_neighbours`` and ``est_value``, which is null
    without neighbours.
    """
    means = settled(means.where("avg_value is not null").where(F.col("measurement_date").between(first, last)).select(*GAP, "avg_value"))
    day = F.unix_date("measurement_date")
    gaps = (expected_means(stations, first, last).join(means, GAP, "left_anti")
            .groupBy("station_number", "formula").agg(F.collect_set(day).alias("days"))
            .join(placed_stations(stations, radius_km), "station_number", "left"))
    daily = means.groupBy("station_number", "formula").agg(F.collect_list(F.struct(day.alias("day"), F.col("avg_value").cast("double").alias("mean"))).alias("daily"))
    others = (daily.select("station_number", "formula", F.col("daily.day").alias("days"), F.col("daily.mean").alias("means"))
              .join(placed_stations(stations, radius_km, radius_km * 1.001), "station_number"))
    start, n_days = (first - dt.date(1970, 1, 1)).days, max((last - first).days + 1, 0)
    estimated = (gaps.where("cube is not null").groupBy("cube", "formula").cogroup(others.groupBy("cube", "formula"))
                 .applyInArrow(lambda own, around: _estimates(own, around, start, n_days, radius_km, least_km), ESTIMATES))
    alone = gaps.where("cube is null").select(F.explode("days").alias("day"), "station_number", "formula").select(
        F.date_from_unix_date("day").alias("measurement_date"), "station_number", "formula",
        F.lit(0).cast("long").alias("n_neighbours"), F.lit(None).cast("double").alias("est_value"))
    return estimated.unionByName(alone)
