"""Monthly temperature series of single stations: jumps in them, and how they differ from nearby ones."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portwatch.functions import as_number, iso_date

STATION = ["City", "Latitude", "Longitude"]
EARTH_RADIUS_KM = 6371.0

STATIONS_AT_ONCE = 256


def degrees(text: str, positive: str, negative: str, most: int) -> Column:
    """Read text such as ``41.23N`` as degrees, south and west negative; other text and more than ``most`` give NULL."""
    value = F.regexp_extract(text, rf"^(\d+(?:\.\d+)?)[{positive}{negative}]$", 1).try_cast("double")
    return F.when(value <= most, F.when(F.col(text).endswith(negative), -value).otherwise(value))


def station_months(temperatures: DataFrame) -> DataFrame:
    """Mean reading of each station and month, repeats included.

    A station is a city name with its coordinates.  Readings without a
    ``yyyy-MM-dd`` date, a number or readable coordinates are left out.
    ``month`` counts months from year 0.
    """
    day = iso_date("dt")
    readings = temperatures.select(
        *STATION, (F.year(day) * 12 + F.month(day) - 1).alias("month"), as_number("AverageTemperature").alias("value"),
        degrees("Latitude", "N", "S", 90).alias("lat"), degrees("Longitude", "E", "W", 180).alias("lon"))
    return readings.dropna(subset=["month", "value", "lat", "lon"]).groupBy(*STATION, "lat", "lon", "month").agg(F.avg("value").alias("value"))


def series_breaks(temperatures: DataFrame, min_shift: float = 0.5, side: int = 120, least: int = 60) -> DataFrame:
    """Months at which a station's record jumps, as after a move.

    A month's shift is the mean departure from the station's usual value for
    the calendar month, over the ``side`` months from it on, less that over
    the ``side`` months before it; both need ``least`` values.  A break is the
    largest shift of at least ``min_shift`` within ``side`` months, the
    earliest of equal ones.  A station has one row a month, so its windows
    stay small.
    """
    series = Window.partitionBy(*STATION).orderBy("month")
    usual = F.avg("value").over(Window.partitionBy(*STATION, F.col("month") % 12))
    before, after = series.rangeBetween(-side, -1), series.rangeBetween(0, side - 1)
    departures = station_months(temperatures).withColumn("departure", F.col("value") - usual)
    enough = (F.count("departure").over(before) >= least) & (F.count("departure").over(after) >= least)
    shift = F.when(enough, F.avg("departure").over(after) - F.avg("departure").over(before))
    size = F.abs("shift")
    # Rounded for the comparison only, so that equal shifts are not told apart by the last bits of their sums.
    shifts = departures.withColumn("shift", shift).withColumn("size", F.round(size, 9))
    earlier = F.coalesce(F.max("size").over(before), F.lit(-1.0))
    later = F.coalesce(F.max("size").over(series.rangeBetween(1, side)), F.lit(-1.0))
    return shifts.withColumns({"earlier": earlier, "later": later}).where(
        (size >= min_shift) & (F.col("size") > F.col("earlier")) & (F.col("size") >= F.col("later"))
    ).select(*STATION, F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("break_month"), "shift")


def by_region(stations: DataFrame, radius_km: float) -> DataFrame:
    """Each station once for every cube of space that holds places at most ``radius_km`` from it.

    ``own`` tells the cube ``x``, ``y``, ``z`` in which it lies.  So a cube's
    rows have all neighbours of its own stations, and neither the date line nor
    a pole is a border.  ``stations`` has ``lat`` and ``lon``.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    reach = 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9) + 1e-6
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}

    def cube(axis: str, shift: float) -> Column:
        return F.floor((place[axis] * EARTH_RADIUS_KM + shift) / (2 * reach))

    rows = stations.withColumns({f"own_{axis}": cube(axis, 0) for axis in place})
    for axis in place:
        rows = rows.withColumn(axis, F.explode(F.sequence(cube(axis, -reach), cube(axis, reach))))
    own = [F.col(axis) == F.col(f"own_{axis}") for axis in place]
    return rows.withColumn("own", own[0] & own[1] & own[2]).drop(*(f"own_{axis}" for axis in place))


def _near(table: pa.Table, radius_km: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some of a cube's own stations at a time, and which of its rows are their neighbours."""
    lat, lon = (np.radians(table.column(c).to_numpy()) for c in ("lat", "lon"))
    own = np.flatnonzero(table.column("own").to_numpy())
    for start in range(0, len(own), STATIONS_AT_ONCE):
        rows = own[start : start + STATIONS_AT_ONCE]
        h = np.sin((lat - lat[rows, None]) / 2) ** 2 + np.cos(lat[rows, None]) * np.cos(lat) * np.sin((lon - lon[rows, None]) / 2) ** 2
        near = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1))) <= radius_km
        near[np.arange(len(rows)), rows] = False
        yield rows, near


def neighbours(stations: DataFrame, radius_km: float) -> DataFrame:
    """Pairs (station, neighbour) of different stations at most ``radius_km`` apart on the sphere.

    ``stations`` has ``id``, ``lat`` and ``lon``.
    """
    def pairs(table: pa.Table) -> pa.Table:
        found = [(rows[i], j) for rows, near in _near(table, radius_km) for i, j in [np.nonzero(near)]]
        left, right = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))
        ids = table.column("id")
        return pa.table({"id": ids.take(pa.array(left)), "neighbour": ids.take(pa.array(right))})

    kind = stations.schema["id"].dataType
    return by_region(stations.select("id", "lat", "lon"), radius_km).groupBy("x", "y", "z").applyInArrow(
        pairs, T.StructType([T.StructField("id", kind), T.StructField("neighbour", kind)]))


def _differences(table: pa.Table, radius_km: float) -> pa.Table:
    """How a cube's own stations differ from their neighbours, from tables of all its stations by month."""
    series = table.column("series").combine_chunks()
    station, flat = np.repeat(np.arange(len(series)), series.value_lengths().to_numpy()), series.flatten()
    month = flat.field("month").to_numpy()
    month = month - month.min()
    values, known = np.zeros((len(series), month.max() + 1)), np.zeros((len(series), month.max() + 1), np.float32)
    values[station, month], known[station, month] = flat.field("value").to_numpy(), 1
    parts = []
    for rows, near in _near(table, radius_km):
        count = near.astype(np.float32) @ known
        both = (count > 0) & (known[rows] > 0)
        difference = np.where(both, values[rows] - near.astype(float) @ values / np.maximum(count, 1), 0)
        months, sharing = both.sum(axis=1), ((known[rows] @ known.T > 0) & near).sum(axis=1)
        with_months = months > 0
        total = np.maximum(months, 1)
        parts.append(table.select(STATION).take(pa.array(rows)).append_column("neighbours", pa.array(sharing)).append_column(
            "months", pa.array(months)).append_column("mean_difference", pa.array(difference.sum(axis=1) / total)).append_column(
            "mean_abs_difference", pa.array(np.abs(difference).sum(axis=1) / total)).filter(pa.array(with_months)))
    return pa.concat_tables(parts) if parts else pa.table({
        **{c: pa.array([], pa.string()) for c in STATION}, **{c: pa.array([], pa.int64()) for c in ("neighbours", "months")},
        **{c: pa.array([], pa.float64()) for c in ("mean_difference", "mean_abs_difference")}})


def neighbour_check(temperatures: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """How each station's months differ from the mean of its neighbours within ``radius_km``, in degrees Celsius.

    A series that strays from all around it is wrong more often than its city
    is strange.  Stations that share no month with a neighbour have no row.
    Whole series are sent to the few cubes of space around them and compared
    there, so no row is made for each pair of stations and month.
    """
    series = station_months(temperatures).groupBy(*STATION, "lat", "lon").agg(
        F.collect_list(F.struct("month", "value")).alias("series"))
    return by_region(series, radius_km).groupBy("x", "y", "z").applyInArrow(
        lambda table: _differences(table, radius_km),
        "City string, Latitude string, Longitude string, neighbours long, months long, mean_difference double, mean_abs_difference double")
