"""Heat events over neighbouring grid points and days against a search over all pairs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import assert_same_rows

from thermogrid.operators.events import events
from thermogrid.plans import heatwaves as HW
from thermogrid.plans.weather import clean_weather
from thermogrid.sources.tables import Layers


def searched(hot, places):
    """Events of `hot` ({(point, date): temperature}) found by walking from day to day."""
    left, found = set(hot), []
    while left:
        front = [left.pop()]
        event = list(front)
        while front:
            cell, date = front.pop()
            near = [k for k in left if (k[0] == cell and abs((k[1] - date).days) == 1) or (
                k[1] == date and k[0] in places and cell in places and sum((a - b) ** 2 for a, b in zip(places[k[0]], places[cell])) <= 6400)]
            left.difference_update(near)
            front += near
            event += near
        start = min(d for _, d in event)
        dates = [d for _, d in event]
        found.append((start, min(c for c, d in event if d == start), max(dates), len({c for c, _ in event}), len(event),
                      max(map(dates.count, dates)), max((hot[k] for k in event if hot[k] is not None), default=None)))
    return found


@pytest.mark.parametrize("share", [0.1, 0.35])
def test_events_equal_a_search(spark, share):
    rng = random.Random(4)
    places = {i * 7 + j: (600 + 80 * i, -160 + 80 * j) for i in range(5) for j in range(7)}
    places[99] = places[3]  # two points at one place
    days = [dt.date(2019, 6, 20) + dt.timedelta(d) for d in range(20)] + [dt.date(2020, 6, 20)]
    hot = {(c, d): rng.choice([None, round(rng.uniform(30, 40), 1)]) for c in [*places, 500] for d in days if rng.random() < share}  # 500 has no place
    points = spark.createDataFrame([(c, *map(float, xy)) for c, xy in places.items()], "num_maille long, lambx double, lamby double")
    rows = spark.createDataFrame([(c, d, t) for (c, d), t in hot.items()], "num_maille long, date date, temp double")
    assert_same_rows(events(rows, points), searched(hot, places))
    assert events(rows.where("false"), points).count() == 0


def test_each_hot_day_is_in_one_event(spark, small_dir):
    t = Layers(spark, small_dir)
    clean = clean_weather(t.weather_grid_raw, t.grid_points).toPandas().groupby(["num_maille", "date"])["tsup_h_q"].mean()
    hot = {(r.num_maille, r.date): clean[r.num_maille, r.date] for r in HW.grid_heatwave_sacs_query(spark, small_dir).where("hw_sacs = 1").collect()}
    places = {r.num_maille: (r.lambx, r.lamby) for r in t.grid_points.collect()}
    assert hot
    assert_same_rows(HW.heat_events_query(spark, small_dir), searched({k: None if v != v else float(v) for k, v in hot.items()}, places))
